"""Consecutive ids over several key ranges, and numbered text lines read back in order."""

from __future__ import annotations

import random

from mailgrove.operators.ordering import with_consecutive_ids


def test_consecutive_ids_many_ranges_match_sorting(spark):
    rng = random.Random(7)
    # Keys share long prefixes on purpose, as generated words often do.
    keys = sorted({"employee" + "".join(rng.choice("abcde") for _ in range(rng.randint(0, 6))) for _ in range(3000)})
    shuffled = keys[:]
    rng.shuffle(shuffled)
    df = spark.createDataFrame([(k,) for k in shuffled], "term string").repartition(7)
    ranked, n = with_consecutive_ids(df, "term", "term_id", partitions=30)
    got = sorted((r.term_id, r.term) for r in ranked.collect())
    assert n == len(keys)
    assert got == list(enumerate(keys))


def test_consecutive_ids_numeric_keys_with_gaps(spark):
    values = [3, 10, 11, 250, 7, 8, 1000, 2]
    df = spark.createDataFrame([(v,) for v in values], "line_no long")
    ranked, _ = with_consecutive_ids(df, "line_no", "row_index", partitions=4)
    got = {r.line_no: r.row_index for r in ranked.collect()}
    assert got == {v: i for i, v in enumerate(sorted(values))}


def test_consecutive_ids_with_hundreds_of_ranges(spark):
    rng = random.Random(11)
    values = rng.sample(range(10**12), 20000)
    df = spark.createDataFrame([(v,) for v in values], "line_no long").repartition(5)
    ranked, n = with_consecutive_ids(df, "line_no", "row_index", partitions=300)
    assert n == len(values)
    got = sorted((r.row_index, r.line_no) for r in ranked.collect())
    assert got == list(enumerate(sorted(values)))


def test_consecutive_ids_of_few_rows(spark):
    for values in ([], [5], [7, -2]):
        df = spark.createDataFrame([(v,) for v in values], "line_no long")
        ranked, n = with_consecutive_ids(df, "line_no", "row_index", partitions=5)
        assert n == len(values)
        assert sorted((r.row_index, r.line_no) for r in ranked.collect()) == list(enumerate(sorted(values)))
