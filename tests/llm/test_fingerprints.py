"""Fingerprints of paragraphs: order, insertion, deletion, likeness and the edit of each text."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from mailgrove.llm.fingerprints import as_hex, deleted, edited_fingerprints, fingerprints, inserted


def words(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(count))


def test_paragraphs_are_inserted_and_deleted_in_any_order(spark):
    a, b, c = (words(n, 40) for n in range(3))
    rows = [("abc", f"{a}\n{b}\n{c}"), ("cab", f"{c}\n{a}\n{b}"), ("ab", f"{a}\n{b}"), ("c", c), ("aab", f"{a}\n{a}\n{b}")]
    found = fingerprints(spark.createDataFrame(rows, "doc_id string, text string"))
    prints = {row["id"]: row["print"] for row in found.select("id", as_hex(F.col("fingerprint")).alias("print")).collect()}
    assert prints["abc"] == prints["cab"]
    assert len(set(prints.values())) == 4
    of = lambda name, alias: found.where(F.col("id") == name).select(F.col("fingerprint").alias(alias))
    both = of("ab", "ab").crossJoin(of("c", "c")).crossJoin(of("abc", "abc"))
    added, removed = both.select(
        as_hex(inserted(F.col("ab"), F.col("c"))), as_hex(deleted(F.col("abc"), F.col("c")))).first()
    assert (added, removed) == (prints["abc"], prints["ab"])


def test_edits_follow_the_ids(spark):
    texts = {n: words(n, 200).replace(" ", "\n", n % 7) for n in range(40)}
    texts |= {40: texts[39], 41: None, 42: "", 43: "a", 44: "ж" * 9 + "\n\n", 45: "x " * 5000, -7: "short one"}
    frame = spark.createDataFrame(
        [(n, text, n) for n, text in texts.items()], "doc_id long, text string, part int").repartition(5)
    found = {row["doc_id"]: row for row in edited_fingerprints(frame).collect()}
    assert found.keys() == texts.keys()
    order = sorted(texts)
    edited = {}
    for n, after in zip(order, order[1:] + order[:1], strict=True):
        text, following = texts[n] or "", texts[after] or ""
        size = len(text) // 4
        edited[n] = text[: len(text) - size] + following[:size]
        assert found[n]["n_chars"] == len(text)
        assert found[n]["edited_sha256"] == hashlib.sha256(edited[n].encode()).hexdigest()
    # A fingerprint that was updated is that of the edited text.
    anew = fingerprints(spark.createDataFrame(list(edited.items()), "doc_id long, text string"))
    assert {row["id"]: row["fingerprint"] for row in anew.collect()} == {n: r["edited_fingerprint"] for n, r in found.items()}
    assert found[39]["fingerprint"] == found[40]["fingerprint"] and found[39]["near_next"] == 1
    assert found[41]["fingerprint"] == found[42]["fingerprint"]
    for n in range(39):
        assert found[n]["near_edited"] > 0.5 > found[n]["near_next"]


def test_few_rows_and_repeated_ids(spark):
    one = spark.createDataFrame([(5, "just this text")], "doc_id long, text string")
    assert edited_fingerprints(one).first()["near_next"] == 1
    assert edited_fingerprints(one.limit(0)).count() == 0
    rows = [(1, "b"), (1, "a"), (1, "a"), (None, None), (None, "c")]
    assert edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).count() == 5
