"""Language ID, secret scans, similarity joins, repeated passages and mixing on small tables made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mailgrove.llm.language import fit_languages, identify_languages
from mailgrove.llm.mixing import copies, fit_rates, mix_documents, repeat_rates, wanted_documents
from mailgrove.llm.ngram_join import ngram_jaccard_join
from mailgrove.llm.secrets import RULES, Rule, redact, scan_versions, secret_report
from mailgrove.llm.shingles import choose_bands
from mailgrove.session import new_output_dir

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "sh", "lt")]
DOCS = "doc_id bigint, text string, class_id string, id string"


def text_of(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def changed(text: str, places: int, seed: int = 0) -> str:
    words = text.split()
    for at in random.Random(seed).sample(range(len(words)), places):
        words[at] = "changed"
    return " ".join(words)


def grams(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999, 100)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 100
    with pytest.raises(ValueError):
        choose_bands(0.1, 0.9999, 10)


def test_ngram_join_equals_brute_force(spark):
    base = text_of(1, 200)
    texts = [base, base, base.upper(), None, None, "", " \n", "one two", "One  two", "!!!", "x" * 300_000]
    texts += [changed(base, n, n) for n in (1, 2, 3, 4, 5, 8, 20)] + [text_of(n, 60) for n in range(5, 25)]
    # A large group of near copies, which is compared in several blocks.
    texts += [changed(text_of(2, 120), 1, n) for n in range(100)] * 4
    rows = [(n, t, "other", None) for n, t in enumerate(texts)]
    got = {r.doc_id: r for r in ngram_jaccard_join(spark.createDataFrame(rows, DOCS)).collect()}
    sets = [grams(t) for t in texts]
    assert len(got) == len(texts)
    for i, own in enumerate(sets):
        linked = [j for j, x in enumerate(sets) if j != i and own and x and len(own & x) >= 0.8 * len(own | x)]
        assert got[i].n_links == len(linked), i
        assert all(got[j].class_id == got[i].class_id for j in linked)
    assert got[3].class_id == 3 and got[1].class_id == 0
    assert ngram_jaccard_join(spark.createDataFrame([], DOCS)).count() == 0


def test_languages(spark):
    north, south = WORDS[:60], [w[::-1] + "a" for w in WORDS[60:120]]
    rows = [(" ".join(random.Random(n).choices(ws, k=40)), lang) for n in range(40) for ws, lang in ((north, "no"), (south, "so"))]
    model = fit_languages(spark.createDataFrame(rows + [(None, "no"), ("text", None)], "text string, lang string"))
    asked = [" ".join(north), " ".join(south), None, "", "123 ?!", " ".join(south) * 200, "щ"]
    table = spark.createDataFrame([(n, t, "old") for n, t in enumerate(asked)], "doc_id bigint, text string, score string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(table, model).collect()}
    assert [got[n][0] for n in range(6)] == ["no", "so", "und", "und", "und", "so"] and got[6][0] in ("no", "so")
    assert got[0][1] > 0.8 and got[2][1] == 0 and all(0 <= s <= 1 for _, s in got.values())
    nothing = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify_languages(table, nothing, keep_text=True).collect()} == {"und"}


def test_secret_ledger(spark):
    # These credentials are made up for the test.
    key, digits = "AKIA" + "Q7" * 10, "0123456789abcdef" * 2
    texts = [f"é😀 password = '{digits}' {key}", "token=token: abcdefgh", "Secret: short", None, "", f"😀{digits}", f"😀{digits}"]
    versions = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    ledger = new_output_dir(spark, "test-ledger")
    got = {r.id: r for r in secret_report(versions, ledger).collect()}
    assert got[0].spans == "assign:3:47,hex:15:47,access:49:73" and got[0].n_hex == 1
    assert [got[n].spans for n in range(1, 7)] == ["", "", "", "", "hex:1:33", "hex:1:33"]
    clean = {r.id: r.text for r in redact(versions, secret_report(versions, ledger), "id", "text").collect()}
    assert clean[0] == "é😀 [secret]' [secret]" and clean[1] == texts[1] and clean[3] is None
    before = spark.read.parquet(ledger).count()
    newer = (*RULES[:2], Rule("hex", 2, "[0-9a-f]{30,}", 0, 30))
    scan_versions(versions.union(spark.createDataFrame([(9, "new")], versions.schema)), ledger, newer)
    added = spark.read.parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("rules")).collect()
    assert before == 5 and all(len(r.rules) == len(set(r.rules)) for r in added)
    assert sorted(len(r.rules) for r in added) == [3] + [4] * 5


def test_mixing_meets_targets(spark):
    members = spark.createDataFrame(
        [(100, [0.9, 0.1]), (50, [0.2, 0.8]), (0, [0.5, 0.5]), (70, [0.6, 0.4])], "tokens bigint, shares array<double>")
    rate = fit_rates(members, [80.0, 160.0])
    totals = members.select("*", rate.alias("r")).selectExpr(
        "sum(r * tokens * shares[0]) a", "sum(r * tokens * shares[1]) b", "min(r) least").first()
    assert totals.a == pytest.approx(80, rel=0.01) and totals.b == pytest.approx(160, rel=0.01) and totals.least >= 0
    docs = spark.createDataFrame([(n, ("good " if n % 2 else "bad ") * 9, "x", "y") for n in range(40)] + [(99, None, "", "")], DOCS)
    labels = spark.createDataFrame([(n, "g" if n % 2 else "b") for n in range(30)] + [(31, None)], "doc_id bigint, domain string")
    domains, mix = mix_documents(docs, labels, {"g": 1.0})
    times = {r.doc_id: r.t for r in mix.select("doc_id", copies(
        F.col("shares"), F.col("rate"), F.col("doc_id"), [domains.index("b")]).alias("t")).collect()}
    assert len(times) == 41 and times[2] == 0 and times[3] >= 1
    assert {r.rate for r in mix_documents(docs, labels.limit(0), {"g": 1.0})[1].collect()} == {1.0}


def test_own_labels_decide(spark):
    # Labels that the words contradict: only the label can tell these documents apart.
    docs = spark.createDataFrame([(n, ("good " if n % 2 else "bad ") * 9, "x", "y") for n in range(80)], DOCS)
    labels = spark.createDataFrame(
        [(n, "g" if n % 2 else "b") for n in range(40)] + [(41, "b"), (42, "g")], "doc_id bigint, domain string")
    domains, kept = wanted_documents(docs, labels, {"g": 1.0, "b": 0.0})
    ids = {r.doc_id for r in kept.collect()}
    assert domains == ["g"] and 41 not in ids and 42 in ids and not ids & set(range(0, 40, 2))
    assert ids >= set(range(43, 80, 2)) and not ids & set(range(44, 80, 2))


def test_repeats_alone_meet_the_targets(spark):
    members = spark.createDataFrame(
        [(100, [0.9, 0.1]), (100, [1.0, 0.0]), (150, [0.1, 0.9]), (50, [0.0, 1.0])], "tokens bigint, shares array<double>")
    totals = members.select("*", repeat_rates(members, [0.8, 0.2]).alias("r")).selectExpr(
        "sum(r * tokens * shares[0]) / sum(r * tokens) part", "min(r) least").first()
    assert totals.part == pytest.approx(0.8, abs=0.002) and totals.least >= 1


def test_secrets_of_null_and_repeated_ids(spark):
    # These credentials are made up for the test.
    a, b = "x " + "0123456789abcdef" * 2 + " y " + "fedcba9876543210" * 2, "AKIA" + "Q7" * 10
    rows = [(None, b), (1, a), (1, a), (1, "longer " + a), (2, b)]
    ledger = new_output_dir(spark, "test-ledger")
    got = sorted((r.id or 0, r.spans) for r in secret_report(spark.createDataFrame(rows[:4], "id bigint, text string"), ledger).collect())
    assert got == [(0, "access:0:24"), (1, "hex:2:34,hex:37:69"), (1, "hex:2:34,hex:37:69"), (1, "hex:9:41,hex:44:76")]
    later = secret_report(spark.createDataFrame(rows[4:], "id bigint, text string"), ledger).collect()
    assert [r.spans for r in later] == ["access:0:24"]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id bigint, text string, n_chars bigint")
    clean = sorted(r.text for r in corpus_pipeline.without_secrets(spark, docs, "").collect())
    assert clean == ["[secret]", "[secret]", "longer x [secret] y [secret]", "x [secret] y [secret]", "x [secret] y [secret]"]
