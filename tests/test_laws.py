"""Queries without reference SQL, checked against brute-force recomputation in Python.

Each test collects the results on the small sample and on the odd tables (nulls, repeated
rows and keys) and recomputes them directly (NumPy for distances, Counters for term counts,
the plain Porter function for stems), or checks the error bounds the approximate queries
promise.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from mailgrove.functions.porter import porter_stem
from mailgrove.plans import mail, matrix, topic_jobs


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(params=["sf0001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_kmeans_assignment_and_cost_match_recomputation(spark, data):
    vectors = {r["line_no"]: np.array(r["values"], dtype=float) for r in rows(matrix.vector_text_scan(spark, data))}
    cells = rows(matrix.kmeans_centers(spark, data))
    k = 1 + max(c["cluster"] for c in cells)
    width = 1 + max(c["dim"] for c in cells)
    centers = np.zeros((k, width))
    for c in cells:
        centers[c["cluster"], c["dim"]] = c["value"]

    assigned = {r["line_no"]: r for r in rows(matrix.kmeans_assign(spark, data))}
    assert set(assigned) == set(vectors)
    total = 0.0
    for line_no, v in vectors.items():
        d2 = ((centers - v) ** 2).sum(axis=1)
        best = int(np.argmin(d2))
        total += d2[best]
        got = assigned[line_no]
        assert d2[got["cluster"]] == pytest.approx(d2[best], rel=1e-9, abs=1e-9)
        assert got["distance"] == pytest.approx(np.sqrt(d2[best]), rel=1e-9, abs=1e-9)

    (cost,) = rows(matrix.kmeans_cost(spark, data))
    assert cost["k"] == k
    assert cost["cost"] == pytest.approx(total, rel=1e-9)


def test_kmeans_cost_by_k_covers_two_to_ten(spark, data):
    costs = {r["k"]: r["cost"] for r in rows(matrix.kmeans_cost_by_k(spark, data))}
    assert sorted(costs) == list(range(2, 11))
    assert all(c >= 0 for c in costs.values())
    (six,) = rows(matrix.kmeans_cost(spark, data))
    assert costs[6] == pytest.approx(six["cost"], rel=1e-12)


def test_stems_match_the_plain_stemmer(spark, data):
    for r in rows(mail.stem_dictionary(spark, data)):
        assert r["stem"] == porter_stem(r["token"])
    kept = {r["doc_id"]: r["kept"] for r in rows(mail.remove_stop_words(spark, data))}
    corpus = rows(mail.clean_corpus(spark, data))
    assert {r["doc_id"] for r in corpus} == set(kept)
    for r in corpus:
        want = [porter_stem(t) for t in kept[r["doc_id"]]]
        assert r["stems"] == want
        assert r["clean_text"] == " ".join(want)
        assert r["n_words"] == len(want)


def test_approximate_statistics_stay_within_their_bounds(spark, data):
    exact = {r["sender"]: r["n_distinct_recipients"] for r in rows(mail.sender_distinct_recipients(spark, data))}
    approx = {r["sender"]: r["n_distinct_recipients"] for r in rows(mail.approx_distinct_recipients(spark, data))}
    assert set(approx) == set(exact)
    for sender, x in exact.items():
        est = approx[sender]
        if x == 0:
            assert est == 0
        elif x < 100:
            assert abs(est - x) <= 10
        else:
            assert abs(est - x) <= 0.15 * x

    (stats,) = rows(mail.corpus_statistics(spark, data))
    (size,) = rows(mail.approx_vocabulary_size(spark, data))
    assert abs(size["n_terms"] - stats["n_terms"]) <= 0.05 * stats["n_terms"]

    words = [r["n_words"] for r in rows(mail.message_word_count(spark, data))]
    n = len(words)
    for r in rows(mail.approx_word_count_quantiles(spark, data)):
        v, q = r["n_words"], r["q"]
        assert v in words
        assert sum(w <= v for w in words) >= (q - 0.01) * n
        assert sum(w < v for w in words) <= (q + 0.01) * n


def test_sender_topic_profile_counts_each_message_once(spark, data):
    sender_of = {r["doc_id"]: r["sender"] for r in rows(mail.messages(spark, data))}
    topics = rows(topic_jobs.mail_topic_assignment(spark, data))
    want = Counter((sender_of[r["doc_id"]], r["topic"]) for r in topics)
    got = {(r["sender"], r["topic"]): r["n_messages"] for r in rows(topic_jobs.sender_topic_profile(spark, data))}
    assert got == dict(want)
    per_sender = Counter()
    for (sender, _), n in got.items():
        per_sender[sender] += n
    summary = {r["sender"]: r["n_messages"] for r in rows(mail.summary(spark, data))}
    assert dict(per_sender) == summary
