"""Coherence of topics, topics by month and the terms of mail clusters, recomputed from saved models."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailgrove.operators import topics as L
from mailgrove.plans import mail, matrix, topic_jobs


def coherence_by_hand(ranked: list[int], documents: list[list[float]]) -> float:
    total = 0.0
    for place, a in enumerate(ranked):
        with_a = [d for d in documents if d[a] > 0]
        for b in ranked[place + 1 :]:
            if with_a:
                total += math.log((sum(d[b] > 0 for d in with_a) + 1) / len(with_a))
    return total


def test_coherence_of_given_topics(spark):
    documents = [[1.0, 2.0, 0.0, 0.0], [1.0, 0.0, 0.0, 0.0], [0.0, 1.0, 3.0, 0.0], [0.0] * 4, [1.0, 1.0, 1.0, 0.0]]
    ranked = {0: [0, 1, 2], 1: [3, 0], 2: [2, 3, 1], 3: [3]}
    top = spark.createDataFrame([(t, n + 1, term) for t, terms in ranked.items() for n, term in enumerate(terms)],
                                "topic int, rank int, term_id int")
    vectors = spark.createDataFrame([(d,) for d in documents], "values array<double>")
    found = {row["topic"]: row["coherence"] for row in L.topic_coherence(top, vectors).collect()}
    assert found == pytest.approx({t: coherence_by_hand(terms, documents) for t, terms in ranked.items()})


def newest(spark, purpose: str) -> str:
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return max(glob.glob(f"{root}/mailgrove/{purpose}-*"), key=os.path.getmtime)


def test_coherence_by_k_follows_the_saved_models(spark, sf0001):
    found = {row["k"]: row["coherence"] for row in topic_jobs.topic_coherence_by_k(spark, sf0001, ks=(2, 3)).collect()}
    documents = [row["values"] for row in matrix.vectors(spark, sf0001).collect()]
    for k, coherence in found.items():
        weights, _ = topic_jobs.load_topic_model(spark, f"{newest(spark, 'topic-coherence')}/k-{k}")
        of_topic = defaultdict(list)
        for row in weights.collect():
            of_topic[row["topic"]].append((-row["weight"], row["term_id"]))
        each = [coherence_by_hand([term for _, term in sorted(terms)[:10]], documents) for terms in of_topic.values()]
        assert len(each) == k and coherence == pytest.approx(sum(each) / k, rel=1e-9)


def test_monthly_shares_add_up(spark, sf0001):
    rows = topic_jobs.monthly_topic_shares(spark, sf0001).collect()
    shares, topics = Counter(), Counter()
    for row in rows:
        shares[row["month"]] += row["share"]
        topics[row["topic"]] += row["n_messages"]
    assert all(share == pytest.approx(1) for share in shares.values())
    assigned = Counter(row["topic"] for row in topic_jobs.mail_topic_assignment(spark, sf0001).collect())
    assert topics == assigned and topics.total() == mail.maildir_scan(spark, sf0001).count()


def test_cluster_terms_follow_the_saved_centres(spark, sf0001):
    k = 4
    rows = topic_jobs.cluster_top_terms(spark, sf0001, k=k).collect()
    out = newest(spark, "cluster-terms")
    terms = [row["term"] for row in spark.read.parquet(f"{out}/vocabulary").orderBy("term_id").collect()]
    centers = np.zeros((k, len(terms)))
    for row in spark.read.parquet(f"{out}/centers").collect():
        centers[row["cluster"], row["term_id"]] = row["weight"]
    expected = {(c, rank + 1): (terms[t], centers[c, t]) for c in range(k)
                for rank, t in enumerate(sorted(range(len(terms)), key=lambda t: (-centers[c, t], t))[:k])}
    assert {(r["cluster"], r["rank"]): (r["term"], r["weight"]) for r in rows} == expected and len(rows) == k * k
    # Each centre is the mean of the messages that are nearest to it.
    at = {term: n for n, term in enumerate(terms)}
    counts = np.zeros((0, len(terms)))
    for row in mail.corpus(spark, sf0001).select("stems").collect():
        counts = np.vstack((counts, np.bincount([at[s] for s in row["stems"] if s in at], minlength=len(terms))))
    nearest = ((counts[:, None] - centers[None]) ** 2).sum(2).argmin(1)
    for c in range(k):
        assert np.allclose(counts[nearest == c].mean(0), centers[c], rtol=1e-3, atol=1e-9)


def test_lda_fit_reports_its_size(spark, sf0001):
    row = matrix.lda_fit(spark, sf0001).first()
    assert (row["n_topics"], row["vocab_size"], row["n_documents"]) == (
        6, matrix.vector_width(spark, sf0001), matrix.vectors(spark, sf0001).count())


def test_kmeans_reports_its_clusters(spark, sf0001):
    values = np.array([row["values"] for row in matrix.vectors(spark, sf0001).collect()])
    rows = sorted(matrix.kmeans_fit(spark, sf0001).collect())
    centers = np.array([row["center"] for row in rows])
    distances = ((values[:, None] - centers[None]) ** 2).sum(2)
    assert [row["n_members"] for row in rows] == np.bincount(distances.argmin(1), minlength=6).tolist()
    for found in (matrix.cluster_report(spark, sf0001), matrix.kmeans_job(spark, sf0001)):
        report = found.collect()
        assert len(report) == 6 and all(row["cost"] == pytest.approx(distances.min(1).sum(), rel=1e-9) for row in report)
        assert np.allclose(np.array([row["center"] for row in sorted(report)]), centers)


def test_kmeans_without_valid_lines(spark, tmp_path):
    spark.createDataFrame([(0, ""), (1, "1 x")], "line_no long, line string").write.parquet(f"{tmp_path}/vector_lines.parquet")
    spark.createDataFrame([(0, "a"), (1, "b")], "line_no long, line string").write.parquet(f"{tmp_path}/vocab_lines.parquet")
    for query in (matrix.kmeans_fit, matrix.kmeans_centers, matrix.cluster_report, matrix.kmeans_job, topic_jobs.topic_coherence_by_k):
        assert query(spark, str(tmp_path)).count() == 0
    # The models follow the files.
    spark.createDataFrame([(n, f"{n} {n}") for n in range(8)], "line_no long, line string").write.mode("overwrite").parquet(
        f"{tmp_path}/vector_lines.parquet")
    assert matrix.kmeans_fit(spark, str(tmp_path)).agg(F.sum("n_members")).first()[0] == 8
