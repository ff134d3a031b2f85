"""K-means and topic operators on small made-up inputs with known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from mailgrove.operators import topics as L
from mailgrove.operators import vectors as V


def lines_frame(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")


def test_line_validation_reasons(spark):
    lines = ["1 2 3", "1  2 3", "1 2", "", "   ", "1 NaN 3", "x1 2 3", " 1 2 3\r", "1 2.0 +3", "1 2 3 "]
    checked = {r.line_no: r.reason for r in V.invalid_lines(lines_frame(spark, lines), 3).collect()}
    assert checked == {1: "bad_number", 2: "wrong_width", 3: "empty", 4: "empty", 5: "bad_number", 6: "bad_number"}
    valid = {r.line_no: r.values for r in V.valid_vectors(lines_frame(spark, lines), 3).collect()}
    assert valid[8] == [1.0, 2.0, 3.0] and valid[7] == [1.0, 2.0, 3.0] and valid[9] == [1.0, 2.0, 3.0]


# Count matrix of four documents over eight terms, and fixed weights of three topics.
COUNTS = [[1, 1, 0, 0, 0, 0, 1, 0], [0, 0, 0, 1, 0, 2, 0, 0], [0, 0, 1, 0, 1, 0, 0, 1], [0] * 8]
WEIGHTS = [
    [4, 3, 0, 1, 0, 0, 3, 0],
    [0, 1, 0, 2, 0, 2, 1, 1],
    [2, 2, 1, 0, 2, 1, 2, 1],
]
TERMS = ["late", "meet", "nobodi", "plan", "poni", "price", "run", "trade"]


@pytest.fixture()
def topic_inputs(spark):
    docs = spark.createDataFrame(
        [(i, [float(c) for c in row]) for i, row in enumerate(COUNTS)], "line_no long, values array<double>"
    )
    weights = spark.createDataFrame(
        [(t, i, float(w)) for t, row in enumerate(WEIGHTS) for i, w in enumerate(row)], L.WEIGHTS_SCHEMA
    )
    vocab = spark.createDataFrame(list(enumerate(TERMS)), "term_id int, term string")
    return docs, weights, vocab


def test_topic_scores_dominant_and_last_rise(topic_inputs):
    docs, weights, vocab = topic_inputs
    scores = L.doc_topic_scores(docs, L.dense_cells(docs, "line_no"), weights, 3, 24, "line_no")
    table = {(r.line_no, r.topic): r.score for r in scores.collect()}
    assert [[table[(d, t)] for t in range(3)] for d in range(4)] == [
        [10.0, 2.0, 6.0], [1.0, 6.0, 2.0], [0.0, 1.0, 4.0], [0.0, 0.0, 0.0]
    ]
    dominant = {r.line_no: r.topic for r in L.dominant_topics(L.score_lists(scores, "line_no"), "line_no").collect()}
    assert dominant == {0: 0, 1: 1, 2: 2, 3: 0}
    last_rise = {r.line_no: r.topic for r in L.last_rise_topics(L.score_lists(scores, "line_no"), "line_no").collect()}
    assert last_rise == {0: 2, 1: 1, 2: 2, 3: 0}


def test_single_pass_dense_scores_equal_the_two_branch_scores(spark, topic_inputs):
    docs, weights, _ = topic_inputs
    # A weight table without term 7, so a cell whose term the model lacks is scored too.
    partial = weights.where("term_id != 7")
    for w, n in ((weights, 24), (partial, 21), (weights.limit(0), 0)):
        two = L.doc_topic_scores(docs, L.dense_cells(docs, "line_no"), w, 3, n, "line_no")
        one = L.dense_doc_topic_scores(docs, w, 3, n, "line_no")
        assert sorted(tuple(r) for r in one.collect()) == sorted(tuple(r) for r in two.collect())
        assert one.count() == 4 * 3


def test_message_topics_count_every_known_stem(spark):
    weights = spark.createDataFrame([(0, 0, 1.0), (1, 0, 3.0), (0, 1, 5.0), (1, 1, 1.0)], L.WEIGHTS_SCHEMA)
    vocab = spark.createDataFrame([(0, "plan"), (1, "x")], "term_id int, term string")
    corpus = spark.createDataFrame(
        [(1, ["plan", "plan", "other"]), (2, ["x", "plan"]), (3, []), (4, ["other"])], "doc_id long, stems array<string>")
    for n_weights in (4, L.BROADCAST_WEIGHTS + 1):
        found = L.stem_topics(corpus, weights, vocab, 2, n_weights).collect()
        assert sorted(map(tuple, found)) == [(1, 1, 6.0), (2, 0, 6.0), (3, 0, 0.0), (4, 0, 0.0)]


def test_topic_labels(topic_inputs):
    _, weights, vocab = topic_inputs
    labels = {r.topic: r.label for r in L.topic_labels(L.top_terms(weights, 3), vocab).collect()}
    assert labels == {0: "late meet run", 1: "plan price meet", 2: "late meet poni"}


def test_lda_weights_sum_to_term_counts(spark):
    rows = []
    # Two made-up topics drawn from disjoint word sets.
    for d in range(40):
        base = [0.0] * 11  # no document has the last term
        for i in range(5):
            base[i + (5 if d % 2 else 0)] = float((d + i) % 4 + 1)
        rows.append((d, base))
    docs = spark.createDataFrame(rows, "line_no long, values array<double>")
    model = L.fit_lda(L.vectors_as_features(docs), 2, seed=3)
    weights = L.model_weights(spark, model)
    check_weight_law(weights, rows)
    planted = L.model_weights(spark, L.fit_lda(L.vectors_as_features(docs), 2, seed=3, max_iter=50, doc_concentration=1.1))
    top = L.top_terms(planted, 5).collect()
    sets = {}
    for r in top:
        sets.setdefault(r.topic, set()).add(r.term_id)
    assert sorted(sorted(s) for s in sets.values()) == [[0, 1, 2, 3, 4], [5, 6, 7, 8, 9]]


def check_weight_law(weights, rows):
    per_term = {r.term_id: r.w for r in weights.groupBy("term_id").agg(F.sum("weight").alias("w")).collect()}
    totals = [sum(r[1][i] for r in rows) for i in range(11)]
    for i in range(11):
        assert per_term[i] == pytest.approx(totals[i], rel=1e-6)
