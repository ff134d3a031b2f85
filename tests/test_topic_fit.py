"""Topic models of several sizes are fitted together, and documents stay in the tasks that read them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from mailgrove.operators import topics as L

# Counts of six terms, made up for this test; one document is empty and one term is in none.
COUNTS = [[3, 1, 0, 0, 0, 0], [2, 2, 1, 0, 0, 0], [0, 0, 0, 0, 0, 0], [0, 0, 1, 4, 2, 0], [0, 0, 0, 1, 3, 0], [3, 1, 0, 0, 0, 0]]


def _matrix(spark, model) -> np.ndarray:
    found = np.full((model.k, model.size), np.nan)
    for topic, term, weight in L.model_weights(spark, model).collect():
        assert np.isnan(found[topic, term])
        found[topic, term] = weight
    return found


def test_models_of_several_sizes_share_their_rounds(spark):
    sparse = [(Vectors.sparse(6, [(i, float(n)) for i, n in enumerate(row) if n]),) for row in COUNTS]
    dense = [(Vectors.dense(row),) for row in COUNTS]
    totals = np.sum(COUNTS, axis=0)
    fits = [L.fit_lda_by_k(spark.createDataFrame(rows, ["features"]).coalesce(1), (2, 3), seed=5) for rows in (sparse, dense)]
    for of_sparse, of_dense, k in zip(*fits, (2, 3), strict=True):
        weights = _matrix(spark, of_sparse)
        assert weights.shape == (k, 6) and (weights >= 0).all()
        assert weights.sum(axis=0) == pytest.approx(totals, rel=1e-9)
        assert _matrix(spark, of_dense) == pytest.approx(weights, rel=1e-9)


def test_one_round_shares_counts_out_by_document_and_term(spark):
    docs = spark.createDataFrame([(Vectors.dense(row),) for row in COUNTS], ["features"]).coalesce(1)
    start, after = (_matrix(spark, L.fit_lda(docs, 2, seed=5, max_iter=rounds)) for rounds in (0, 1))
    alone = docs.limit(1)
    of_document = _matrix(spark, L.fit_lda(alone, 2, seed=5, max_iter=0))
    found = _matrix(spark, L.fit_lda(alone, 2, seed=5, max_iter=1))
    # With one document, its topics are the sums of the terms' topics; the automatic prior of k = 2 is 26.
    in_terms = (of_document + 0.1) / (of_document + 0.1).sum(axis=1, keepdims=True)
    shares = in_terms * (of_document.sum(axis=1, keepdims=True) + 25)
    assert found == pytest.approx(np.array(COUNTS[0]) * shares / shares.sum(axis=0), rel=1e-9)
    assert not np.allclose(start, after)
