"""The count matrix is parsed once for the costs of all k."""

from __future__ import annotations

from mailgrove.operators import vectors as V
from mailgrove.plans import matrix


def test_lines_are_parsed_once_for_every_k(spark, tmp_path, monkeypatch):
    # Made-up counts in three groups.
    lines = [(i, f"{10 * (i % 3)} {i % 2} 0") for i in range(30)]
    spark.createDataFrame(lines, "line_no long, line string").write.parquet(f"{tmp_path}/vector_lines.parquet")
    spark.createDataFrame([(i, t) for i, t in enumerate("abc")], "line_no long, line string").write.parquet(f"{tmp_path}/vocab_lines.parquet")
    calls, parse = [], V.valid_vectors
    monkeypatch.setattr(V, "valid_vectors", lambda *given: calls.append(1) or parse(*given))
    costs = {row["k"]: row["cost"] for row in matrix.kmeans_cost_by_k(spark, str(tmp_path), ks=(2, 3, 6)).collect()}
    assert len(calls) == 1
    assert costs[2] > costs[3] > costs[6] and abs(costs[6]) < 1e-9
