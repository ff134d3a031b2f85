"""The steps of the graph operators shuffle their rows; nothing that grows with the graph passes through the driver."""

from __future__ import annotations

from mailgrove.operators import communities, pagerank


def _plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_a_pagerank_step_leaves_the_edges_in_place(spark):
    passed = spark.createDataFrame([(0, 1, 0.85), (1, 0, 0.85)], "id long, to long, share double").repartition(
        8, "id").sortWithinPartitions("id").persist()
    passed.count()
    state = spark.createDataFrame([(0, 1.0, 1.0), (1, 1.0, 1.0)], "id long, sum double, step double")
    after = pagerank._after_step(state, passed)
    assert "Broadcast" not in _plan(after)
    # One shuffle of the steps sent and one of those that arrive; the plan of the kept edges stands below their scan.
    above = [line for line in _plan(after).splitlines() if "Exchange hashpartitioning" in line and "REPARTITION" not in line]
    assert len(above) == 2
    assert sorted(tuple(row) for row in after.collect()) == [(0, 1.85, 0.85), (1, 1.85, 0.85)]
    passed.unpersist()


def test_moving_nodes_broadcasts_nothing(spark):
    arcs = spark.createDataFrame([(0, 1, 1), (1, 0, 1)], "src long, dst long, weight long")
    state = spark.createDataFrame([(0, 0, 1, "a"), (1, 1, 1, "b")], "node long, community long, degree long, name string")
    assert "Broadcast" not in _plan(communities._moved(arcs, state, 2.0, 1))
