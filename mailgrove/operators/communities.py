"""Communities of a weighted graph: groups whose members are linked to each other more than to others.

The method is Louvain's, with many nodes moving at once. A node goes to the neighbouring community that
raises modularity most. When no round helps any more, communities become the nodes of a smaller graph,
and the search goes on there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgrove.operators.ordering import with_consecutive_ids
from mailgrove.session import new_output_dir
from mailgrove.sinks import write_table

# Rounds and levels go on while they add at least this much modularity.
LEAST_GAIN = 1e-3

# A level ends after this many rounds in a row without that gain; the next one goes on from there.
PATIENCE = 2


# Every join shuffles: sent to all tasks, its rows would pass through the driver in each round.
JOIN = "merge"


def _saved(rows: DataFrame) -> DataFrame:
    """Written rows, whose real size Spark knows: estimates through checkpointed joins would grow each round."""
    return write_table(rows, f"{new_output_dir(rows.sparkSession, 'communities')}/rows")


def _modularity(arcs: DataFrame, state: DataFrame, weight: float) -> float:
    own = state.select(F.col("node").alias("src"), F.col("community").alias("from"))
    other = state.select(F.col("node").alias("dst"), F.col("community").alias("to"))
    inside = arcs.join(own.hint(JOIN), "src").join(other.hint(JOIN), "dst").where(F.col("from") == F.col("to")).select(
        (F.col("weight") / weight).alias("part"))
    chance = state.groupBy("community").agg(F.sum("degree").alias("total")).select(-F.pow(F.col("total") / weight, 2))
    return inside.union(chance).agg(F.sum("part")).first()[0]


def _moved(arcs: DataFrame, state: DataFrame, weight: float, turn: int) -> DataFrame:
    """Move about half of the nodes, others each turn, so that two neighbours seldom swap places."""
    totals = state.groupBy("community").agg(F.sum("degree").alias("total"))
    moving = state.where(F.pmod(F.xxhash64("name", F.lit(turn)), F.lit(2)) == 0).select(
        F.col("node").alias("src"), F.col("community").alias("own"), "degree")
    near = arcs.where("src != dst").join(state.select(F.col("node").alias("dst"), "community").hint(JOIN), "dst").select(
        "src", "community", "weight")
    # Staying is a choice too, even without a link to the own community.
    choices = near.union(moving.select("src", "own", F.lit(0))).groupBy("src", "community").agg(F.sum("weight").alias("pull"))
    stays = F.col("community") == F.col("own")
    others = F.col("total") - F.when(stays, F.col("degree")).otherwise(0)
    gain = F.col("pull") - F.col("degree") * others / weight
    best = choices.join(moving.hint(JOIN), "src").join(totals.hint(JOIN), "community").groupBy("src").agg(
        F.max(F.struct(gain.alias("gain"), stays.alias("stays"), "community")).alias("best"))
    return state.join(best.hint(JOIN), F.col("node") == F.col("src"), "left").select(
        "node", "name", F.coalesce("best.community", "community").alias("community"), "degree")


def communities(links: DataFrame) -> DataFrame:
    """(node, community) for every node of ``links`` (a, b, weight), which has each pair of nodes once.

    A community is named by its least node and never joins nodes that no path connects. Each round is a
    few joins and aggregations on narrow rows, written to the shared folder; only sums come to the
    driver. Meanwhile nodes are numbers in the order of their names.
    """
    links = links.where("a != b and weight > 0")
    names = _saved(with_consecutive_ids(
        links.select(F.explode(F.array("a", "b")).alias("name")).distinct(), "name", "node")[0].select("node", "name"))
    for end in ("a", "b"):
        links = links.join(names.select(F.col("name").alias(end), F.col("node").alias(f"{end}_no")).hint(JOIN), end)
    links = links.select(F.col("a_no").alias("a"), F.col("b_no").alias("b"), "weight")
    # Each link counts from both ends, and what lies inside a merged node counts twice as its own arc.
    arcs = _saved(links.select(F.explode(F.array(
        F.struct(F.col("a").alias("src"), F.col("b").alias("dst"), "weight"),
        F.struct(F.col("b").alias("src"), F.col("a").alias("dst"), "weight"))).alias("arc")).select("arc.*"))
    weight = float(arcs.agg(F.sum("weight")).first()[0] or 0)
    members = arcs.select(F.col("src").alias("node"), F.col("src").alias("community")).distinct()
    reached, turn = None, 0
    while weight:
        state = _saved(arcs.groupBy("src").agg(F.sum("weight").alias("degree")).select(
            F.col("src").alias("node"), F.col("src").alias("community"), "degree").join(names.hint(JOIN), "node"))
        before = _modularity(arcs, state, weight) if reached is None else reached
        best, reached, idle = state, before, 0
        while idle < PATIENCE:
            turn += 1
            state = _saved(_moved(arcs, state, weight, turn))
            found = _modularity(arcs, state, weight)
            idle = 0 if found >= reached + LEAST_GAIN else idle + 1
            if found > reached:
                best, reached = state, found
        merged = best.select("node", F.col("community").alias("into"))
        members = _saved(members.join(merged.withColumnRenamed("node", "community").hint(JOIN), "community").select(
            "node", F.col("into").alias("community")))
        if reached < before + LEAST_GAIN:
            break
        arcs = _saved(arcs.join(merged.select(F.col("node").alias("src"), F.col("into").alias("from")).hint(JOIN), "src").join(
            merged.select(F.col("node").alias("dst"), F.col("into").alias("to")).hint(JOIN), "dst").groupBy("from", "to").agg(
            F.sum("weight").alias("weight")).select(F.col("from").alias("src"), F.col("to").alias("dst"), "weight"))
    least = members.groupBy("community").agg(F.min("node").alias("least"))
    of_least = names.select(F.col("node").alias("least"), F.col("name").alias("community_name"))
    named = least.join(of_least.hint(JOIN), "least").select("community", "community_name")
    return members.join(named.hint(JOIN), "community").join(names.hint(JOIN), "node").select(
        F.col("name").alias("node"), F.col("community_name").alias("community"))
