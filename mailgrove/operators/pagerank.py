"""PageRank: how likely a reader who follows mail from address to address is found at each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgrove.session import new_output_dir
from mailgrove.sinks import write_table

DAMPING = 0.85
TOLERANCE = 1e-6


def _after_step(state: DataFrame, passed: DataFrame) -> DataFrame:
    """``state`` (id, sum, step) once the last step has passed along ``passed`` (id, to, share)."""
    # Sending the steps to every task instead would pass them all through the driver.
    arriving = state.where("step > 0").select("id", "step").hint("merge").join(passed, "id").select(
        F.col("to").alias("id"), F.lit(0.0).alias("sum"), (F.col("step") * F.col("share")).alias("step"))
    return arriving.union(state.select("id", "sum", F.lit(0.0))).groupBy("id").agg(
        F.sum("sum").alias("before"), F.sum("step").alias("step")).select(
        "id", (F.col("before") + F.col("step")).alias("sum"), "step")


def pagerank(edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(address, score) over ``edges`` (src, dst, weight); an empty address is nobody and has no score.

    With ``damping`` the reader follows one of an address's edges, by weight, and otherwise goes to any
    address; from one without edges they always do. Both jumps reach all addresses alike, so the scores
    are in proportion to what each address gets when everyone starts one unit that passes along the
    edges and loses its undamped part at each step. Steps are added until none matters within the
    relative ``tolerance``. Each is one join and one aggregation, checkpointed to the shared folder.
    Addresses are numbers meanwhile, and the edges stay where they are: a step shuffles what arrives.
    """
    spark = edges.sparkSession
    folder = new_output_dir(spark, "pagerank")
    edges = write_table(edges.where("dst != '' and weight > 0"), f"{folder}/edges")
    addresses = write_table(edges.select(F.explode(F.array("src", "dst")).alias("address")).where("address != ''").distinct().select(
        "address", F.monotonically_increasing_id().alias("id")), f"{folder}/addresses")
    named = edges.where("src != ''")
    total = named.groupBy("src").agg(F.sum("weight").alias("total"))
    share = (damping * F.col("weight") / F.col("total")).alias("share")
    passed = named.join(total, "src").select("src", F.col("dst").alias("address"), share).join(addresses, "address").select(
        "src", F.col("id").alias("to"), "share").join(addresses, F.col("src") == F.col("address")).select("id", "to", "share")
    passed = passed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "id").sortWithinPartitions("id").persist()
    # Spark knows how the edges are dealt out once they are kept.
    passed.count()
    state = addresses.select("id", F.lit(1.0).alias("sum"), F.lit(1.0).alias("step")).checkpoint()
    # After a step of some size, all later ones together add at most damping / (1 - damping) of it.
    enough = tolerance * (1 - damping) / damping
    while (state.agg(F.max(F.col("step") / F.col("sum"))).first()[0] or 0) > enough:
        state = _after_step(state, passed).checkpoint()
    passed.unpersist()
    everything = state.agg(F.sum("sum")).first()[0]
    return state.join(addresses, "id").select("address", (F.col("sum") / F.lit(everything)).alias("score"))
