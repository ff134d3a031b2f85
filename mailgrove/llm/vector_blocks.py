"""Compare a set of query vectors with all vectors of a table, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailgrove.session import ship_package

#: Queries that meet a block of vectors in one task.
QUERY_BLOCK = 4096
#: (ids, vectors) of a block and (ids, vectors, bounds) of queries to (query position, id, score) arrays.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def finite(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers.

    ``vector`` stands here once, so that a filter on a computed vector computes it once.
    """
    odd = F.transform(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~F.array_max(odd), F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, 0))


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        at_least = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= at_least)
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def search_blocks(vectors: DataFrame, queries: DataFrame, search: Search, score_type: str) -> DataFrame:
    """Run ``search`` for every block of ``vectors`` (id, vector, block) and every block of ``queries``.

    ``queries`` has (id, vector, bound); every query meets every vector once. Returns (query_id,
    vec_id, score). A task holds one block of vectors and ``QUERY_BLOCK`` queries.
    """
    ship_package(vectors.sparkSession)
    parts = max(1, -(-queries.count() // QUERY_BLOCK))
    every_part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint")))
    blocks = vectors.select("block").distinct()
    asked = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))).select("id", "vector", "bound", "part")
    # The block numbers are few beside the vectors; each goes to every query block.
    spread = blocks.withColumn("part", every_part)
    asked = asked.join(spread, "part").select(
        "id", "vector", "bound", F.col("block").alias("to_block"), F.col("part").alias("in_part"))
    given = vectors.withColumn("part", every_part)

    def run(block: pa.Table, query: pa.Table) -> pa.Table:
        out = (np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0))
        asked_ids = query["id"].to_numpy()
        if len(block) and len(query):
            out = search(block["id"].to_numpy(), matrix(block["vector"]), asked_ids,
                         matrix(query["vector"]), query["bound"].to_numpy(zero_copy_only=False))
        kind = pa.int64() if score_type == "bigint" else pa.float64()
        return pa.table({"query_id": pa.array(asked_ids[out[0]], pa.int64()), "vec_id": pa.array(out[1], pa.int64()),
                         "score": pa.array(out[2].astype(np.int64 if kind == pa.int64() else float), kind)})

    return given.groupBy("block", "part").cogroup(asked.groupBy("to_block", "in_part")).applyInArrow(
        run, f"query_id bigint, vec_id bigint, score {score_type}")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query with their rank from 1; ties go to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
