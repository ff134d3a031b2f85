"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned from a sample turns vectors into 64-bit codes. Codes are cut into four
substrings, and each block of vectors has an index per substring. If two codes differ in at
most r bits, then in some substring they differ in at most r/4, so probing all substring values
that near a query's retrieves every code within the radius. If more values are that near than the
block has, its own values are compared instead. The retrieved codes are ranked by their exact
products. The radius is the one that finds enough of the true neighbours in the sample.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgrove.llm.vector_blocks import best_of, finite, matrix, ranked, search_blocks
from mailgrove.plans.tables import table_path
from mailgrove.session import new_output_dir
from mailgrove.sinks import write_table

BITS, PARTS = 64, 4
PART_BITS = BITS // PARTS
#: The rotation and the radius are fitted on about this many vectors.
SAMPLE_VECTORS = 8000
SAMPLE_RECALL = 0.97
BLOCK_VECTORS = 16384


def learn_rotation(sample: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Directions whose signs keep the sample's vectors apart as they lie (iterative quantization)."""
    rotation = np.linalg.svd(np.random.default_rng(0).normal(size=(sample.shape[1], BITS)), full_matrices=False)
    rotation = rotation[0] @ rotation[2]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(sample.T @ np.where(sample @ rotation > 0, 1.0, -1.0), full_matrices=False)
        rotation = left @ right
    return rotation


def codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """One row of ``PARTS`` substrings per vector."""
    bits = np.packbits(vectors @ rotation > 0, axis=1)
    return bits.view(np.uint16).reshape(len(vectors), PARTS)


@cache
def near_masks() -> tuple[np.ndarray, np.ndarray]:
    """All substring differences by their number of bits, and how many have at most 0, 1, ... bits."""
    ones = np.bitwise_count(np.arange(1 << PART_BITS, dtype=np.uint16))
    return np.argsort(ones, kind="stable").astype(np.uint16), np.cumsum(np.bincount(ones))


def substring_index(substrings: np.ndarray) -> tuple[np.ndarray, ...]:
    """The values that occur, which of them each row has, the rows sorted by value, and where every possible value starts."""
    values, which = np.unique(substrings, return_inverse=True)
    rows = np.argsort(substrings, kind="stable")
    return values, which, rows, np.searchsorted(substrings[rows], np.arange((1 << PART_BITS) + 1))


def mark_near(hit: np.ndarray, index: tuple[np.ndarray, ...], asked: np.uint16, bits: int) -> None:
    """Set ``hit`` for the rows whose substring differs from ``asked`` in at most ``bits`` bits."""
    values, which, rows, starts = index
    masks, counts = near_masks()
    if counts[bits] >= len(values):
        hit |= (np.bitwise_count(values ^ asked) <= bits)[which]
        return
    value = (masks[: counts[bits]] ^ asked).astype(np.int64)
    low, high = starts[value], starts[value + 1]
    used = high > low
    low, size = low[used], (high - low)[used]
    hit[rows[np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())]] = True


def lengthen(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component that makes all vectors equally long, so that the nearest have the largest products."""
    rest = np.sqrt(np.maximum(0.0, longest**2 - (vectors**2).sum(1)))
    return np.hstack((vectors, rest[:, None]))


def choose_radius(sample: np.ndarray, longest: float, rotation: np.ndarray, k: int) -> int:
    """The least radius within which ``SAMPLE_RECALL`` of the true neighbours in the sample lie."""
    asked = sample[:: max(1, len(sample) // 200)]
    products = asked @ sample.T
    nearest = np.argsort(-products, axis=1)[:, 1 : k + 1]
    own = codes(np.hstack((asked, np.zeros((len(asked), 1)))), rotation)
    stored = codes(lengthen(sample, longest), rotation)
    apart = np.bitwise_count(own[:, None, :] ^ stored[nearest]).sum(2)
    return int(np.quantile(apart, SAMPLE_RECALL, method="higher")) if apart.size else BITS


def _search(rotation: np.ndarray, longest: float, radius: int, k: int):
    def search(ids, vectors, query_ids, queries, bounds):
        stored = codes(lengthen(vectors, longest), rotation)
        asked = codes(np.hstack((queries, np.zeros((len(queries), 1)))), rotation)
        indexes = [substring_index(stored[:, p]) for p in range(PARTS)]
        stored_codes, asked_codes = stored.view(np.uint64)[:, 0], asked.view(np.uint64)[:, 0]
        at, found, scores = [], [], []
        for n, query in enumerate(queries):
            reach = radius
            while True:
                hit = np.zeros(len(ids), bool)
                for p, index in enumerate(indexes):
                    mark_near(hit, index, asked[n, p], min(reach // PARTS, PART_BITS))
                left = np.flatnonzero(hit)
                left = left[np.bitwise_count(stored_codes[left] ^ asked_codes[n]) <= reach]
                left = left[ids[left] != query_ids[n]]
                if len(left) >= k or reach >= BITS:
                    break
                reach += PARTS  # too few codes here: look further, in the end at all of them
            products = vectors[left] @ query
            best = best_of(products, ids[left], k)
            at.append(np.full(len(best), n))
            found.append(ids[left[best]])
            scores.append(products[best])
        return np.concatenate(at), np.concatenate(found), np.concatenate(scores)
    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """About the ``k`` rows of ``vectors`` with the largest inner product, for each row of ``queries``.

    Both have (id, vector) with vectors of equal width. A query's own id is not a result.
    Returns (query_id, rank, vec_id, score) with exact scores; ties go to the smaller id. Vectors
    that are null, empty, zero or hold a null or non-finite number take no part. Every query gets
    ``k`` results if there are as many others.
    """
    spark = vectors.sparkSession
    folder = new_output_dir(spark, "nearest-vectors")
    takes_part = finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    as_double = F.transform("vector", lambda x: x.cast("double"))
    valid = write_table(vectors.where(takes_part).select("id", as_double.alias("vector")), f"{folder}/vectors")
    size, longest = valid.agg(F.count(F.lit(1)), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda a, x: a + x * x)))).first()
    if not size:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = matrix(valid.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) * float(size) < SAMPLE_VECTORS * float(1 << 20))
                    .select("vector").toArrow()["vector"])
    if not len(sample):
        sample = np.array([valid.first().vector])
    rotation = learn_rotation(lengthen(sample, longest))
    radius = choose_radius(sample, longest, rotation, k)
    blocks = valid.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(-(-size // BLOCK_VECTORS))))
    asked = queries.where(takes_part).select("id", as_double.alias("vector"), F.lit(0.0).alias("bound"))
    return ranked(search_blocks(blocks, asked, _search(rotation, longest, radius, k), "double"), k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(rows, rows.where(F.col("id") % 20 == 0), 20)
