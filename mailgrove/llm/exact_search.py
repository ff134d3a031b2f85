"""Exact search for the largest integer inner products, with vectors bucketed by length.

Vectors are sorted into buckets of similar length. Each query first meets the longest
vectors, which gives a score that its results must reach. In every other bucket that score,
divided by the lengths, is a bound on the cosine: above 1 the bucket is skipped; a high bound
limits the vector's components along the query's largest coordinates; a low one limits only
the vector's length. What is left is verified by its product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgrove.llm.vector_blocks import best_of, finite, ranked, search_blocks
from mailgrove.plans.tables import table_path
from mailgrove.session import new_output_dir
from mailgrove.sinks import write_table

#: Vectors of a block, about, and length buckets at most; larger buckets have more blocks.
BLOCK_VECTORS, MOST_BUCKETS = 4096, 64
#: From this bound on the cosine on, coordinates prune better than lengths alone.
COORDINATE_COSINE = 0.3
FOCUS = 3


def fixed_point(vector: Column, scale: int = 1024) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def _search(k: int):
    def search(ids, vectors, query_ids, queries, bounds):
        lengths = np.sqrt((vectors**2).sum(1))
        order = np.argsort(-lengths, kind="stable")
        ids, vectors, lengths = ids[order], vectors[order], lengths[order]
        # One row for each coordinate.
        unit = (vectors / np.maximum(lengths, 1e-300)[:, None]).T.copy()
        lowest, highest = unit.min(1), unit.max(1)
        exact = lengths[0] * np.sqrt((queries**2).sum(1)).max() < 2**53
        whole = vectors if exact else vectors.astype(np.int64)
        asked = queries if exact else queries.astype(np.int64)
        places = np.arange(len(ids))
        at, found, scores = [], [], []
        for n, query in enumerate(queries):
            norm = np.sqrt(query @ query)
            left = slice(len(ids))
            if bounds[n] > 0 and norm > 0:
                # Only vectors long enough to reach the bound; none if even the longest is too short.
                left = slice(np.searchsorted(-lengths, -bounds[n] / norm * (1 - 1e-9), side="right"))
                cosine = bounds[n] / (norm * lengths[0]) if lengths[0] else 2.0
                if left.stop and cosine >= COORDINATE_COSINE:
                    direction = query / norm
                    for axis in np.argsort(-np.abs(direction))[:FOCUS]:
                        a = direction[axis]
                        spread = np.sqrt(max(0.0, 1 - cosine**2) * max(0.0, 1 - a * a))
                        low = (a * cosine - spread if a > 0 else -1.0) - 1e-9
                        high = (a * cosine + spread if a < 0 else 1.0) + 1e-9
                        if low > lowest[axis] or high < highest[axis]:
                            x = unit[axis, left]
                            left = places[left][(x >= low) & (x <= high)]
            # A slice, as long as no coordinate ruled out a vector: then no vector is copied.
            products = whole[left] @ asked[n]
            reached = products >= bounds[n]
            left, products = places[left][reached], products[reached]
            others = ids[left] != query_ids[n]
            left, products = left[others], products[others]
            best = best_of(products, ids[left], k)
            at.append(np.full(len(best), n))
            found.append(ids[left[best]])
            scores.append(products[best])
        return np.concatenate(at), np.concatenate(found), np.concatenate(scores)
    return search


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product, for each row of ``queries``.

    Both have (id, vector), with vectors of whole numbers and equal width. A query's own id is
    not a result. Returns (query_id, rank, vec_id, score); ties go to the smaller id. Vectors that
    are null, empty or hold a null or non-finite number take no part. Scores must fit 64 bits.
    """
    folder = new_output_dir(vectors.sparkSession, "largest-products")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    valid = write_table(vectors.where(finite(F.col("vector"))).select(
        "id", "vector", length.alias("length")), f"{folder}/vectors")
    buckets = min(MOST_BUCKETS, max(1, valid.count() // BLOCK_VECTORS))
    quantiles = [i / buckets for i in range(1, buckets)]
    edges = sorted(set(valid.approxQuantile("length", quantiles, 0.01))) if quantiles else []
    bucket = F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e <= F.col("length"))) if edges else F.lit(0)
    placed = valid.withColumn("bucket", bucket)
    sizes = {r.bucket: r["count"] for r in placed.groupBy("bucket").count().toLocalIterator()}
    if not sizes:
        sizes = {0: 0}
    split = F.element_at(F.array(*(F.lit(-(-sizes.get(b, 1) // BLOCK_VECTORS) or 1) for b in range(len(edges) + 1))),
                         F.col("bucket") + 1)
    blocks = placed.select("id", "vector", (F.col("bucket") * F.lit(1 << 40) + F.pmod(F.xxhash64("id"), split)).alias("block"))
    # Written, because both searches and the bounds between them read it.
    asked = write_table(queries.where(finite(F.col("vector"))).select("id", "vector"), f"{folder}/asked")
    search = _search(k)
    longest = blocks.where(F.col("block") == max(sizes) * (1 << 40))
    first = ranked(search_blocks(longest, asked.withColumn("bound", F.lit(float("-inf"))), search, "bigint"), k)
    reached = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("bound"))
    bounded = write_table(asked.join(reached, "id", "left").withColumn(
        "bound", F.coalesce("bound", F.lit(float("-inf")))), f"{folder}/queries")
    return ranked(search_blocks(blocks, bounded, search, "bigint"), k)


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten with the largest product in steps of 1/1024."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings")).where(finite(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), fixed_point(F.col("embedding")).alias("vector"))
    return largest_products(rows, rows.where(F.col("id") % 100 == 0), 10)
