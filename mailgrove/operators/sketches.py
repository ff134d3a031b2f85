"""Approximate statistics with bounded memory: distinct counts, quantiles, heavy hitters.

These use Spark's mergeable sketches, so each task summarises its rows into a small
fixed-size state and only the states are shuffled: HyperLogLog++ for distinct counts and
Greenwald-Khanna summaries for quantiles. Heavy hitters are exact counts pre-aggregated in
every task (at most one row per address and task crosses the shuffle) and filtered by a
share of the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ estimates.
DISTINCT_RSD = 0.01

# Quantile accuracy: rank error is at most 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(rows: DataFrame, key: str, value: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per key, an estimate of the distinct non-null values; exactly 0 when there are none."""
    return rows.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("long").alias(name))


def approx_distinct(rows: DataFrame, value: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    return rows.agg(F.approx_count_distinct(value, rsd).cast("long").alias(name))


def approx_quantiles(rows: DataFrame, value: str, quantiles: list[float], name: str) -> DataFrame:
    """One row per quantile q: a value from the data at rank about q (error 1/accuracy)."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = rows.agg(F.percentile_approx(value, qs, QUANTILE_ACCURACY).alias("_v"))
    return est.select(F.posexplode("_v").alias("_i", name)).select(
        F.element_at(qs, F.col("_i") + 1).alias("q"), F.col(name).cast("long").alias(name)
    )


def heavy_hitters(rows: DataFrame, key: str, share: float, name: str) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    The total is computed first (one number reaches the driver) and the threshold is then
    a literal filter on the pre-aggregated counts.
    """
    total = rows.count()
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return counts.where(F.col(name) >= F.lit(total * share)).select(key, name)
