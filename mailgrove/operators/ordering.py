"""Consecutive 0-based ranks over a unique sort key, without a single-task global window.

``row_number()`` over an unpartitioned window moves every row to one task. Instead, Spark
partitions the rows by ranges of the key, each partition is sorted and written with the place
of every row in it, and the sizes of the partitions before are added to that place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgrove.session import new_output_dir
from mailgrove.sinks import write_table

# monotonically_increasing_id() has the partition above this bit and the row's place below it.
_PLACE_BITS = 33


def with_consecutive_ids(df: DataFrame, key: str, id_col: str, partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add ``id_col``: the 0-based rank of each row by the unique column ``key``.

    Returns the written rows and their number. Spark chooses the number of partitions unless
    ``partitions`` gives it. Only the size of each partition comes to the driver.
    """
    spark = df.sparkSession
    ranges = df.repartitionByRange(key) if partitions is None else df.repartitionByRange(partitions, key)
    placed = write_table(ranges.sortWithinPartitions(key).withColumn("_place", F.monotonically_increasing_id()),
                         f"{new_output_dir(spark, 'ranks')}/rows").withColumn(
        "_part", F.shiftright("_place", _PLACE_BITS).cast("int"))
    sizes = sorted((row["_part"], row["count"]) for row in placed.groupBy("_part").count().toLocalIterator())
    offsets, total = [], 0
    for part, size in sizes:
        offsets.append((part, total))
        total += size
    # One row per partition.
    before = F.broadcast(spark.createDataFrame(offsets, "_part int, _before long"))
    place = F.col("_place").bitwiseAND((1 << _PLACE_BITS) - 1)
    return placed.join(before, "_part").withColumn(id_col, F.col("_before") + place).drop("_part", "_place", "_before"), total
