"""Writers for job outputs: Parquet tables and plain-text files, never overwriting.

Each writer refuses an existing target (``errorifexists``) and returns the written data
read back, so callers continue from the stored table rather than recomputing its lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")


def write_numbered_text(
    df: DataFrame, order_col: str, line: str | Column, path: str, partitions: int | None = None
) -> None:
    """Write ``line``, a column or its name, as a text file whose lines follow ``order_col``.

    The rows are range-partitioned and sorted by ``order_col``, so each part file holds a
    consecutive run of lines and the part files, in name order, hold the whole file in
    order. No task receives more than its range. A column is computed only where it is written;
    if that makes long lines of short rows, ``partitions`` says how many tasks share them.
    """
    ranges = df.repartitionByRange(order_col) if partitions is None else df.repartitionByRange(partitions, order_col)
    ordered = ranges.sortWithinPartitions(order_col)
    value = F.col(line) if isinstance(line, str) else line
    ordered.select(value.alias("value")).write.mode("errorifexists").text(path)
