"""Input tables of a data folder, read with declared schemas.

A data folder holds one Parquet table per input: ``mail_files``, ``stop_words``,
``vector_lines``, ``vocab_lines`` and ``topic_weights``. Job functions in this package take
``(spark, data_dir)`` and read what they need from here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mailgrove.sources.mail_files import read_mail_files

STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType(), False)])

LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

TOPIC_WEIGHTS_SCHEMA = T.StructType([
    T.StructField("topic", T.IntegerType(), False),
    T.StructField("term_id", T.IntegerType(), False),
    T.StructField("weight", T.DoubleType(), False),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def mail_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_mail_files(spark, table_path(data_dir, "mail_files"))


def branch_mail_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_mail_files(spark, table_path(data_dir, "branch_mail_files"))


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(STOP_WORDS_SCHEMA).parquet(table_path(data_dir, "stop_words"))


def vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, "vector_lines"))


def vocab_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, "vocab_lines"))


def topic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(TOPIC_WEIGHTS_SCHEMA).parquet(table_path(data_dir, "topic_weights"))
