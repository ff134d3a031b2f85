"""Landed mail files: the raw input of every mail job.

A maildir is landed as a log of file versions, ``mail_files(doc_id, path, content,
modified)``. A path can land several times (rewrites), a version can be replayed (an exact
copy with the same ``doc_id``), and only files directly under ``<mailbox>/all_documents/``
belong to the corpus. :func:`current_files` turns the log into one row per in-scope path.

:func:`read_maildir` reads a real maildir tree from storage into the same shape, so every
downstream job works unchanged on either input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAIL_FILES_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("content", T.StringType(), False),
    T.StructField("modified", T.TimestampType(), True),
])

# A message file lies directly under <mailbox>/all_documents/; group 1 is the mailbox and
# group 2 the file name.
MAILDIR_PATTERN = r"^.+/(.+)/all_documents/([^/]+)$"

# What tells a version of a file from the others.
VERSION_COLUMNS = ["doc_id", "path", "modified"]


def read_mail_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landed mail files (Parquet) with the declared schema."""
    return spark.read.schema(MAIL_FILES_SCHEMA).parquet(path)


def in_scope(path: Column) -> Column:
    """True for paths a maildir scan reads: files directly under <mailbox>/all_documents/."""
    return path.rlike(MAILDIR_PATTERN)


def mailbox_of(path: Column) -> Column:
    """The mailbox folder of a message path; '' when the path is not a message file."""
    return F.regexp_extract(path, MAILDIR_PATTERN, 1)


def file_name_of(path: Column) -> Column:
    """The file name of a message path; '' when the path is not a message file."""
    return F.regexp_extract(path, MAILDIR_PATTERN, 2)


def version_order() -> list[Column]:
    """Newest version first: greatest ``modified`` (null oldest), then greatest ``doc_id``."""
    return [F.col("modified").desc_nulls_last(), F.col("doc_id").desc()]


def newest_versions(rows: DataFrame) -> DataFrame:
    """Of rows with ``VERSION_COLUMNS``, those of each path's newest version.

    All columns of ``rows`` are shuffled once, by path. A job that needs little of a file
    derives it first and leaves ``content`` out. Replayed copies of a version are identical,
    so whichever copy is kept gives the same row. Paths are nearly unique, so no single task
    receives a large group.
    """
    ranked = rows.withColumn(
        "_version_rank", F.row_number().over(Window.partitionBy("path").orderBy(*version_order()))
    )
    return ranked.filter(F.col("_version_rank") == 1).drop("_version_rank")


def current_files(mail_files: DataFrame) -> DataFrame:
    """One row per in-scope path: the current version's doc_id, path, content and modified."""
    return newest_versions(mail_files.filter(in_scope(F.col("path"))).select("doc_id", "path", "content", "modified"))


def read_maildir(spark: SparkSession, root: str) -> DataFrame:
    """Read a maildir tree from storage as mail_files rows.

    Every file under ``root/*/all_documents/`` becomes one row, its whole text as
    ``content``; ``doc_id`` is a stable hash of the path and ``modified`` the file's
    modification time. Only the folders the maildir pattern names are listed, so other
    folders are never read.
    """
    glob = f"{root.rstrip('/')}/*/all_documents/*"
    raw = spark.read.text(glob, wholetext=True).select(
        F.col("value").alias("content"),
        F.col("_metadata.file_path").alias("_raw_path"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )
    path = F.url_decode(F.replace(F.col("_raw_path"), F.lit("+"), F.lit("%2B")))
    return raw.select(
        F.xxhash64(path).alias("doc_id"),
        path.alias("path"),
        F.col("content"),
        F.col("modified"),
    )
