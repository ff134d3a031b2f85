"""Similarity join of documents on their word n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgrove.llm.banding import similar_texts
from mailgrove.plans.tables import table_path


def ngram_jaccard_join(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    similarity: float = 0.8, width: int = 5, recall: float = 0.9999,
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links`` and ``n_copies``.

    Two documents are linked when the Jaccard similarity of their sets of ``width``-word
    n-grams is at least ``similarity``. ``class_id`` is the least id of the documents that
    links connect, ``n_links`` the number of documents linked to this one, and ``n_copies``
    how many of those have the same words. A null or blank text has no n-grams: its document
    is alone in its class. Ids must be unique; other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = similar_texts(texts, similarity, width, recall)
    classes = found.copies.join(found.groups, "first_id", "left").select(
        "digest", F.coalesce("group_id", "first_id").alias("class_id"),
        (F.col("copies") - 1).alias("n_copies"), F.coalesce("links", F.lit(0)).alias("links"))
    return found.members.join(classes, "digest", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("n_copies", F.lit(0))).alias("n_links"),
        F.coalesce("n_copies", F.lit(0)).alias("n_copies"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return ngram_jaccard_join(spark.read.parquet(table_path(data_dir, "documents")))
