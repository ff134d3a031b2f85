"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before kept, written as Parquet. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgrove.llm.columns import free_name
from mailgrove.llm.language import UNKNOWN, fit_languages, identify_languages
from mailgrove.llm.mixing import DOMAIN_TARGETS, copies, label_domains, repeat_rates, wanted_documents
from mailgrove.llm.ngram_join import ngram_jaccard_join
from mailgrove.llm.packing import pack_documents
from mailgrove.llm.secrets import redact, secret_report
from mailgrove.plans.tables import table_path
from mailgrove.session import new_output_dir
from mailgrove.sinks import write_table

#: A text of which the best language explains less than this is in none of the known languages.
LEAST_LANGUAGE_SCORE = 0.2


def _kept_names(docs: DataFrame) -> dict[str, str]:
    """Other names for columns of ``docs`` that language ID would replace."""
    return {column: free_name(docs, f"{column}_") for column in docs.columns if column.lower() in ("lang_pred", "score")}


def _told_apart(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` and the column that tells documents apart: doc_id, unless some have none or share one.

    Then it is a new column that follows the id, null first, and the text.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs, "doc_id"
    key = free_name(docs, "key")
    number = F.lpad((F.col("doc_id").cast("decimal(20,0)") + F.lit(str(1 << 63)).cast("decimal(20,0)")).cast("string"), 20, "0")
    return docs.withColumn(key, F.concat(F.coalesce(number, F.lit("")), F.lit(" "), F.coalesce(F.md5("text"), F.lit("")))), key


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents without letters or in no language that the labelled documents teach.

    Without labelled documents nothing can be told, and all documents stay.
    """
    languages = fit_languages(docs)
    if not languages.languages:
        return docs
    given = docs.withColumns({column: F.col(old) for old, column in _kept_names(docs).items()})
    marked = identify_languages(given, languages, keep_text=True)
    return marked.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(
        *(F.col(_kept_names(docs).get(column, column)).alias(column) for column in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that exact or near copies connect, keep the one with the least id; of equal rows, keep one."""
    named, key = _told_apart(docs)
    if key != "doc_id":
        named = named.dropDuplicates([key])
    surplus = ngram_jaccard_join(named, key).where("class_id != doc_id").select(F.col("doc_id").alias(key))
    return named.join(surplus, key, "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by a mask; ``n_chars`` follows the new text."""
    # Known by their text, so that documents with a null or repeated id get their own masks.
    blob = free_name(docs, "blob")
    named = docs.withColumn(blob, F.sha2(F.coalesce("text", F.lit("")), 256))
    report = secret_report(named.select(F.col(blob).alias("id"), "text"), new_output_dir(spark, "secret-ledger"))
    return redact(named, report.dropDuplicates(["id"]), blob, "text").withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of domains that are short of their target, and drop toxic ones."""
    labels = label_domains(spark.read.parquet(table_path(data_dir, "labels")))
    named, key = _told_apart(docs)
    if key != "doc_id":
        labels = named.select(key, "doc_id").join(labels, "doc_id").select(F.col(key).alias("doc_id"), "domain")
    domains, members = wanted_documents(named.select(F.col(key).alias("doc_id"), "text"), labels, DOMAIN_TARGETS)
    rate = repeat_rates(members, [DOMAIN_TARGETS[d] for d in domains])
    times, copy = free_name(docs, "times"), free_name(docs, "copy")
    wanted = members.select(F.col("doc_id").alias(key), copies(F.col("shares"), rate, F.col("doc_id"), []).alias(times))
    return named.join(wanted.dropDuplicates([key]), key).select(
        *docs.columns, F.explode(F.sequence(F.lit(1), F.col(times))).alias(copy)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language ID", known_languages),
    ("n-gram Jaccard join", one_of_each_group),
    ("secret scans", without_secrets),
    ("mixing sources to target weights", mixed_to_targets),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir`` and return the packed pieces."""
    folder = new_output_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/stage-{number}")
    return docs
