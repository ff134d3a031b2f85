"""Jobs over the count-matrix and vocabulary files: validation, k-means and topics.

The count matrix is ``vector_lines(line_no, line)`` and the vocabulary
``vocab_lines(line_no, line)``; a valid line has one number per vocabulary line. Topic
queries that use a given model read it from ``topic_weights(topic, term_id, weight)``.
Fitted models are kept per (data folder, state of its count-matrix files, k, seed) for the life
of the Spark application, so the queries that share a model fit it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgrove.operators import clustering as K
from mailgrove.operators import topics as L
from mailgrove.operators import vectors as V
from mailgrove.plans import tables
from mailgrove.session import new_output_dir
from mailgrove.sinks import refuse_existing, write_table
from mailgrove.sources.text_files import read_numbered_lines

DEFAULT_K = 6
DEFAULT_SEED = 42

_MODELS: dict[tuple, object] = {}


def _cached(spark: SparkSession, kind: str, data_dir: str, k: int, seed: int, fit):
    lines = tables.vector_lines(spark, data_dir)
    files = lines.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    version = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    key = (spark.sparkContext.applicationId, kind, data_dir, tuple(version), vector_width(spark, data_dir), k, seed)
    if key not in _MODELS:
        _MODELS[key] = fit()
    return _MODELS[key]


def vector_width(spark: SparkSession, data_dir: str) -> int:
    """Numbers per valid line: the number of vocabulary lines."""
    return tables.vocab_lines(spark, data_dir).count()


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.valid_vectors(tables.vector_lines(spark, data_dir), vector_width(spark, data_dir))


def vectors_to_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid vectors, dealt out evenly to the tasks of a fit."""
    return V.valid_vectors(K.in_equal_parts(tables.vector_lines(spark, data_dir)), vector_width(spark, data_dir))


# Reading and validating the files.

def vector_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors(spark, data_dir)


def vector_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid count-matrix lines with a reason; they are written to a quarantine table."""
    bad = V.invalid_lines(tables.vector_lines(spark, data_dir), vector_width(spark, data_dir))
    return write_table(bad, f"{new_output_dir(spark, 'quarantine')}/invalid_lines")


def vocabulary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.vocabulary_from_lines(tables.vocab_lines(spark, data_dir))


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.row_index(tables.vector_lines(spark, data_dir))


# K-means.

def kmeans_model(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED):
    def fit():
        return K.fit_kmeans(vectors_to_fit(spark, data_dir), k, seed)

    return _cached(spark, "kmeans", data_dir, k, seed, fit)


def kmeans_centers_list(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED):
    return K.centers_of(kmeans_model(spark, data_dir, k, seed))


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    return _assignments(spark, data_dir, k, seed).select("line_no", "cluster", "distance")


def _assignments(spark, data_dir, k, seed):
    return K.assign(vectors_to_fit(spark, data_dir), kmeans_model(spark, data_dir, k, seed))


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    centers = kmeans_centers_list(spark, data_dir, k, seed)
    sizes = K.cluster_sizes(_assignments(spark, data_dir, k, seed), spark, k)
    return sizes.join(K.centers_frame(spark, centers), "cluster").select("cluster", "n_members", "center")


def kmeans_centers(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    centers = K.centers_frame(spark, kmeans_centers_list(spark, data_dir, k, seed))
    return centers.select("cluster", F.posexplode("center").alias("dim", "value")).select(
        "cluster", F.col("dim").cast("int"), "value"
    )


def kmeans_cost(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    return K.total_cost(_assignments(spark, data_dir, k, seed)).select(F.lit(k).cast("int").alias("k"), "cost")


def cluster_report_rows(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    centers = K.centers_frame(spark, kmeans_centers_list(spark, data_dir, k, seed))
    cost = K.total_cost(_assignments(spark, data_dir, k, seed)).first()["cost"]
    return centers.select("cluster", "center", F.lit(cost).cast("double").alias("cost"))


def cluster_report(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write the report (every centre and the total cost) and return it."""
    rows = cluster_report_rows(spark, data_dir, k, seed)
    return write_table(rows, f"{new_output_dir(spark, 'kmeans')}/cluster_report")


def kmeans_cost_by_k(spark: SparkSession, data_dir: str, ks=range(2, 11), seed: int = DEFAULT_SEED) -> DataFrame:
    """Cost for each k, to choose k; every fit uses all valid lines, which are parsed once for all of them."""
    parsed = write_table(vectors_to_fit(spark, data_dir), f"{new_output_dir(spark, 'kmeans-costs')}/vectors")
    costs = []
    for k in ks:
        model = K.fit_kmeans(parsed, k, seed)
        costs.append((k, K.total_cost(K.assign(parsed, model)).first()["cost"]))
    return spark.createDataFrame(costs, "k int, cost double")


# Topics from a fitted LDA model.

def lda_model(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED):
    def fit():
        return L.fit_lda(L.vectors_as_features(vectors_to_fit(spark, data_dir)), k, seed)

    return _cached(spark, "lda", data_dir, k, seed, fit)


def fitted_weights(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    return L.model_weights(spark, lda_model(spark, data_dir, k, seed))


def lda_fit(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    model = lda_model(spark, data_dir, k, seed)
    n_docs = vectors(spark, data_dir).count()
    return spark.createDataFrame(
        [(model.k, model.size, int(n_docs))],
        "n_topics int, vocab_size int, n_documents bigint",
    )


def topic_term_weights(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    return fitted_weights(spark, data_dir, k, seed)


# Topics from a given weight table.

def model_topics(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int, int]:
    """The given model: weights, its number of topics k, and its number of rows."""
    weights = tables.topic_weights(spark, data_dir).dropDuplicates(["topic", "term_id"])
    stats = weights.agg(F.countDistinct("topic").alias("k"), F.count(F.lit(1)).alias("n")).first()
    return weights, int(stats["k"]), int(stats["n"])


def topic_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    weights, k, _ = model_topics(spark, data_dir)
    return L.top_terms(weights, k)


def topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    weights, k, _ = model_topics(spark, data_dir)
    return L.topic_labels(L.top_terms(weights, k), vocabulary_scan(spark, data_dir))


def _score_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's scores as one list, so that its topic is chosen in the row."""
    return L.dense_score_lists(vectors(spark, data_dir), *model_topics(spark, data_dir), "line_no")


def doc_topic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.dense_doc_topic_scores(vectors(spark, data_dir), *model_topics(spark, data_dir), "line_no")


def doc_dominant_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.dominant_topics(_score_lists(spark, data_dir), "line_no")


def doc_dominant_topic_last_rise(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.last_rise_topics(_score_lists(spark, data_dir), "line_no")


def label_lines(lines: DataFrame, vocab_lines: DataFrame, weights: DataFrame, k: int, n: int) -> DataFrame:
    """(doc_no, topic, label) of every valid count-matrix line, for a model of ``k`` topics and ``n`` weights."""
    valid = V.valid_vectors(lines, vocab_lines.count())
    dominant = L.dominant_topics(L.dense_score_lists(valid, weights, k, n, "line_no"), "line_no")
    labels = L.topic_labels(L.top_terms(weights, k), V.vocabulary_from_lines(vocab_lines))
    # labels has one row per topic of the model, so broadcasting it is bounded by k.
    return dominant.join(V.row_index(lines), "line_no").join(F.broadcast(labels), "topic").select(
        (F.col("row_index") + 1).alias("doc_no"), "topic", "label"
    )


def doc_topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_lines(
        tables.vector_lines(spark, data_dir), tables.vocab_lines(spark, data_dir), *model_topics(spark, data_dir))


def topic_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    dominant = L.dominant_topics(_score_lists(spark, data_dir), "line_no")
    return L.topic_document_counts(dominant, spark, model_topics(spark, data_dir)[1])


# The clustering job on a count-matrix file.

def read_matrix_lines(spark: SparkSession, path: str) -> DataFrame:
    """Count-matrix lines as (line_no, line): a Parquet lines table or a plain text file."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(tables.LINES_SCHEMA).parquet(path)
    return read_numbered_lines(spark, path)


def run_kmeans_job(
    spark: SparkSession, matrix_path: str, width: int, k: int, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Validate the matrix file, quarantine invalid lines, fit k-means and write the report.

    Returns (cluster, center, n_members, cost); the same rows are written as the report.
    """
    refuse_existing(spark, output_dir)
    lines = read_matrix_lines(spark, matrix_path)
    write_table(V.invalid_lines(lines, width), f"{output_dir}/quarantine")
    valid = write_table(V.valid_vectors(lines, width), f"{output_dir}/_vectors")
    model = K.fit_kmeans(valid, k, seed)
    centers = K.centers_of(model)
    assigned = K.assign(valid, model)
    cost = K.total_cost(assigned).first()["cost"]
    sizes = K.cluster_sizes(assigned, spark, k)
    report = K.centers_frame(spark, centers).join(sizes, "cluster").select(
        "cluster", "center", "n_members", F.lit(cost).cast("double").alias("cost")
    )
    return write_table(report, f"{output_dir}/Kmeans_clustering_output")


def kmeans_job(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    return run_kmeans_job(
        spark,
        tables.table_path(data_dir, "vector_lines"),
        vector_width(spark, data_dir),
        k,
        new_output_dir(spark, "kmeans-job"),
        seed,
    )
