"""Topic reports, model persistence and topic jobs on the count matrix and on raw mail.

A saved topic model is a folder holding ``weights`` (topic, term_id, weight) and
``vocabulary`` (term_id, term) as Parquet, plus the ``priors`` of a model fitted here (doc_concentration,
topic_concentration). Saving refuses an existing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailgrove.operators import clustering as K
from mailgrove.operators import corpus as C
from mailgrove.operators import features as FT
from mailgrove.operators import messages as M
from mailgrove.operators import sending as D
from mailgrove.operators import topics as L
from mailgrove.operators import vectors as V
from mailgrove.operators.topic_fit import FittedTopics
from mailgrove.plans import bag_of_words as B
from mailgrove.plans import mail, matrix, tables
from mailgrove.session import new_output_dir
from mailgrove.sinks import refuse_existing, write_numbered_text, write_table
from mailgrove.sources.mail_files import VERSION_COLUMNS, newest_versions

DEFAULT_K = 6
DEFAULT_SEED = 42

# Terms of a topic that its coherence looks at.
COHERENCE_TERMS = 10


# Persistence.

def save_topic_model(spark: SparkSession, weights: DataFrame, vocabulary: DataFrame, path: str, lda: FittedTopics | None = None) -> DataFrame:
    """Save weights and vocabulary (and the fitted model's priors, if given) to a new folder.

    Returns the saved weights read back.
    """
    refuse_existing(spark, path)
    saved = write_table(weights.select("topic", "term_id", "weight"), f"{path}/weights")
    write_table(vocabulary.select(F.col("term_id").cast("int"), "term"), f"{path}/vocabulary")
    if lda is not None:
        write_table(spark.createDataFrame(
            [(lda.doc_concentration, lda.topic_concentration)], "doc_concentration double, topic_concentration double"), f"{path}/priors")
    return saved


def load_topic_model(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(weights, vocabulary) of a saved topic model."""
    weights = spark.read.schema(L.WEIGHTS_SCHEMA).parquet(f"{path}/weights")
    vocabulary = spark.read.schema("term_id int, term string").parquet(f"{path}/vocabulary")
    return weights, vocabulary


def model_terms(weights: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(topic, term_id, term, weight): a model's weights with their terms.

    Both sides grow with the vocabulary, so this is a shuffle join on term_id.
    """
    return weights.join(vocabulary.select(F.col("term_id").cast("int"), "term"), "term_id", "left").select(
        "topic", "term_id", "term", "weight"
    )


def _given_model(spark: SparkSession, data_dir: str):
    weights, k, n = matrix.model_topics(spark, data_dir)
    return weights, k, n, matrix.vocabulary_scan(spark, data_dir)


def topic_model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    weights, _, _, vocab = _given_model(spark, data_dir)
    return save_topic_model(spark, weights, vocab, new_output_dir(spark, "topic-model"))


def topic_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the given model, reload it and list its weights with their terms."""
    weights, _, _, vocab = _given_model(spark, data_dir)
    path = new_output_dir(spark, "topic-model")
    save_topic_model(spark, weights, vocab, path)
    loaded_weights, loaded_vocab = load_topic_model(spark, path)
    return model_terms(loaded_weights, loaded_vocab)


# Reports.

def report_lines(weights: DataFrame, vocabulary: DataFrame, k: int) -> DataFrame:
    """(section, topic_no, line): 'ids' and 'words' lines per topic, numbered from 1."""
    top = L.top_terms(weights, k)
    ids = L.topic_id_lists(top).select(
        F.lit("ids").alias("section"), (F.col("topic") + 1).alias("topic_no"), F.col("ids").alias("text")
    )
    words = L.topic_labels(top, vocabulary).select(
        F.lit("words").alias("section"), (F.col("topic") + 1).alias("topic_no"), F.col("label").alias("text")
    )
    rows = ids.unionByName(words)
    return rows.select(
        "section",
        F.col("topic_no").cast("int"),
        F.concat(F.lit("Topic "), F.col("topic_no").cast("string"), F.lit(" : "), F.col("text")).alias("line"),
    )


def write_report(report: DataFrame, path: str) -> None:
    """Write the report text: the ids section, then the words section, each by topic."""
    ordered = report.withColumn(
        "_order", F.when(F.col("section") == "ids", 0).otherwise(1) * F.lit(1 << 30) + F.col("topic_no")
    )
    write_numbered_text(ordered, "_order", "line", path)


def topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    weights, k, _, vocab = _given_model(spark, data_dir)
    report = report_lines(weights, vocab, k)
    report = write_table(report, f"{new_output_dir(spark, 'topic-report')}/rows")
    write_report(report, f"{new_output_dir(spark, 'topic-report')}/LDA_clustering_output.txt")
    return report


def doc_topic_lines(labelled: DataFrame) -> DataFrame:
    return labelled.select(
        "doc_no", F.concat(F.col("doc_no").cast("string"), F.lit("-->"), F.col("label")).alias("line")
    )


def doc_topic_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one 'n-->label' line per document, in document order, and return the lines."""
    lines = doc_topic_lines(matrix.doc_topic_labels(spark, data_dir))
    lines = write_table(lines, f"{new_output_dir(spark, 'doc-topics')}/rows")
    write_numbered_text(lines, "doc_no", "line", f"{new_output_dir(spark, 'doc-topics')}/email_to_topic.txt")
    return lines


# The topic job on the count-matrix file.

def run_lda_job(
    spark: SparkSession, matrix_path: str, vocabulary_path: str, k: int, out: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit LDA to the valid lines of a count-matrix file, then write the topic report, the
    document-to-topic file and the model with its vocabulary to the new folder ``out``.
    Both inputs are text files or Parquet tables of lines. Invalid lines are written to
    a quarantine table. Returns (doc_no, topic, label)."""
    refuse_existing(spark, out)
    lines = matrix.read_matrix_lines(spark, matrix_path)
    vocab_lines = matrix.read_matrix_lines(spark, vocabulary_path)
    vocab, width = V.vocabulary_from_lines(vocab_lines), vocab_lines.count()
    write_table(V.invalid_lines(lines, width), f"{out}/quarantine")
    model = L.fit_lda(L.vectors_as_features(V.valid_vectors(K.in_equal_parts(lines), width)), k, seed)
    weights = write_table(L.model_weights(spark, model), f"{out}/_weights")
    labelled = write_table(matrix.label_lines(lines, vocab_lines, weights, k, k * width), f"{out}/doc_topics")
    write_report(report_lines(weights, vocab, k), f"{out}/LDA_clustering_output.txt")
    write_numbered_text(doc_topic_lines(labelled), "doc_no", "line", f"{out}/email_to_topic.txt")
    save_topic_model(spark, weights, vocab, f"{out}/LDAModel", lda=model)
    return labelled


def lda_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_lda_job(
        spark, tables.table_path(data_dir, "vector_lines"), tables.table_path(data_dir, "vocab_lines"), DEFAULT_K,
        new_output_dir(spark, "lda-job"))


def topic_coherence_by_k(spark: SparkSession, data_dir: str, ks=range(2, 11), seed: int = DEFAULT_SEED) -> DataFrame:
    """(k, coherence): the mean coherence of the topics of a model with k topics, to choose k.

    Every model is fitted to all valid lines of the count matrix and saved with its vocabulary under
    ``k-<k>`` of one new folder. Without valid lines there is nothing to fit and there are no rows.
    """
    out = new_output_dir(spark, "topic-coherence")
    vectors = write_table(matrix.vectors_to_fit(spark, data_dir), f"{out}/vectors")
    vocab = matrix.vocabulary_scan(spark, data_dir)
    found = spark.createDataFrame([], "k int, coherence double")
    if vectors.isEmpty():
        return found
    for model in L.fit_lda_by_k(L.vectors_as_features(vectors), ks, seed):
        k = model.k
        weights = save_topic_model(spark, L.model_weights(spark, model), vocab, f"{out}/k-{k}", lda=model)
        coherence = L.topic_coherence(L.top_terms(weights, COHERENCE_TERMS), vectors)
        found = found.union(coherence.agg(F.lit(k).alias("k"), F.avg("coherence").alias("coherence")))
    return found


# Topics on raw mail.

def mail_lda_topics(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit LDA to the mail corpus's count vectors and label every current message.

    The model is saved with its vocabulary. Returns (doc_id, topic, label).
    """
    out = new_output_dir(spark, "mail-lda")
    corpus = write_table(mail.corpus(spark, data_dir), f"{out}/corpus")
    vocab, size = B.vocabulary_with_size(corpus)
    vocab = write_table(vocab, f"{out}/vocabulary")
    features = FT.sparse_count_vectors(corpus, vocab, size)
    model = L.fit_lda(K.in_equal_parts(features), k, seed)
    weights = write_table(L.model_weights(spark, model), f"{out}/weights")
    dominant = L.stem_topics(corpus, weights, vocab, k, k * size)
    labels = L.topic_labels(L.top_terms(weights, k), vocab)
    save_topic_model(spark, weights, vocab, f"{out}/model", lda=model)
    # labels has one row per topic, so broadcasting it is bounded by k.
    return dominant.join(F.broadcast(labels), "topic").select("doc_id", "topic", "label")


def mail_topic_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    weights, k, n, vocab = _given_model(spark, data_dir)
    return L.stem_topics(mail.corpus(spark, data_dir), weights, vocab, k, n)


def sender_topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and topic: how many of its current messages have that dominant topic."""
    weights, k, n, vocab = _given_model(spark, data_dir)
    stops = C.stop_word_list(tables.stop_words(spark, data_dir))
    files = mail._current(spark, data_dir)
    kept = M.with_envelope(C.with_kept_tokens(files, stops))
    corpus = kept.select("doc_id", "sender", C.stems_of(F.col("kept")).alias("stems"))
    topics = L.stem_topics(corpus, weights, vocab, k, n, keep=("sender",))
    return topics.groupBy("sender", "topic").agg(F.count(F.lit(1)).alias("n_messages"))


def monthly_topic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """(month, topic, n_messages, share): how the messages of each UTC month divide into the given model's topics.

    Messages without a readable Date form a month of their own, null. Files are parsed and stemmed
    where they are read, and only stems and months cross the shuffle that picks the current versions.
    """
    weights, k, n, vocab = _given_model(spark, data_dir)
    kept = mail._kept_tokens(spark, data_dir).select(
        *VERSION_COLUMNS, C.stems_of(F.col("kept")).alias("stems"), D.utc_month(D.sent_seconds(F.col("headers"))).alias("month"))
    topics = L.stem_topics(newest_versions(kept), weights, vocab, k, n, keep=("month",))
    counts = topics.groupBy("month", "topic").agg(F.count(F.lit(1)).alias("n_messages"))
    # One row per month and topic is left, whatever the number of messages.
    of_month = F.sum("n_messages").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("n_messages") / of_month)


def cluster_top_terms(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """(cluster, rank, term, weight): name the clusters of the mail corpus by their centres' k heaviest terms.

    The fitted centres are saved as ``centers`` (cluster, term_id, weight), without the zeros, beside
    their ``vocabulary`` (term_id, term).
    """
    out = new_output_dir(spark, "cluster-terms")
    corpus = write_table(mail.corpus(spark, data_dir), f"{out}/corpus")
    vocab, size = B.vocabulary_with_size(corpus)
    vocab = write_table(vocab, f"{out}/vocabulary")
    if not size:
        return spark.createDataFrame([], "cluster int, rank int, term string, weight double")
    features = FT.sparse_count_vectors(corpus, vocab, size)
    centers = write_table(K.center_weights(K.fit_features(K.in_equal_parts(features), k, seed), f"{out}/model"), f"{out}/centers")
    # The first k terms fill a cluster's ranks if its centre has fewer terms than that.
    unused = spark.range(k).select(F.col("id").cast("int").alias("cluster"), F.explode(
        F.sequence(F.lit(0), F.lit(min(k, size) - 1))).alias("term_id")).join(centers, ["cluster", "term_id"], "left_anti")
    ranked = L.top_terms(centers.withColumnRenamed("cluster", "topic").unionByName(
        unused.select(F.col("cluster").alias("topic"), "term_id", F.lit(0.0).alias("weight"))), k)
    return ranked.join(vocab, "term_id").select(F.col("topic").alias("cluster"), "rank", "term", "weight")


def mail_kmeans_clusters(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cluster the current messages by their sparse count vectors over the mail vocabulary.

    Returns (doc_id, cluster, n_words); empty messages are clustered too (zero vector).
    """
    out = new_output_dir(spark, "mail-kmeans")
    corpus = write_table(mail.corpus(spark, data_dir), f"{out}/corpus")
    vocab, size = B.vocabulary_with_size(corpus)
    features = FT.sparse_count_vectors(corpus, vocab, size)
    model = K.fit_features(K.in_equal_parts(features), k, seed)
    assigned = model.transform(features).select("doc_id", F.col("prediction").cast("int").alias("cluster"))
    return assigned.join(corpus.select("doc_id", "n_words"), "doc_id")
