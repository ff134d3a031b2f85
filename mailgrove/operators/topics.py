"""Topic models: LDA fitting, top terms, labels and per-document topic scores.

A topic model here is a weight table ``(topic, term_id, weight)``: for a model fitted by
expectation-maximisation these are expected term counts per topic, not probabilities.
Documents are sparse count cells ``(key, term_id, count)``. A document's score for a topic
is the count-weighted sum of that topic's term weights (a dot product with unnormalised
weights, which favours large topics), and its dominant topic is the best score, ties to
the lowest topic.

The weight table has k x V rows. Up to a limit it is sent to every task, so dense documents
are scored row by row and messages stem by stem; beyond it, it is joined with a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailgrove.functions.arrays import explode_rows
from mailgrove.operators.topic_fit import FittedTopics, fit_topics

EM_ITERATIONS = 20
DEFAULT_SEED = 42

# A weight table up to this many rows is broadcast for scoring.
BROADCAST_WEIGHTS = 5_000_000

WEIGHTS_SCHEMA = T.StructType([
    T.StructField("topic", T.IntegerType(), False),
    T.StructField("term_id", T.IntegerType(), False),
    T.StructField("weight", T.DoubleType(), False),
])


def fit_lda(
    features: DataFrame,
    k: int,
    seed: int = DEFAULT_SEED,
    features_col: str = "features",
    max_iter: int = EM_ITERATIONS,
    doc_concentration: float | None = None,
) -> FittedTopics:
    """Fit LDA by expectation-maximisation; by default 20 rounds and automatic symmetric priors.

    ``doc_concentration`` (> 1 for EM) overrides the automatic document prior, which is
    strong for small k (50 / k + 1).
    """
    return fit_lda_by_k(features, [k], seed, features_col, max_iter, doc_concentration)[0]


def fit_lda_by_k(
    features: DataFrame,
    ks: Iterable[int],
    seed: int = DEFAULT_SEED,
    features_col: str = "features",
    max_iter: int = EM_ITERATIONS,
    doc_concentration: float | None = None,
) -> list[FittedTopics]:
    """One model for each k, as ``fit_lda`` fits it; all of them read the documents together."""
    ks = list(ks)
    for k in ks:
        if not isinstance(k, int) or k < 2:
            raise ValueError(f"k must be an integer >= 2, got {k!r}")
    if doc_concentration is not None and doc_concentration <= 1:
        raise ValueError(f"doc_concentration must be above 1, got {doc_concentration!r}")
    return fit_topics(features, ks, seed, features_col, max_iter, doc_concentration)


def vectors_as_features(vectors: DataFrame, values_col: str = "values") -> DataFrame:
    return vectors.select("*", array_to_vector(F.col(values_col)).alias("features"))


def model_weights(spark: SparkSession, model: FittedTopics) -> DataFrame:
    """The fitted term-by-topic matrix as (topic, term_id, weight) rows, one for every term and topic."""
    return model.weights


def _small(weights: DataFrame, n_rows: int) -> DataFrame:
    return F.broadcast(weights) if n_rows <= BROADCAST_WEIGHTS else weights


def top_terms(weights: DataFrame, n: int) -> DataFrame:
    """(topic, rank, term_id, weight): each topic's n heaviest terms, ties to lower term_id."""
    order = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term_id").asc())
    ranked = weights.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= n).select("topic", "rank", "term_id", "weight")


def topic_coherence(top: DataFrame, vectors: DataFrame, values_col: str = "values") -> DataFrame:
    """(topic, coherence): how often the top terms of each topic occur together in ``vectors``.

    The coherence of a topic is the sum over its pairs of terms, a ranked before b, of
    ln((D(a, b) + 1) / D(a)): D counts the documents that have the terms, and pairs whose a is in none
    are left out. ``top`` (topic, rank, term_id) has a few terms for each topic and reaches the tasks
    as one value. So each document is one row that yields the pairs it has, counted where it is read.
    """
    listed = top.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "term_id"))).alias("terms"))
    model = listed.agg(F.collect_list(F.struct("topic", "terms")).alias("model"))
    # Only the ranks of a topic's terms are multiplied by the topics, not the document's long row.
    def present_in(topic: Column) -> Column:
        has = F.filter(topic["terms"], lambda term: F.coalesce(F.get("counts", term["term_id"]), F.lit(0.0)) > 0)
        return F.struct(topic["topic"].alias("topic"), F.transform(has, lambda term: term["rank"]).alias("ranks"))

    rows = vectors.select(F.col(values_col).alias("counts"), model.scalar().alias("model"))
    present = rows.select(F.inline(F.transform("model", present_in)))
    pairs = F.flatten(F.transform("ranks", lambda a: F.transform(
        F.filter("ranks", lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    found = explode_rows(present, ["topic"], pairs, "pair").groupBy("topic", "pair.a", "pair.b").agg(
        F.count(F.lit(1)).alias("n"))
    single = found.where("a = b").select("topic", "a", F.col("n").alias("with_a"))
    both = found.where("a < b").select("topic", "a", "b", F.col("n").alias("with_both"))
    ranks = top.select("topic", F.col("rank").alias("a"))
    wanted = ranks.join(top.select("topic", F.col("rank").alias("b")), "topic").where("a < b")
    sums = wanted.join(single, ["topic", "a"]).join(both, ["topic", "a", "b"], "left").groupBy("topic").agg(
        F.sum(F.log((F.coalesce("with_both", F.lit(0)) + 1) / F.col("with_a"))).alias("coherence"))
    return top.select("topic").distinct().join(sums, "topic", "left").select(
        "topic", F.coalesce("coherence", F.lit(0.0)).alias("coherence"))


def topic_labels(top: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(topic, label): the words of a topic's top terms joined by spaces in rank order.

    Each topic has only its top-n rows here, so the per-topic list is bounded by n. The
    vocabulary grows with the corpus and is never broadcast; the top-term side has k x n
    rows, and adaptive execution broadcasts it once its measured size is known.
    """
    named = top.join(vocabulary.select(F.col("term_id").cast("int"), "term"), "term_id")
    grouped = named.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("ranked"))
    return grouped.select("topic", F.array_join(F.transform("ranked", lambda r: r["term"]), " ").alias("label"))


def topic_id_lists(top: DataFrame) -> DataFrame:
    """(topic, ids): a topic's top term ids in rank order, joined by ', '."""
    grouped = top.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "term_id"))).alias("ranked"))
    return grouped.select(
        "topic", F.array_join(F.transform("ranked", lambda r: r["term_id"].cast("string")), ", ").alias("ids")
    )


def dense_cells(vectors: DataFrame, key: str, values_col: str = "values") -> DataFrame:
    """(key, term_id, count) for the non-zero entries of dense count arrays."""
    cells = explode_rows(vectors, [key], F.col(values_col), "count", pos="term_id")
    return cells.where(F.col("count") != 0).select(key, F.col("term_id").cast("int"), "count")


def doc_topic_scores(
    docs: DataFrame, cells: DataFrame, weights: DataFrame, k: int, n_weights: int, key: str
) -> DataFrame:
    """(key, topic, score) for every document and topic 0..k-1, zero scores included.

    A document's cells come from one row, so map-side partial sums already reduce them to
    k rows before the shuffle; the zero rows guarantee a row per topic.
    """
    contributions = cells.join(_small(weights, n_weights), "term_id").select(
        key, "topic", (F.col("count") * F.col("weight")).alias("score")
    )
    zeros = docs.select(key, F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("topic"), F.lit(0.0).alias("score"))
    return contributions.unionByName(zeros).groupBy(key, "topic").agg(F.sum("score").alias("score"))


def _weight_lists(weights: DataFrame, by: str, k: int) -> DataFrame:
    """(by, weights): the summed weights of topics 0 to k-1, in order, for each value of column ``by``."""
    of_topic = [F.sum(F.when(F.col("topic") == t, F.col("weight")).otherwise(0.0)) for t in range(k)]
    return weights.groupBy(by).agg(F.array(*of_topic).alias("weights"))


def dense_doc_topic_scores(
    vectors: DataFrame, weights: DataFrame, k: int, n_weights: int, key: str, values_col: str = "values"
) -> DataFrame:
    """(key, topic, score) for dense count arrays."""
    lists = dense_score_lists(vectors, weights, k, n_weights, key, values_col)
    return explode_rows(lists, [key], F.col("scores"), "s").select(key, "s.topic", "s.score")


def dense_score_lists(
    vectors: DataFrame, weights: DataFrame, k: int, n_weights: int, key: str, values_col: str = "values"
) -> DataFrame:
    """(key, scores): the (topic, score) pairs of each dense count array, in order of the topics.

    A document is one row, so its scores are the product of that row with the weights: no
    document is shuffled, and the terms are always summed in the same order. The weights reach
    the tasks as one value, for which ``BROADCAST_WEIGHTS`` is the limit; a larger model is
    joined with the documents' cells.
    """
    if n_weights > BROADCAST_WEIGHTS:
        return score_lists(doc_topic_scores(vectors, dense_cells(vectors, key, values_col), weights, k, n_weights, key), key)
    spark = vectors.sparkSession
    zeros = F.array(*(F.lit(0.0) for _ in range(k)))
    last = weights.agg(F.max("term_id")).first()[0]
    by_term = spark.range(0 if last is None else last + 1).withColumnRenamed("id", "term_id").join(
        _weight_lists(weights, "term_id", k), "term_id", "left").select("term_id", F.coalesce("weights", zeros).alias("weights"))
    model = by_term.agg(F.transform(
        F.sort_array(F.collect_list(F.struct("term_id", "weights"))), lambda x: x["weights"]).alias("model"))
    rows = vectors.select(key, F.arrays_zip(F.col(values_col).alias("count"), model.scalar().alias("weights")).alias("cells"))
    cells = F.filter("cells", lambda c: (c["count"] != 0) & c["weights"].isNotNull())
    scores = F.aggregate(cells, zeros, lambda total, c: F.zip_with(
        total, c["weights"], lambda x, weight: x + c["count"] * weight))
    return rows.select(key, F.transform(scores, lambda score, t: F.struct(t.alias("topic"), score.alias("score"))).alias("scores"))


def stem_topics(
    corpus: DataFrame, weights: DataFrame, vocabulary: DataFrame, k: int, n_weights: int, keep: tuple[str, ...] = ()
) -> DataFrame:
    """(doc_id, *keep, topic, score): the dominant topic of each message of ``corpus`` (doc_id, stems).

    Every stem brings its term's weights, so the corpus is read once and a message's stems are
    summed in the task that reads it. A message without a known stem scores 0 for each topic.
    """
    terms = weights.join(vocabulary.select(F.col("term_id").cast("int"), "term"), "term_id")
    by_term = _small(_weight_lists(terms, "term", k), n_weights)
    stems = corpus.select("doc_id", *keep, F.explode_outer("stems").alias("term"))
    sums = [F.coalesce(F.sum(F.col("weights")[t]), F.lit(0.0)) for t in range(k)]
    scores = stems.join(by_term, "term", "left").groupBy("doc_id", *keep).agg(F.array(*sums).alias("scores"))
    listed = F.transform("scores", lambda score, t: F.struct(t.alias("topic"), score.alias("score")))
    return scores.select("doc_id", *keep, best_topic(listed).alias("b")).select(
        "doc_id", *keep, F.col("b.topic").cast("int").alias("topic"), F.col("b.score").alias("score"))


def score_lists(scores: DataFrame, key: str) -> DataFrame:
    """(key, scores): the k rows (topic, score) of each document as one list, sorted by topic."""
    return scores.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("topic", "score"))).alias("scores"))


def best_topic(scores_by_topic: Column) -> Column:
    """struct(topic, score) of the highest score; ties to the lowest topic."""
    first = F.element_at(scores_by_topic, 1)
    return F.aggregate(
        scores_by_topic,
        F.struct(first["topic"].alias("topic"), first["score"].alias("score")),
        lambda acc, x: F.when(x["score"] > acc["score"], F.struct(x["topic"].alias("topic"), x["score"].alias("score"))).otherwise(acc),
    )


def last_rise_topic(scores_by_topic: Column) -> Column:
    """The last topic whose score exceeds the previous topic's (the first compares to 0)."""
    start = F.struct(F.lit(0.0).alias("prev"), F.lit(0).alias("topic"))
    folded = F.aggregate(
        scores_by_topic,
        start,
        lambda acc, x: F.struct(
            x["score"].alias("prev"),
            F.when(x["score"] > acc["prev"], x["topic"]).otherwise(acc["topic"]).alias("topic"),
        ),
    )
    return folded["topic"]


def dominant_topics(lists: DataFrame, key: str) -> DataFrame:
    """(key, topic, score): the best topic of each document of ``lists`` (key, scores)."""
    best = lists.select(key, best_topic(F.col("scores")).alias("b"))
    return best.select(key, F.col("b.topic").cast("int").alias("topic"), F.col("b.score").alias("score"))


def last_rise_topics(lists: DataFrame, key: str) -> DataFrame:
    """(key, topic) by the last-rise rule, for ``lists`` (key, scores)."""
    return lists.select(key, last_rise_topic(F.col("scores")).cast("int").alias("topic"))


def topic_document_counts(dominant: DataFrame, spark: SparkSession, k: int) -> DataFrame:
    counts = dominant.groupBy("topic").agg(F.count(F.lit(1)).alias("n_documents"))
    topics = spark.range(k).select(F.col("id").cast("int").alias("topic"))
    return topics.join(counts, "topic", "left").select(
        "topic", F.coalesce("n_documents", F.lit(0)).cast("long").alias("n_documents")
    )
