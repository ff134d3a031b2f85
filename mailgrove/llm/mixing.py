"""Mix documents so that each domain gets its target share of the tokens.

A document belongs to every domain to some degree: a classifier fitted on labelled documents
gives the probabilities. Each document then gets a rate, the expected number of times that it
occurs in the mix. The rates are the nonnegative least-squares fit of the expected token total
per domain to the targets, found by projected gradient steps from "every document once". A
gradient needs only one sum per domain over all documents, so each step is one aggregation.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailgrove.plans.tables import table_path
from mailgrove.session import new_output_dir
from mailgrove.sinks import write_table

#: The classifier is fitted on about this many labelled documents.
TRAINING_DOCUMENTS = 6000
#: Steps at most, and the relative distance from the targets or change of it at which they end.
STEPS, TOLERANCE = 30, 1e-4
#: Share of the tokens that each kind of document gets in ``document_mix``.
DOMAIN_TARGETS = {"good": 0.8, "poor": 0.2, "toxic": 0.0}


def _words(text: Column) -> Column:
    """Lower-case words between white space; none for a null or blank text."""
    return F.filter(F.split(F.translate(F.lower(F.coalesce(text.cast("string"), F.lit(""))), "\n\t\r", "   "), " "),
                    lambda w: w != "")


def fit_domains(
    labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, regularisation: float = 1e-5,
) -> tuple[list[str], PipelineModel | None]:
    """The domains of ``labelled`` (text, domain) in order of name, and a classifier for them.

    With fewer than two domains there is nothing to tell apart and no classifier. Rows without
    a domain are left out. ``labelled`` should have about ``documents`` rows; it is read several times.
    """
    rows = labelled.where("domain is not null").select(_words(F.col("text")).alias("words"), "domain")
    domains = sorted(r.domain for r in rows.select("domain").distinct().toLocalIterator())
    if len(domains) < 2:
        return domains, None
    terms = HashingTF(inputCol="words", outputCol="counts", numFeatures=1 << 12)
    scale = Normalizer(inputCol="counts", outputCol="features")
    label = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("double") - 1
    features = write_table(
        scale.transform(terms.transform(rows)).select("features", label.alias("label")),
        new_output_dir(labelled.sparkSession, "domain-features")).coalesce(8)
    model = LogisticRegression(maxIter=30, regParam=regularisation, family="multinomial").fit(features)
    return domains, PipelineModel([terms, scale, model])


def domain_memberships(docs: DataFrame, domains: list[str], model: PipelineModel | None) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): doc_id, tokens (its words) and ``shares``, one per domain, of sum 1."""
    words = docs.select("doc_id", _words(F.col("text")).alias("words"))
    if model is None:
        shares = F.array(*(F.lit(1.0) for _ in domains))
        return words.select("doc_id", F.size("words").cast("bigint").alias("tokens"), shares.alias("shares"))
    return model.transform(words).select(
        "doc_id", F.size("words").cast("bigint").alias("tokens"), vector_to_array("probability").alias("shares"))


def _rate(shares: Column, steps: list[np.ndarray], least: float) -> Column:
    """A document's rate after these steps: each moves it against its shares, then back to ``least`` or above."""
    if not steps:
        return F.lit(max(1.0, least))
    moves = F.array(*(F.array(*(F.lit(float(x)) for x in step)) for step in steps))
    return F.aggregate(moves, F.lit(max(1.0, least)), lambda rate, step: F.greatest(F.lit(float(least)), rate - F.aggregate(
        F.zip_with(shares, step, lambda a, b: a * b), F.lit(0.0), lambda x, y: x + y)))


def fit_rates(members: DataFrame, targets: list[float], least: float = 0.0) -> Column:
    """The rate of each row of ``members`` (tokens, shares) as an expression over its columns.

    ``targets`` are expected token totals per domain. The distance from them is measured by
    the inverse of the domains' token overlap, which gives every step the size 1: without a
    document at its bound, the first step already meets the targets.
    """
    k = len(targets)
    wanted = np.array(targets, float)
    product = lambda i, j: F.sum(F.col("tokens") * F.col("shares")[i] * F.col("shares")[j])
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = members.agg(*(product(i, j) for i, j in pairs)).first() if k else []
    overlap = np.zeros((k, k))
    for (i, j), value in zip(pairs, sums, strict=True):
        overlap[i, j] = overlap[j, i] = value or 0.0
    metric = np.linalg.pinv(overlap, rcond=1e-9, hermitian=True) if k else overlap
    steps: list[np.ndarray] = []
    before = np.inf
    for _ in range(STEPS if k else 0):
        rate = _rate(F.col("shares"), steps, least)
        totals = members.select("tokens", "shares", rate.alias("rate")).agg(
            *(F.sum(F.col("rate") * F.col("tokens") * F.col("shares")[i]) for i in range(k))).first()
        residual = np.array([x or 0.0 for x in totals]) - wanted
        distance = np.linalg.norm(residual) / max(np.linalg.norm(wanted), 1.0)
        if distance < TOLERANCE or before - distance < TOLERANCE * before:
            break
        before = distance
        steps.append(metric @ residual)
    return _rate(F.col("shares"), steps, least)


def repeat_rates(members: DataFrame, weights: list[float]) -> Column:
    """Rates of 1 or more that give each domain its part of ``weights`` of the mix's tokens.

    No document of ``members`` (tokens, shares) goes; the mix grows until repeats alone meet the weights. When they
    can't within ``STEPS`` enlargements by a quarter, the closest rates are taken.
    """
    sums = lambda rate: np.array([x or 0.0 for x in members.select("tokens", "shares", rate.alias("rate")).agg(
        F.lit(0), *(F.sum(F.col("rate") * F.col("tokens") * F.col("shares")[i]) for i in range(len(weights)))).first()[1:]])
    held = sums(F.lit(1.0))
    wanted = np.where(held > 0, np.array(weights, float), 0.0)
    if not wanted.sum():
        return F.lit(1.0)
    wanted /= wanted.sum()
    total = max(h / w for h, w in zip(held, wanted, strict=True) if w)
    best, closest = F.lit(1.0), np.inf
    for _ in range(STEPS):
        rate = fit_rates(members, (wanted * total).tolist(), least=1.0)
        got = sums(rate)
        distance = np.abs(got / got.sum() - wanted).max()
        if distance < closest:
            best, closest = rate, distance
        if distance < 0.001:
            break
        total *= 1.25
    return best


def mix_documents(
    docs: DataFrame, labels: DataFrame, targets: dict[str, float], least: float = 0.0,
    documents: int = TRAINING_DOCUMENTS,
) -> tuple[list[str], DataFrame]:
    """Fit rates for ``docs`` (doc_id, text) from ``labels`` (doc_id, domain).

    ``targets`` maps domains to weights; a domain without a weight gets 0. The mix has as
    many tokens as the documents that lie in domains with a weight above 0. Returns the domains
    and one row per document: doc_id, tokens, shares (per domain) and rate, which is never
    below ``least``. Documents without words have tokens 0; they take no part in the totals.
    Without labels every rate is 1.
    """
    docs = docs.select("doc_id", "text")
    size = labels.where("domain is not null").count()
    sample = labels.where("domain is not null and doc_id is not null").select("doc_id", "domain").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) * F.lit(float(size)) < documents * float(1 << 20))
    # About ``documents`` narrow rows, whatever the size of the tables.
    domains, model = fit_domains(docs.join(F.broadcast(sample), "doc_id"), documents)
    members = write_table(domain_memberships(docs, domains, model), new_output_dir(docs.sparkSession, "memberships"))
    weights = np.array([max(0.0, targets.get(d, 0.0)) for d in domains])
    if not weights.sum():
        return domains, members.withColumn("rate", F.lit(1.0))
    held = members.agg(F.lit(0), *(F.sum(F.col("tokens") * F.col("shares")[i]) for i in range(len(domains)))).first()[1:]
    total = sum((x or 0.0) for x, w in zip(held, weights, strict=True) if w)
    rate = fit_rates(members, (weights / weights.sum() * total).tolist(), least)
    return domains, members.withColumn("rate", rate)


def copies(shares: Column, rate: Column, doc_id: Column, unwanted: list[int]) -> Column:
    """How often a document occurs in the mix: its rate, rounded up or down by a hash of its id.

    A document leaves the mix only when it surely lies in an ``unwanted`` domain; a rate below
    1 otherwise still means one copy.
    """
    drawn = F.floor(rate + F.pmod(F.xxhash64(doc_id), F.lit(1 << 20)) / float(1 << 20)).cast("int")
    surely = F.lit(False)
    for i in unwanted:
        surely = surely | (shares[i] >= 0.9)
    return F.when(surely, 0).otherwise(F.greatest(drawn, F.lit(1)))


def balanced_threshold(judged: DataFrame) -> float:
    """The threshold for ``share`` that about as many rows of ``judged`` (share, unwanted) reach as are unwanted.

    So about as many rows are wrongly left out as wrongly kept. Above 1 when no row is unwanted.
    """
    rows = judged.select("share", "unwanted").toPandas()
    unwanted = int(rows["unwanted"].sum())
    reached = rows["share"].value_counts().sort_index(ascending=False).cumsum()
    return float((reached - unwanted).abs().idxmin()) if unwanted else 1.1


def wanted_documents(
    docs: DataFrame, labels: DataFrame, targets: dict[str, float], documents: int = TRAINING_DOCUMENTS,
    regularisation: float = 1e-2,
) -> tuple[list[str], DataFrame]:
    """The domains with a weight in ``targets``, and the documents of ``docs`` (doc_id, text) that lie in them.

    A document's own label in ``labels`` (doc_id, domain) decides. Without one, the document is left
    out when its probability to lie in the other domains reaches a threshold, chosen on
    every fourth labelled row of the sample, which the classifier isn't fitted on. The rows have doc_id, tokens and
    ``shares`` of the returned domains, of sum 1.
    """
    docs = docs.select("doc_id", "text")
    known = labels.where("domain is not null and doc_id is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    chance = documents / max(known.count(), 1) * (1 << 20)
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < chance)
    in_turn = F.row_number().over(Window.partitionBy("domain").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    # About ``documents`` narrow rows, whatever the size of the tables.
    rows = write_table(docs.join(F.broadcast(sample), "doc_id").withColumn("apart", in_turn % 4 == 0),
                       new_output_dir(docs.sparkSession, "labelled"))
    domains, model = fit_domains(rows.where("not apart"), documents, regularisation)
    wanted = [d for d in domains if targets.get(d, 0.0) > 0]
    share = lambda names: sum((F.col("shares")[domains.index(d)] for d in names), F.lit(0.0))
    others = share([d for d in domains if d not in wanted])
    lies_outside = ~F.col("domain").isin([d for d, weight in targets.items() if weight > 0])
    judged = domain_memberships(rows.where("apart"), domains, model).join(rows.select("doc_id", "domain"), "doc_id")
    threshold = balanced_threshold(judged.select(others.alias("share"), lies_outside.alias("unwanted"))) if model else 1.1
    members = domain_memberships(docs, domains, model).join(known, "doc_id", "left").where(
        ~F.coalesce(lies_outside, others >= threshold))
    shares = F.array(*(F.when(F.col("domain").isin(wanted), (F.col("domain") == d).cast("double")).otherwise(
        share([d]) / F.greatest(share(wanted), F.lit(1e-12))) for d in wanted))
    return wanted, write_table(members.select("doc_id", "tokens", shares.alias("shares")),
                               new_output_dir(docs.sparkSession, "wanted"))


def label_domains(labels: DataFrame) -> DataFrame:
    """``labels`` (doc_id, quality, toxic) as (doc_id, domain); rows without either label have no domain."""
    return labels.select("doc_id", F.expr(
        "case when toxic = 1 then 'toxic' when quality = 1 then 'good' when quality = 0 then 'poor' end").alias("domain"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates for the whole ``documents`` table that meet ``DOMAIN_TARGETS``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = label_domains(spark.read.parquet(table_path(data_dir, "labels")))
    domains, mix = mix_documents(docs, labels, DOMAIN_TARGETS)
    return mix.select("doc_id", "tokens", *(
        F.col("shares")[i].alias(f"share_{d}") for i, d in enumerate(domains)), "rate")
