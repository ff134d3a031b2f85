"""Corpus cleaning: markup removal, tokenizing, stop-word removal and stemming.

The order matters and follows the discovery job: lower-case ASCII letters, trim, delete
markup, decode entities to spaces, split into runs of a-z, drop stop words, stem. All steps
except stemming are JVM column expressions evaluated per message without a shuffle; the
stemmer is an Arrow UDF (``mailgrove.functions.porter``) over each message's token array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgrove.functions.arrays import explode_rows
from mailgrove.functions.porter import stem_token, stem_tokens
from mailgrove.functions.text import ascii_lower, ascii_trim
from mailgrove.operators.messages import with_parsed
from mailgrove.session import ship_package

# Comments, script and style elements, and tags; deleted without leaving a space.
MARKUP_PATTERN = r"(?s)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-z/!?][^>]*>"

# Character and named entities; each becomes one space.
ENTITY_PATTERN = r"&(#[0-9]+|#x[0-9a-f]+|[a-z][a-z0-9]*);"

# A word token is a maximal run of ASCII letters in the lower-cased text.
TOKEN_PATTERN = "[a-z]+"

# Stop lists larger than this are refused: the list is inlined into the query plan.
MAX_STOP_WORDS = 100_000

# Only stems of at least this many letters are vocabulary terms.
MIN_TERM_LENGTH = 2


def stop_word_list(stop_words: DataFrame, column: str = "word") -> list[str]:
    """Collect a stop-word table to a sorted list, after checking that it is small."""
    words = stop_words.select(column).where(F.col(column).isNotNull()).distinct()
    n = words.count()
    if n > MAX_STOP_WORDS:
        raise ValueError(f"stop list has {n} words; at most {MAX_STOP_WORDS} are supported")
    return sorted(r[0] for r in words.collect())


def markup_free(body: Column) -> Column:
    """Lower-case ASCII letters, trim, delete markup and turn entities into spaces."""
    text = ascii_trim(ascii_lower(body))
    return F.regexp_replace(F.regexp_replace(text, MARKUP_PATTERN, ""), ENTITY_PATTERN, " ")


def tokens_of(text: Column) -> Column:
    """Maximal runs of a-z, in order; everything else separates words."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def without_stop_words(tokens: Column, stops: list[str]) -> Column:
    """Tokens that are not stop words, in order and with repeats."""
    if not stops:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(stops))


def stems_of(tokens: Column) -> Column:
    """The Porter stem of every token, in order."""
    ship_package()
    return stem_tokens(tokens)


def is_term(stem: Column) -> Column:
    return F.length(stem) >= MIN_TERM_LENGTH


def with_kept_tokens(files: DataFrame, stops: list[str]) -> DataFrame:
    """Add ``kept``: the body's tokens after markup and stop-word removal (no stemming)."""
    parsed = with_parsed(files)
    return parsed.withColumn("kept", without_stop_words(tokens_of(markup_free(F.col("body"))), stops))


def markup_rows(files: DataFrame) -> DataFrame:
    return with_parsed(files).select("doc_id", markup_free(F.col("body")).alias("text"))


def token_rows(files: DataFrame) -> DataFrame:
    return with_parsed(files).select("doc_id", tokens_of(markup_free(F.col("body"))).alias("tokens"))


def kept_rows(files: DataFrame, stops: list[str]) -> DataFrame:
    return with_kept_tokens(files, stops).select("doc_id", "kept")


def clean_corpus(files: DataFrame, stops: list[str]) -> DataFrame:
    """One row per message: doc_id, stems, clean_text and n_words."""
    kept = with_kept_tokens(files, stops).select("doc_id", "kept")
    return kept.select(
        "doc_id",
        stems_of(F.col("kept")).alias("stems"),
        F.size("kept").cast("int").alias("n_words"),
    ).select("doc_id", "stems", F.array_join("stems", " ").alias("clean_text"), "n_words")


def stem_dictionary(files: DataFrame, stops: list[str]) -> DataFrame:
    """Every distinct kept token of the corpus with its stem.

    Tokens are deduplicated before stemming (partial aggregation keeps the shuffle to one
    row per distinct token and task), so the stemmer runs once per distinct token.
    """
    tokens = explode_rows(kept_rows(files, stops), [], F.col("kept"), "token").distinct()
    ship_package()
    return tokens.select("token", stem_token(F.col("token")).alias("stem"))


def term_occurrences(corpus: DataFrame) -> DataFrame:
    """(doc_id, term, n): how often each term of two or more letters occurs in each message."""
    terms = explode_rows(corpus, ["doc_id"], F.col("stems"), "term").where(is_term(F.col("term")))
    return terms.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n"))


def term_doc_frequency(corpus: DataFrame) -> DataFrame:
    """Per term: messages containing it and total occurrences."""
    return term_occurrences(corpus).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("n").cast("long").alias("n_occurrences"),
    )


def exact_duplicate_bodies(corpus: DataFrame) -> DataFrame:
    """Messages whose non-empty clean_text equals another message's, with group id and size.

    Group statistics come from a pre-aggregated group-by on the text (map-side partial
    aggregation absorbs large groups of copies); joining them back to the messages is an
    equi-join on the text, where adaptive execution splits an oversized group's partition.
    """
    texts = corpus.select("doc_id", "clean_text").where(F.col("clean_text") != "")
    groups = texts.groupBy("clean_text").agg(
        F.min("doc_id").alias("group_doc_id"),
        F.count(F.lit(1)).alias("n_copies"),
    ).where(F.col("n_copies") >= 2)
    return texts.join(groups, "clean_text").select("doc_id", "group_doc_id", "n_copies")


def corpus_statistics(corpus: DataFrame) -> DataFrame:
    """One row: messages, empty messages, words, distinct stems and distinct terms.

    Message rows and distinct-stem rows are unioned and summed in a single aggregation, so
    the result is one row even for an empty corpus.
    """
    docs = corpus.select(
        F.lit(1).alias("is_doc"),
        (F.col("n_words") == 0).cast("int").alias("is_empty"),
        F.col("n_words").cast("long").alias("words"),
        F.lit(0).alias("is_stem"),
        F.lit(0).alias("is_term"),
    )
    stems = explode_rows(corpus, [], F.col("stems"), "stem").distinct().select(
        F.lit(0).alias("is_doc"),
        F.lit(0).alias("is_empty"),
        F.lit(0).cast("long").alias("words"),
        F.lit(1).alias("is_stem"),
        is_term(F.col("stem")).cast("int").alias("is_term"),
    )
    total = docs.unionByName(stems).agg(
        F.sum("is_doc").alias("n_messages"),
        F.sum("is_empty").alias("n_empty"),
        F.sum("words").alias("n_words"),
        F.sum("is_stem").alias("n_distinct_stems"),
        F.sum("is_term").alias("n_terms"),
    )
    return total.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in total.columns])
