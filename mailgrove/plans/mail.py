"""Mail jobs over a data folder: parsing, cleaning, sender statistics and the graph.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Per-message views work
on every distinct landed version; corpus, sender and graph views work on the current
files (the newest version of each message path directly under ``all_documents``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgrove.functions.arrays import explode_rows
from mailgrove.operators import corpus as C
from mailgrove.operators import graph as G
from mailgrove.operators import messages as M
from mailgrove.operators import sending as D
from mailgrove.operators import senders as S
from mailgrove.operators import sketches as SK
from mailgrove.operators.components import connected_components
from mailgrove.operators.pagerank import pagerank
from mailgrove.plans import tables
from mailgrove.session import new_output_dir
from mailgrove.sinks import write_table
from mailgrove.sources.mail_files import (
    VERSION_COLUMNS,
    current_files,
    file_name_of,
    in_scope,
    mailbox_of,
    newest_versions,
)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_files(tables.mail_files(spark, data_dir))


def _stops(spark: SparkSession, data_dir: str) -> list[str]:
    return C.stop_word_list(tables.stop_words(spark, data_dir))


def _kept_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every in-scope landed file with its cleaned tokens; current versions are still to be picked."""
    files = tables.mail_files(spark, data_dir).where(in_scope(F.col("path")))
    return C.with_kept_tokens(files, _stops(spark, data_dir))


def message_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current file: doc_id, mailbox, sender, sender_name, recipients, n_words.

    Files are parsed where they are read, and only these columns cross the shuffle that
    picks the current versions.
    """
    facts = M.with_envelope(_kept_tokens(spark, data_dir)).select(
        *VERSION_COLUMNS, "sender", "sender_name", "recipients", F.size("kept").cast("int").alias("n_words"))
    return newest_versions(facts).select(
        "doc_id", mailbox_of(F.col("path")).alias("mailbox"), "sender", "sender_name", "recipients", "n_words")


def _addresses(mail_files: DataFrame, unfold: bool = False) -> DataFrame:
    """The current files' doc_id, path, modified, sender and recipients, parsed before the shuffle."""
    parsed = M.with_envelope(M.with_parsed(mail_files.where(in_scope(F.col("path"))), unfold))
    return newest_versions(parsed.select(*VERSION_COLUMNS, "sender", "recipients"))


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned corpus of the current files."""
    return C.clean_corpus(_current(spark, data_dir), _stops(spark, data_dir))


def _pairs(mail_files: DataFrame, unfold: bool = False) -> DataFrame:
    return _addresses(mail_files, unfold).select(
        "doc_id", M.pairs_of(F.col("sender"), F.col("recipients")).alias("pairs"))


# Scanning and parsing.

def maildir_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every message file under <mailbox>/all_documents/."""
    return _current(spark, data_dir)


def _per_version(spark: SparkSession, data_dir: str, view, keys: list[str]) -> DataFrame:
    """``view`` of every distinct landed version.

    Replayed copies of a version are identical, so the view is computed on every landed
    row and its (small) output rows are deduplicated on ``keys``; file contents never cross
    a shuffle.
    """
    return view(tables.mail_files(spark, data_dir)).dropDuplicates(keys)


def mailbox_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mailbox and file name of every landed version ('' for paths outside the pattern)."""
    return _per_version(
        spark,
        data_dir,
        lambda files: files.select(
            "doc_id", mailbox_of(F.col("path")).alias("mailbox"), file_name_of(F.col("path")).alias("file_name")
        ),
        ["doc_id"],
    )


def message_body(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_version(spark, data_dir, M.body_rows, ["doc_id"])


def message_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_version(spark, data_dir, M.header_rows, ["doc_id", "pos"])


def message_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_version(spark, data_dir, M.envelope_rows, ["doc_id"])


def recipient_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_version(spark, data_dir, M.candidate_rows, ["doc_id", "header_pos", "piece_pos"])


def message_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_version(spark, data_dir, M.recipient_rows, ["doc_id"])


def message_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_version(spark, data_dir, M.pair_rows, ["doc_id"])


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed messages table of the current files (not written)."""
    return M.message_rows(_current(spark, data_dir))


def message_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the messages table, write it as Parquet and return the written table."""
    return write_table(messages(spark, data_dir), f"{new_output_dir(spark, 'messages')}/messages")


def header_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact header key: header rows and current files having it."""
    headers = M.header_rows(_current(spark, data_dir))
    per_message = headers.groupBy("key", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    return per_message.groupBy("key").agg(
        F.sum("n").cast("long").alias("n_headers"), F.count(F.lit(1)).alias("n_messages")
    )


# Cleaning.

def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.markup_rows(_current(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.token_rows(_current(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.kept_rows(_current(spark, data_dir), _stops(spark, data_dir))


def stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.stem_dictionary(_current(spark, data_dir), _stops(spark, data_dir))


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and stem every current file, write the corpus and return it."""
    return write_table(corpus(spark, data_dir), f"{new_output_dir(spark, 'corpus')}/corpus")


def message_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per current message after cleaning; stemming is one-to-one, so it is skipped."""
    counts = _kept_tokens(spark, data_dir).select(*VERSION_COLUMNS, F.size("kept").cast("int").alias("n_words"))
    return newest_versions(counts).select("doc_id", "n_words")


def term_doc_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.term_doc_frequency(corpus(spark, data_dir))


def exact_duplicate_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical cleaned texts.

    The texts feed both the group statistics and the join back to the messages, so they
    are cleaned and stemmed once and checkpointed to the shared folder; otherwise each
    branch would parse and stem every file again.
    """
    texts = corpus(spark, data_dir).select("doc_id", "clean_text").checkpoint(eager=True)
    return C.exact_duplicate_bodies(texts)


def corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.corpus_statistics(corpus(spark, data_dir))


# Senders and mailboxes.

def sender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sender_totals(message_facts(spark, data_dir))


def sender_avg_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sender_averages(S.sender_totals(message_facts(spark, data_dir)))


def sender_distinct_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sender_distinct_recipients(_addresses(tables.mail_files(spark, data_dir)))


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-sender summary of the current files (not written)."""
    return S.sender_summary(message_facts(spark, data_dir))


def sender_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-sender summary, write it and return the written table."""
    return write_table(summary(spark, data_dir), f"{new_output_dir(spark, 'summary')}/summary")


def top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    senders = _addresses(tables.mail_files(spark, data_dir)).select("sender")
    totals = senders.groupBy("sender").agg(F.count(F.lit(1)).alias("n_messages"))
    return S.top_senders(totals)


def mailbox_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    env = _addresses(tables.mail_files(spark, data_dir)).select(
        mailbox_of(F.col("path")).alias("mailbox"), "sender"
    )
    return S.mailbox_message_counts(env)


# The graph.

def edge_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.edge_occurrences(_pairs(tables.mail_files(spark, data_dir)))


def edges(spark: SparkSession, data_dir: str, unfold: bool = False) -> DataFrame:
    return G.weighted_edges(_pairs(tables.mail_files(spark, data_dir), unfold))


def weighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges(spark, data_dir)


def weighted_edges_unfolded(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges(spark, data_dir, unfold=True)


def sender_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of addresses that mail connects, over both mail trees: address, component, n_addresses.

    A group is named by its least address. Recipients of messages without a sender have rows
    too, but the missing sender connects nobody.
    """
    trees = [G.weighted_edges(_pairs(read(spark, data_dir))) for read in (tables.mail_files, tables.branch_mail_files)]
    edges = write_table(
        trees[0].union(trees[1]).select("src", "dst").distinct(), f"{new_output_dir(spark, 'components')}/edges")
    addresses = edges.select(F.explode(F.array("src", "dst")).alias("address")).where("address != ''").distinct()
    found = connected_components(edges.where("src != '' and dst != ''"), "src", "dst")
    named = addresses.join(found, F.col("address") == F.col("node"), "left").select(
        "address", F.coalesce("component", "address").alias("component"))
    return named.join(named.groupBy("component").agg(F.count(F.lit(1)).alias("n_addresses")), "component").select(
        "address", "component", "n_addresses")


def sent_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph keyed by sender and return the written table."""
    return write_table(G.sent_edges(edges(spark, data_dir)), f"{new_output_dir(spark, 'sent')}/sent_edges")


def received_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph keyed by recipient and return the written table."""
    return write_table(
        G.received_edges(edges(spark, data_dir)), f"{new_output_dir(spark, 'received')}/received_edges"
    )


def address_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.address_degrees(edges(spark, data_dir))


def mutual_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.mutual_edges(edges(spark, data_dir))


def address_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every address in the mail graph: the most influential people have the highest scores."""
    return pagerank(edges(spark, data_dir))


# Time.

def send_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current files' doc_id, path, modified and sent: seconds since 1970, null without a readable Date."""
    parsed = M.with_parsed(tables.mail_files(spark, data_dir).where(in_scope(F.col("path"))))
    return newest_versions(parsed.select(*VERSION_COLUMNS, D.sent_seconds(F.col("headers")).alias("sent")))


def daily_message_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per UTC day of sending; those without a readable Date are counted under null."""
    days = send_times(spark, data_dir).select(D.utc_day(F.col("sent")).alias("day"))
    return days.groupBy("day").agg(F.count(F.lit(1)).alias("n_messages"))


# Approximate statistics.

def approx_distinct_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender, a HyperLogLog++ estimate of its distinct recipients (0 exactly when none)."""
    mentions = _addresses(tables.mail_files(spark, data_dir)).select(
        "sender", F.explode_outer("recipients").alias("recipient"))
    return SK.approx_distinct_by(mentions, "sender", "recipient", "n_distinct_recipients")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate of the number of distinct stems of two or more letters."""
    terms = explode_rows(corpus(spark, data_dir), [], F.col("stems"), "term").where(C.is_term(F.col("term")))
    return SK.approx_distinct(terms, "term", "n_terms")


def approx_word_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of cleaned words per message (rank error 1e-4)."""
    return SK.approx_quantiles(message_word_count(spark, data_dir),"n_words", [0.5, 0.9, 0.99], "n_words")


def heavy_recipients(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Addresses receiving at least ``share`` of all recipient mentions, with their counts."""
    mentions = edge_occurrences(spark, data_dir).select("dst")
    return SK.heavy_hitters(mentions, "dst", share, "est_mentions")
