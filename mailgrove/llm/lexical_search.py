"""Rank documents for short texts by the terms they share, scoring equal bags of terms once.

Only the terms of the items matter to a score. So each document is reduced to its bag: how often
it has each of these terms, and the weight ``m`` of its length. Documents with the same bag and
the same ``m`` have the same score for every item. They form a class, which is known by a hash and
verified on the whole bag. Classes are scored once, and those that win are expanded to their
documents.

Items are taken in blocks of a bounded number of terms; every block meets all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailgrove.plans.tables import table_path
from mailgrove.session import new_output_dir, ship_package
from mailgrove.sinks import write_table

#: Terms of all items of a block together, each item's counted once; this bounds what tasks hold of the items.
BLOCK_TERMS = 500_000
#: Scores that a task holds at a time.
SCORE_CELLS = 2_000_000

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
# The bytes of all other characters stay, so a term is a run of bytes between spaces.
_TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [sorted(set(terms_of(text.as_py()))) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.binary()))], ["item_id", "terms"])


def _bags(numbers: dict[bytes, int]):
    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                uses = Counter(words)
                bag = sorted((numbers[term], uses[term]) for term in uses.keys() & numbers.keys())
                lengths.append(len(words))
                terms.append([number for number, _ in bag])
                counts.append([n for _, n in bag])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "length", "terms", "counts"])
    return bags


def _best(items: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each item, ties to the smaller id."""
    order = np.lexsort((ids, -scores, items))
    items, scores, ids = items[order], scores[order], ids[order]
    place = np.arange(len(items)) - np.searchsorted(items, items)
    return items[place < k], scores[place < k], ids[place < k]


def _scorer(starts: np.ndarray, owners: np.ndarray, weights: np.ndarray, items: int, k: int):
    """Scores classes against items; ``owners[starts[t]:starts[t + 1]]`` are the items with term ``t``."""
    rows_at_once = max(1, SCORE_CELLS // max(1, items))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        least = np.ones(items, np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(low, rows_at_once)
                ids, m = part.column(0).to_numpy(), part.column(1).to_numpy()
                terms = part.column(2).flatten().to_numpy()
                tf = part.column(3).flatten().to_numpy()
                row = np.repeat(np.arange(len(ids)), part.column(2).value_lengths().to_numpy())
                worth = weights[terms] * ((1_000_000_000 * tf) // (1000 * tf + 20 * m[row]))
                uses = starts[terms + 1] - starts[terms]
                # One entry for each item that has the term.
                first = np.repeat(starts[terms] - np.cumsum(uses) + uses, uses)
                owner = owners[first + np.arange(len(first))]
                total = np.zeros(len(ids) * items, np.int64)
                np.add.at(total, np.repeat(row, uses) * items + owner, np.repeat(worth, uses))
                total = total.reshape(len(ids), items)
                at, item = np.nonzero(total >= least)
                kept = _best(np.concatenate((kept[0], item)), np.concatenate((kept[1], total[at, item])),
                             np.concatenate((kept[2], ids[at])), k)
                full = np.bincount(kept[0], minlength=items) >= k
                # Kept scores of an item are in falling order, so the last one is the bound.
                least[full] = kept[1][np.searchsorted(kept[0], np.flatnonzero(full), "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in kept], ["item", "score", "first_id"])
    return score


def _rank_block(docs: DataFrame, block: list[tuple[object, list[bytes]]], k: int, folder: str) -> DataFrame:
    """(item, rank, doc_id, score) for the items of one block, numbered by their place in it."""
    numbers = {term: n for n, term in enumerate(sorted({term for _, terms in block for term in terms}))}
    id_type = docs.schema["doc_id"].dataType.simpleString()
    bags = write_table(docs.mapInArrow(
        _bags(numbers), f"doc_id {id_type}, length bigint, terms array<int>, counts array<bigint>"), f"{folder}/bags")
    filled, total = bags.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    uses = np.zeros(len(numbers), np.int64)
    for row in bags.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        uses[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in uses.tolist()], np.int64)

    # Every class keeps its k smallest documents; no result can hold more of them.
    weighed = bags.where(F.size("terms") > 0).select(
        "doc_id", F.expr(f"50 + (50 * length * {filled}L) div {max(1, total)}L").alias("m"), "terms", "counts").withColumn(
        "hash", F.xxhash64("m", "terms", "counts"))
    in_class = Window.partitionBy("hash", "m", "terms", "counts").orderBy("doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    members = weighed.withColumn("place", F.row_number().over(in_class)).withColumn(
        "first_id", F.first("doc_id").over(in_class)).where(F.col("place") <= k)
    once = F.col("place") == 1
    members = write_table(members.select(
        "first_id", "doc_id", "place", "m", F.when(once, F.col("terms")).alias("terms"),
        F.when(once, F.col("counts")).alias("counts")), f"{folder}/members")

    postings = sorted((numbers[term], item) for item, (_, terms) in enumerate(block) for term in terms)
    owners = np.array([item for _, item in postings], np.int64)
    starts = np.searchsorted(np.array([n for n, _ in postings], np.int64), np.arange(len(numbers) + 1))
    best = members.where("place = 1").select(F.col("first_id").cast("bigint"), "m", "terms", "counts").mapInArrow(
        _scorer(starts, owners, weights, len(block), k), "item bigint, score bigint, first_id bigint")
    in_order = lambda tie: Window.partitionBy("item").orderBy(F.desc("score"), tie)
    winners = best.withColumn("place", F.row_number().over(in_order("first_id"))).where(F.col("place") <= k).drop("place")
    return winners.join(members.select("first_id", "doc_id"), "first_id").withColumn(
        "rank", F.row_number().over(in_order("doc_id"))).where(F.col("rank") <= k).select("item", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) with the highest scores above 0 for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores go by ascending doc_id. Rare terms
    weigh more, each further use of a term adds less, and long documents need more uses. All counts are
    over all documents. Document ids are whole numbers; rows without one are left out, and rows that
    repeat an id are documents of their own. Texts of rows with the same item_id count as one item, also
    those without an id. Null texts have no terms. Items without a matching document have no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_output_dir(spark, "lexical-search")
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string"))
    item_type = items.schema["item_id"].dataType.simpleString()
    asked = items.select("item_id", F.col("text").cast("string")).mapInArrow(
        _item_terms, f"item_id {item_type}, terms array<binary>").groupBy("item_id").agg(
        F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0)
    asked = write_table(asked, f"{folder}/items")

    found, block, size = [], [], 0

    def finish() -> None:
        where = f"{folder}/block-{len(found)}"
        ranked = _rank_block(texts, block, k, where)
        names = spark.createDataFrame([(n, item) for n, (item, _) in enumerate(block)], f"item bigint, item_id {item_type}")
        found.append(write_table(
            ranked.join(names, "item").select("item_id", "rank", "doc_id", "score"), f"{where}/ranked"))

    for row in asked.toLocalIterator():
        if block and size + len(row["terms"]) > block_terms:
            finish()
            block, size = [], 0
        block.append((row["item_id"], [bytes(term) for term in row["terms"]]))
        size += len(row["terms"])
    if block:
        finish()
    if not found:
        return spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score bigint")
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents of the whole ``documents`` table for each item of ``benchmark``."""
    return rank_documents(
        spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
