"""Language identification with bit-sliced Bloom filters of n-grams.

Training keeps each language's most frequent n-grams. They go into one table of language
bitmasks: every n-gram sets its language's bit at a few hashed slots, so ANDing the masks of
those slots returns, in one step, all languages that contain an n-gram. A text gets, per
language, the share of its n-grams with that language's bit. The share expected from false
positives alone is taken off, and the largest remaining share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailgrove.llm.shingles import chunks
from mailgrove.plans.tables import table_path
from mailgrove.session import ship_package

UNKNOWN = "und"
#: Bytes in an n-gram, and hashed slots that each n-gram occupies.
GRAM, SLOTS = 5, 3
#: The model is fitted on about this many documents of each language, and keeps this many n-grams.
TRAINING_DOCUMENTS, KEPT_GRAMS = 2000, 20_000
_ASCII_LETTERS = np.zeros(256, bool)
_ASCII_LETTERS[[*range(65, 91), *range(97, 123)]] = True
_LETTERS = _ASCII_LETTERS.copy()
_LETTERS[128:] = True


def ngrams(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of a run of texts as numbers, and the bounds of each text's.

    Whatever lies between two words counts as one space, as do the ends of the text, so
    that n-grams also tell how words begin and end.
    """
    data = np.frombuffer(b" " + b" ".join(run) + b" ", np.uint8)
    letters = _LETTERS[data]
    keep = letters.copy()
    keep[0] = True
    keep[1:] |= letters[:-1]
    ends = 1 + np.cumsum([len(x) + 1 for x in run])
    bounds = np.concatenate(([0], np.cumsum(keep)[ends - 1] - 1))
    data = np.where(letters, data, np.uint8(32))[keep].astype(np.uint64)
    grams = np.zeros(max(0, len(data) - GRAM + 1), np.uint64)
    for i in range(GRAM):
        grams = (grams << np.uint64(8)) | data[i : i + len(grams)]
    return grams, np.minimum(bounds, len(grams))


@dataclass(frozen=True)
class LanguageFilter:
    """``masks`` holds one byte per eight languages and slot; ``chance`` each language's false-positive rate."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    @staticmethod
    def build(grams: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(grams)
        most = max([len(g) for g in grams.values()] or [1])
        size = 1 << max(10, int(np.ceil(np.log2(most * 12))))
        masks = np.zeros(((len(languages) + 7) // 8, size), np.uint8)
        for k, language in enumerate(languages):
            for slot in slots_of(grams[language], size):
                masks[k // 8, slot] |= np.uint8(1 << k % 8)
        filled = np.array([np.mean(masks[k // 8] >> (k % 8) & 1) for k in range(len(languages))])
        return LanguageFilter(languages, masks, filled**SLOTS)

    def shares(self, run: list[bytes]) -> np.ndarray:
        """Per text and language, the corrected share of the text's n-grams that the language contains."""
        grams, bounds = ngrams(run)
        text = np.repeat(np.arange(len(run)), np.diff(bounds))
        grams = grams[: len(text)]
        slots = list(slots_of(grams, self.masks.shape[1]))
        hits = []
        for masks in self.masks:
            found = masks[slots[0]]
            for slot in slots[1:]:
                found = found & masks[slot]
            histogram = np.bincount(text * 256 + found, minlength=256 * len(run)).reshape(-1, 256)
            hits.append(histogram @ (np.arange(256)[:, None] >> np.arange(8) & 1))
        rate = np.hstack(hits)[:, : len(self.languages)] / np.maximum(np.diff(bounds), 1)[:, None]
        return np.clip((rate - self.chance) / (1 - self.chance), 0, 1)


def slots_of(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    mixed = grams * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    bits = int(size).bit_length() - 1
    for k in range(SLOTS):
        yield ((mixed >> np.uint64(64 - bits - k * 20)) & np.uint64(size - 1)).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), object)
        for first, run in chunks(batch.column(1).to_pylist()):
            grams, bounds = ngrams(run)
            of = np.repeat(languages[first : first + len(run)], np.diff(bounds))
            for language in set(of):
                found, uses = np.unique(grams[: len(of)][of == language], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(uses)],
                    ["lang", "gram", "uses"])


def fit_languages(
    labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, kept: int = KEPT_GRAMS
) -> LanguageFilter:
    """Learn from ``labelled`` (text, lang), of which rows with a null are left out.

    About ``documents`` different texts of each language are used, picked by a hash of the text, and
    the ``kept`` most frequent n-grams of each come to Spark's driver: the model's size
    depends on these two parameters and the number of languages, not on the table.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    sizes = rows.select("lang", "hash").distinct().groupBy("lang").count()
    chosen = rows.join(F.broadcast(sizes), "lang").where(
        F.pmod("hash", F.lit(1 << 20)) * F.col("count") < documents * float(1 << 20)).dropDuplicates(["lang", "hash"])
    counts = chosen.select("lang", "text").mapInArrow(_count_grams, "lang string, gram bigint, uses bigint").groupBy(
        "lang", "gram").agg(F.sum("uses").alias("uses"))
    order = Window.partitionBy("lang").orderBy(F.desc("uses"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept).groupBy("lang").agg(
        F.collect_list("gram").alias("grams"))
    return LanguageFilter.build({r.lang: np.array(r.grams, np.int64).view(np.uint64) for r in top.toLocalIterator()})


def identify_languages(
    docs: DataFrame, model: LanguageFilter, text_col: str = "text", keep_text: bool = False
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of these names.

    The text itself comes back only if ``keep_text`` is set.

    ``score`` is the corrected share of the text's n-grams that the predicted language
    contains, from 0 to 1. A null text, a text without letters, and any text when no
    language was learned get ``und`` and 0. Equal shares go to the first language by name.
    """
    ship_package(docs.sparkSession)
    others = [c for c in docs.columns if c not in (text_col, "lang_pred", "score")]
    returned = [*others, text_col] if keep_text else others

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages + [UNKNOWN], object)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            for first, run in chunks(texts):
                best, score = np.full(len(run), -1), np.zeros(len(run))
                if model.languages:
                    shares = model.shares(run)
                    best, score = shares.argmax(1), shares.max(1)
                for i, data in enumerate(run):
                    if not _ASCII_LETTERS[np.frombuffer(data[:200], np.uint8)].any() and not any(
                            map(str.isalpha, texts[first + i] or "")):
                        best[i], score[i] = -1, 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(first, len(run)) for i in range(len(returned))]
                    + [pa.array(names[best], pa.string()), pa.array(score)], [*returned, "lang_pred", "score"])

    schema = docs.select(*others, *[F.col(text_col).cast("string").alias(text_col)] * keep_text).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*others, F.col(text_col).cast("string").alias(text_col)).mapInArrow(predict, schema)


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, fixed by their id, from which nothing is learned."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return identify_languages(
        docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text"), model)
