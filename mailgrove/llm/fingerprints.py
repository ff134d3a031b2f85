"""Fingerprints of texts that can be updated: a vector per paragraph, summed modulo a power of two.

A text's fingerprint is the sum of its paragraphs' vectors, so paragraphs are inserted by adding
their vectors and deleted by subtracting them, in any order, without the rest of the text. Texts
with the same paragraphs have the same fingerprint, whatever their order.

The vector of a paragraph has two parts. The numbers of ``identity`` come from a hash of the whole
paragraph and tell different texts apart. Those of ``sketch`` add 1 or -1 for each run of words, by
the bits of its hash. The product of two sketches is, on average, the number of runs that the texts
share, which gives their likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgrove.llm import shingles
from mailgrove.plans.tables import table_path
from mailgrove.session import new_output_dir, ship_package
from mailgrove.sinks import write_table

#: Numbers of 32 bits in each part; all sums are modulo 2**32.
IDENTITY, SKETCH = 8, 64
#: Consecutive words that the sketch counts together.
SHINGLE_WORDS = 5
_FIELDS = "struct<identity:array<int>,sketch:array<int>>"


@dataclass(frozen=True)
class Prints:
    """Fingerprints of several texts, a row each; they are added and subtracted text by text."""

    identity: np.ndarray
    sketch: np.ndarray

    def __add__(self, other: Prints) -> Prints:
        return Prints(self.identity + other.identity, self.sketch + other.sketch)

    def __sub__(self, other: Prints) -> Prints:
        return Prints(self.identity - other.identity, self.sketch - other.sketch)

    def likeness(self, other: Prints) -> np.ndarray:
        """Twice the shared runs of words over the runs of both texts, about; 1 for equal fingerprints."""
        a, b = self.sketch.view(np.int32).astype(float), other.sketch.view(np.int32).astype(float)
        sizes = (a * a).sum(1) + (b * b).sum(1)
        near = np.clip(2 * (a * b).sum(1) / np.maximum(sizes, 1), 0, 1)
        same = (self.identity == other.identity).all(1) & (self.sketch == other.sketch).all(1)
        return np.where(same, 1.0, near)

    def to_arrow(self) -> pa.StructArray:
        lists = [pa.ListArray.from_arrays(
            np.arange(len(part) + 1, dtype=np.int32) * part.shape[1], pa.array(part.view(np.int32).ravel()))
            for part in (self.identity, self.sketch)]
        return pa.StructArray.from_arrays(lists, ["identity", "sketch"])


def _paragraph_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the rows ``bounds[i]:bounds[i + 1]`` for each i, modulo 2**32."""
    out = np.zeros((len(bounds) - 1, values.shape[1]), np.uint32)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        out[filled] = np.add.reduceat(values, bounds[filled], axis=0, dtype=np.uint32)
    return out


def fingerprint(texts: list[str]) -> Prints:
    """Fingerprints of whole texts; a paragraph is a line, and an empty text is one empty paragraph."""
    split = [text.split("\n") for text in texts]
    bounds = np.concatenate(([0], np.cumsum([len(p) for p in split]))).astype(np.int64)
    paragraphs = [p for lines in split for p in lines]
    digests = b"".join(
        hashlib.blake2b(p.encode("utf-8", "surrogatepass"), digest_size=4 * IDENTITY).digest() for p in paragraphs)
    identity = np.frombuffer(digests, "<u4").reshape(-1, IDENTITY)
    sketch = np.zeros((len(paragraphs), SKETCH), np.uint32)
    for first, run in shingles.chunks(paragraphs):
        hashes, ends = shingles.shingle_hashes(run, SHINGLE_WORDS)
        for low in range(0, len(run), 4096):
            part = ends[low : low + 4097]
            signs = np.unpackbits(shingles.mix(hashes[part[0] : part[-1]]).view(np.uint8)).reshape(-1, SKETCH)
            ones = _paragraph_sums(signs, part - part[0])
            sketch[first + low : first + low + len(part) - 1] = 2 * ones - np.diff(part).astype(np.uint32)[:, None]
    return Prints(_paragraph_sums(identity, bounds), _paragraph_sums(sketch, bounds))


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text or "" for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), fingerprint(texts).to_arrow()], ["id", "fingerprint"])


def fingerprints(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every row; a null text counts as empty, and null or repeated ids stay as they are."""
    ship_package(texts.sparkSession)
    kind = texts.schema[id_col].dataType.simpleString()
    return texts.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(
        _fingerprint_batches, f"id {kind}, fingerprint {_FIELDS}")


def _each(left: Column, right: Column, sign: int) -> Column:
    wrap = lambda x, y: ((x.cast("bigint") + sign * y.cast("bigint") + (1 << 31)) % (1 << 32) + (1 << 32)) % (1 << 32)
    add = lambda name: F.zip_with(left[name], right[name], lambda x, y: (wrap(x, y) - (1 << 31)).cast("int")).alias(name)
    return F.struct(add("identity"), add("sketch"))


def inserted(fingerprint: Column, paragraphs: Column) -> Column:
    """The fingerprint of a text after the paragraphs with the fingerprint ``paragraphs`` are inserted."""
    return _each(fingerprint, paragraphs, 1)


def deleted(fingerprint: Column, paragraphs: Column) -> Column:
    """The fingerprint of a text after the paragraphs with the fingerprint ``paragraphs`` are deleted."""
    return _each(fingerprint, paragraphs, -1)


def as_hex(fingerprint: Column) -> Column:
    """All numbers of a fingerprint as hexadecimal digits, eight for each."""
    numbers = F.concat(fingerprint["identity"], fingerprint["sketch"])
    return F.array_join(F.transform(numbers, lambda x: F.lpad(F.lower(F.hex(x.cast("bigint").bitwiseAND(0xFFFFFFFF))), 8, "0")), "")


def _edits(texts: list[str], following: list[str]) -> tuple[list[str], list[str], list[str]]:
    """Texts whose last quarter is replaced by the start of the next text, and the paragraphs that go and come."""
    edited, gone, new = [], [], []
    for text, after in zip(texts, following, strict=True):
        size = len(text) // 4
        cut = len(text) - size
        start = text.rfind("\n", 0, cut) + 1
        edited.append(text[:cut] + after[:size])
        gone.append(text[start:])
        new.append(edited[-1][start:])
    return edited, gone, new


def _describe(ids: pa.Array, texts: list[str], own: Prints, following: list[str], after: Prints) -> list[pa.Array]:
    edited, gone, new = _edits(texts, following)
    changed = own - fingerprint(gone) + fingerprint(new)
    return [ids, pa.array([len(text) for text in texts], pa.int64()),
            pa.array([hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest() for text in edited], pa.string()),
            own.to_arrow(), changed.to_arrow(), pa.array(own.likeness(changed)), pa.array(own.likeness(after))]


_RESULT = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the next one of its partition; the first and the last text are also handed on."""
    kinds = [pa.int32(), pa.string(), pa.string()]
    waiting, part = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if part is None:
            part = batch.column(0)[0].as_py()
            first = batch.column(2)[0].as_py() or ""
        ids = batch.column(1)
        texts = [text or "" for text in batch.column(2).to_pylist()]
        if waiting is not None:
            ids, texts = pa.concat_arrays([waiting[0], ids]), [waiting[1], *texts]
        prints = fingerprint(texts)
        here = Prints(prints.identity[:-1], prints.sketch[:-1])
        after = Prints(prints.identity[1:], prints.sketch[1:])
        done = _describe(ids[:-1], texts[:-1], here, texts[1:], after)
        yield pa.RecordBatch.from_arrays(
            done + [pa.nulls(len(texts) - 1, kind) for kind in kinds], [*_RESULT, "part", "first", "last"])
        waiting = ids[-1:], texts[-1]
    if part is not None:
        own = fingerprint([waiting[1]])
        described = _describe(waiting[0], [waiting[1]], own, [""], own)
        yield pa.RecordBatch.from_arrays(
            described + [pa.array([x], kind) for x, kind in zip((part, first, waiting[1]), kinds, strict=True)],
            [*_RESULT, "part", "first", "last"])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, following = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        yield pa.RecordBatch.from_arrays(
            _describe(batch.column(0), texts, fingerprint(texts), following, fingerprint(following)), _RESULT)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text), and what it becomes when its last quarter is overwritten.

    The last quarter of a text's characters, rounded down, is replaced by the first as many, or all,
    of the next text in ascending order of doc_id; the first text follows the last. The fingerprint
    of the edited text comes from that of the text, by deleting and inserting the paragraphs that
    change. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next: the likeness of the text to its edited text and to the next one, from the fingerprints
    alone. A null text counts as empty. Rows with the same id go by their text; those without one come first.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint {_FIELDS}, "
              f"edited_fingerprint {_FIELDS}, near_edited double, near_next double")
    in_order = docs.select("doc_id", F.col("text").cast("string").alias("text")).repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text").select(F.spark_partition_id().alias("part"), "doc_id", "text")
    found = write_table(in_order.mapInArrow(_in_order, schema + ", part int, first string, last string"),
                        new_output_dir(spark, "fingerprints"))
    # The last text of each partition is followed by the first of the next one that has any.
    parts = sorted(row["part"] for row in found.where("part is not null").select("part").toLocalIterator())
    after = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1], strict=True)), "part int, next_part int")
    edges = found.where("part is not null")
    last = edges.select("doc_id", "part", "last").join(after, "part").join(
        edges.select(F.col("part").alias("next_part"), "first"), "next_part").select("doc_id", "last", "first")
    return found.where("part is null").select(_RESULT).union(last.mapInArrow(_pairs, schema))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table and of its edited texts, as hexadecimal digits."""
    found = edited_fingerprints(spark.read.parquet(table_path(data_dir, "documents")))
    return found.withColumn("fingerprint", as_hex(F.col("fingerprint"))).withColumn(
        "edited_fingerprint", as_hex(F.col("edited_fingerprint")))
