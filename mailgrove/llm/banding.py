"""Find texts with similar word shingles: MinHash banding, then exact Jaccard similarity.

Equal texts are first reduced to one representative, the copy with the least id. Its
MinHash signature is cut into bands, and representatives that agree in a whole band meet
in a bucket. Most bands belong to one text alone; only texts with a common one are moved, and
buckets with the same members are compared once. Every pair of a bucket is compared on its full shingle sets inside a task,
which returns sums and a spanning forest of the links, never the pairs themselves, so a
group of thousands of near copies gives rows in proportion to its members. A bucket of
more than ``BLOCK`` members is dealt out as pairs of blocks over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailgrove.llm import shingles
from mailgrove.llm.common_keys import KeyFilter, common_keys
from mailgrove.operators.components import connected_components
from mailgrove.session import new_output_dir, ship_package
from mailgrove.sinks import write_table

#: Members of a bucket that are compared with each other in one step.
BLOCK = 256


@dataclass(frozen=True)
class Similar:
    """What ``similar_texts`` finds: ``members`` (id, digest, words) for every text,
    ``copies`` (digest, first_id, copies) for every distinct text with words, and ``groups``
    (first_id, group_id, links) for those that have a similar distinct text."""

    members: DataFrame
    copies: DataFrame
    groups: DataFrame


def _signer(width: int, bands: int, rows: int, least_words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for first, run in shingles.chunks(texts):
                hashes, bounds = shingles.shingle_hashes(run, width)
                words = [text.split() for text in run]
                counts = np.array([len(w) for w in words])
                long = (counts >= least_words) & (counts > 0)
                keys = shingles.band_hashes(shingles.signatures(hashes, bounds, bands * rows), rows)[long]
                digests = [hashlib.md5(b" ".join(w), usedforsecurity=False).digest() if w else None for w in words]
                ends = np.concatenate(([0], np.cumsum(long * bands))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(first, len(run)), pa.array(digests, pa.binary()), pa.array(counts, pa.int64()),
                    pa.ListArray.from_arrays(ends, keys.ravel())], ["id", "digest", "words", "bands"])
    return sign


def _band_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    yield batch.column("bands").flatten().to_numpy()


def _id_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    yield batch.column("key").to_numpy()


def _with_common_bands(common: KeyFilter):
    def meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = batch.column("bands")
            keys = bands.flatten()
            held = common.holds(keys.to_numpy())
            before = np.concatenate(([0], np.cumsum(held)))
            ends = before[np.concatenate(([0], np.cumsum(bands.value_lengths().to_numpy())))]
            buckets = pa.ListArray.from_arrays(ends.astype(np.int32), keys.filter(pa.array(held)))
            yield pa.RecordBatch.from_arrays([*batch.columns, buckets], [*batch.schema.names, "buckets"]).filter(
                pa.array(np.diff(ends) > 0))
    return meeting


def _shingle_sets(width: int, wanted: KeyFilter):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.holds(batch.column("key").to_numpy())))
            for first, run in shingles.chunks(batch.column("text").to_pylist()):
                hashes, bounds = shingles.shingle_hashes(run, width)
                found = [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(run)), pa.array(found, pa.binary())], ["id", "grams"])
    return sets


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of these sets share."""
    if len(sets) == 2:
        shared = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([[len(sets[0]), shared], [shared, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = uses > 1
    place = np.cumsum(several) - 1
    keep = several[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(several.sum()), 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        total += has @ has.T
    return total.astype(np.int64)


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each member, the first member of its connected group."""
    label = np.arange(len(linked))
    while True:
        new = np.where(linked, label[None, :], len(label)).min(1)
        new = np.minimum(label, new)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(group: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Each member's links (copies of its partners) and the first member of its connected group.

    A pair that meets in several buckets is counted in that of its first common band.
    """
    sets = [np.frombuffer(x, np.uint64) for x in group["grams"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    shared = common_shingles(sets)
    linked = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
    np.fill_diagonal(linked, False)
    left, right = group["left"][0].as_py(), group["right"][0].as_py()
    if left != right:
        side = group["block"].to_numpy()
        linked &= side[:, None] != side[None, :]
    counted = linked.copy()
    keys = np.stack(group["bands"].to_numpy())
    for band in range(int(np.flatnonzero(keys[0] == group["bucket"][0].as_py())[0])):
        counted &= keys[:, None, band] != keys[None, :, band]
    return counted @ group["copies"].to_numpy(), _forest(linked)


def _comparer(similarity: float):
    keys = ("bucket", "left", "right")

    def results(group: pa.Table) -> pa.RecordBatch | None:
        links, label = _compare(group, similarity)
        keep = np.flatnonzero((links > 0) | (label != np.arange(len(label))))
        ids = group["id"].combine_chunks()
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(keep)), ids.take(pa.array(label[keep])), pa.array(links[keep], pa.int64())],
            ["id", "toward", "links"]) if len(keep) else None

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            named = [table[k].to_numpy() for k in keys]
            new = np.any([x[1:] != x[:-1] for x in named], axis=0)
            starts = np.concatenate(([0], np.flatnonzero(new) + 1))
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                if b - a > 1 and (out := results(table.slice(a, b - a))):
                    yield out
            rest = table.slice(starts[-1]) if len(table) else None
        if rest is not None and len(rest) > 1 and (out := results(rest)):
            yield out
    return compare


def similar_texts(
    texts: DataFrame, similarity: float, width: int, recall: float, most_hashes: int = 80, least_words: int = 1
) -> Similar:
    """Compare all texts of ``texts`` (id, text); ids are unique and of any type that Spark orders.

    Bands and rows are chosen so that a pair exactly at ``similarity`` meets with probability
    ``recall``; more similar pairs meet more surely. No found pair is below ``similarity``.
    Texts of fewer than ``least_words`` words are only compared as copies. Texts that differ only
    in case or white space are copies. A null or blank text has no
    shingles and is similar to nothing.
    """
    spark = texts.sparkSession
    ship_package(spark)
    bands, rows = shingles.choose_bands(similarity, recall, most_hashes)
    id_type = texts.schema["id"].dataType
    fields = T.StructType([T.StructField("id", id_type)])
    folder = new_output_dir(spark, "similar-texts")
    signed = write_table(texts.select("id", "text").mapInArrow(
        _signer(width, bands, rows, least_words),
        T.StructType(fields.fields + [
            T.StructField("digest", T.BinaryType()), T.StructField("words", T.LongType()),
            T.StructField("bands", T.ArrayType(T.LongType()))])), f"{folder}/signed")
    copies = write_table(
        signed.where("digest is not null").groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")), f"{folder}/copies")

    firsts = copies.select(F.col("first_id").alias("id"), "copies")
    common = common_keys(signed.select("id", "bands").join(firsts, "id").select("bands"), _band_keys)
    signed_bands = signed.select("id", "bands")
    candidates = write_table(
        signed_bands.mapInArrow(_with_common_bands(common), T.StructType(
            signed_bands.schema.fields + [T.StructField("buckets", T.ArrayType(T.LongType()))])).join(firsts, "id"),
        f"{folder}/candidates")
    keyed = candidates.select("id", "bands", F.explode("buckets").alias("bucket")).select(
        "id", "bucket", F.array_position("bands", F.col("bucket")).alias("band"))
    # Of buckets with the same members, the first band's is the one that counts their pairs.
    shared = keyed.groupBy("bucket").agg(
        F.min("band").alias("band"), F.count(F.lit(1)).alias("size"),
        F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("who")).where("size > 1").groupBy("size", "who").agg(
        F.min(F.struct("band", "bucket"))["bucket"].alias("bucket")).select(
        "bucket", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    meeting = write_table(keyed.join(shared, "bucket").select("id", "bucket", "blocks"), f"{folder}/meeting")
    key = F.xxhash64("id").alias("key")
    wanted = common_keys(meeting.select(key), _id_keys, least=1)
    sets = texts.select("id", "text", key).mapInArrow(
        _shingle_sets(width, wanted), T.StructType(fields.fields + [T.StructField("grams", T.BinaryType())]))
    dealt = (
        meeting.join(candidates.drop("buckets"), "id").join(sets, "id")
        .withColumn("block", F.pmod(F.xxhash64("id", "bucket"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
        .drop("blocks", "other")
    )
    found = write_table(
        dealt.repartition("bucket", "left", "right").sortWithinPartitions("bucket", "left", "right", "id")
        .mapInArrow(_comparer(similarity), T.StructType([
            T.StructField("id", id_type), T.StructField("toward", id_type), T.StructField("links", T.LongType())])),
        f"{folder}/links")
    components = connected_components(found, "id", "toward")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components.join(links, F.col("node") == F.col("id"), "left").select(
        F.col("node").alias("first_id"), F.col("component").alias("group_id"),
        F.coalesce("links", F.lit(0)).alias("links"))
    return Similar(signed.select("id", "digest", "words"), copies, groups)
