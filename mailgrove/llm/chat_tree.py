"""Lay out conversations as a prefix tree, so that turns which several of them share occur once.

Every turn is formatted by a template. Distinct conversations are sorted so that those with
the same first turns are neighbours, which is the depth-first order of the tree: each one adds
a segment with the turns that none before it has, right after the segments before it. A segment
has the position that its first character takes in its conversation, and the intervals of the
layout that its conversation's earlier turns lie in. A model that attends to these intervals and
to the segment's own earlier characters sees each conversation as if it stood alone.

Positions and intervals count code points, which any tokenizer's offsets can be mapped to.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailgrove.session import new_output_dir, ship_package
from mailgrove.sinks import write_table

START, END = "<|im_start|>", "<|im_end|>\n"
#: The role whose texts are learned.
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    r"""``text`` without ``<|``, which only the template writes: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


@dataclass(frozen=True)
class ChatTree:
    """``segments`` (segment, offset, position, text, loss, ancestors) and ``members`` (conv_id, segment).

    ``loss`` has the intervals of ``text`` to learn. ``ancestors`` has, in order, the interval
    of the layout that holds each earlier turn, with the segment it belongs to.
    """

    segments: DataFrame
    members: DataFrame


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, turns in zip(batch.column(0), batch.column(1), strict=True):
            key, keys, texts, learned = b"", [], [], []
            for turn in turns.as_py():
                role, text = escape(turn["role"]), escape(turn["text"])
                texts.append(f"{START}{role}\n{text}{END}")
                learned.append(len(text) if turn["role"] == LEARNED_ROLE else -1)
                key = hashlib.sha256(key + texts[-1].encode("utf-8", "replace")).digest()[:16]
                keys.append(key)
            rows.append((conv_id.as_py(), key, keys, texts, [len(t) for t in texts], learned))
        if rows:
            kinds = [batch.schema.field(0).type, pa.binary(), pa.list_(pa.binary()), pa.list_(pa.string()),
                     pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                             ["conv_id", "path", "keys", "texts", "lengths", "learned"])


def _numbered(rows: DataFrame, size: str, order: list[str], name: str) -> DataFrame:
    """``rows`` (with ``part``) plus the total of ``size`` over all rows before, in order of ``part`` and ``order``."""
    sums = {r.part: r.total for r in rows.groupBy("part").agg(F.sum(size).alias("total")).toLocalIterator()}
    before, bases = 0, []
    for part in sorted(sums):
        bases += [F.lit(part), F.lit(before).cast("bigint")]
        before += sums[part]
    if not bases:
        return rows.withColumn(name, F.lit(0).cast("bigint"))
    earlier = F.sum(size).over(Window.partitionBy("part").orderBy(*order)) - F.col(size)
    return rows.withColumn(name, F.create_map(*bases)[F.col("part")] + earlier)


def _intervals(start: Column, lengths: Column) -> Column:
    return F.struct(start.alias("start"), (start + lengths).alias("end"))


def merge_conversations(turns: DataFrame) -> ChatTree:
    """The prefix tree of ``turns`` (conv_id, turn, role, text).

    Turns follow the numbers in ``turn``, equal ones the role and the text, and those without a
    number come first. A null role or text counts as empty. Rows without conv_id are left out.
    """
    spark = turns.sparkSession
    ship_package(spark)
    folder = new_output_dir(spark, "chat-tree")
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    formatted = write_table(
        turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
        .mapInArrow(_format, f"conv_id {kind}, path binary, keys array<binary>, texts array<string>, "
                             "lengths array<bigint>, learned array<bigint>"), f"{folder}/formatted")
    firsts = formatted.groupBy("path").agg(F.min("conv_id").alias("conv_id"))
    distinct = write_table(
        formatted.join(firsts.select("conv_id"), "conv_id", "left_semi").repartitionByRange("keys")
        .withColumn("part", F.spark_partition_id()), f"{folder}/distinct")
    ordered = write_table(
        _numbered(distinct.withColumn("one", F.lit(1).cast("bigint")), "one", ["keys"], "segment").drop("one"), f"{folder}/ordered")

    turn = F.arrays_zip("keys", "lengths")
    nodes = ordered.select("segment", "part", F.posexplode(turn).alias("depth", "t")).select(
        "segment", "part", "depth", F.col("t.keys").alias("key"), F.col("t.lengths").alias("length"))
    # A turn belongs to the first conversation in order that has it after the same turns.
    owned = nodes.groupBy("key").agg(F.min(F.struct("segment", "part", "depth", "length")).alias("n")).select("key", "n.*")
    sizes = write_table(owned.groupBy("segment", "part").agg(
        F.min("depth").alias("shared"), F.sum("length").alias("size")), f"{folder}/sizes")
    offsets = write_table(_numbered(sizes, "size", ["segment"], "offset"), f"{folder}/offsets")
    within = F.sum("length").over(Window.partitionBy("segment").orderBy("depth")) - F.col("length")
    placed = owned.withColumn("within", within).join(offsets.select("segment", "offset"), "segment").select(
        "key", F.struct("depth", "segment", (F.col("offset") + F.col("within")).alias("start"),
                        (F.col("offset") + F.col("within") + F.col("length")).alias("end")).alias("turn"))
    earlier = nodes.join(offsets.select("segment", "shared"), "segment").where("depth < shared").select("segment", "key")
    ancestors = earlier.join(placed, "key").groupBy("segment").agg(F.sort_array(F.collect_list("turn")).alias("found")).select(
        "segment", F.transform("found", lambda t: F.struct(t["segment"].alias("segment"), t["start"].alias("start"),
                                                           t["end"].alias("end"))).alias("ancestors"))
    total = lambda lengths: F.aggregate(lengths, F.lit(0).cast("bigint"), lambda a, x: a + x)
    new = lambda column: F.slice(column, F.col("shared") + 1, F.size(column))
    parts = F.posexplode_outer(F.arrays_zip(new("lengths").alias("length"), new("learned").alias("learned")))
    ends = F.sum("length").over(Window.partitionBy("segment").orderBy("at"))
    cut = ordered.join(offsets.select("segment", "shared", "offset"), "segment")
    start = F.col("end") - len(END) - F.col("learned")
    loss = cut.select("segment", parts.alias("at", "t")).select("segment", "at", "t.*").withColumn("end", ends).where(
        "learned >= 0").groupBy("segment").agg(F.sort_array(F.collect_list(_intervals(start, F.col("learned")))).alias("loss"))
    segments = cut.select(
        "segment", "offset", total(F.slice("lengths", F.lit(1), F.col("shared"))).alias("position"),
        F.array_join(new("texts"), "").alias("text")).join(loss, "segment", "left").join(ancestors, "segment", "left")
    members = formatted.select("conv_id", "path").join(ordered.select("path", "segment"), "path").select("conv_id", "segment")
    return ChatTree(write_table(segments, f"{folder}/segments"), members)


def read_conversations(tree: ChatTree) -> DataFrame:
    """Every distinct conversation of the layout: segment, ``formatted`` text and ``learned``.

    ``learned`` has the texts under the loss mask, each unescaped on its own: what ends one text and begins
    the next may look like an escape.
    """
    own = tree.segments.select(
        "segment", F.col("segment").alias("source"), F.col("offset").alias("start"),
        (F.col("offset") + F.length("text")).alias("end"), F.col("position").alias("at"))
    ancestors = tree.segments.select("segment", F.posexplode("ancestors").alias("at", "a")).select(
        "segment", F.col("a.segment").alias("source"), "a.start", "a.end", (F.col("at") - (1 << 40)).alias("at"))
    source = tree.segments.select(F.col("segment").alias("source"), "offset", "text", "loss")
    low, high = F.col("start") - F.col("offset"), F.col("end") - F.col("offset")
    within = F.filter(F.coalesce("loss", F.array().cast("array<struct<start:bigint,end:bigint>>")),
                      lambda x: (x["start"] >= low) & (x["end"] <= high))
    cut = lambda a, b: F.substring(F.col("text"), (a + 1).cast("int"), (b - a).cast("int"))
    pieces = ancestors.union(own).join(source, "source").select("segment", F.struct(
        "at", cut(low, high).alias("text"),
        F.array_join(F.transform(within, lambda x: unescape(cut(x["start"], x["end"]))), "").alias("learned")).alias("piece"))
    return pieces.groupBy("segment").agg(F.sort_array(F.collect_list("piece")).alias("pieces")).select(
        "segment", F.array_join("pieces.text", "").alias("formatted"), F.array_join("pieces.learned", "").alias("learned"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Merge the conversations of ``turns``, read each back from the tree, and describe what comes out.

    Per conversation: conv_id, n_turns, turns_sha256 (of role, line end, text, line end per
    turn), loss_chars and loss_sha256 (of the unescaped texts to learn) and formatted_chars.
    """
    tree = merge_conversations(turns)
    plain = F.replace(F.replace("formatted", F.lit(START), F.lit("")), F.lit(END), F.lit("\n"))
    read = read_conversations(tree).select(
        "segment", (F.size(F.split("formatted", re.escape(START).replace("<", "\\x3c"))) - 1).cast("bigint").alias("n_turns"),
        F.sha2(unescape(plain), 256).alias("turns_sha256"), F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars"))
    return tree.members.join(read, "segment").drop("segment")
