"""Pack pieces of documents into as few fixed-size sequences as possible.

The packer is a grouping genetic algorithm: a solution is a set of bins, and a child takes
whole well-filled bins from one parent, keeps those of the other parent that share no piece
with them, and best-fits the pieces that this displaces. Pieces are dealt at random into
blocks of bounded size. Each block evolves on several islands, which are rows that Spark
spreads over the cluster; between epochs every island passes its best solution on to the next.
A block is finished when its number of bins is the least that its total length allows.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgrove.llm.token_pieces import token_pieces
from mailgrove.plans.tables import table_path
from mailgrove.session import new_output_dir, ship_package
from mailgrove.sinks import write_table

#: Pieces in a block, about.
BLOCK_PIECES = 2000
ISLANDS = 3
EPOCHS = 3
GENERATIONS = 12
POPULATION = 4
#: Sequences filled less than this are opened again and packed together with those of other blocks.
WELL_FILLED = 0.97

Bins = list[list[int]]


def best_fit(pieces: list[int], lengths: list[int], bins: Bins, capacity: int) -> Bins:
    """Put each piece, longest first, into the bin that it leaves the least room in."""
    room = sorted((capacity - sum(lengths[i] for i in b), k) for k, b in enumerate(bins))
    for piece in sorted(pieces, key=lengths.__getitem__, reverse=True):
        at = bisect_left(room, (lengths[piece], -1))
        left, k = room.pop(at) if at < len(room) else (capacity, len(bins))
        if k == len(bins):
            bins.append([])
        bins[k].append(piece)
        insort(room, (left - lengths[piece], k))
    return bins


def cross(one: Bins, other: Bins, lengths: list[int], capacity: int, random: np.random.Generator) -> Bins:
    """A child with about half of ``other``'s well-filled bins and what fits of ``one``."""
    injected = [list(b) for b in other if sum(lengths[i] for i in b) >= 0.99 * capacity and random.random() < 0.5]
    taken = {i for b in injected for i in b}
    kept, displaced = [], []
    for b in one:
        if taken.isdisjoint(b):
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in taken]
    # A few of the emptiest bins are opened too, so that their pieces can find a better place.
    kept.sort(key=lambda b: sum(lengths[i] for i in b), reverse=True)
    for b in kept[len(kept) - 3 :]:
        displaced += b
    return best_fit(displaced, lengths, injected + kept[: max(0, len(kept) - 3)], capacity)


def _fitness(bins: Bins, lengths: list[int]) -> tuple[int, int]:
    """Fewer bins are better, then emptiness gathered in few of them."""
    return len(bins), -sum(sum(lengths[i] for i in b) ** 2 for b in bins)


def evolve(lengths: list[int], guests: list[Bins], capacity: int, seed: int, generations: int) -> Bins:
    """The best packing of these pieces that an island finds, starting from its guests."""
    random, least = np.random.default_rng(seed), -(-sum(lengths) // capacity)
    population = list(guests) or [best_fit(list(range(len(lengths))), lengths, [], capacity)]
    while len(population) < POPULATION and min(map(len, population)) > least:
        some = random.permutation(len(lengths))[: len(lengths) // 4].tolist()
        rest = np.setdiff1d(np.arange(len(lengths)), some).tolist()
        population.append(best_fit(rest, lengths, best_fit(some, lengths, [], capacity), capacity))
    for _ in range(generations):
        population.sort(key=lambda bins: _fitness(bins, lengths))
        if len(population[0]) <= least:
            break
        one, other = random.choice(len(population), 2, replace=False)
        population[-1] = cross(population[one], population[other], lengths, capacity, random)
    return min(population, key=lambda bins: _fitness(bins, lengths))


def _as_bins(numbers: np.ndarray) -> Bins:
    order = np.argsort(numbers, kind="stable")
    return [x.tolist() for x in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)]


def _epoch(capacity: int, epoch: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.itertuples(index=False):
                lengths = [int(x) for x in row.lengths]
                bins = evolve(lengths, [_as_bins(np.asarray(g)) for g in row.guests], capacity,
                              (row.block * ISLANDS + row.island) * EPOCHS + epoch, GENERATIONS)
                place = np.zeros(len(lengths), int)
                for k, b in enumerate(bins):
                    place[b] = k
                rows.append((row.block, row.island, place.tolist(), len(bins), -(-sum(lengths) // capacity)))
            yield pd.DataFrame(rows, columns=["block", "island", "bins", "used", "least"])
    return run


def _pack_blocks(pieces: DataFrame, capacity: int, folder: str) -> DataFrame:
    """``pieces`` (item, length) with the block and the bin of each."""
    blocks = max(1, -(-pieces.count() // BLOCK_PIECES))
    dealt = write_table(
        pieces.withColumn("block", F.pmod(F.xxhash64("item", "length"), F.lit(blocks)))
        .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("length", "item"))).alias("pieces")),
        f"{folder}/blocks")
    islands = dealt.select("block", F.col("pieces.length").alias("lengths"),
                           F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    guests = islands.select("block", "island", F.array().cast("array<array<bigint>>").alias("guests"))
    best = None
    for epoch in range(EPOCHS):
        state = write_table(
            islands.join(guests, ["block", "island"]).repartition("block", "island").mapInPandas(
                _epoch(capacity, epoch), "block bigint, island int, bins array<bigint>, used bigint, least bigint"),
            f"{folder}/epoch-{epoch}")
        best = state if best is None else best.union(state)
        open_blocks = state.groupBy("block").agg(F.min(F.col("used") - F.col("least")).alias("over")).where("over > 0")
        if epoch == EPOCHS - 1 or open_blocks.isEmpty():
            break
        moved = state.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"),
                             F.col("bins").alias("guest"))
        guests = state.join(moved, ["block", "island"]).join(open_blocks, "block", "left_semi").select(
            "block", "island", F.array("bins", "guest").alias("guests"))
    chosen = best.groupBy("block").agg(F.min_by("bins", F.struct("used", "island")).alias("bins"))
    return dealt.join(chosen, "block").select(
        "block", F.inline(F.arrays_zip(F.col("pieces.item").alias("item"), F.col("pieces.length").alias("length"),
                                       F.col("bins").alias("bin"))))


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each sequence holds at most ``capacity``.

    ``pieces`` needs a column ``length`` (1 to ``capacity``); its other columns are carried
    along, so they should be narrow; old columns with the names of the new ones are replaced. Pieces lie in their sequence without gaps from offset
    0. Repeated rows are packed as often as they occur. Sequence numbers have gaps.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    pieces = pieces.drop("sequence_id", "offset")
    folder = new_output_dir(spark, "packing")
    items = pieces.select(F.struct(*pieces.columns).alias("item"), F.col("length").cast("bigint").alias("length"))
    packed = write_table(
        _pack_blocks(items.where(F.col("length") < capacity), capacity, folder), f"{folder}/packed")
    fill = packed.groupBy("block", "bin").agg((F.sum("length") < WELL_FILLED * capacity).alias("again"))
    marked = write_table(packed.join(fill, ["block", "bin"]), f"{folder}/marked")
    again = _pack_blocks(marked.where("again").select("item", "length"), capacity, f"{folder}/again")
    # Numbers of three kinds: sequences of the first packing, of the second, and of single full pieces.
    number = F.col("block") * (1 << 31) + F.col("bin")
    placed = marked.where("not again").select("item", "length", (number * 3).alias("sequence_id")).union(
        again.select("item", "length", (number * 3 + 1).alias("sequence_id")))
    rows = placed.groupBy("sequence_id").agg(F.collect_list(F.struct("length", "item")).alias("parts")).select(
        "sequence_id", F.posexplode("parts").alias("at", "part"), F.col("parts.length").alias("lengths")).select(
        "part.item.*", "sequence_id",
        F.aggregate(F.slice("lengths", 1, F.col("at")), F.lit(0).cast("bigint"), lambda a, x: a + x).alias("offset"))
    full = items.where(F.col("length") >= capacity).select(
        "item.*", (F.monotonically_increasing_id() * 3 + 2).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    return rows.union(full)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """Cut and pack the documents (doc_id, text): one row per piece with its place in a sequence."""
    folder = new_output_dir(docs.sparkSession, "pieces")
    return pack_sequences(write_table(token_pieces(docs, tokenizer_path, capacity), folder), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table in sequences of 4096 tokens of the word-level BPE vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")), path)
