"""Align the tokens that two tokenizers give the same text, and count which ids are linked.

Where a token of each tokenizer ends at the same byte, the text is cut; the tokens between two
cuts make a group, and all pairs of its tokens are linked. A stretch of a text gives a fragment:
the tokens up to its first cut, its closed groups and the tokens after its last cut. Fragments of
neighbouring stretches compose to that of both, in any grouping. So a very long text is dealt out
in byte ranges, and its fragments are composed pair by pair, and so on, in as many tasks.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from mailgrove.plans.tables import table_path
from mailgrove.session import new_output_dir, ship_package
from mailgrove.sinks import write_table

#: Texts of more bytes are dealt out in ranges of this size.
RANGE_BYTES = 1 << 16
#: Fragments that are composed in one step.
FAN_IN = 8
#: Linked pairs of the documents that meet their corpus counts in one task, about.
CHUNK_PAIRS = 1_000_000

# Neither tokenizer joins characters across a single space between two others that are not white space.
_BREAK = re.compile(r"(?<=\S) (?=\S)")
# How byte-level tokenizers split text before they merge bytes, and the Latin text on which all regex
# engines agree about that.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LATIN = re.compile("[\\t\\n\\r -~\\xa1-\\u024f]*")


def _byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others, in order, are the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def _spell(ids: np.ndarray, table: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> bytes:
    """The bytes of these ids, one after the other; ``table`` has those of all ids."""
    sizes = lengths[ids]
    ends = np.cumsum(sizes)
    return table[np.repeat(starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


class TokenizerPair:
    """A byte-level tokenizer file and a sentencepiece model, with the bytes that each id stands for.

    If the ids of the byte-level file follow the order of its merges, as is usual, Latin text goes
    through a faster encoder, which gives the same ids.
    """

    def __init__(self, bytes_path: str, pieces_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(bytes_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces_path)
        alphabet = _byte_alphabet()
        with open(bytes_path, encoding="utf-8") as file:
            given = json.load(file)
        special = {token["id"] for token in given["added_tokens"]}
        self.a_bytes = [
            b"" if n in special else bytes(alphabet[c] for c in self.a.id_to_token(n)) for n in range(self.a.get_vocab_size())]
        merges = [merge if isinstance(merge, str) else " ".join(merge) for merge in given["model"]["merges"]]
        order = [given["model"]["vocab"][merge.replace(" ", "", 1)] for merge in merges]
        self.fast = Encoding("bytes", pat_str=_WORDS, special_tokens={}, mergeable_ranks={
            token: n for n, token in enumerate(self.a_bytes) if token}) if order == sorted(order) else None
        pieces = map(self.b.id_to_piece, range(self.b.vocab_size()))
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(n) else piece.replace("▁", " ").encode()
            for n, piece in enumerate(pieces)]
        self.a_lengths = np.array([len(x) for x in self.a_bytes])
        self.b_lengths = np.array([len(x) for x in self.b_bytes])
        self.a_table, self.b_table = (np.frombuffer(b"".join(x), np.uint8) for x in (self.a_bytes, self.b_bytes))
        self.a_starts, self.b_starts = (np.cumsum(x) - x for x in (self.a_lengths, self.b_lengths))

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers for a space and the text; none if either's tokens don't spell that."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        try:
            spelled = f" {text}".encode()
        except UnicodeEncodeError:
            return none
        if not text:
            return none
        if self.fast and _LATIN.fullmatch(text):
            a = np.array(self.fast.encode_ordinary(f" {text}"), np.int64)
        else:
            a = np.array(self.a.encode(f" {text}", add_special_tokens=False).ids, np.int64)
        b = np.array(self.b.encode(text), np.int64)
        if _spell(a, self.a_table, self.a_starts, self.a_lengths) != spelled or _spell(
                b, self.b_table, self.b_starts, self.b_lengths) != spelled:
            return none
        return a, b


_loaded: dict[tuple[str, str], TokenizerPair] = {}


def tokenizer_pair(bytes_path: str, pieces_path: str) -> TokenizerPair:
    """The tokenizers of these files, loaded once in each worker process."""
    key = bytes_path, pieces_path
    if key not in _loaded:
        _loaded[key] = TokenizerPair(*key)
    return _loaded[key]


_NONE = np.zeros(0, np.int64)


class Fragment(NamedTuple):
    """What a stretch of a text knows about its groups; ``compose`` is associative, ``Fragment()`` its neutral element.

    ``head_a`` and ``head_b`` are the tokens up to the first cut, whose group may have begun before.
    ``a`` and ``b`` are those of the closed groups, ``sizes_a`` and ``sizes_b`` how many tokens each
    group has. ``tail_a`` and ``tail_b`` come after the last cut. Without any ``cut`` all is head.
    """

    cut: bool = False
    head_a: np.ndarray = _NONE
    head_b: np.ndarray = _NONE
    a: np.ndarray = _NONE
    b: np.ndarray = _NONE
    sizes_a: np.ndarray = _NONE
    sizes_b: np.ndarray = _NONE
    tail_a: np.ndarray = _NONE
    tail_b: np.ndarray = _NONE

    def compose(self, after: Fragment) -> Fragment:
        join = lambda *parts: np.concatenate(parts)
        if not self.cut:
            return Fragment(after.cut, join(self.head_a, after.head_a), join(self.head_b, after.head_b), after.a, after.b,
                            after.sizes_a, after.sizes_b, after.tail_a, after.tail_b)
        between_a, between_b = join(self.tail_a, after.head_a), join(self.tail_b, after.head_b)
        if not after.cut:
            return Fragment(True, self.head_a, self.head_b, self.a, self.b, self.sizes_a, self.sizes_b, between_a, between_b)
        return Fragment(
            True, self.head_a, self.head_b, join(self.a, between_a, after.a), join(self.b, between_b, after.b),
            join(self.sizes_a, [len(between_a)], after.sizes_a), join(self.sizes_b, [len(between_b)], after.sizes_b),
            after.tail_a, after.tail_b)


def fragment(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> Fragment:
    """The fragment of a stretch with these tokens, which end at these bytes of the text."""
    cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
    if not len(cuts):
        return Fragment(head_a=a, head_b=b)
    a_cuts, b_cuts = np.searchsorted(a_ends, cuts) + 1, np.searchsorted(b_ends, cuts) + 1
    (a0, a1), (b0, b1) = a_cuts[[0, -1]], b_cuts[[0, -1]]
    return Fragment(True, a[:a0], b[:b0], a[a0:a1], b[b0:b1], np.diff(a_cuts), np.diff(b_cuts), a[a1:], b[b1:])


def _whole(found: Fragment) -> Fragment:
    """A text's fragment with the first group closed, as nothing comes before it."""
    return Fragment(cut=True).compose(found) if found.cut else Fragment()


def _linked_pairs(a, b, sizes_a, sizes_b) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a id, b id, links) of the groups' tokens; pairs of very large groups are counted by distinct ids."""
    starts_a, starts_b = np.cumsum(sizes_a) - sizes_a, np.cumsum(sizes_b) - sizes_b
    links = sizes_a * sizes_b
    found = []
    for group in np.flatnonzero(links > 4096):
        in_a = np.unique(a[starts_a[group] : starts_a[group] + sizes_a[group]], return_counts=True)
        in_b = np.unique(b[starts_b[group] : starts_b[group] + sizes_b[group]], return_counts=True)
        found.append((np.repeat(in_a[0], len(in_b[0])), np.tile(in_b[0], len(in_a[0])), np.outer(in_a[1], in_b[1]).ravel()))
    small = links <= 4096
    sizes, across, links = sizes_a[small], sizes_b[small], links[small]
    group = np.repeat(np.arange(len(sizes)), links)
    at = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    found.append((a[starts_a[small][group] + at // across[group]], b[starts_b[small][group] + at % across[group]],
                  np.ones(len(group), np.int64)))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _group_text(found: Fragment, names: list[bytes]) -> bytes:
    """The groups as ``a1,a2|b1;a3|b2``; ``names`` has each id followed by ``,``, then all by ``|`` and all by ``;``."""
    groups = len(found.sizes_a)
    in_a, in_b = np.repeat(np.arange(groups), found.sizes_a), np.repeat(np.arange(groups), found.sizes_b)
    ends_a, ends_b = np.cumsum(found.sizes_a), np.cumsum(found.sizes_b)
    at_a = np.arange(len(found.a)) + (ends_b - found.sizes_b)[in_a]
    at_b = np.arange(len(found.b)) + ends_a[in_b]
    ids, marks = np.empty(len(at_a) + len(at_b), np.int64), np.zeros(len(at_a) + len(at_b), np.int64)
    ids[at_a], ids[at_b] = found.a, found.b
    marks[at_a[ends_a - 1]], marks[at_b[ends_b - 1]] = 1, 2
    return b"".join(map(names.__getitem__, (ids + marks * (len(names) // 3)).tolist()))[:-1]


_COUNTS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
_ALIGNED = f"doc_id {{kind}}, {_COUNTS}, chunk bigint, pairs array<bigint>, links array<bigint>"
_PARTS = ["head_a", "head_b", "a", "b", "sizes_a", "sizes_b", "tail_a", "tail_b"]
_FRAGMENT = "cut boolean, " + ", ".join(f"{name} array<bigint>" for name in _PARTS)


class _Documents:
    """Rows of aligned documents, in chunks of about ``CHUNK_PAIRS`` pairs that have numbers of their own."""

    def __init__(self, vocabularies: tuple[int, int]):
        self.pieces, self.pairs = vocabularies[1], 0
        self.names = [b"%d%c" % (n, mark) for mark in b",|;" for n in range(max(vocabularies))]
        self.chunk = TaskContext.get().partitionId() << 32

    def rows(self, ids: pa.Array, fragments: list[Fragment]) -> pa.RecordBatch:
        out = []
        for found in map(_whole, fragments):
            a, b, links = _linked_pairs(found.a, found.b, found.sizes_a, found.sizes_b)
            pairs, which = np.unique(a * self.pieces + b, return_inverse=True)
            text = _group_text(found, self.names) if len(found.a) else b""
            out.append((len(found.a), len(found.b), len(found.sizes_a), links.sum(), hashlib.sha256(text).hexdigest() if text else "",
                        self.chunk, pairs, np.bincount(which, links, len(pairs)).astype(np.int64)))
            self.pairs += len(pairs)
            if self.pairs > CHUNK_PAIRS:
                self.chunk, self.pairs = self.chunk + 1, 0
        kinds = [pa.int64()] * 4 + [pa.string(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        columns = zip(*out, strict=True) if out else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays(
            [ids, *(pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True))],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "chunk", "pairs", "links"])


def _aligner(paths: tuple[str, str]):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizer_pair(*paths)
        documents = _Documents((len(tokenizers.a_bytes), len(tokenizers.b_bytes)))
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                tokens = [tokenizers.tokens(text.as_py() or "") for text in part.column(1)]
                yield documents.rows(part.column(0), [
                    fragment(a, b, np.cumsum(tokenizers.a_lengths[a]), np.cumsum(tokenizers.b_lengths[b])) for a, b in tokens])
    return align


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Cut a text into ranges of ``size`` bytes: (window, from, to), in bytes of a space and the window.

    Tokens belong to the range in which they end. The window reaches to the nearest spaces that no token
    crosses, so that tokens at its ends are those of the whole text. Bounds inside a word longer than
    ``size`` are left out.
    """
    starts = [0, *(match.end() for match in _BREAK.finditer(text))]
    sizes = [len(text[a : b - 1].encode("utf-8", "surrogatepass")) + 1 for a, b in zip(starts, [*starts[1:], len(text) + 1], strict=True)]
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    total = int(offsets[-1])
    holder = lambda bound: int(np.searchsorted(offsets, bound, "right")) - 1
    bounds = [0, *(bound for bound in range(size, total, size) if sizes[holder(bound)] <= size), total]
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        first, last = holder(low), holder(high - 1)
        end = starts[last + 1] - 1 if last + 1 < len(starts) else len(text)
        yield text[starts[first] : end], low - int(offsets[first]), high - int(offsets[first])


def _cutter(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, text in enumerate(batch.column(2)):
                windows, low, high = zip(*byte_ranges(text.as_py(), size), strict=True)
                row = pa.array([n] * len(windows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(range(len(windows)), pa.int64()),
                     pa.array(windows), pa.array(low, pa.int64()), pa.array(high, pa.int64())],
                    ["row", "doc_id", "at", "window", "low", "high"])
    return cut


def _fragment_columns(found: list[Fragment]) -> list[pa.Array]:
    return [pa.array([f.cut for f in found], pa.bool_()),
            *(pa.array([getattr(f, name) for f in found], pa.list_(pa.int64())) for name in _PARTS)]


def _read_fragments(batch: pa.RecordBatch | pa.Table) -> list[Fragment]:
    lists = [[np.asarray(x.values, np.int64) for x in batch.column(name)] for name in _PARTS]
    return [Fragment(cut, *parts) for cut, *parts in zip(batch.column("cut").to_pylist(), *lists, strict=True)]


def _range_aligner(paths: tuple[str, str]):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizer_pair(*paths)
        for batch in batches:
            found, spelled = [], []
            for window, low, high in zip(*(batch.column(c).to_pylist() for c in ("window", "low", "high")), strict=True):
                a, b = tokenizers.tokens(window)
                spelled.append(len(a) > 0)
                a_ends, b_ends = np.cumsum(tokenizers.a_lengths[a]), np.cumsum(tokenizers.b_lengths[b])
                of_a, of_b = (a_ends > low) & (a_ends <= high), (b_ends > low) & (b_ends <= high)
                found.append(fragment(a[of_a], b[of_b], a_ends[of_a], b_ends[of_b]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "at")), pa.array(spelled), *_fragment_columns(found)],
                ["row", "doc_id", "at", "spelled", "cut", *_PARTS])
    return align


def _compose(group: pa.Table) -> pa.Table:
    group = group.sort_by("at")
    total = Fragment()
    for found in _read_fragments(group):
        total = total.compose(found)
    first = group.slice(0, 1)
    return pa.table([first["row"], first["doc_id"], pa.array([first["at"][0].as_py() // FAN_IN]),
                     pa.array([all(group["spelled"].to_pylist())]), *_fragment_columns([total])],
                    names=["row", "doc_id", "at", "spelled", "cut", *_PARTS])


def _finisher(vocabularies: tuple[int, int]):
    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _Documents(vocabularies)
        for batch in batches:
            found = [f if ok else Fragment() for f, ok in zip(
                _read_fragments(batch), batch.column("spelled").to_pylist(), strict=True)]
            yield documents.rows(batch.column("doc_id"), found)
    return finish


def _align_long(
    texts: DataFrame, paths: tuple[str, str], vocabularies: tuple[int, int], size: int, kind: str, folder: str,
) -> DataFrame:
    """Align texts range by range, and compose the fragments of each text in rounds of ``FAN_IN``."""
    ranges = write_table(texts.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", "text").mapInArrow(
        _cutter(size), f"row bigint, doc_id {kind}, at bigint, window string, low bigint, high bigint"), f"{folder}/ranges")
    schema = f"row bigint, doc_id {kind}, at bigint, spelled boolean, {_FRAGMENT}"
    found = ranges.repartition("row", "at").mapInArrow(_range_aligner(paths), schema)
    most = (ranges.agg(F.max("at")).first()[0] or 0) + 1
    while most > 1:
        found = found.groupBy("row", F.expr(f"at div {FAN_IN}").alias("next")).applyInArrow(_compose, schema)
        most = -(-most // FAN_IN)
    return found.mapInArrow(_finisher(vocabularies), _ALIGNED.format(kind=kind))


def _look_up(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the corpus counts of each document's pairs."""
    documents = documents.combine_chunks()
    order = np.argsort(counts["pair"].to_numpy())
    known, in_docs, best = (counts[c].to_numpy()[order] for c in ("pair", "in_docs", "best"))
    pairs, links = (documents[c].combine_chunks() for c in ("pairs", "links"))
    row = np.repeat(np.arange(len(documents)), pairs.value_lengths().to_numpy())
    at = np.searchsorted(known, pairs.flatten().to_numpy())
    links = links.flatten().to_numpy()
    n_best, count_sum = np.zeros(len(documents), np.int64), np.zeros(len(documents), np.int64)
    np.add.at(n_best, row, links * best[at])
    np.add.at(count_sum, row, links * in_docs[at])
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    return pa.table([*(documents[c] for c in names), pa.array(n_best), pa.array(count_sum), documents["groups_sha256"]],
                    names=[*names, "n_best", "count_sum", "groups_sha256"])


@dataclass(frozen=True)
class Alignment:
    """``documents`` has a row per document, ``pairs`` (a_id, b_id, in_docs, best) a row per pair of linked ids."""

    documents: DataFrame
    pairs: DataFrame


def align_tokens(docs: DataFrame, bytes_path: str, pieces_path: str, range_bytes: int = RANGE_BYTES) -> Alignment:
    """Align the tokens of every text of ``docs`` (doc_id, text) under two tokenizers.

    ``bytes_path`` names a byte-level tokenizer file, which gets a space before each text, and
    ``pieces_path`` a sentencepiece model, which adds that space itself. ``in_docs`` of a pair of ids
    is the number of documents that link them, and ``best`` marks the most frequent pairs of each a_id.
    Per document: doc_id, n_a and n_b tokens, n_groups, n_links, n_best (links of best pairs), count_sum
    (``in_docs`` over all links) and groups_sha256 (of ``a1,a2|b1;a3|b2`` with the ids of each group).
    Texts that are null, empty or not spelled exactly by both tokenizers have no tokens: zeros and an
    empty string. Null ids stay, and rows that repeat an id are documents of their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder, paths = new_output_dir(spark, "token-alignment"), (bytes_path, pieces_path)
    words, pieces = Tokenizer.from_file(bytes_path).get_vocab_size(), SentencePieceProcessor(model_file=pieces_path).vocab_size()
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    is_long = F.coalesce(F.octet_length("text") >= range_bytes, F.lit(False))
    aligned = texts.where(~is_long).mapInArrow(_aligner(paths), _ALIGNED.format(kind=kind)).withColumn("long", F.lit(False)).union(
        _align_long(texts.where(is_long), paths, (words, pieces), range_bytes, kind, folder).withColumn("long", F.lit(True)))
    aligned = write_table(aligned, f"{folder}/aligned")

    # Each chunk looks up the counts of the pairs it has, once for all its documents.
    used = write_table(aligned.select("chunk", "long", F.explode("pairs").alias("pair")).groupBy("chunk", "long", "pair").agg(
        F.count(F.lit(1)).alias("in_docs")), f"{folder}/used")
    counted = used.groupBy("pair").agg(F.sum("in_docs").alias("in_docs")).withColumn("a_id", F.expr(f"pair div {pieces}"))
    highest = counted.groupBy("a_id").agg(F.max("in_docs").alias("highest"))
    counts = write_table(counted.join(highest, "a_id").select("a_id", "pair", "in_docs", (F.col("in_docs") == F.col("highest")).alias("best")),
                         f"{folder}/counts")
    known = used.select("chunk", "long", "pair").join(counts.select("pair", "in_docs", F.col("best").cast("int").alias("best")), "pair")
    documents = aligned.groupBy("chunk", "long").cogroup(known.groupBy("chunk", "long")).applyInArrow(
        _look_up, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                  "count_sum bigint, groups_sha256 string")
    return Alignment(documents, counts.select("a_id", F.expr(f"pair % {pieces}").alias("b_id"), "in_docs", "best"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of the whole ``documents`` table."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(table_path(data_dir, "documents")), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model")).documents
