"""Token ids of whole texts, cut into pieces that fit a sequence."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from mailgrove.session import ship_package

#: Strings whose ids a worker keeps; the memory starts anew beyond this many.
REMEMBERED_STRINGS = 800_000

# Texts of these characters only (Latin letters, digits, punctuation, plain white space) split
# into the same words here as in the tokenizer file; any other text goes to the tokenizer whole.
_PLAIN = re.compile("[\\t\\n\\r -~¡-±´-¸º»¿-įı-ž]*")
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")


class _Ids(dict):
    """Token ids of strings without white space, as bytes; each is encoded when it is first asked for."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode

    def __missing__(self, string: str) -> bytes:
        words = _WORDS.findall(string)
        self[string] = ids = (
            b"".join(map(self.__getitem__, words)) if len(words) > 1 else array("I", self.encode(string)).tobytes())
        return ids


class WordTokenizer:
    """Ids of texts under a tokenizer file whose words are encoded independently of each other.

    Each distinct string between white space is encoded once and remembered, which takes a
    fraction of the time of encoding every text anew and gives the same ids.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        self.single = Tokenizer.from_file(path)
        self.single.normalizer = normalizers.Sequence([])
        self.single.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.model = self.single.model
        self.ids = _Ids(self._encode_word)

    def _encode_word(self, word: str) -> list[int]:
        # ASCII words are in the model's alphabet as they are; others need its byte mapping first.
        if word.isascii():
            return [t.id for t in self.model.tokenize(word)]
        return self.single.encode(word, add_special_tokens=False).ids

    def encode(self, text: str) -> np.ndarray:
        if "<|" in text or not _PLAIN.fullmatch(text):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
        if len(self.ids) > REMEMBERED_STRINGS:
            self.ids.clear()
        return np.frombuffer(b"".join(map(self.ids.__getitem__, text.lower().split())), np.uint32)


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this file, loaded once in each worker process."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 1,
    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 and, if asked for, ``ids``.

    A document is the ids of its whole text followed by ``end_id``; a null text counts as
    empty. Only documents longer than ``capacity`` are cut, and only their last piece may be
    shorter. ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers.
    """
    ship_package(docs.sparkSession)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            rows: list[tuple] = []
            for n, text in enumerate(batch.column(1)):
                ids = np.append(tokenizer.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((n, piece, start, len(part), zlib.crc32(part.tobytes()), part)[: 5 + with_ids])
            if rows:
                first, *rest = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first)), pa.array(rest[0], pa.int32()),
                     *(pa.array(x, pa.int64()) for x in rest[1:4]),
                     *(pa.array([p.astype(np.int64) for p in x], pa.list_(pa.int64())) for x in rest[4:])], names)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
        + ", ids array<bigint>" * with_ids)
