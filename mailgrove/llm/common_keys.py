"""Find the 64-bit keys that several rows have, so that only rows with such a key need to be moved.

Keys are dealt out by ranges as short packed numbers. What comes back is a filter of fixed
size. It holds every key that was looked for and lets some others pass, more of them the
more keys it holds; what follows must therefore compare exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mailgrove.llm import shingles
from mailgrove.session import ship_package

#: A key's first bits name its range, the next ones its bit in the range's part of the filter.
_RANGE_BITS = 10
_PLACE_BITS = 16
#: Keys that a task packs at once.
_PACKED = 1 << 21


class KeyFilter:
    """A bit for each place that a key can fall on, shared with all tasks."""

    def __init__(self, spark: SparkSession, bits: np.ndarray):
        self._bits = spark.sparkContext.broadcast(bits)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be one that was looked for; false is certain."""
        at = shingles.mix(keys.view(np.uint64)) >> np.uint64(64 - _RANGE_BITS - _PLACE_BITS)
        return (self._bits.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _pack(keys: np.ndarray, least: int) -> pa.RecordBatch:
    """One row per range, with 32 bits of each key; of equal keys no more than ``least`` are needed."""
    keys = np.sort(shingles.mix(keys.view(np.uint64)))
    keep = np.ones(len(keys), bool)
    keep[least:] = keys[least:] != keys[:-least]
    keys = keys[keep]
    ranges, starts = np.unique(keys >> np.uint64(64 - _RANGE_BITS), return_index=True)
    short = (keys >> np.uint64(32 - _RANGE_BITS)).astype(np.uint32)
    ends = np.append(starts, len(keys)).astype(np.int32) * np.int32(short.itemsize)
    packed = pa.Array.from_buffers(pa.binary(), len(ranges), [None, pa.py_buffer(ends), pa.py_buffer(short)])
    return pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int32)), packed], ["range", "keys"])


def _packer(keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], least: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                waiting.append(keys)
                size += len(keys)
                if size >= _PACKED:
                    yield _pack(np.concatenate(waiting), least)
                    waiting, size = [], 0
        if size:
            yield _pack(np.concatenate(waiting), least)
    return pack


def _marker(least: int):
    def mark(group: pa.Table) -> pa.Table:
        keys = np.sort(np.frombuffer(b"".join(group["keys"].to_pylist()), np.uint32))
        found = keys[least - 1 :][keys[least - 1 :] == keys[: len(keys) - least + 1]]
        bits = np.zeros(1 << _PLACE_BITS, bool)
        bits[found >> np.uint32(32 - _PLACE_BITS)] = True
        marked = [np.packbits(bits, bitorder="little").tobytes()] if len(found) else []
        return pa.table({"range": group["range"][: len(marked)], "bits": pa.array(marked, pa.binary())})
    return mark


def common_keys(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], least: int = 2) -> KeyFilter:
    """A filter of the keys that occur at least ``least`` times in ``rows``.

    ``keys_of`` gives the keys of a batch of rows, as arrays of 64-bit numbers.
    """
    ship_package(rows.sparkSession)
    marked = rows.mapInArrow(_packer(keys_of, least), "range int, keys binary").groupBy("range").applyInArrow(
        _marker(least), "range int, bits binary")
    bits = np.zeros((1 << _RANGE_BITS, (1 << _PLACE_BITS) // 8), np.uint8)
    for row in marked.collect():
        bits[row["range"]] = np.frombuffer(row["bits"], np.uint8)
    return KeyFilter(rows.sparkSession, bits.ravel())
