"""Word shingles of many texts at once, as NumPy arrays of 64-bit hashes.

A word is a run of characters other than ASCII white space, in lower case. A text's
shingles are its runs of ``width`` consecutive words; a text with fewer words has one
shingle of all of them, and a null or blank text has none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np

#: Texts are hashed together up to this many bytes, so arrays stay small beside the texts.
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\r\x0b\x0c")] = True
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all 64 (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_of(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; the longest table so far is kept."""
    if base not in _powers or len(_powers[base]) < count:
        table = np.full(max(count, CHUNK_BYTES + 2), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:count]


def chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in lower case as UTF-8, in runs of about ``CHUNK_BYTES``, with the first one's index."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").lower().encode("utf-8", "replace")
        if run and size + len(data) > CHUNK_BYTES:
            yield first, run
            first, run, size = i, [], 0
        run.append(data)
        size += len(data) + 1
    if run:
        yield first, run


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of each word."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[data], [True])).view(np.int8)))
    return edges[::2], edges[1::2]


def word_hashes(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a run of texts, and where each text's words begin and the last ends."""
    data = np.frombuffer(b" ".join(run), np.uint8)
    starts, ends = word_spans(data)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data)), out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data) + 1)[starts])
    text_ends = np.cumsum([len(x) + 1 for x in run])
    return words, np.concatenate(([0], np.searchsorted(starts, text_ends)))


def shingle_hashes(run: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a run of texts, in order, and the bounds of each text's."""
    words, bounds = word_hashes(run)
    counts = np.diff(bounds)
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    text = np.repeat(np.arange(len(run)), counts)
    left = bounds[1:][text] - np.arange(len(words))
    sums = np.zeros(len(words), np.uint64)
    for i in range(width):
        part = padded[i : i + len(words)] * np.uint64(2 * i + 1)
        sums = mix(sums + np.where(left > i, part, np.uint64(0)))
    keep = (left >= width) | (left == counts[text])
    kept = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return sums[keep], np.concatenate(([0], np.cumsum(kept)))


def signatures(shingles: np.ndarray, bounds: np.ndarray, hashes: int) -> np.ndarray:
    """MinHash signatures: one row per text and ``hashes`` columns; texts without shingles get zeros."""
    out = np.zeros((len(bounds) - 1, hashes), np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        factors = mix(np.arange(1, hashes + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
        for k, factor in enumerate(factors):
            out[full, k] = np.minimum.reduceat(shingles * factor, bounds[full])
    return out


def band_hashes(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit hash per band of ``rows`` signature columns; the band's number is part of the hash."""
    bands = signature.shape[1] // rows
    out = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), 1))
    for i in range(rows):
        out = mix(out * np.uint64(_BASE) + signature[:, i : bands * rows : rows])
    return out.view(np.int64)


def choose_bands(similarity: float, recall: float, most_hashes: int) -> tuple[int, int]:
    """Bands and rows that find a pair of this similarity with this probability.

    More rows a band mean fewer false candidates, so the most rows are taken for which the
    bands that the recall needs stay within ``most_hashes`` hash functions.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        hit = similarity**rows
        bands = 1 if hit >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-hit))
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("no banding of so few hash functions reaches this recall")
    return best
