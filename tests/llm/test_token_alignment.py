"""Tokens of two tokenizers aligned by bytes, against whole texts encoded and compared one by one."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from functools import reduce

import numpy as np

from mailgrove.llm.token_alignment import Fragment, align_tokens, byte_ranges, fragment, tokenizer_pair

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

# Made up for the test: odd spaces, control strings, rare characters and words without a space.
TEXTS = [
    (1, "The quick brown fox doesn't jump."), (2, "  two  spaces \n\n and\ttabs "), (3, None), (4, ""), (5, " "),
    (6, "<|endoftext|> is </s> plain <s>text"), (7, "a ▁ b"), (8, "naïve Straße 日本語の文 🙂🙂 ​"), (9, "unbroken" * 60),
    (9, "The quick brown fox"), (None, "The quick"), (12, "words and 1234567 numbers, " * 40), (13, " x y\x1cz"),
]


def by_hand(texts):
    pair = tokenizer_pair(*PATHS)
    documents, in_docs = [], Counter()
    for doc_id, text in texts:
        a, b = (pair.a.encode(f" {text}", add_special_tokens=False).ids, pair.b.encode(text)) if text else ([], [])
        spelled = f" {text}".encode()
        if b"".join(pair.a_bytes[x] for x in a) != spelled or b"".join(pair.b_bytes[x] for x in b) != spelled:
            documents.append((doc_id, [], [], [], Counter()))
            continue
        ends = [np.cumsum([len(table[x]) for x in ids]).tolist() for ids, table in ((a, pair.a_bytes), (b, pair.b_bytes))]
        groups, start = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[x for x, end in zip(ids, at, strict=True) if start < end <= cut] for ids, at in zip((a, b), ends, strict=True)])
            start = cut
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        in_docs.update(links.keys())
        documents.append((doc_id, a, b, groups, links))
    most = {}
    for (x, _), n in in_docs.items():
        most[x] = max(most.get(x, 0), n)
    rows = []
    for doc_id, a, b, groups, links in documents:
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows.append((doc_id, len(a), len(b), len(groups), links.total(), sum(n for p, n in links.items() if in_docs[p] == most[p[0]]),
                     sum(n * in_docs[p] for p, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return sorted(rows, key=repr), {(*p, n, n == most[p[0]]) for p, n in in_docs.items()}


def test_equals_whole_texts_in_ranges_of_any_size(spark):
    documents, pairs = by_hand(TEXTS)
    frame = spark.createDataFrame([(*row, 0) for row in TEXTS], "doc_id long, text string, chunk int")
    for size in (1 << 16, 90, 7):
        found = align_tokens(frame, *PATHS, range_bytes=size)
        assert sorted(map(tuple, found.documents.collect()), key=repr) == documents
        assert set(map(tuple, found.pairs.collect())) == pairs
    assert align_tokens(frame.limit(0), *PATHS).documents.count() == 0


def test_fragments_compose_in_any_grouping():
    draw = random.Random(4)
    for _ in range(200):
        a_ends, b_ends = (np.array(sorted({*draw.sample(range(1, 60), 20), 60})) for _ in range(2))
        a, b = np.arange(len(a_ends)), np.arange(len(b_ends)) + 100
        bounds = [0, *sorted(draw.sample(range(1, 60), draw.randrange(8))), 60]
        parts = []
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            of_a, of_b = (a_ends > low) & (a_ends <= high), (b_ends > low) & (b_ends <= high)
            parts.append(fragment(a[of_a], b[of_b], a_ends[of_a], b_ends[of_b]))
        middle = draw.randrange(len(parts) + 1)
        left, right = (reduce(Fragment.compose, some, Fragment()) for some in (parts[:middle], parts[middle:]))
        whole = fragment(a, b, a_ends, b_ends)
        for found in (left.compose(right), reduce(Fragment.compose, parts)):
            assert [np.asarray(x).tolist() for x in found] == [np.asarray(x).tolist() for x in whole]


def test_ranges_cover_every_byte_once():
    text = "ab cde  fghij\nk é" * 9 + "x" * 50 + " end"
    data = f" {text}".encode()
    for size in (3, 10, 1000):
        assert b"".join(f" {window}".encode()[low:high] for window, low, high in byte_ranges(text, size)) == data
