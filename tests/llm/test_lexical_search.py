"""Ranked lexical search against a plain loop over all documents and items."""

from __future__ import annotations

import math
import re
from collections import Counter

from mailgrove.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

DOCS = [
    (1, "Red fish, blue fish"), (2, "red-fish BLUE fish"), (3, "blue"), (4, None), (5, ""), (6, "... !"),
    (7, "Äpfel und ÄPFEL und äpfel"), (8, "red " * 300 + "whale"), (9, "blue"), (9, "blue"), (None, "red blue"),
    (11, "x1 x-1 x_1 x1"), (12, "nothing in common"), (-3, "Blue"),
]
ITEMS = [(1, "RED fish fish"), (2, "äpfel, Äpfel; x1"), (3, None), (4, "absent"), (5, "blue"), (5, "whale"), (None, "und")]


def by_hand(docs, items, k):
    bags = [(i, Counter(term.translate(UPPER) for term in TERM.findall(text or ""))) for i, text in docs if i is not None]
    filled = sum(1 for _, bag in bags if bag)
    total = sum(sum(bag.values()) for _, bag in bags)
    holding = Counter(term for _, bag in bags for term in bag)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(term.translate(UPPER) for term in TERM.findall(text or ""))
    rows = []
    for item, terms in asked.items():
        scores = []
        for doc_id, bag in bags:
            m = 50 + (50 * sum(bag.values()) * filled) // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
                * ((1_000_000_000 * bag[t]) // (1000 * bag[t] + 20 * m)) for t in terms if bag[t])
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


def test_equals_a_loop_over_all_documents(spark):
    docs = spark.createDataFrame([(*row, "kept out", 1) for row in DOCS], "doc_id long, text string, terms string, m int")
    items = spark.createDataFrame([(*row, 2) for row in ITEMS], "item_id int, text string, item int")
    for k, block_terms in ((2, 1000), (50, 1000), (50, 1)):
        found = rank_documents(docs, items, k, block_terms)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect()), key=repr) == by_hand(DOCS, ITEMS, k)


def test_many_copies_fill_the_ranks_by_id(spark):
    docs = [(i, "same words here") for i in range(500, 0, -1)] + [(1000, "same words here and more")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    found = rank_documents(frame, spark.createDataFrame([(1, "words")], "item_id long, text string"), 20)
    assert sorted(map(tuple, found.collect()), key=repr) == by_hand(docs, [(1, "words")], 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
