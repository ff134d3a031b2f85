"""PageRank against an exact solution, and send times read from Date headers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from mailgrove.operators.messages import with_parsed
from mailgrove.operators.pagerank import pagerank


def exact_scores(edges, damping=0.85):
    names = sorted({name for src, dst, _ in edges for name in (src, dst)} - {""})
    at = {name: n for n, name in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    for src, dst, weight in edges:
        if src:
            weights[at[dst], at[src]] += weight
    total = weights.sum(0)
    moves = np.where(total > 0, weights / np.maximum(total, 1), 1 / len(names))
    start = np.full(len(names), (1 - damping) / len(names))
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - damping * moves, start), strict=True))


@pytest.mark.parametrize("edges", [
    [("a", "b", 1)],
    [("a", "a", 3), ("a", "b", 1), ("b", "c", 2), ("c", "a", 5), ("", "d", 9), ("", "a", 1), ("e", "d", 1), ("f", "g", 1), ("g", "f", 2)],
])
def test_pagerank_is_the_exact_solution(spark, edges):
    rows = pagerank(spark.createDataFrame(edges, "src string, dst string, weight long")).collect()
    found = {row["address"]: row["score"] for row in rows}
    assert found == pytest.approx(exact_scores(edges), rel=1e-6)
    assert sum(found.values()) == pytest.approx(1) and len(rows) == len(found)


def test_pagerank_without_edges(spark):
    assert pagerank(spark.createDataFrame([], "src string, dst string, weight long")).count() == 0


# Made up for the test: usual and broken Date headers, with the UTC time they stand for.
DATES = {
    "Date: Mon, 14 May 2001 20:30:00 -0700 (PDT)": dt.datetime(2001, 5, 15, 3, 30),
    "Date: 1 Jan 2000 00:10:05 +0130": dt.datetime(1999, 12, 31, 22, 40, 5),
    "Date:\tSun, 29 Feb 2004 23:59:59 +0000\t": dt.datetime(2004, 2, 29, 23, 59, 59),
    "Date: Fri, 01 Mar 0001 12:00:00 +0000": dt.datetime(1, 3, 1, 12),
    "Date: 14 May 2001 20:30:00 -0700\nDate: 15 May 2001 00:00:00 +0000": dt.datetime(2001, 5, 15),
    "Date: 14 May 2001 20:30:00 -0700\nDate: soon": None,
    "Date: Sun, 29 Feb 2001 10:00:00 +0000": None,
    "Date: 31 Jun 2001 10:00:00 +0000": None,
    "Date: 1 Jun 2001 24:00:00 +0000": None,
    "Date: 1 Jun 2001 10:60:00 +0000": None,
    "Date: 1 Jun 01 10:00:00 +0000": None,
    "Date: 1 Jun 2001 10:00:00": None,
    "Date: 2001-06-01 10:00:00 +0000": None,
    "date: 1 Jun 2001 10:00:00 +0000": None,
    "Subject: no date": None,
}
