"""Connected components of the mail graph and of generated graphs, against a plain union-find."""

from __future__ import annotations

import random

from mailgrove.operators.components import connected_components
from mailgrove.plans import mail, tables


def groups(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in list(parent)}


def test_components_of_generated_graphs(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(1000, 1100)]
    star = [(7, i) for i in range(2000, 2300)]
    pairs = chain + star + [(rng.randrange(300), rng.randrange(300)) for _ in range(140)] * 2
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(pairs + [(None, 5), (5, None)], "a bigint, b bigint"), "a", "b").collect()}
    want = groups(pairs)
    several = {x: c for x, c in want.items() if sum(1 for y in want.values() if y == c) > 1}
    assert got == several
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint"), "a", "b").count() == 0


def test_sender_graph_components(spark, sf001):
    got = {r.address: (r.component, r.n_addresses) for r in mail.sender_graph_components(spark, sf001).collect()}
    edges = [(r.src, r.dst) for read in (tables.mail_files, tables.branch_mail_files) for r in mail.G.weighted_edges(
        mail.M.pair_rows(mail.current_files(read(spark, sf001)))).collect()]
    want = groups([(a or b, b) for a, b in edges])
    sizes = {c: sum(1 for x in want.values() if x == c) for c in set(want.values())}
    assert got == {a: (c, sizes[c]) for a, c in want.items()}
