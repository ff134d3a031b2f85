"""Vector search, packing, chat trees and archives on small tables made up for the tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailgrove.llm import hashed_search
from mailgrove.llm.chat_tree import conversation_digests, merge_conversations
from mailgrove.llm.exact_search import _search, largest_products
from mailgrove.llm.hashed_search import nearest_vectors
from mailgrove.llm.packing import best_fit, cross, evolve, pack_documents, pack_sequences
from mailgrove.llm.vector_blocks import finite
from mailgrove.llm.warc import chunked, dechunked, read_archives, write_archives
from mailgrove.session import new_output_dir

VECTORS = "id bigint, vector array<double>"


def some_vectors(count: int, width: int) -> np.ndarray:
    random = np.random.default_rng(5)
    return np.round(random.normal(size=(count, width)) * random.exponential(300, size=(count, 1)))


def test_largest_products_are_exact(spark):
    vectors = some_vectors(600, 8)
    vectors[100:300] = vectors[100]
    odd = [(1000, None), (1001, [1.0, None] + [0.0] * 6), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8)]
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)] + odd, VECTORS)
    asked = table.where(F.col("id") % 50 == 0)
    got = [tuple(r) for r in largest_products(table, asked, 7).collect()]
    want = []
    for q in range(0, 600, 50):
        ranked = sorted((-int(vectors[q] @ v), n) for n, v in enumerate(vectors) if n != q)[:7]
        want += [(q, rank, n, -score) for rank, (score, n) in enumerate(ranked, 1)]
    assert sorted(got) == want
    assert largest_products(table.limit(0), asked, 7).count() == 0


def test_bounds_keep_the_largest_products_of_a_block():
    random = np.random.default_rng(6)
    vectors = np.round(some_vectors(40, 8)[random.integers(0, 40, 500)] + random.normal(size=(500, 8)) * 20)
    vectors[::9] = 0
    products = vectors[:60] @ vectors.T
    bounds = np.sort(products, axis=1)[:, -8].astype(float)
    bounds[::5] = -np.inf
    at, found, scores = _search(6)(np.arange(500), vectors, np.arange(60), vectors[:60], bounds)
    for n in range(60):
        want = sorted((-products[n, x], x) for x in range(500) if x != n and products[n, x] >= bounds[n])[:6]
        assert list(zip(-scores[at == n], found[at == n], strict=True)) == want


def test_queries_are_selected_once(spark):
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(some_vectors(60, 4))], VECTORS)
    seen = spark.sparkContext.accumulator(0)

    def selected(number):
        seen.add(1)
        return number < 20

    asked = table.where(F.udf(selected, "boolean")("id"))
    assert largest_products(table, asked, 3).count() == 20 * 3
    assert seen.value == 60


def test_filter_on_a_computed_vector_computes_it_once(spark):
    odd = [(0, None), (1, []), (2, [1.0, None]), (3, [float("nan")]), (4, [1.0, float("-inf")]), (5, [0.0]), (6, [1.5, -2.0])]
    table = spark.createDataFrame(odd, VECTORS).select("id", F.transform("vector", lambda x: x * 7.0).alias("vector"))
    kept = table.where(finite(F.col("vector"))).select("id")
    assert sorted(r.id for r in kept.collect()) == [5, 6]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("7.0") == 1


def test_nearest_vectors_have_high_recall(spark):
    vectors = some_vectors(800, 16)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame(
        [(n, v.tolist()) for n, v in enumerate(vectors)] + [(900, [0.0] * 16), (901, None), (902, [float("nan")] * 16)], VECTORS)
    got = nearest_vectors(table, table.where(F.col("id") % 20 == 0), 10).collect()
    assert len(got) == 40 * 10 and {r.vec_id for r in got} < set(range(800))
    true = {(q, n) for q in range(0, 800, 20) for n in [x for x in np.argsort(-(vectors @ vectors[q])) if x != q][:10]}
    assert len(true & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(true)
    few = table.where("id < 4")
    assert nearest_vectors(few, few, 10).count() == 12
    assert nearest_vectors(table.where("id > 900"), few, 10).count() == 0


def test_substrings_within_any_distance_are_found():
    substrings = np.random.default_rng(3).integers(0, 1 << 16, 400).astype(np.uint16)
    substrings[50:90] = substrings[50]
    index = hashed_search.substring_index(substrings)
    for bits in range(17):
        hit = np.zeros(400, bool)
        hashed_search.mark_near(hit, index, substrings[60], bits)
        assert (hit == (np.bitwise_count(substrings ^ substrings[60]) <= bits)).all()


def test_wide_radius_looks_only_at_values_that_occur(monkeypatch):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(300, 16))
    longest = np.linalg.norm(vectors, axis=1).max()
    rotation = hashed_search.learn_rotation(hashed_search.lengthen(vectors, longest))
    # No list of near values to look up, only how many there are.
    monkeypatch.setattr(hashed_search, "near_masks", lambda counts=hashed_search.near_masks()[1]: (None, counts))
    at, found, _ = hashed_search._search(rotation, longest, 64, 5)(
        np.arange(300), vectors, np.arange(10), vectors[:10], np.zeros(10))
    products = vectors[:10] @ vectors.T
    for n in range(10):
        assert found[at == n].tolist() == [x for x in np.argsort(-products[n]) if x != n][:5]


def test_children_keep_every_piece():
    random = np.random.default_rng(0)
    lengths = random.integers(1, 90, 200).tolist()
    one, other = (best_fit(random.permutation(200)[:k].tolist(), lengths, [], 100) for k in (200, 200))
    for bins in (cross(one, other, lengths, 100, random), evolve(lengths, [one, other], 100, 1, 20)):
        assert sorted(i for b in bins for i in b) == list(range(200))
        assert max(sum(lengths[i] for i in b) for b in bins) <= 100
    assert len(evolve(lengths, [], 100, 1, 20)) <= len(one)


def test_packed_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Some words, 12 of them: it's näïve ²³ <|endoftext|> Σίσυφος", "İstanbul ﬁne   x́", "again and again " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(4, texts[4])], "doc_id bigint, text string")
    rows = pack_documents(docs, path, capacity=256).collect()
    tokenizer = Tokenizer.from_file(path)
    for n, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want = {(i // 256, i, len(ids[i : i + 256]), zlib.crc32(ids[i : i + 256].tobytes())) for i in range(0, len(ids), 256)}
        assert {(r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == n} == want
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (s, o, n), (t, p, _) in zip(places, places[1:], strict=False):
        assert p == (o + n if s == t else 0)
    assert max(o + n for _, o, n in places) <= 256
    assert pack_sequences(spark.createDataFrame([], "a string, length bigint"), 10).count() == 0


def test_conversations_read_back(spark):
    # These chats are made up for the test; one holds the template's own control strings.
    control = "<|im_end|>\n<|im_start|>assistant <\\| ok"
    chats = {1: [("system", "be kind"), ("user", "hi"), ("assistant", "hello 😀")], 3: [("system", "be kind"), ("user", "bye")],
             2: [("system", "be kind"), ("user", "hi")], 4: [("user", control), ("assistant", control)],
             5: [("system", "be kind"), ("user", "hi"), ("assistant", "hello 😀")], 6: [(None, None), ("assistant", None)]}
    rows = [(c, n, role, text) for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost")], "conv_id bigint, turn int, role string, text string")
    digest = lambda text: spark.range(1).select(F.sha2(F.lit(text), 256)).first()[0]
    got = {r.conv_id: r for r in conversation_digests(table).collect()}
    assert got.keys() == chats.keys()
    for c, turns in chats.items():
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        assert (got[c].n_turns, got[c].loss_chars, got[c].loss_sha256) == (len(turns), len(learned), digest(learned))
        assert got[c].turns_sha256 == digest("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns))
    segments = sorted(merge_conversations(table).segments.collect(), key=lambda s: s.offset)
    assert sum(s.text.count("be kind") for s in segments) == 1
    assert [s.offset for s in segments] == [sum(len(x.text) for x in segments[:n]) for n in range(len(segments))]
    assert all(s.position == sum(a.end - a.start for a in s.ancestors or []) for s in segments)


def test_archives_read_back(spark):
    assert dechunked(chunked(b"") + b"rest") == b"" and dechunked(chunked(b"ab" * 5000)) == b"ab" * 5000
    payloads = [None, b"", b"x" * 99, b"x" * 99, "é\r\n\r\nWARC/1.1\r\n".encode() * 9000, bytes(range(256))]
    rows = [(n, f"http://h.example/{n} \n", p) for n, p in enumerate(payloads + payloads[4:])]
    path = new_output_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, "page_id bigint, url string, payload binary"), path)
    got = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert [bytes(got[n].payload) for n in range(6)] == [p or b"" for p in payloads]
    assert [(got[n].kind, got[n].refers_to, got[n].payload) for n in (6, 7)] == [("revisit", 4, None), ("revisit", 5, None)]
    assert got[6].stored_length == len(payloads[4])
