"""Null and repeated ids, equal rows, empty tables and clashing column names in operators and pipeline stages."""

from __future__ import annotations

import glob
import gzip
import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from mailgrove.llm.chat_tree import conversation_digests
from mailgrove.llm.language import fit_languages
from mailgrove.llm.packing import pack_sequences
from mailgrove.llm.secrets import redact, secret_report
from mailgrove.llm.warc import chunked, page_records, read_archives, write_archives
from mailgrove.session import new_output_dir

#: The columns of documents, and some with names that stages might use themselves.
SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, blob string, spans string, "
          "times string, lang_pred string, score string, key string")
EXTRA = ("blob", "spans", "times", "lang_pred", "score", "key")


def text_of(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeinorst", k=5)) for _ in range(words))


def documents(spark, rows):
    return spark.createDataFrame([(n, text, lang, "web", len(text or ""), *EXTRA) for n, text, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def labels_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("labels"))
    rows = [(n, n % 2, 0) for n in range(100, 140)] + [(1, 1, 0), (1, 1, 0), (None, 0, 1)]
    spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def rows_of(frame):
    return Counter((row["doc_id"], row["text"]) for row in frame.collect())


ROWS = [(n, text_of(n), "xx") for n in range(100, 140)] + [
    (None, text_of(1), "xx"), (None, text_of(2), "xx"), (1, text_of(3), "xx"), (1, text_of(3), "xx"), (1, text_of(4), "xx"),
    (2, text_of(3), "xx"), (3, None, None), (4, "", "xx")]


def test_stages_keep_columns_and_clean_documents(spark, labels_dir):
    docs = documents(spark, ROWS)
    given = rows_of(docs)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, labels_dir)
        assert found.columns == docs.columns
        assert {tuple(row[name] for name in EXTRA) for row in found.collect()} == {EXTRA}
        assert stage(spark, docs.limit(0), labels_dir).count() == 0
    kept = rows_of(corpus_pipeline.known_languages(spark, docs, labels_dir))
    assert kept == Counter({row: n for row, n in given.items() if row[1]})
    # Of equal rows and of copies the first stays; another text with the same id is another document.
    single = rows_of(corpus_pipeline.one_of_each_group(spark, docs, labels_dir))
    assert single == Counter(row for row in given if row != (2, text_of(3)))


def test_mixing_repeats_equal_rows_alike(spark, labels_dir):
    docs = documents(spark, ROWS)
    given, mixed = rows_of(docs), rows_of(corpus_pipeline.mixed_to_targets(spark, docs, labels_dir))
    assert mixed.keys() == given.keys()
    once = documents(spark, [row for n, row in enumerate(ROWS) if row not in ROWS[:n]])
    alone = rows_of(corpus_pipeline.mixed_to_targets(spark, once, labels_dir))
    assert mixed[1, text_of(3)] % 2 == 0 and mixed[1, text_of(3)] <= 2 * (alone[1, text_of(3)] + 1)


def test_all_documents_stay_without_known_languages(spark, labels_dir):
    docs = documents(spark, [(n, text, None) for n, text, _ in ROWS])
    assert rows_of(corpus_pipeline.known_languages(spark, docs, labels_dir)) == rows_of(docs)


def test_rare_languages_with_many_copies_are_learned(spark):
    for seed in range(6):
        rows = [(text_of(1000 + 10 * seed + n % 3), "rare") for n in range(900)] + [(text_of(n, 5), "usual") for n in range(300)]
        assert fit_languages(spark.createDataFrame(rows, "text string, lang string"), documents=50).languages == ["rare", "usual"]


def test_texts_that_join_to_an_escape(spark):
    # Made up for the test: the first answer ends and the next begins like a control string.
    turns = [(1, 0, "assistant", "a<"), (1, 1, "assistant", "\\|b"), (2, 0, "assistant", "a<"), (2, 1, "assistant", "|b")]
    found = {r["conv_id"]: r["loss_chars"] for r in conversation_digests(
        spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")).collect()}
    assert found == {1: 5, 2: 4}


def test_archives_of_repeated_pages(spark):
    long, other = b"long page " * 5000, b"other page " * 5000
    rows = [(1, long), (1, long), (1, other), (None, long), (None, other), (2, other), (3, b"short"), (3, b"short")]
    path = new_output_dir(spark, "test-archives")
    write_archives(spark.createDataFrame([(n, None, p) for n, p in rows], "page_id bigint, url string, payload binary"), path)
    found = Counter((r["page_id"], r["kind"], r["refers_to"], r["payload"] and bytes(r["payload"])) for r in read_archives(spark, path).collect())
    assert found == Counter([(n, "response", None, p) for n, p in rows if n != 2] + [(2, "revisit", 1, None)])


def test_archives_with_a_member_for_each_record(spark, tmp_path):
    pages = {n: f"page {n} ".encode() * 4000 for n in range(5)}
    with open(tmp_path / "pages.warc.gz", "wb") as file:
        for n, payload in pages.items():
            for record in page_records(n, "http://h.example/", payload, None):
                file.write(gzip.compress(record + b"\r\n\r\n"))
    # Names of records as other programs give them.
    body = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(b"from elsewhere")
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    with open(tmp_path / "other.warc", "wb") as file:
        file.write(head + body + b"\r\n\r\n")
    found = {r["page_id"]: bytes(r["payload"]) for r in read_archives(spark, str(tmp_path)).collect()}
    assert found == pages | {None: b"from elsewhere"}
    assert len(glob.glob(os.path.join(tmp_path, "*.warc*"))) == 2


def test_clashing_names_in_packing_and_redaction(spark):
    packed = pack_sequences(spark.createDataFrame([(5, "a", "b")] * 3, "length bigint, offset string, sequence_id string"), 10)
    assert packed.columns == ["length", "sequence_id", "offset"] and packed.count() == 3
    # This credential is made up for the test.
    docs = spark.createDataFrame([(1, "key AKIA" + "Q7" * 10, "kept")], "id bigint, text string, spans string")
    report = secret_report(docs, new_output_dir(spark, "test-ledger"))
    assert tuple(redact(docs, report, "id", "text").first()) == (1, "key [secret]", "kept")
