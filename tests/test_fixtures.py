"""Hand-derived expectations on small made-up maildirs, run through the (spark, data_dir) jobs."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from mailgrove.plans import  mail
from mailgrove.plans.tables import STOP_WORDS_SCHEMA
from mailgrove.sources.mail_files import MAIL_FILES_SCHEMA

# Made-up messages for the test: invented addresses, names and text.
SMALL_MAILDIR = [
    (0, "maildir/ann/all_documents/1.",
     "From: ann@x.com\nTo: bob@x.com, cy@x.com\nSubject: Re: plan\nX-From: Ann A\n\nThe <b>meetings</b> are running\nlate in 2001!"),
    (1, "maildir/ann/all_documents/2.",
     "From: ann@x.com\nTo: <bob@x.com>; \"o'dee@x.com\"\nSubject: gas\nX-From: Ann B\n\nPrices &amp; pricing: plan B"),
    (2, "maildir/bob/all_documents/1.",
     "From: bob@x.com\r\nTo: Ann A <ann@x.com>, cy@x.com,\r\n\teve@x.com\r\nX-From: Bob\r\n\r\nTrading ponies\r\n\r\nFrom: nobody\r\n"),
    (3, "maildir/cy/all_documents/1.", "From: cy@x.com\nCc: ann@x.com\nSubject: empty\n\nIt is the 42."),
    (4, "maildir/cy/inbox/1.", "From: zed@x.com\nTo: cy@x.com\n\nignored"),
]

T0 = dt.datetime(2001, 1, 1, 12, 0, 0)


def make_data_dir(spark, shared: str, rows, stop_words_path: str) -> str:
    """Write made-up mail_files rows and the stop list as a data folder."""
    folder = os.path.join(shared, f"data-{uuid.uuid4().hex}")
    full = [(r[0], r[1], r[2], r[3] if len(r) > 3 else T0) for r in rows]
    spark.createDataFrame(full, MAIL_FILES_SCHEMA).coalesce(1).write.parquet(f"{folder}/mail_files.parquet")
    spark.read.schema(STOP_WORDS_SCHEMA).parquet(stop_words_path).write.parquet(f"{folder}/stop_words.parquet")
    return folder


@pytest.fixture(scope="module")
def small(spark, sf0001, tmp_path_factory):
    shared = str(tmp_path_factory.mktemp("small"))
    return make_data_dir(spark, shared, SMALL_MAILDIR, os.path.join(sf0001, "stop_words.parquet"))


def as_dicts(df, key):
    return {r[key]: r.asDict(recursive=True) for r in df.collect()}


def test_messages_and_corpus(spark, small):
    messages = as_dicts(mail.messages(spark, small), "doc_id")
    assert sorted(messages) == [0, 1, 2, 3]
    assert messages[0]["mailbox"] == "ann" and messages[0]["file_name"] == "1."
    assert messages[0]["recipients"] == ["bob@x.com", "cy@x.com"]
    assert messages[1]["recipients"] == ["bob@x.com", "odee@x.com"]
    assert messages[2]["recipients"] == ["cy@x.com"]
    assert messages[3]["recipients"] == []
    assert messages[2]["subject"] == "" and messages[0]["subject"] == "Re: plan"
    corpus = as_dicts(mail.corpus(spark, small), "doc_id")
    assert corpus[0]["clean_text"] == "meet run late" and corpus[0]["n_words"] == 3
    assert corpus[1]["clean_text"] == "price price plan b" and corpus[1]["n_words"] == 4
    assert corpus[2]["clean_text"] == "trade poni nobodi"
    assert corpus[3]["clean_text"] == "" and corpus[3]["stems"] == [] and corpus[3]["n_words"] == 0


def test_sender_summary(spark, small):
    rows = as_dicts(mail.summary(spark, small), "sender")
    assert rows["ann@x.com"] == {
        "sender": "ann@x.com", "sender_name": "Ann A", "n_messages": 2,
        "avg_words_smoothed": 2, "avg_words": 3.5, "n_distinct_recipients": 3,
    }
    assert rows["bob@x.com"]["avg_words_smoothed"] == 1 and rows["bob@x.com"]["n_distinct_recipients"] == 1
    assert rows["cy@x.com"]["sender_name"] == "" and rows["cy@x.com"]["n_distinct_recipients"] == 0


def test_edges_and_unfolded_edges(spark, small):
    edges = {(r.src, r.dst): r.weight for r in mail.weighted_edges(spark, small).collect()}
    assert edges == {
        ("ann@x.com", "bob@x.com"): 2, ("ann@x.com", "cy@x.com"): 1,
        ("ann@x.com", "odee@x.com"): 1, ("bob@x.com", "cy@x.com"): 1,
    }
    unfolded = {(r.src, r.dst): r.weight for r in mail.weighted_edges_unfolded(spark, small).collect()}
    assert unfolded == {**edges, ("bob@x.com", "eve@x.com"): 1}
    received = {(r.address, r.peer, r.weight) for r in mail.received_edges(spark, small).collect()}
    assert received == {(d, s, w) for (s, d), w in edges.items()}


# Header edge cases: (content, sender, recipients, body). Made up for the test.
HEADER_CASES = [
    ("From: a@x\nTo: b@x, c@x; d@x\n\n", "a@x", ["b@x,", "d@x"], ""),
    ("From: a@x\nTo: b@x, b@x, B@x\n\n", "a@x", ["b@x", "b@x", "B@x"], ""),
    ("To: b@x\nFrom: a@x\n\n", "a@x", ["b@x"], ""),
    ("From: a@x\nTo: b@x\nTo: c@x\n\n", "a@x", ["b@x", "c@x"], ""),
    ("from: a@x\nTO: b@x\n\n", "", [], ""),
    ("From: a@x\nFrom: z@x\nSubject: 1\nSubject: 2\n\n", "z@x", [], ""),
    ("From: a@x\nno blank line", "a@x", [], ""),
    ("junk\nFrom: a@x\n\nhi", "a@x", [], "hi"),
    ("From: a@x\nSubject: fwd\n To: q@x\n\n", "a@x", ["q@x"], ""),
    ("From: a@x\n \t\nbody", "a@x", [], "body"),
    ("", "", [], ""),
    ("From: a\n\n x \n\ny\n", "a", [], "x  y"),
]


def test_header_edge_cases(spark, small, tmp_path):
    rows = [(i, f"maildir/m/all_documents/{i}.", c) for i, (c, *_rest) in enumerate(HEADER_CASES)]
    folder = make_data_dir(spark, str(tmp_path), rows, f"{small}/stop_words.parquet")
    messages = as_dicts(mail.messages(spark, folder), "doc_id")
    for i, (_, sender, recipients, body) in enumerate(HEADER_CASES):
        assert messages[i]["sender"] == sender, i
        assert messages[i]["recipients"] == recipients, i
        assert messages[i]["body"] == body, i
    envelope = as_dicts(mail.message_envelope(spark, folder), "doc_id")
    assert envelope[5]["n_subject_headers"] == 2 and envelope[5]["subject"] == "2"


# Cleaning cases: (body, tokens after markup removal, tokenizing and stop words).
CLEANING_CASES = [
    ("foo<br>bar", ["foobar"]),
    ("mail <joe@x.com> today", ["mail", "today"]),
    ("x < z", ["x", "z"]),
    ("Don't e-mail café", ["e", "mail", "caf"]),
    ("We'll see, didn't we", ["see"]),
    ('<script>var t="</p>";</script>ok<!-- ad -->', ["ok"]),
    ("AT&T &copy; q3", ["q"]),
]


def test_cleaning_cases(spark, small, tmp_path):
    rows = [(i, f"maildir/m/all_documents/{i}.", f"From: a@x\n\n{body}") for i, (body, _) in enumerate(CLEANING_CASES)]
    folder = make_data_dir(spark, str(tmp_path), rows, f"{small}/stop_words.parquet")
    kept = {r.doc_id: r.kept for r in mail.remove_stop_words(spark, folder).collect()}
    for i, (_, expected) in enumerate(CLEANING_CASES):
        assert kept[i] == expected, CLEANING_CASES[i]


def test_results_do_not_depend_on_partitioning(spark, small):
    before = sorted(tuple(r) for r in mail.summary(spark, small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(tuple(r) for r in mail.summary(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_top_senders_ties_by_sender(spark, small):
    ranked = [(r.rank, r.sender, r.n_messages) for r in mail.top_senders(spark, small).orderBy("rank").collect()]
    assert ranked == [(1, "ann@x.com", 2), (2, "bob@x.com", 1), (3, "cy@x.com", 1)]


def test_word_counts_match_corpus(spark, small):
    counts = {r.doc_id: r.n_words for r in mail.message_word_count(spark, small).collect()}
    corpus = {r.doc_id: r.n_words for r in mail.corpus(spark, small).select("doc_id", "n_words").collect()}
    assert counts == corpus


def test_exact_duplicates(spark, small, tmp_path):
    rows = [
        (1, "maildir/a/all_documents/1.", "From: a@x\n\nbudget meeting"),
        (2, "maildir/b/all_documents/1.", "From: b@x\n\nBudget meetings!"),
        (3, "maildir/c/all_documents/1.", "From: c@x\n\nsomething else"),
        (4, "maildir/d/all_documents/1.", "From: d@x\n\n"),
        (5, "maildir/e/all_documents/1.", "From: e@x\n\n"),
    ]
    folder = make_data_dir(spark, str(tmp_path), rows, f"{small}/stop_words.parquet")
    dups = {r.doc_id: (r.group_doc_id, r.n_copies) for r in mail.exact_duplicate_bodies(spark, folder).collect()}
    assert dups == {1: (1, 2), 2: (1, 2)}
    stats = mail.corpus_statistics(spark, folder).first().asDict()
    # budget meet | budget meet | someth els | (empty) | (empty)
    assert stats == {"n_messages": 5, "n_empty": 2, "n_words": 6, "n_distinct_stems": 4, "n_terms": 4}
