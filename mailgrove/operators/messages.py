"""Parsing raw message files into typed columns: headers, envelope, recipients and body.

A message file is header lines, a blank line, then the body. Every line is trimmed of ASCII
white space; the first empty line ends the header block (without one, the whole file is
header). A header line is split at its first colon into a case-sensitive key and an
untouched value; colon-less lines are skipped, and folded continuation lines are read as
lines of their own unless ``unfold=True`` joins them to the header they continue.

Every function here is a column expression over one message, so parsing is a narrow,
shuffle-free projection that Spark pipelines with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgrove.functions.arrays import explode_rows
from mailgrove.functions.text import (
    ascii_trim,
    body_text,
    header_block,
    split_lines,
    trimmed_lines,
)
from mailgrove.sources.mail_files import file_name_of, mailbox_of

# Characters deleted from recipient addresses.
ADDRESS_JUNK = "?|$\"'!<>"

MESSAGE_COLUMNS = [
    "doc_id", "path", "mailbox", "file_name", "sender", "sender_name", "subject",
    "n_subject_headers", "recipients", "body",
]

_MAX_LEN = 2**31 - 1


def folded_header_lines(content: Column) -> Column:
    """Header-block lines with folded continuations joined to the line they continue.

    A raw header line that starts with a space or tab continues the previous line: it is
    trimmed and appended after one space. The joined lines are then trimmed as usual.
    """
    raw = split_lines(content)
    blank = F.array_position(F.transform(raw, lambda line: ascii_trim(line)), "")
    raw_block = F.when(blank > 0, F.slice(raw, 1, blank - 1)).otherwise(raw)

    def fold(acc: Column, line: Column) -> Column:
        n = F.size(acc)
        joined = F.concat(
            F.slice(acc, 1, n - 1),
            F.array(F.concat(F.element_at(acc, -1), F.lit(" "), ascii_trim(line))),
        )
        return F.when((n > 0) & line.rlike("^[ \t]"), joined).otherwise(F.concat(acc, F.array(line)))

    folded = F.aggregate(raw_block, F.array().cast("array<string>"), fold)
    return F.transform(folded, lambda line: ascii_trim(line))


def headers_from_lines(block: Column) -> Column:
    """Header rows (pos, key, value) of a header block; colon-less lines are skipped."""
    with_colon = F.filter(block, lambda line: line.contains(":"))
    return F.transform(
        with_colon,
        lambda line, i: F.struct(
            i.cast("int").alias("pos"),
            F.substring_index(line, ":", 1).alias("key"),
            line.substr(F.instr(line, ":") + 1, F.lit(_MAX_LEN)).alias("value"),
        ),
    )


def last_header_value(headers: Column, key: str) -> Column:
    """The trimmed value of the last header named exactly ``key``; '' when there is none."""
    last = F.try_element_at(F.filter(headers, lambda h: h["key"] == key), F.lit(-1))
    return ascii_trim(F.coalesce(last["value"], F.lit("")))


def header_count(headers: Column, key: str) -> Column:
    return F.size(F.filter(headers, lambda h: h["key"] == key))


def to_pieces(value: Column) -> Column:
    """Split a To value on ';' when it has one, otherwise on ','; empty pieces are kept."""
    v = ascii_trim(value)
    return F.when(v.contains(";"), F.split(v, ";", -1)).otherwise(F.split(v, ",", -1))


def candidate_of(piece: Column) -> Column:
    """A piece trimmed and cut before its first space."""
    return F.substring_index(ascii_trim(piece), " ", 1)


def recipients_of(headers: Column) -> Column:
    """Recipients from every To header, in order: candidates containing '@', junk removed."""
    per_header = F.transform(
        F.filter(headers, lambda h: h["key"] == "To"),
        lambda h: F.transform(
            F.filter(F.transform(to_pieces(h["value"]), candidate_of), lambda c: c.contains("@")),
            lambda c: F.translate(c, ADDRESS_JUNK, ""),
        ),
    )
    return F.flatten(per_header)


def with_parsed(df: DataFrame, unfold: bool = False) -> DataFrame:
    """Add ``headers`` and ``body`` to rows carrying ``content``.

    Lines are split and trimmed once and both results derive from them; the stacked
    projections keep that shared work from being recomputed per column.
    """
    lines = df.withColumn("_lines", trimmed_lines(F.col("content")))
    block = folded_header_lines(F.col("content")) if unfold else header_block(F.col("_lines"))
    return lines.withColumn("headers", headers_from_lines(block)).withColumn(
        "body", body_text(F.col("_lines"))
    ).drop("_lines")


def with_envelope(parsed: DataFrame) -> DataFrame:
    """Add sender, sender_name, subject, n_subject_headers and recipients from ``headers``."""
    h = F.col("headers")
    return parsed.withColumns({
        "sender": last_header_value(h, "From"),
        "sender_name": last_header_value(h, "X-From"),
        "subject": last_header_value(h, "Subject"),
        "n_subject_headers": header_count(h, "Subject").cast("int"),
        "recipients": recipients_of(h),
    })


def pairs_of(sender: Column, recipients: Column) -> Column:
    """(src, dst) structs, one per recipient in order, all with the message's sender."""
    return F.transform(recipients, lambda r: F.struct(sender.alias("src"), r.alias("dst")))


def message_rows(files: DataFrame, unfold: bool = False) -> DataFrame:
    """The typed messages table for rows of (doc_id, path, content, ...)."""
    parsed = with_envelope(with_parsed(files, unfold))
    return parsed.select(
        "doc_id",
        "path",
        mailbox_of(F.col("path")).alias("mailbox"),
        file_name_of(F.col("path")).alias("file_name"),
        "sender",
        "sender_name",
        "subject",
        "n_subject_headers",
        "recipients",
        "body",
    )


# Row-level views used by the per-message queries.

def body_rows(files: DataFrame) -> DataFrame:
    return with_parsed(files).select("doc_id", "body")


def header_rows(files: DataFrame) -> DataFrame:
    """One row per header line: doc_id, pos, key, value."""
    rows = explode_rows(with_parsed(files), ["doc_id"], F.col("headers"), "h")
    return rows.select("doc_id", "h.pos", "h.key", "h.value")


def envelope_rows(files: DataFrame) -> DataFrame:
    return with_envelope(with_parsed(files)).select(
        "doc_id", "sender", "sender_name", "subject", "n_subject_headers"
    )


def candidate_rows(files: DataFrame) -> DataFrame:
    """One row per piece of every To header: doc_id, header_pos, piece_pos, candidate."""
    to_headers = header_rows(files).filter(F.col("key") == "To").select(
        "doc_id", F.col("pos").alias("header_pos"), "value"
    )
    pieces = explode_rows(to_headers, ["doc_id", "header_pos"], to_pieces(F.col("value")), "piece", pos="piece_pos")
    return pieces.select(
        "doc_id", "header_pos", F.col("piece_pos").cast("int"), candidate_of(F.col("piece")).alias("candidate")
    )


def recipient_rows(files: DataFrame) -> DataFrame:
    return with_envelope(with_parsed(files)).select("doc_id", "recipients")


def pair_rows(files: DataFrame, unfold: bool = False) -> DataFrame:
    """One row per message: doc_id and its (sender, recipient) pairs."""
    parsed = with_envelope(with_parsed(files, unfold))
    return parsed.select("doc_id", pairs_of(F.col("sender"), F.col("recipients")).alias("pairs"))
