"""The plain-text count-matrix and vocabulary files read by the clustering and topic jobs.

A count-matrix line is space-separated numbers, one per vocabulary term. A line is valid
when, trimmed of space, tab, CR and LF, it splits on single spaces into exactly as many
numbers as the vocabulary has terms. Invalid lines are set aside with a reason instead of
stopping the job. Validation is one regular expression and a count of spaces per line, in
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgrove.functions.text import LINE_WHITESPACE, ascii_trim
from mailgrove.operators.ordering import with_consecutive_ids

# A piece of a line that is not a number (optional sign, digits, optional fraction). Looking for
# one bad piece, not for a whole line of good ones, keeps the match short however wide the line is.
BAD_PIECE = r"(?:\A| )(?![+-]?[0-9]+(?:\.[0-9]+)?(?: |\z))"


def _trimmed(line: Column) -> Column:
    return ascii_trim(line, LINE_WHITESPACE)


def number_count(trimmed: Column) -> Column:
    """Numbers on a line without a bad piece: its single spaces plus one.

    Counting spaces needs no array of pieces, so validation splits no line; only valid
    lines are split, once, when their values are parsed.
    """
    return F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit(""))) + 1


def line_reason(line: Column, width: int) -> Column:
    """Why a line is not a vector: 'empty', 'bad_number', 'wrong_width'; null when valid."""
    t = _trimmed(line)
    return (
        F.when(t == "", F.lit("empty"))
        .when(t.rlike(BAD_PIECE), F.lit("bad_number"))
        .when(number_count(t) != width, F.lit("wrong_width"))
    )


def parse_values(line: Column) -> Column:
    """The numbers of a valid line as doubles, in order.

    ``try_cast`` keeps the expression safe wherever Spark evaluates it; on a valid line
    every piece is a number, so no null appears.
    """
    return F.split(_trimmed(line), " ", -1).try_cast("array<double>")


def checked_lines(lines: DataFrame, width: int) -> DataFrame:
    return lines.withColumn("reason", line_reason(F.col("line"), width))


def valid_vectors(lines: DataFrame, width: int) -> DataFrame:
    """(line_no, values) for every valid line."""
    checked = checked_lines(lines, width)
    return checked.where(F.col("reason").isNull()).select("line_no", parse_values(F.col("line")).alias("values"))


def invalid_lines(lines: DataFrame, width: int) -> DataFrame:
    """(line_no, line, reason) for every invalid line."""
    return checked_lines(lines, width).where(F.col("reason").isNotNull()).select("line_no", "line", "reason")


def vocabulary_from_lines(lines: DataFrame) -> DataFrame:
    """(term_id, term): the 0-based line number and the trimmed term."""
    return lines.select(
        F.col("line_no").cast("long").alias("term_id"), _trimmed(F.col("line")).alias("term")
    )


def row_index(lines: DataFrame) -> DataFrame:
    """(line_no, row_index): the 0-based position of each line in line_no order."""
    ranked, _ = with_consecutive_ids(lines.select("line_no"), "line_no", "row_index")
    return ranked.select("line_no", "row_index")
