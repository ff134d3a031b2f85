"""Column expressions for mail text: line splitting, ASCII trimming and case folding.

Everything here returns a ``Column`` built from Spark built-ins, so it runs inside the JVM
and is pipelined with the scan; nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as mail lines are trimmed: space, tab, CR, LF, VT and FF.
ASCII_WHITESPACE = " \t\r\n\x0b\x0c"

# The narrower set trimmed from lines of numeric text files: space, tab, CR and LF.
LINE_WHITESPACE = " \t\r\n"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# A line break is CRLF, LF or CR; one final break opens no extra line.
LINE_BREAK = r"\r\n|\n|\r"
_FINAL_LINE_BREAK = r"(\r\n|\n|\r)\z"


def ascii_trim(col: Column, chars: str = ASCII_WHITESPACE) -> Column:
    """Trim the given ASCII characters from both ends; other white space is kept."""
    return F.btrim(col, F.lit(chars))


def ascii_lower(col: Column) -> Column:
    """Lower-case A-Z only. Unlike ``lower`` this leaves every non-ASCII character as it is."""
    return F.translate(col, _UPPER, _LOWER)


def split_lines(col: Column) -> Column:
    """Split text into lines at CRLF, LF or CR, keeping empty lines but not a final empty one."""
    return F.split(F.regexp_replace(col, _FINAL_LINE_BREAK, ""), LINE_BREAK, -1)


def trimmed_lines(col: Column) -> Column:
    """The lines of ``col``, each trimmed of ASCII white space."""
    return F.transform(split_lines(col), lambda line: ascii_trim(line))


def header_block(lines: Column) -> Column:
    """The lines before the first empty one, or all lines when there is no empty line."""
    blank = F.array_position(lines, "")
    return F.when(blank > 0, F.slice(lines, 1, blank - 1)).otherwise(lines)


def body_text(lines: Column) -> Column:
    """The lines after the first empty one joined by single spaces; '' without an empty line."""
    blank = F.array_position(lines, "")
    rest = F.slice(lines, blank + 1, F.greatest(F.size(lines) - blank, F.lit(0)))
    return F.when(blank > 0, F.array_join(rest, " ")).otherwise(F.lit(""))


# One line break, CRLF taken whole (atomic, so a CRLF never reads as CR then LF).
_BREAK = r"(?>\r\n|\n|\r)"

# White space a trimmed line loses that can occur inside a line: space, tab, VT and FF.
_INLINE_SPACE = r"[ \t\x0B\f]"

# The start of the first line that is empty once trimmed: a line break or the start of the
# text, then only inline white space, then a line break or the end. One linear search, with
# no repeated group that could recurse once per line on a long header block.
FIRST_BLANK_LINE = rf"(?:\A|{_BREAK}){_INLINE_SPACE}*(?:{_BREAK}|\z)"


def first_blank_line(text: Column) -> Column:
    """1-based position where the first empty trimmed line's match starts; 0 when none."""
    return F.regexp_instr(text, F.lit(FIRST_BLANK_LINE))


def header_text(text: Column) -> Column:
    """The raw text of the header block: everything before the first empty trimmed line."""
    blank = first_blank_line(text)
    return F.when(blank > 0, text.substr(F.lit(1), blank - 1)).otherwise(text)
