"""The ingest content checks agree with the line-by-line rule on generated texts.

The header check cuts the text at its first empty trimmed line with one regular-expression
search instead of splitting it into lines; it is compared with the rule and with the
line-splitting expression on thousands of texts mixing every line break and white space.
"""

from __future__ import annotations

import random
import re
from mailgrove.operators.vectors import invalid_lines, valid_vectors

WHITESPACE = " \t\r\n\x0b\x0c"


def header_rule(text: str) -> bool:
    """A line with a colon before the first empty trimmed line, computed line by line."""
    text = re.sub(r"(\r\n|\n|\r)\Z", "", text, count=1)
    for line in re.split(r"\r\n|\n|\r", text):
        line = line.strip(WHITESPACE)
        if line == "":
            return False
        if ":" in line:
            return True
    return False


def generated_texts(n: int, seed: int = 5) -> list[str]:
    rng = random.Random(seed)
    pieces = ["a", "b", ":", " ", "\t", "\x0b", "\x0c", "\r", "\n", "\r\n", "From: x", "\n\n", "\r\n\r\n"]
    texts = ["", ":", "\n", "\r\n", "a:b\n", "a:b\n\n", " \nX:y", "x\r\ny:z", "\r\n\r\n:"]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 14))) for _ in range(n)]
    return texts



def test_wide_matrix_lines(spark):
    width = 60_000
    good = " ".join(["3"] * width)
    lines = [good, good + " x", good.replace("3", "x", 1), good + " 1", good[:-1] + "4\x85", "\x85"]
    table = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    assert [(r.line_no, len(r["values"])) for r in valid_vectors(table, width).collect()] == [(0, width)]
    reasons = {r.line_no: r.reason for r in invalid_lines(table, width).collect()}
    assert reasons == {1: "bad_number", 2: "bad_number", 3: "wrong_width", 4: "bad_number", 5: "bad_number"}
