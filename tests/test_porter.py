"""The Porter stemmer on the published examples, and its laws, in Python and in Spark."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailgrove.functions.porter import porter_stem, stem_list_array, stem_token, stem_tokens

# Word and stem pairs from the algorithm's published description.
PAPER_EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
    "rational": "ration", "valenci": "valenc", "hesitanci": "hesit", "digitizer": "digit",
    "conformabli": "conform", "radicalli": "radic", "differentli": "differ", "vileli": "vile",
    "analogousli": "analog", "vietnamization": "vietnam", "predication": "predic", "operator": "oper",
    "feudalism": "feudal", "decisiveness": "decis", "hopefulness": "hope", "callousness": "callous",
    "formaliti": "formal", "sensitiviti": "sensit", "sensibiliti": "sensibl", "triplicate": "triplic",
    "formative": "form", "formalize": "formal", "electriciti": "electr", "electrical": "electr",
    "hopeful": "hope", "goodness": "good", "revival": "reviv", "allowance": "allow",
    "inference": "infer", "airliner": "airlin", "gyroscopic": "gyroscop", "adjustable": "adjust",
    "defensible": "defens", "irritant": "irrit", "replacement": "replac", "adjustment": "adjust",
    "dependent": "depend", "adoption": "adopt", "homologou": "homolog", "communism": "commun",
    "activate": "activ", "angulariti": "angular", "homologous": "homolog", "effective": "effect",
    "bowdlerize": "bowdler", "probate": "probat", "rate": "rate", "cease": "ceas",
    "controll": "control", "roll": "roll", "generalizations": "gener", "oscillators": "oscil",
}


def test_published_examples():
    wrong = {w: (porter_stem(w), s) for w, s in PAPER_EXAMPLES.items() if porter_stem(w) != s}
    assert wrong == {}


def test_short_words_unchanged():
    for w in ["a", "b", "is", "as", "ys"]:
        assert porter_stem(w) == w


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcdefghijklmnopqrstuvwxyz", min_size=1, max_size=20))
def test_laws(word):
    stem = porter_stem(word)
    assert len(stem) <= len(word)
    assert porter_stem(word) == stem


def test_list_array_keeps_boundaries_and_slices():
    arr = pa.array([["ponies", "cats"], [], None, ["running", "ponies"]], pa.list_(pa.string()))
    out = stem_list_array(arr.slice(1, 3))
    assert out.to_pylist() == [[], None, ["run", "poni"]]


def test_spark_udfs(spark):
    df = spark.createDataFrame([(["hopping", "sky", "hopping"],), ([],)], "tokens array<string>")
    rows = df.select(stem_tokens("tokens").alias("s")).collect()
    assert [r.s for r in rows] == [["hop", "sky", "hop"], []]
    one = spark.createDataFrame([("filing",)], "t string").select(stem_token(F.col("t")).alias("s")).first()
    assert one.s == "file"
