"""Porter (1980) suffix stripping, and Arrow UDFs that apply it to token columns.

The stemmer follows the published algorithm, steps 1a to 5b. Within a step only the rule
with the longest matching suffix is considered; when its condition fails the step leaves the
word alone. ``y`` is a consonant at the start of a word or after a vowel, and a vowel after a
consonant. Words of one or two letters are returned unchanged.

Spark has no stemmer, so the UDFs below are the one place where corpus cleaning runs Python.
They work on whole Arrow batches: a batch of token lists is flattened, dictionary-encoded in
Arrow's C++ kernels, and only the distinct tokens of the batch reach Python, where a
per-worker memo answers most of them. Per-token work therefore stays in Arrow, and the
stemmer itself runs once per distinct token and worker.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

# Step 2 rules, condition m > 0.
_STEP2 = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
    ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
    ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
    ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
)

# Step 3 rules, condition m > 0.
_STEP3 = (
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
    ("ful", ""), ("ness", ""),
)

# Step 4 suffixes, removed when m > 1 ("ion" also needs a stem ending in s or t).
_STEP4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
    "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
)


def _longest_first(rules):
    return tuple(sorted(rules, key=lambda r: -len(r[0] if isinstance(r, tuple) else r)))


_STEP2_ORDERED = _longest_first(_STEP2)
_STEP3_ORDERED = _longest_first(_STEP3)
_STEP4_ORDERED = _longest_first(_STEP4)


def _cv(word: str) -> str:
    """One letter per character: 'c' for a consonant, 'v' for a vowel."""
    out = []
    for i, ch in enumerate(word):
        if ch in "aeiou":
            out.append("v")
        elif ch == "y":
            out.append("c" if i == 0 or out[i - 1] == "v" else "v")
        else:
            out.append("c")
    return "".join(out)


def _measure(cv: str) -> int:
    """Porter's m: the number of vowel-consonant sequences in [C](VC)^m[V]."""
    return sum(1 for i in range(1, len(cv)) if cv[i - 1] == "v" and cv[i] == "c")


def _has_vowel(cv: str) -> bool:
    return "v" in cv


def _ends_double_consonant(word: str, cv: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and cv[-1] == "c"


def _ends_cvc(word: str, cv: str) -> bool:
    return len(word) >= 3 and cv[-3:] == "cvc" and word[-1] not in "wxy"


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ies"):
        return w[:-2]
    if w.endswith("ss"):
        return w
    if w.endswith("s"):
        return w[:-1]
    return w


def _step1b(w: str) -> str:
    if w.endswith("eed"):
        stem = w[:-3]
        return w[:-1] if _measure(_cv(stem)) > 0 else w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if not _has_vowel(_cv(stem)):
                return w
            return _step1b_tidy(stem)
    return w


def _step1b_tidy(stem: str) -> str:
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    cv = _cv(stem)
    if _ends_double_consonant(stem, cv) and stem[-1] not in "lsz":
        return stem[:-1]
    if _measure(cv) == 1 and _ends_cvc(stem, cv):
        return stem + "e"
    return stem


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(_cv(w[:-1])):
        return w[:-1] + "i"
    return w


def _replace_step(w: str, rules, min_measure: int) -> str:
    for suffix, replacement in rules:
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            return stem + replacement if _measure(_cv(stem)) > min_measure else w
    return w


def _step4(w: str) -> str:
    for suffix in _STEP4_ORDERED:
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if _measure(_cv(stem)) <= 1:
                return w
            if suffix == "ion" and not stem.endswith(("s", "t")):
                return w
            return stem
    return w


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        cv = _cv(stem)
        m = _measure(cv)
        if m > 1 or (m == 1 and not _ends_cvc(stem, cv)):
            w = stem
    cv = _cv(w)
    if _measure(cv) > 1 and _ends_double_consonant(w, cv) and w.endswith("l"):
        w = w[:-1]
    return w


def porter_stem(word: str) -> str:
    """Stem one lower-case word with the Porter (1980) algorithm."""
    if len(word) <= 2:
        return word
    w = _step1a(word)
    w = _step1b(w)
    w = _step1c(w)
    w = _replace_step(w, _STEP2_ORDERED, 0)
    w = _replace_step(w, _STEP3_ORDERED, 0)
    w = _step4(w)
    return _step5(w)


# Per-worker memo; cleared when it grows past the bound so memory stays flat.
_MEMO: dict[str, str] = {}
_MEMO_LIMIT = 2_000_000


def _stem_cached(word: str) -> str:
    stem = _MEMO.get(word)
    if stem is None:
        if len(_MEMO) >= _MEMO_LIMIT:
            _MEMO.clear()
        stem = porter_stem(word)
        _MEMO[word] = stem
    return stem


def stem_string_array(values: pa.Array) -> pa.Array:
    """Stem every string of an Arrow array, running Python once per distinct value."""
    if len(values) == 0:
        return pa.array([], pa.string())
    encoded = pc.dictionary_encode(values)
    distinct = encoded.dictionary.to_pylist()
    stems = pa.array([None if v is None else _stem_cached(v) for v in distinct], pa.string())
    return stems.take(encoded.indices)


def stem_list_array(lists: pa.Array) -> pa.Array:
    """Stem every token of an Arrow list<string> array, keeping list boundaries and nulls."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    offsets = lists.offsets
    start = offsets[0].as_py()
    end = offsets[-1].as_py()
    flat = lists.values.slice(start, end - start)
    stemmed = stem_string_array(flat)
    rebased = pc.subtract(offsets, pa.scalar(start, offsets.type))
    mask = lists.is_null() if lists.null_count else None
    return pa.ListArray.from_arrays(rebased, stemmed, mask=mask)


@arrow_udf(ArrayType(StringType()))
def stem_tokens(tokens: pa.Array) -> pa.Array:
    """Spark column function: stem each element of an array<string> column, in order."""
    return stem_list_array(tokens)


@arrow_udf(StringType())
def stem_token(token: pa.Array) -> pa.Array:
    """Spark column function: stem a string column."""
    if isinstance(token, pa.ChunkedArray):
        token = token.combine_chunks()
    return stem_string_array(token)
