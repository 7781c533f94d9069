"""Family keys and number parsing against plain-Python statements of the rules."""

from __future__ import annotations

import math
import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bestknown.functions import normalize_family, parse_number
from bestknown.functions.text import WHITE_SPACE

_DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def _is_letter(ch: str) -> bool:
    return unicodedata.category(ch).startswith("L")


def _title_char(ch: str) -> str:
    """Title-case form of one letter, with full mappings (ǆ -> ǅ, ß -> Ss)."""
    return ch.title()


def family_key(raw: str | None) -> str | None:
    """The rule in words: trim, collapse white-space runs, capitalise each letter run."""
    if raw is None:
        return None
    s = raw.strip(WHITE_SPACE)
    s = re.sub(f"[{re.escape(WHITE_SPACE)}]+", " ", s)
    out, prev_letter = [], False
    for ch in s:
        letter = _is_letter(ch)
        out.append((_title_char(ch) if not prev_letter else ch.lower()) if letter else ch)
        prev_letter = letter
    return "".join(out) or None


def number(raw: str | None) -> float | None:
    if raw is None:
        return None
    s = raw.strip(WHITE_SPACE)
    if not _DECIMAL.fullmatch(s):
        return None
    v = float(s)
    return None if math.isinf(v) else v


_ALPHABET = st.sampled_from(
    list("abcXYZ éÉñÑøß'-()&3 ") + ["\t", " ", "　", "  ", "k-d", "shor's", "ǆ"]
)
_NUMBERS = st.one_of(
    st.sampled_from(["5", " 5.5 ", "1e0", "+.5", "5.", "-2", "1d", "NaN", "inf", "0x1p3", "1,000", "", "~4"]),
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.text(alphabet="0123456789.eE+- \t", max_size=8),
)


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(_ALPHABET, max_size=8).map("".join), min_size=1, max_size=40))
def test_family_key_matches_the_rule(spark, raws):
    got = _apply(spark, raws, normalize_family)
    want = [family_key(r) for r in raws]
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_NUMBERS, min_size=1, max_size=40))
def test_number_parsing_matches_the_rule(spark, raws):
    assert _apply(spark, raws, parse_number) == [number(r) for r in raws]
