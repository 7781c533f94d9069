"""Text column expressions: trimming, missing-text tokens and family keys.

All are built-in Spark expressions, so they run inside the JVM next to the
scan and never leave whole-stage code generation for Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: one Unicode white-space character (tabs, newlines, no-break
# spaces, ideographic space, ...), not only the ASCII space that trim() removes.
_WS = r"\p{IsWhite_Space}"
_INNER_WS = rf"{_WS}+"
# The Unicode White_Space characters, for trimming both ends with trim(),
# which only looks at the characters it removes: tab, line feed, line
# tabulation, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad through hair space (U+2000-U+200A), line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# A maximal run of letters, or a maximal run of anything else.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"

# Cell texts that mean "missing" once trimmed.
MISSING_TEXT = ("", "nan")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def missing_to_null(c: str | Column, tokens=MISSING_TEXT) -> Column:
    """Turn the given exact texts (default: empty and 'nan') into NULL."""
    c = _col(c)
    out = c
    for token in tokens:
        out = F.nullif(out, F.lit(token))
    return out


def clean_text(c: str | Column, tokens=MISSING_TEXT) -> Column:
    """Trim Unicode white space, then map missing-text tokens to NULL."""
    return missing_to_null(strip_ws(c), tokens)


def collapse_ws(c: str | Column) -> Column:
    """Replace every run of Unicode white space with one ASCII space."""
    return F.regexp_replace(_col(c), _INNER_WS, " ")


def title_case(c: str | Column) -> Column:
    """Upper-case the first letter of each maximal run of letters, lower the rest.

    Unlike initcap(), a word boundary is any non-letter, so "shor's" becomes
    "Shor'S", "3sum" becomes "3Sum" and "k-d tree" becomes "K-D Tree".
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(_LETTER_RUNS), 1)
    titled = F.transform(
        pieces, lambda p: F.when(p.rlike(r"^\p{L}"), F.initcap(p)).otherwise(p)
    )
    return F.array_join(titled, "")


def normalize_family(c: str | Column, collapse: bool = True) -> Column:
    """Canonical family key: trim, optionally collapse inner white space,
    title-case, and map an empty result to NULL."""
    s = strip_ws(_col(c))
    if collapse:
        s = collapse_ws(s)
    return F.nullif(title_case(s), F.lit(""))
