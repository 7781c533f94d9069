"""Display labels computed as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bestknown import presets
from bestknown.functions.text import strip_ws


def class_label(c: str | Column, labels: dict = presets.CLASS_LABELS) -> Column:
    """Complexity name of an integer class; '' for other values and NULL."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for code, name in labels.items():
        out = (F.when if out is None else out.when)(c == F.lit(float(code)), name)
    return out.otherwise("")


def event_label(
    name: str | Column | None,
    fallback: str | Column | None,
    suffixes=presets.LABEL_SUFFIXES,
    max_chars: int = presets.LABEL_MAX_CHARS,
) -> Column:
    """Short label of a record event.

    The name if present and non-empty, else the fallback if present and
    non-empty, else ''. Trimmed, each suffix removed once in the given order,
    then cut to ``max_chars`` characters. Either input may be None when the
    table has no such column.
    """
    picks = []
    for c in (name, fallback):
        if c is None:
            continue
        c = F.col(c) if isinstance(c, str) else c
        picks.append(F.when(c != "", c))
    text = strip_ws(F.coalesce(*picks, F.lit("")))
    for suffix in suffixes:
        text = F.regexp_replace(text, r"\Q" + suffix + r"\E\z", "")
    return F.substring(text, 1, max_chars)
