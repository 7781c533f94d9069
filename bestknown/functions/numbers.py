"""Numeric parsing of text cells.

A cast alone is too generous for spreadsheet cells: Spark accepts "1d", "2f",
hexadecimal floats and "NaN". Cells are therefore parsed only when, once
trimmed, they are a plain decimal number with an optional sign, point and
exponent; everything else becomes NULL, and so do infinities.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bestknown.functions.text import strip_ws

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

_INF = float("inf")


def parse_number(c: str | Column) -> Column:
    """Parse a text cell to DOUBLE, or NULL when it is not a finite plain number."""
    text = strip_ws(F.col(c) if isinstance(c, str) else c)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & ~value.isin(_INF, -_INF), value)


def truncate_int(c: str | Column) -> Column:
    """Numeric value to INT, toward zero (1991.9 gives 1991); NULL when out of range."""
    return (F.col(c) if isinstance(c, str) else c).try_cast("int")
