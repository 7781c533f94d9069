"""Cells at fault in a raw sheet, judged by the rules of primary cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestknown import presets
from bestknown.functions.numbers import parse_number, truncate_int
from bestknown.functions.text import clean_text


def _fault(column: str, at_fault: Column, drops_row: bool) -> Column:
    found = F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value"), F.lit(drops_row).alias("drops_row"))
    return F.when(F.coalesce(at_fault, F.lit(False)), found)


def with_faults(raw: DataFrame, fields, into: str = "faults") -> DataFrame:
    """Add an array of the cells at fault: ``column_name``, ``value`` as it came and ``drops_row``.

    At fault are numeric cells that hold something else than a number, and the cells
    for which cleaning drops the row (``drops_row``): an empty family, a year that is
    empty or no whole number in range, and a ``looked_at`` that marks unreviewed rows.
    """
    faults = [_fault("family_name", clean_text("family_name").isNull(), True)]
    for _name, column, kind in fields:
        number = parse_number(column)
        if column == "year":
            faults.append(_fault(column, truncate_int(number).isNull(), True))
        elif kind == "number":
            faults.append(_fault(column, clean_text(column).isNotNull() & number.isNull(), False))
        if column == "looked_at":
            faults.append(_fault(column, number.isin(*presets.EXCLUDED_LOOKED_AT), True))
    return raw.withColumn(into, F.array_compact(F.array(*faults)))


def dropped_rows(judged: DataFrame, faults: str = "faults") -> DataFrame:
    """The rows that cleaning drops, whole and with their cells as they came."""
    return judged.where(F.exists(faults, lambda f: f["drops_row"])).drop(faults)
