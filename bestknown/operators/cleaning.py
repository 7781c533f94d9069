"""Cleaning of the raw catalogue sheets into typed tables.

Two profiles exist and they differ on purpose:

* the *primary* profile (``clean_algorithms``, ``clean_problems``) trims every
  text cell, collapses white space inside family names, drops rows flagged
  with the not-looked-at sentinel and fills a missing variation with the
  family;
* the *comparison* profile (``clean_categories``) only trims and title-cases
  the family, keeps other text untouched, keeps missing variations and the
  sentinel rows, and filters the serial sheet to truly serial algorithms.

Every step is a narrow projection or filter, so a whole profile is one stage
that streams next to the Parquet scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestknown import presets
from bestknown.functions.numbers import parse_number, truncate_int
from bestknown.functions.text import clean_text, normalize_family, strip_ws
from bestknown.operators.compare import union_categories


def rename_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Rename sheet header texts to raw column names; other columns pass through."""
    return df.select(
        [F.col(f"`{c}`").alias(headers.get(c, c)) for c in df.columns]
    )


def select_fields(
    df: DataFrame,
    fields: Iterable[tuple[str, str, str]],
    keep: Iterable[str] = ("row_id",),
    strict: bool = False,
) -> DataFrame:
    """Keep ``keep`` columns, then each field's raw column renamed, in field order.

    Raw columns absent from ``df`` are skipped, or raise when ``strict``.
    """
    present = set(df.columns)
    cols: list[Column] = [F.col(c) for c in keep]
    for name, raw, _kind in fields:
        if raw in present:
            cols.append(F.col(raw).alias(name))
        elif strict:
            raise ValueError(f"missing column {raw!r} for field {name!r}")
    return df.select(cols)


def coerce_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse the listed text columns that exist into DOUBLE; junk becomes NULL."""
    present = set(df.columns)
    return df.withColumns({c: parse_number(c) for c in cols if c in present})


def clean_strings(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim Unicode white space of the listed text columns; '' and 'nan' become NULL."""
    present = set(df.columns)
    return df.withColumns({c: clean_text(c) for c in cols if c in present})


def exclude_sentinel(
    df: DataFrame, col: str = "looked_at", values=presets.EXCLUDED_LOOKED_AT
) -> DataFrame:
    """Drop rows whose ``col`` is one of ``values``; NULL is kept. No-op without the column."""
    if col not in df.columns:
        return df
    return df.where(~F.coalesce(F.col(col).isin(*values), F.lit(False)))


def require_values(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows lacking any of the given columns."""
    return df.dropna(subset=list(cols))


def default_variation(df: DataFrame) -> DataFrame:
    """Fill a missing variation with the (already normalised) family."""
    return df.withColumn("variation", F.coalesce("variation", "family"))


def serial_filter(df: DataFrame) -> DataFrame:
    """Keep truly serial rows: parallel equal to 0 and quantum not 1.

    A NULL quantum flag is kept; a NULL parallel flag is dropped.
    """
    return df.where((F.col("parallel") == 0) & ~F.col("quantum").eqNullSafe(1.0))


def family_key(raw: str, collapse: bool) -> Column:
    """The canonical family key of a text column whose rows all hold a family.

    Callers keep only rows whose trimmed family text is present and
    non-empty before computing the key, and the key of such a text is never
    empty, so the ``coalesce`` never substitutes anything. It declares the
    column non-nullable: NULL checks on the key that come later (joins,
    grouping keys) then fold away instead of being pushed below this
    projection, where they would evaluate the title-casing a second time.
    """
    return F.coalesce(normalize_family(raw, collapse=collapse), F.lit(""))


def has_family(raw: str) -> Column:
    """True when the trimmed family text is present and non-empty."""
    return F.nullif(strip_ws(F.col(raw)), F.lit("")).isNotNull()


def _fields_of(fields, kind):
    return [name for name, _raw, k in fields if k == kind]


def clean_algorithms(raw: DataFrame, fields=presets.ALGORITHM_FIELDS) -> DataFrame:
    """Primary cleaning of the algorithm sheet.

    Select and rename, parse numbers, trim text, drop sentinel rows, drop rows
    without family or year, truncate the year, normalise the family key
    (collapsing inner white space) and default the variation.
    """
    df = select_fields(raw, fields)
    df = coerce_numeric(df, _fields_of(fields, "number"))
    df = clean_strings(df, _fields_of(fields, "text"))
    df = exclude_sentinel(df)
    df = require_values(df, ["family", "year"])
    df = df.withColumn("year", truncate_int("year")).where(F.col("year").isNotNull())
    df = df.withColumn("family", family_key("family", collapse=True))
    return default_variation(df)


def clean_problems(raw: DataFrame, fields=presets.PROBLEM_FIELDS) -> DataFrame:
    """Primary cleaning of the problem sheet (no sentinel filter)."""
    df = select_fields(raw, fields)
    df = coerce_numeric(df, _fields_of(fields, "number"))
    df = clean_strings(df, _fields_of(fields, "text"))
    df = require_values(df, ["family"])
    df = df.withColumn("family", family_key("family", collapse=True))
    return default_variation(df)


CATEGORY_COLUMNS = (
    "category",
    "row_id",
    "family",
    "variation",
    "year",
    "time_class",
    "time_expr",
    "space_class",
    "space_expr",
)


def clean_category(raw: DataFrame, category: str) -> DataFrame:
    """Comparison cleaning of one sheet, tagged with ``category``.

    The family is trimmed and title-cased with inner white space kept; other
    text is untouched and a missing variation stays missing. Only the
    quantum sheet carries space columns; the serial sheet is filtered to
    rows that are neither parallel nor quantum. A missing column is an error.
    """
    is_quantum = category == "quantum"
    cols = {
        "category": F.lit(category),
        "row_id": F.col("row_id"),
        "family": family_key("family_name", collapse=False),
        "variation": F.col("variation"),
        "year": parse_number("year"),
        "time_class": parse_number("time_class"),
        "time_expr": F.col("time_expr"),
        "space_class": parse_number("space_class") if is_quantum else F.lit(None).cast("double"),
        "space_expr": F.col("space_expr") if is_quantum else F.lit(None).cast("string"),
    }
    if category == "serial":
        cols["parallel"] = parse_number("parallel")
        cols["quantum"] = parse_number("quantum")
    df = raw.where(has_family("family_name")).select([c.alias(n) for n, c in cols.items()])
    df = require_values(df, ["year"])
    df = df.withColumn("year", truncate_int("year")).where(F.col("year").isNotNull())
    if category == "serial":
        df = serial_filter(df)
    return df.select(*CATEGORY_COLUMNS)


def clean_categories(
    quantum: DataFrame, serial: DataFrame, parallel: DataFrame
) -> DataFrame:
    """One long table of the three comparison sheets, keyed by (category, row_id)."""
    return union_categories(
        clean_category(quantum, "quantum"),
        clean_category(serial, "serial"),
        clean_category(parallel, "parallel"),
    )


def serial_candidates(serial: DataFrame) -> DataFrame:
    """Serial sheet after comparison cleaning, before the serial filter."""
    df = serial.where(has_family("family_name")).select(
        "row_id",
        family_key("family_name", collapse=False).alias("family"),
        parse_number("year").alias("year"),
        parse_number("parallel").alias("parallel"),
        parse_number("quantum").alias("quantum"),
    )
    df = require_values(df, ["year"])
    return df.where(truncate_int("year").isNotNull())
