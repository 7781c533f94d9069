"""Small helpers for building test tables and comparing results."""

from __future__ import annotations

import math

import pandas as pd

from bestknown.sources.sheets import ALGORITHMS_SCHEMA, PARALLEL_SCHEMA, PROBLEMS_SCHEMA, SERIAL_SCHEMA

_LOADED = pd.Timestamp("2020-01-01")


def raw_table(spark, schema, rows: list[dict]):
    """A raw sheet table from dicts of the given cells; other cells are NULL."""
    out = []
    for i, r in enumerate(rows):
        rec = {f.name: None for f in schema.fields}
        if "row_id" in rec:
            rec.update({"source_file": "book.xlsx", "sheet_row": i + 2, "loaded_at": _LOADED.to_pydatetime()})
        rec.update(r)
        out.append(tuple(rec[f.name] for f in schema.fields))
    return spark.createDataFrame(out, schema)


def raw_algorithms(spark, rows):
    return raw_table(spark, ALGORITHMS_SCHEMA, rows)


def raw_problems(spark, rows):
    return raw_table(spark, PROBLEMS_SCHEMA, rows)


def raw_serial(spark, rows):
    return raw_table(spark, SERIAL_SCHEMA, rows)


def raw_parallel(spark, rows):
    return raw_table(spark, PARALLEL_SCHEMA, rows)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{round(v, 9):.12g}")
    return v


def rows_of(df) -> list[tuple]:
    """Rows as plain tuples, floats rounded, in a stable order."""
    return sorted(
        (tuple(_norm(v) for v in r) for r in df.collect()),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )


def frame_rows(pdf: pd.DataFrame) -> list[tuple]:
    """The same normal form for a pandas frame (for example from DuckDB)."""
    clean = pdf.astype(object).where(pd.notna(pdf), None)
    return sorted(
        (tuple(_norm(v) for v in r) for r in clean.values.tolist()),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )
