"""Raw sheet tables, read with an explicit schema.

Every cell arrives as text except the bookkeeping columns (row_id, sheet_row,
loaded_at); casting happens once, in the cleaning operators. Reading with an
explicit schema skips inference, and column pruning and filters still reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bestknown import presets

_BOOKKEEPING = (
    T.StructField("row_id", T.LongType(), False),
    T.StructField("source_file", T.StringType(), False),
    T.StructField("sheet_row", T.IntegerType(), False),
)
_LOADED_AT = T.StructField("loaded_at", T.TimestampType(), False)


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


ALGORITHMS_SCHEMA = T.StructType(
    [*_BOOKKEEPING, _LOADED_AT, *_text(*[raw for _n, raw, _k in presets.ALGORITHM_FIELDS])]
)
PROBLEMS_SCHEMA = T.StructType(
    [*_BOOKKEEPING, *_text(*[raw for _n, raw, _k in presets.PROBLEM_FIELDS])]
)
SERIAL_SCHEMA = T.StructType(
    [
        *_BOOKKEEPING,
        _LOADED_AT,
        *_text("family_name", "variation", "year", "time_class", "time_expr", "authors", "parallel", "quantum"),
    ]
)
PARALLEL_SCHEMA = T.StructType(
    [
        *_BOOKKEEPING,
        _LOADED_AT,
        *_text("family_name", "variation", "year", "time_class", "time_expr", "authors"),
    ]
)
FEED_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("entry_id", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        *_text("action", "family_name", "variation", "algorithm_name", "year", "time_class", "looked_at", "gate_count"),
    ]
)

SCHEMAS = {
    presets.ALGORITHMS_TABLE: ALGORITHMS_SCHEMA,
    presets.PROBLEMS_TABLE: PROBLEMS_SCHEMA,
    presets.SERIAL_TABLE: SERIAL_SCHEMA,
    presets.PARALLEL_TABLE: PARALLEL_SCHEMA,
    presets.FEED_TABLE: FEED_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a raw table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_sheet(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw sheet table from ``tables_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_algorithms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sheet(spark, tables_dir, presets.ALGORITHMS_TABLE)


def read_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sheet(spark, tables_dir, presets.PROBLEMS_TABLE)


def read_serial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sheet(spark, tables_dir, presets.SERIAL_TABLE)


def read_parallel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sheet(spark, tables_dir, presets.PARALLEL_TABLE)
