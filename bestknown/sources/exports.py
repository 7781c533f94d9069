"""CSV and JSON Lines exports of cleaned tables, readable back unchanged.

CSV: UTF-8 with a header, every non-NULL field quoted and quotes doubled, so
commas, quotes, newlines and backslashes survive; NULL is an empty unquoted
field. JSON Lines: one object per row with every column present, NULL as
null. Both are read back with the table's explicit schema, never inferred.

``compression`` (such as 'gzip') is for exports that are kept: the text is
several times the size of the table's Parquet files. Readers tell it from the
file names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# CSV with newlines inside fields and gzip files cannot be split, so one task reads a whole file: files
# stay short however many rows the task that writes them has. gzip's fastest level takes under half the
# CPU time of the default, for files about 30 % larger.
_FILE_OPTIONS = {"maxRecordsPerFile": "50000", "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "none") -> None:
    """Write ``df`` as headed, fully quoted UTF-8 CSV files under ``path``."""
    df.write.mode(mode).options(**_CSV_OPTIONS, **_FILE_OPTIONS).csv(path, compression=compression)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` with the given schema."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "none") -> None:
    """Write ``df`` as JSON Lines, keeping NULL fields as explicit nulls."""
    df.write.mode(mode).options(**_FILE_OPTIONS).json(path, compression=compression, ignoreNullFields=False)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines written by ``write_json_lines`` with the given schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
