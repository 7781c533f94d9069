"""Jobs that start from uploaded workbooks instead of sheet tables.

The uploads lie in a table with a ``workbook_id`` and the file's ``content``.
Each job decodes them once, writes the decoded rows to the shared checkpoint
folder and reads every sheet from there.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestknown import presets
from bestknown.operators import cleaning
from bestknown.plans import run_jobs
from bestknown.session import durable_dir, work_dir
from bestknown.sources import publish, sheets, workbook


def decoded_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sheet row of the uploaded workbooks, decoded once and written partitioned by sheet."""
    uploads = spark.read.parquet(sheets.table_path(tables_dir, presets.WORKBOOKS_TABLE))
    path = work_dir(spark, "decoded_workbooks")
    workbook.decode_workbooks(uploads, presets.WORKBOOK_SHEETS).write.partitionBy("sheet").parquet(path)
    return spark.read.schema(workbook.DECODED_SCHEMA).parquet(path)


def _sheet(decoded: DataFrame, name: str) -> DataFrame:
    return workbook.sheet_table(decoded, name, presets.WORKBOOK_SHEETS[name])


def workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of all four sheets as text, under one set of column names.

    ``row_id`` keeps the order of workbooks and rows within a sheet; columns
    that a sheet does not have are NULL.
    """
    decoded = decoded_uploads(spark, tables_dir)
    tables = [_sheet(decoded, name).select(F.lit(name).alias("sheet"), "*") for name in presets.WORKBOOK_SHEETS]
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def catalogue_from_workbooks(
    spark: SparkSession, tables_dir: str, version: str = "v1", root: str | None = None, rebuild: bool = False
) -> DataFrame:
    """Publish the clean catalogue of the uploaded workbooks and return its algorithms.

    A complete publication of the version is read back without decoding
    anything; set ``rebuild`` after workbooks have been added. Workbooks that
    could not be read are published as the table ``unreadable``.
    """
    root = root or durable_dir(spark, "workbook_catalogue", tables_dir)
    if rebuild or publish.read_summary(spark, root, version) is None:
        decoded = decoded_uploads(spark, tables_dir)
        publish.publish_clean_tables(
            _sheet(decoded, presets.ALGORITHMS_SHEET), _sheet(decoded, presets.PROBLEMS_SHEET),
            root, version, rebuild, notes={"unreadable": workbook.unreadable(decoded)},
        )
    return publish.read_published(spark, root, version, "algorithms").select(
        *workbook.place_of("row_id"), "family", "variation", "algorithm", "year", "time_class", "space_class"
    )


def comparison_from_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all comparison reports of the uploaded workbooks and return two of them in one table.

    'best' gives each family's least time class per category, 'cumulative' the
    running total of improvements per category and year.
    """
    decoded = decoded_uploads(spark, tables_dir)
    comparison_sheets = (presets.ALGORITHMS_SHEET, presets.SERIAL_SHEET, presets.PARALLEL_SHEET)
    cats, reports = run_jobs.write_comparison(
        cleaning.clean_categories(*(_sheet(decoded, name) for name in comparison_sheets)),
        work_dir(spark, "comparison_from_workbooks"),
    )
    best = cats.where("time_class is not null").groupBy("category", F.col("family").alias("item")).agg(F.min("time_class").alias("value"))
    totals = spark.read.parquet(reports["cumulative"]).select(
        "category", F.col("year").cast("string").alias("item"), F.col("cumulative").cast("double").alias("value")
    )
    return best.select(F.lit("best").alias("report"), "*").unionByName(totals.select(F.lit("cumulative").alias("report"), "*"))
