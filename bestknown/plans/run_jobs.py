"""Jobs that write: publishing, whole pipeline runs, exports and the stream.

Each takes a Spark session and the folder holding the raw Parquet tables.
Outputs go to a fresh folder under the session's shared checkpoint folder
(see ``bestknown.session``), and the returned DataFrame reads them back.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestknown import presets
from bestknown.operators import cleaning, keys, quarantine
from bestknown.plans import comparison, insights, primary
from bestknown.session import durable_dir, work_dir
from bestknown.sources import exports, publish, sheets
from bestknown.streaming import improvements


def publish_clean_tables(
    spark: SparkSession, tables_dir: str, version: str = "v1", root: str | None = None, rebuild: bool = False
) -> DataFrame:
    """Clean both sheets once and publish them under ``root``; later calls and sessions reuse the version.

    ``root`` defaults to a folder for these tables in the configured
    checkpoint folder. Set ``rebuild`` after the tables have changed.
    """
    root = root or durable_dir(spark, "publications", tables_dir)
    alg = sheets.read_algorithms(spark, tables_dir)
    prob = sheets.read_problems(spark, tables_dir)
    return publish.publish_clean_tables(alg, prob, root, version, rebuild)


def primary_report_run(spark: SparkSession, tables_dir: str, version: str = "v1") -> DataFrame:
    """Publish the cleaned tables, summarise them, check key coverage, then the ten reports.

    The dataset summary and key coverage are written next to the
    publication; the returned table holds the ten period reports.
    """
    root = work_dir(spark, "primary_report_run")
    publish.publish_clean_tables(
        sheets.read_algorithms(spark, tables_dir), sheets.read_problems(spark, tables_dir),
        root, version,
    )
    algorithms = publish.read_published(spark, root, version, "algorithms")
    problems = publish.read_published(spark, root, version, "problems")
    target = publish.current_build_dir(spark, root, version)
    keys.key_coverage(algorithms, problems).coalesce(1).write.mode("overwrite").json(
        f"{target}/coverage"
    )
    return primary.default_period_reports(algorithms)


def comparison_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the three sheets once, then write the comparison reports.

    Returns one row per report with its output folder and row count.
    """
    cats = cleaning.clean_categories(
        sheets.read_algorithms(spark, tables_dir),
        sheets.read_serial(spark, tables_dir),
        sheets.read_parallel(spark, tables_dir),
    )
    _cats, reports = write_comparison(cats, work_dir(spark, "comparison_run"))
    index = None
    for name, path in reports.items():
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "n_rows"
        )
        index = part if index is None else index.unionByName(part)
    return index


def write_comparison(cats: DataFrame, root: str) -> tuple[DataFrame, dict[str, str]]:
    """Write the cleaned categories, their summary and every comparison report under ``root``.

    Returns the written categories and the folder of each report by name.
    """
    spark = cats.sparkSession
    cats.write.partitionBy("category").parquet(f"{root}/categories")
    # Reports on one category then read only its folder.
    cats = spark.read.schema(cats.schema).parquet(f"{root}/categories")
    comparison.category_summary(cats).coalesce(1).write.json(f"{root}/summary")

    def write_report(name: str, build) -> str:
        path = f"{root}/reports/{name}"
        build(cats).write.parquet(path)
        return path

    # The reports are independent small jobs over the written table; submitting
    # them together lets the scheduler run their stages side by side.
    with ThreadPoolExecutor(max_workers=len(comparison.COMPARISON_REPORTS)) as pool:
        written = {name: pool.submit(write_report, name, build) for name, build in comparison.COMPARISON_REPORTS}
        return cats, {name: future.result() for name, future in written.items()}


def catalogue_changes(
    spark: SparkSession, tables_dir: str, cutoff: datetime = datetime(2024, 1, 1), root: str | None = None
) -> DataFrame:
    """Publish the catalogue as loaded before ``cutoff`` and as it is now, then tell which problems changed.

    Both versions are built anew under their own names, 'before' and
    'current', and read back by name. ``cutoff`` is compared with the load
    times as stored, whatever the session's time zone.
    """
    root = root or work_dir(spark, "catalogue_changes")
    raw = sheets.read_algorithms(spark, tables_dir)
    start = F.timestamp_micros(F.lit((cutoff - datetime(1970, 1, 1)) // timedelta(microseconds=1)))
    loaded_at = F.col("loaded_at")

    def published(version: str, rows: DataFrame) -> DataFrame:
        publish.publish_tables({"algorithms": rows}, root, version, rebuild=True)
        return publish.read_published(spark, root, version, "algorithms")

    old = published("before", cleaning.clean_algorithms(raw.where(loaded_at < start)))
    # The old version's rows are clean already; a row without a load time counts as new.
    added = cleaning.clean_algorithms(raw.where((loaded_at >= start) | loaded_at.isNull()))
    return insights.version_changes(old, published("current", old.unionByName(added)))


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned algorithms as headed CSV and read them back unchanged."""
    path = work_dir(spark, "csv_export")
    clean = cleaning.clean_algorithms(sheets.read_algorithms(spark, tables_dir))
    exports.write_csv(clean, path)
    return exports.read_csv(spark, path, clean.schema)


def json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned algorithms as JSON Lines and read them back unchanged."""
    path = work_dir(spark, "json_export")
    clean = cleaning.clean_algorithms(sheets.read_algorithms(spark, tables_dir))
    exports.write_json_lines(clean, path)
    return exports.read_json_lines(spark, path, clean.schema)


def sheet_stream(spark: SparkSession, tables_dir: str, name: str = presets.ALGORITHMS_TABLE,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw sheet read as a stream of files.

    A table stored as a folder of files is streamed directly; a table stored
    as one file is streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(sheets.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = sheets.table_path(tables_dir, name)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def stream_improvement_events(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Maintain improvement events from the algorithm sheet read as a stream.

    Processes the input that is new since the last call with the same
    ``root`` and returns the maintained events. ``root`` holds the summaries
    and the progress; it defaults to a folder for these tables in the
    configured checkpoint folder.
    """
    root = root or durable_dir(spark, "improvement_stream", tables_dir)
    query = improvements.run_improvement_stream(sheet_stream(spark, tables_dir), f"{root}/out", f"{root}/progress")
    query.awaitTermination()
    return improvements.current_events(spark, f"{root}/out", f"{root}/progress")


def quarantine_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Set aside the rows that cleaning drops, and list every cell at fault in both sheets.

    The dropped rows go, as they came, to the Parquet tables ``algorithms`` and
    ``problems`` in ``root``, which must not hold them yet; it defaults to a fresh
    folder ``bestknown/quarantine_report/...`` in the checkpoint folder.
    """
    root = root or work_dir(spark, "quarantine_report")
    faults = []
    for name, raw, fields in (
        ("algorithms", sheets.read_algorithms(spark, tables_dir), presets.ALGORITHM_FIELDS),
        ("problems", sheets.read_problems(spark, tables_dir), presets.PROBLEM_FIELDS),
    ):
        judged = quarantine.with_faults(raw, fields)
        quarantine.dropped_rows(judged).write.parquet(f"{root}/{name}")
        faults.append(judged.select(F.lit(name).alias("table_name"), "row_id", "source_file", "sheet_row", F.inline("faults")))
    return faults[0].union(faults[1]).select(
        "table_name", "row_id", "column_name", "source_file", "sheet_row", "value", "drops_row"
    )
