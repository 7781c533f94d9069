"""Publishing the cleaned tables once, for every report to read.

``publish_clean_tables`` cleans the raw algorithm and problem sheets and
``publish_tables`` writes one build of a version, under
``<root>/<version>/builds/<build id>/``:

* ``algorithms/`` and ``problems/``: the cleaned tables as Parquet;
* ``algorithms_csv/``, ``problems_csv/``: headed CSV exports, gzipped;
* ``algorithms_json/``, ``problems_json/``: JSON Lines exports, gzipped.

Then ``<root>/<version>/summaries/<build id>/`` (rows, distinct problems and distinct
families per table, and the build id) is written last. The summary is the
commit point: readers take the tables of the build it names, so a build
that fails midway is never read, and the previous complete build stays in
use until a newer summary is complete. No summary is ever deleted.

A rerun with the same version reuses a complete publication untouched
unless ``rebuild`` is set; a rebuild writes every table whole into a new
build, never appending. Readers take the Parquet tables, whose row ids equal
the input's.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from bestknown.operators.cleaning import clean_algorithms, clean_problems
from bestknown.operators.stats import table_summary
from bestknown.sources.exports import write_csv, write_json_lines

SUMMARY_SCHEMA = "table_name string, n_rows bigint, n_problems bigint, n_families bigint, build string, n_tables int"
SUMMARY_COLUMNS = ("table_name", "n_rows", "n_problems", "n_families")


def publication_dir(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/{version}"


def build_dir(root: str, version: str, build: str) -> str:
    return f"{publication_dir(root, version)}/builds/{build}"


def read_summaries(spark: SparkSession, root: str, version: str) -> DataFrame:
    """The summaries of all builds of a version; fails when it was never published."""
    return spark.read.schema(SUMMARY_SCHEMA).json(f"{publication_dir(root, version)}/summaries/*")


def latest_build(spark: SparkSession, root: str, version: str) -> str | None:
    """The newest complete build of a version, or None when there is none."""
    try:
        summaries = read_summaries(spark, root, version)
        # Builds are named by time; one is complete when its summary holds every table.
        n_found = F.size(F.collect_set("table_name")).alias("n")
        complete = summaries.groupBy("build").agg(n_found, F.max("n_tables").alias("n_tables")).where("n = n_tables")
        return complete.agg(F.max("build")).first()[0]
    except AnalysisException:
        return None


def read_summary(spark: SparkSession, root: str, version: str) -> DataFrame | None:
    """The summary of a complete publication, or None when there is none."""
    build = latest_build(spark, root, version)
    return read_summaries(spark, root, version).where(F.col("build") == build) if build else None


def current_build_dir(spark: SparkSession, root: str, version: str) -> str:
    """The folder of the build that the version's summary names."""
    build = latest_build(spark, root, version)
    if not build:
        raise FileNotFoundError(f"no complete publication {version!r} under {root}")
    return build_dir(root, version, build)


def read_published(spark: SparkSession, root: str, version: str, table: str) -> DataFrame:
    """One published table (such as 'algorithms' or 'problems') of the current build."""
    return spark.read.parquet(f"{current_build_dir(spark, root, version)}/{table}")


def publish_clean_tables(
    algorithms_raw: DataFrame,
    problems_raw: DataFrame,
    root: str,
    version: str = "v1",
    rebuild: bool = False,
    notes: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Clean and publish both tables; returns the per-table summary rows."""
    cleaned = {"algorithms": clean_algorithms(algorithms_raw), "problems": clean_problems(problems_raw)}
    return publish_tables(cleaned, root, version, rebuild, notes)


def publish_tables(
    cleaned: Mapping[str, DataFrame],
    root: str,
    version: str = "v1",
    rebuild: bool = False,
    notes: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Publish cleaned tables by name; returns one summary row per table.

    ``notes`` are tables about the build, such as rejected inputs. They are
    written as Parquet beside the others, without exports or summary rows.
    """
    spark, notes = next(iter(cleaned.values())).sparkSession, dict(notes or {})
    if not rebuild:
        existing = read_summary(spark, root, version)
        if existing is not None:
            return existing.select(*SUMMARY_COLUMNS)
    build = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    target = build_dir(root, version, build)
    tables = {**cleaned, **notes}

    def write_parquet(name: str) -> None:
        tables[name].write.mode("overwrite").parquet(f"{target}/{name}", compression="zstd")

    def export(name: str, writer, suffix: str) -> None:
        writer(spark.read.parquet(f"{target}/{name}"), f"{target}/{name}_{suffix}", compression="gzip")

    # The tables, and then their exports, are independent jobs: submitted
    # together, the scheduler runs their stages side by side.
    with ThreadPoolExecutor(max_workers=2 * len(cleaned)) as pool:
        for future in [pool.submit(write_parquet, name) for name in tables]:
            future.result()
        exports = [
            pool.submit(export, name, writer, suffix)
            for name in cleaned
            for writer, suffix in ((write_csv, "csv"), (write_json_lines, "json"))
        ]
        for future in exports:
            future.result()
    summary = None
    for name in cleaned:
        part = table_summary(spark.read.parquet(f"{target}/{name}")).select(
            F.lit(name).alias("table_name"), "*", F.lit(build).alias("build"), F.lit(len(cleaned)).alias("n_tables")
        )
        summary = part if summary is None else summary.unionByName(part)
    summary_dir = f"{publication_dir(root, version)}/summaries/{build}"
    summary.coalesce(1).write.json(summary_dir)
    return spark.read.schema(SUMMARY_SCHEMA).json(summary_dir).select(*SUMMARY_COLUMNS)
