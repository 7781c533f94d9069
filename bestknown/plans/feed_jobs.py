"""Jobs over the deliveries of a live algorithm sheet (``sheet_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bestknown import presets
from bestknown.plans.run_jobs import sheet_stream
from bestknown.session import durable_dir
from bestknown.sources import sheets
from bestknown.streaming import catalogue


def live_catalogue(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Take in the deliveries that are new since the last call, then return the current catalogue.

    ``root`` holds what was taken in and the stream's progress; it defaults to a
    folder for these tables in the configured checkpoint folder.
    """
    root = root or durable_dir(spark, "live_catalogue", tables_dir)
    catalogue.catalogue_state(root).start(sheet_stream(spark, tables_dir, presets.FEED_TABLE)).awaitTermination()
    return catalogue.current_catalogue(spark, root)


def gate_count_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread and progress of measured gate counts per family of the live sheet."""
    deliveries = sheets.read_sheet(spark, tables_dir, presets.FEED_TABLE)
    return catalogue.gate_count_progress(catalogue.clean_entries(catalogue.counting_deliveries(deliveries)))
