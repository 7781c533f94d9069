"""Strict improvement events maintained from a stream of algorithm rows.

Rows may arrive in any order and in any batching: a late row (earlier year,
or earlier row id within a year) can withdraw a later event or add one. So the
stream keeps (problem, value) -> earliest row, the same summary that batch
record marking uses. It has at most problems times distinct values rows, merges
in any order, and a row delivered twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestknown import presets
from bestknown.operators.cleaning import clean_algorithms
from bestknown.operators.records import summary_events
from bestknown.streaming.batch_state import BatchState

KEYS = presets.PROBLEM_KEYS
METRIC = "time_class"
SUMMARY_SCHEMA = "family string, variation string, time_class double, year int, row_id bigint"
EVENT_COLUMNS = ("row_id", "family", "variation", "year", "time_class")


def _earliest_rows(rows: DataFrame) -> DataFrame:
    """The earliest row of each problem and value."""
    in_year = rows.groupBy(*KEYS, METRIC, "year").agg(F.min("row_id").alias("row_id"))
    first = in_year.groupBy(*KEYS, METRIC).agg(F.min(F.struct("year", "row_id")).alias("first"))
    return first.select(*KEYS, METRIC, "first.year", "first.row_id")


def improvement_state(out_dir: str, checkpoint_dir: str) -> BatchState:
    return BatchState(out_dir, checkpoint_dir, SUMMARY_SCHEMA, _earliest_rows)


def run_improvement_stream(raw_stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the query that keeps the summaries in ``out_dir``; returns the StreamingQuery.

    Progress lives in ``checkpoint_dir``; restarting with the same folders
    resumes after the last committed batch.
    """
    clean = lambda batch: clean_algorithms(batch).select(*KEYS, METRIC, "year", "row_id")
    return improvement_state(out_dir, checkpoint_dir).start(raw_stream, clean, available_now)


def current_events(spark: SparkSession, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """The improvement events over all committed batches; raises if the summary of one is missing."""
    summary = improvement_state(out_dir, checkpoint_dir).table(spark).select(*KEYS, METRIC, F.struct("year", "row_id").alias("_first"))
    return summary_events(summary, KEYS, METRIC).where(F.col("is_record") & ~F.col("is_first")).select(*EVENT_COLUMNS)
