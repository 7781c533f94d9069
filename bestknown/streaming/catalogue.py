"""The clean catalogue behind a live sheet, kept current from its deliveries.

A delivery holds a whole entry as of one revision, or withdraws it. Only the
delivery with the greatest revision counts (of equal ones the latest), whenever it
arrives, so deliveries may come late, twice or in any order. Corrections and
withdrawals can change record flags of other entries; flags are therefore found
when the catalogue is read, from one row per entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestknown import presets
from bestknown.operators import records, stats
from bestknown.operators.cleaning import clean_algorithms
from bestknown.sources.sheets import FEED_SCHEMA
from bestknown.streaming.batch_state import BatchState

WITHDRAW = "withdraw"
CATALOGUE_COLUMNS = ("entry_id", "revision", "family", "variation", "algorithm", "year", "time_class", "is_first", "is_improvement")


def counting_deliveries(deliveries: DataFrame) -> DataFrame:
    """Of each entry the delivery that counts, withdrawals included."""
    latest = deliveries.groupBy("entry_id").agg(F.max_by(F.struct(*deliveries.columns), F.struct("revision", "delivery_id")).alias("latest"))
    return latest.select("latest.*")


def clean_entries(counting: DataFrame) -> DataFrame:
    """The entries not withdrawn, cleaned like the algorithm sheet."""
    kept = counting.where(F.col("action") != WITHDRAW).withColumnRenamed("entry_id", "row_id")
    return clean_algorithms(kept, presets.FEED_FIELDS).withColumnRenamed("row_id", "entry_id")


def with_record_flags(entries: DataFrame) -> DataFrame:
    """Entries with ``is_first`` and ``is_improvement`` of their problem's history."""
    return records.mark_improvements(entries, order_col="entry_id", unique_rows=True).select(*CATALOGUE_COLUMNS)


def catalogue_state(root: str) -> BatchState:
    """Where a live catalogue keeps its deliveries and its progress."""
    return BatchState(f"{root}/deliveries", f"{root}/progress", FEED_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " "), counting_deliveries)


def current_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue as of the last committed batch; readable while the stream runs."""
    return with_record_flags(clean_entries(catalogue_state(root).table(spark)))


def gate_count_progress(entries: DataFrame) -> DataFrame:
    """Per family how gate counts are spread and how far records have lowered them.

    A record is an entry below all earlier ones, by year and entry; the earliest
    entry is none. Gate counts are continuous, so quartiles and records are found
    over ranges of values and no task holds a whole family.
    """
    measured = entries.where("gate_count is not null").select("entry_id", "family", "year", "gate_count")
    quartiles = stats.ranked_quartiles(stats.value_counts(measured, ["family"], "gate_count"), ["family"], "gate_count")
    events = records.progression_events(measured, ["family"], "gate_count", order_col="entry_id", continuous=True)
    later = ~F.col("is_first")
    progress = events.groupBy("family").agg(
        F.max(F.when(F.col("is_first"), F.col("gate_count"))).alias("first_count"),
        F.min("gate_count").alias("best_count"),
        F.count_if(later).alias("n_records"),
        F.max(F.when(later, F.col("year"))).alias("last_record_year"),
    )
    return quartiles.join(progress, "family").select(
        "family", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        "first_count", "best_count", "n_records", "last_record_year",
    )
