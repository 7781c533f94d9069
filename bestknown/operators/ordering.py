"""Ordered work on groups of any size without gathering a group in one task.

``value_ranges`` deals rows into ranges of (keys, value). What a row needs to
know of its group's other ranges is one figure per range, so a running minimum
or a rank takes two passes: one figure per range, then the rows of each range on
their own. ``other_ranges`` gives those figures; it has fewer rows than twice the
number of ranges, whatever the data, and is safe to broadcast.

``dense_index`` numbers sorted values.

A window ordered over a whole table (``dense_rank().over(Window.orderBy(c))``)
runs in a single task. Here the distinct values go through Spark's global
sort, which range-partitions them; each partition's row count becomes an
offset, and a value's position is its partition's offset plus its place in
the partition. The offsets table has one row per partition, so its size is
bounded by the partition count, not by the data, and it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bestknown.session import checkpoint_root


def dense_index(df: DataFrame, col: str, name: str = "index") -> DataFrame:
    """One row per distinct non-NULL ``col`` with its 0-based position in ascending order.

    The sorted values are checkpointed (under the session's checkpoint
    folder) so that the partition counts and the positions come from the
    same partitioning.
    """
    checkpoint_root(df.sparkSession)
    ordered = (
        df.select(col)
        .where(F.col(col).isNotNull())
        .distinct()
        .orderBy(col)
        .select(
            col,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_pos"),
        )
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ordered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first_pos"))
        .select(
            "_part",
            (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first_pos")).alias("_shift"),
        )
    )
    # One row per partition of the sorted values: bounded by the partition count.
    return ordered.join(F.broadcast(offsets), "_part").select(
        col, (F.col("_pos") + F.col("_shift")).alias(name)
    )


def value_ranges(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``df`` dealt into ranges of (keys, value), numbered upward by ``_range``.

    There are as many ranges as the session's shuffle partitions. The rows are
    written to the checkpoint folder, so that every pass sees the same ranges.
    """
    checkpoint_root(df.sparkSession)
    n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n_ranges, *keys, value).withColumn("_range", F.spark_partition_id()).checkpoint()


def other_ranges(ranged: DataFrame, keys: Sequence[str], figures: dict[str, Column], summaries: dict[str, tuple[Column, bool]]) -> DataFrame:
    """Per range of a group that spans several: ``summaries`` over the group's ranges.

    ``figures`` are aggregates of one range. A summary is an aggregate of figures
    and whether it covers only the ranges before (otherwise all of the group's).
    """
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = ranged.groupBy(*keys, "_range").agg(*(f.alias(name) for name, f in figures.items()))
    found = per_range.select(
        *keys, "_range", F.count(F.lit(1)).over(whole).alias("_n_ranges"), *(s.over(before if earlier else whole).alias(name) for name, (s, earlier) in summaries.items())
    )
    return F.broadcast(found.where("_n_ranges > 1").drop("_n_ranges"))
