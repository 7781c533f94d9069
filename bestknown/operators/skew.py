"""Attaching per-group values back to rows when one group may be huge.

A plain equi-join of rows to a per-group table sends every row of a group to
one task; if one family holds a third of all rows, so does that task. Where
the size of each group is known, only the heavy groups need splitting: those
with more rows than a task's even share. Their rows are dealt into as many
parts as they hold shares, and their one per-group row is copied once per part.

All parts of heavy groups together are at most as many as there are tasks, so
the copied side never has more rows than groups plus tasks, and the list
of heavy groups, which is broadcast to deal their rows, has fewer rows than tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_groups(per_group: DataFrame, size: str = "n", tasks: int | None = None) -> DataFrame:
    """Add ``_parts``: how many even shares of all rows a group fills, at least 1."""
    tasks = tasks or int(per_group.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = per_group.select((F.sum(size) / tasks).alias("share")).scalar()
    return per_group.withColumn("_parts", F.greatest(F.lit(1), F.floor(F.col(size) / share)).cast("int"))


def join_group_values(
    rows: DataFrame,
    per_group: DataFrame,
    keys: Sequence[str],
    size: str = "n",
    salt_of: str = "row_id",
    tasks: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``per_group`` (one row per key, ``size`` rows each) to ``rows`` on ``keys``, splitting heavy groups.

    ``per_group`` is read three times, so it should be a written or checkpointed
    table. ``salt_of`` should differ between the rows of a group. ``tasks`` defaults to
    the session's shuffle partitions. ``how`` is ``inner`` or ``left``.
    """
    split = split_groups(per_group, size, tasks)
    heavy = split.where("_parts > 1").select(*keys, "_parts")
    salt = F.coalesce(F.pmod(F.xxhash64(salt_of), F.col("_parts")).cast("int"), F.lit(0))
    dealt = rows.join(F.broadcast(heavy), list(keys), "left").withColumn("_part", salt).drop("_parts")
    copied = split.withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    return dealt.join(copied, [*keys, "_part"], how).drop("_part")
