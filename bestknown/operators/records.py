"""First appearances and strict new records (the core operator).

Within a group (a problem, or a family pooled over its variations) rows are
ordered by year, then by a unique tie-break column (``row_id``: sheet order).
The first row of a group is always an improvement, with or without a metric.
A later row is an improvement when its metric is not NULL and is strictly
below every earlier non-NULL metric, or is the first non-NULL metric.

How it is computed, without sorting any group's full history in one task:
a row with metric ``v`` is a record exactly when it is the earliest row of
its group whose metric is ``<= v``. So one aggregation reduces the input to
one row per (group, distinct metric value) holding the earliest position with
that value; it is combined map-side, so a hot group that holds a third of
all rows costs no more than a cold one. A running minimum of positions over
that small table, ordered by value, then finds the records: a value's
earliest position is a record when no smaller-or-equal value occurs earlier.
Its size is groups times distinct metric values (for complexity classes at
most 18 values per group), independent of how many rows a group has.

A continuous metric, such as a time or a count, may have as many values as rows.
With ``continuous=True`` the running minimum is found in two passes over ranges of
values, so that a single group is spread over all tasks.

Reports that only need the events read them from the small table, so the
full table is scanned once and never shuffled whole. Per-row flags need one
join back: on the row id alone where it is unique, shuffling only rows that may
be events, or else on (group, year, row_id).
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bestknown import presets
from bestknown.operators.ordering import other_ranges, value_ranges
from bestknown.session import checkpoint_root

_FIRST = "_first"

# Up to this many events (about 50 MB in memory) are copied to every task that flags rows.
COPIED_EVENTS = 1_000_000
# Size of the filter of event ids that takes their place beyond that: 32 MB.
FILTER_BITS = 2**28


def _null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on ``on`` treating NULL as a value, keeping the left's key columns."""
    renamed = right.select(
        [F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns]
    )
    cond = None
    for c in on:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{c}" for c in on])


def value_summary(
    df: DataFrame,
    keys: Sequence[str],
    metric: str,
    year_col: str = "year",
    order_col: str = "row_id",
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per (keys, metric value, NULL included) with its earliest row.

    ``_first`` is a struct (year, order_col, *carry) of that earliest row and
    ``n_rows`` counts the group's rows holding the value.

    Without ``carry`` the rows first go through a hash aggregation to
    (keys, value, year) -> least order_col, whose buffers are fixed-width, so
    the full table only meets a map-side hash aggregate; the struct minimum
    then runs on that much smaller table.
    """
    if carry:
        source, rows = df, F.count(F.lit(1))
    else:
        source = df.groupBy(*keys, metric, year_col).agg(
            F.min(order_col).alias(order_col), F.count(F.lit(1)).alias("n_rows")
        )
        rows = F.sum("n_rows")
    position = F.struct(
        F.col(year_col).alias(year_col),
        F.col(order_col).alias(order_col),
        *[F.col(c).alias(c) for c in carry],
    )
    return source.groupBy(*keys, metric).agg(
        F.min(position).alias(_FIRST), rows.cast("long").alias("n_rows")
    )


def summary_events(
    summary: DataFrame,
    keys: Sequence[str],
    metric: str,
    year_col: str = "year",
    order_col: str = "row_id",
    carry: Sequence[str] = (),
    continuous: bool = False,
) -> DataFrame:
    """Record events and first rows from a ``value_summary`` table.

    One row per event: keys, metric, year, order_col, carry, ``is_first`` and
    ``is_record`` (strict record with a metric). A first row without a metric
    has ``is_record`` false; a first row with one is also a record.
    """
    m, first = F.col(metric), F.col(_FIRST)
    known = F.when(m.isNotNull(), first)
    within = keys
    if continuous:
        ranged = value_ranges(summary, keys, metric)
        others = other_ranges(
            ranged, keys, {"least": F.min(known), "earliest": F.min(first)},
            {"_least_below": (F.min("least"), True), "_earliest": (F.min("earliest"), False)},
        )
        within = [*keys, "_range"]
        summary = _null_safe_join(ranged, others, within, "left")
    by_key = Window.partitionBy(*within)
    by_value = by_key.orderBy(m.asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earliest, at_or_below = F.min(first).over(by_key), F.min(known).over(by_value)
    if continuous:
        earliest, at_or_below = F.coalesce("_earliest", earliest), F.least("_least_below", at_or_below)
    flagged = summary.select(
        *keys,
        metric,
        _FIRST,
        (first == earliest).alias("is_first"),
        (m.isNotNull() & (first == at_or_below)).alias("is_record"),
    )
    return flagged.where(F.col("is_first") | F.col("is_record")).select(
        *keys,
        F.col(f"{_FIRST}.{year_col}").alias(year_col),
        F.col(f"{_FIRST}.{order_col}").alias(order_col),
        metric,
        *[F.col(f"{_FIRST}.{c}").alias(c) for c in carry],
        "is_first",
        "is_record",
    )


def progression_events(
    df: DataFrame,
    keys: Sequence[str] = presets.PROBLEM_KEYS,
    metric: str = "time_class",
    year_col: str = "year",
    order_col: str = "row_id",
    carry: Sequence[str] = (),
    continuous: bool = False,
) -> DataFrame:
    """Every improvement row of every group: first rows and strict records.

    Columns: keys, year, order_col, metric, carry, is_first, is_record.
    ``order_col`` must be unique within a group for a given year. Set
    ``continuous`` for a metric with many values per group.
    """
    if metric not in df.columns:
        raise ValueError(f"metric column {metric!r} not in {df.columns}")
    summary = value_summary(df, keys, metric, year_col, order_col, carry)
    return summary_events(summary, keys, metric, year_col, order_col, carry, continuous)


def improvement_events(
    df: DataFrame,
    keys: Sequence[str] = presets.PROBLEM_KEYS,
    metric: str = "time_class",
    include_first: bool = False,
    year_col: str = "year",
    order_col: str = "row_id",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Rows that improve their group's best metric.

    First rows are left out unless ``include_first``. Years are not windowed.
    Columns: keys, year, order_col, metric, carry.
    """
    events = progression_events(df, keys, metric, year_col, order_col, carry)
    keep = F.lit(True) if include_first else ~F.col("is_first")
    return events.where(keep).drop("is_first", "is_record")


def _join_flags(df: DataFrame, events: DataFrame, order_col: str, copied_events: int) -> DataFrame:
    """Left-join the few ``events`` to all rows without shuffling the rows that have none.

    Few enough events are copied to every task. Otherwise every task gets a
    bitmap of hashed event ids, and only rows whose bit is set are joined;
    that costs a second scan of ``df``, but the shuffle grows with the events alone.
    """
    checkpoint_root(df.sparkSession)
    events = events.checkpoint()
    if events.count() <= copied_events:
        return df.join(F.broadcast(events), order_col, "left")
    bit = F.pmod(F.xxhash64(order_col), F.lit(FILTER_BITS))
    place = F.bitmap_bit_position(bit)
    bitmap = events.groupBy(F.bitmap_bucket_number(bit).alias("_bucket")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(byte.bitwiseAND(F.element_at(F.array(*(F.lit(1 << i) for i in range(8))), (place % 8 + 1).cast("int"))) != 0, F.lit(False))
    probed = df.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bitmap), "_bucket", "left").withColumn("_may_be", is_set)
    likely = probed.where("_may_be").select(df.columns).join(events, order_col, "left")
    return likely.unionByName(probed.where("NOT _may_be").select(df.columns), allowMissingColumns=True)


def mark_improvements(
    df: DataFrame,
    keys: Sequence[str] = presets.PROBLEM_KEYS,
    metric: str = "time_class",
    year_col: str = "year",
    order_col: str = "row_id",
    unique_rows: bool = False,
    continuous: bool = False,
    copied_events: int = COPIED_EVENTS,
) -> DataFrame:
    """Every input row with ``is_first`` and ``is_improvement`` (never NULL).

    Set ``unique_rows`` when ``order_col`` is unique in the whole table and
    never NULL: rows that are no event then get their flags in place, without
    a shuffle, and the events are computed at once. ``copied_events`` is the
    number of events that may be copied to every task. Set ``continuous`` for a
    metric with many values per group.
    """
    events = progression_events(df, keys, metric, year_col, order_col, continuous=continuous)
    flags = ["is_first", F.lit(True).alias("_improved")]
    if unique_rows:
        marked = _join_flags(df, events.select(order_col, *flags), order_col, copied_events)
    else:
        place = [*keys, year_col, order_col]
        marked = _null_safe_join(df, events.select(*place, *flags), place, "left")
    return marked.withColumns(
        {
            "is_first": F.coalesce("is_first", F.lit(False)),
            "is_improvement": F.coalesce("_improved", F.lit(False)),
        }
    ).drop("_improved")


def record_frontier(
    df: DataFrame,
    keys: Sequence[str] = ("category", "family"),
    metric: str = "time_class",
    year_col: str = "year",
    order_col: str = "row_id",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Strict record events per group over rows that have a metric.

    Rows without a metric are dropped first, so the first event is the
    earliest row with a metric. ``seq`` numbers a group's events 1, 2, ... in
    time order. Columns: keys, seq, year, order_col, metric, carry.
    """
    with_metric = df.where(F.col(metric).isNotNull())
    events = progression_events(with_metric, keys, metric, year_col, order_col, carry)
    order = Window.partitionBy(*keys).orderBy(year_col, order_col)
    return events.select(
        *keys,
        F.row_number().over(order).alias("seq"),
        year_col,
        order_col,
        metric,
        *carry,
    )


def step_vertices(
    frontier: DataFrame,
    keys: Sequence[str] = ("category", "family"),
    metric: str = "time_class",
    extend_to: int = presets.TIMELINE_EXTEND_TO,
    year_col: str = "year",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Vertices of a step line of best-known value over time.

    For k events (ordered by ``seq``) there are 2k + 1 vertices numbered from
    1: (year1 - 1, v1), (year1, v1); for each later event i, (year_i, v_(i-1))
    then (year_i, v_i); last (extend_to, v_k), even if extend_to precedes
    year_k. ``is_event`` marks the vertex (year_i, v_i). Events per group are
    bounded by the number of distinct metric values, so the per-group window
    is small. Columns: keys, vertex, x, y, is_event, carry (on every vertex).
    """
    w = Window.partitionBy(*keys).orderBy("seq")
    framed = frontier.select(
        *keys,
        *carry,
        "seq",
        F.col(year_col).cast("int").alias("_x"),
        F.col(metric).alias("_y"),
        F.lag(metric).over(w).alias("_prev_y"),
        F.lead("seq").over(w).isNull().alias("_is_last"),
    )
    x, y, prev_y, is_last = F.col("_x"), F.col("_y"), F.col("_prev_y"), F.col("_is_last")

    def vertex(offset: Column | int, vx: Column, vy: Column, is_event: bool) -> Column:
        return F.struct(
            (F.col("seq") * 2 + F.lit(offset)).cast("int").alias("vertex"),
            vx.alias("x"),
            vy.alias("y"),
            F.lit(is_event).alias("is_event"),
        )

    lead_in = F.when(
        F.col("seq") == 1, vertex(-1, x - 1, y, False)
    ).otherwise(vertex(-1, x, prev_y, False))
    tail = F.when(is_last, vertex(1, F.lit(extend_to), y, False))
    points = F.filter(F.array(lead_in, vertex(0, x, y, True), tail), lambda v: v.isNotNull())
    exploded = framed.select(*keys, *carry, F.explode(points).alias("v"))
    return exploded.select(
        *keys,
        "v.vertex",
        "v.x",
        "v.y",
        "v.is_event",
        *carry,
    )


def first_year(
    df: DataFrame, keys: Sequence[str] = presets.PROBLEM_KEYS, year_col: str = "year"
) -> DataFrame:
    """Earliest year per key (rows with or without a metric); NULL keys dropped.

    Keys are the same on every row of a group, so a group with a NULL key
    part is dropped after grouping, by a count over the group. A row filter
    on the keys would be pushed below the projection that derives them and
    evaluate it twice.
    """
    keys_present = F.count_if(
        functools.reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    )
    return (
        df.groupBy(*keys)
        .agg(F.min(year_col).alias("first_year"), keys_present.alias("_keys_present"))
        .where(F.col("_keys_present") > 0)
        .drop("_keys_present")
    )


def current_best(
    df: DataFrame,
    keys: Sequence[str] = presets.PROBLEM_KEYS,
    metric: str = "time_class",
    year_col: str = "year",
    order_col: str = "row_id",
    best_name: str = "best_class",
) -> DataFrame:
    """Best value per key, the earliest row holding it, and the key's row count.

    Keys without any metric are left out. Computed from the per-value summary,
    so a hot key never gathers in one task.
    """
    summary = value_summary(df, keys, metric, year_col, order_col)
    per_key = summary.groupBy(*keys).agg(
        F.min(F.when(F.col(metric).isNotNull(), F.struct(metric, _FIRST))).alias("best"),
        F.sum("n_rows").alias("n_rows"),
    )
    return per_key.where(F.col("best").isNotNull()).select(
        *keys,
        F.col(f"best.{metric}").alias(best_name),
        F.col(f"best.{_FIRST}.{year_col}").alias("best_year"),
        F.col(f"best.{_FIRST}.{order_col}").alias(f"best_{order_col}"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def progression_summary(
    df: DataFrame,
    keys: Sequence[str] = presets.PROBLEM_KEYS,
    metric: str = "time_class",
    year_col: str = "year",
    order_col: str = "row_id",
    best_name: str | None = None,
) -> DataFrame:
    """Per key: row count, first year, non-first improvements and the last one's year.

    With ``best_name`` the key's least metric value is added under that name.
    """
    summary = value_summary(df, keys, metric, year_col, order_col)
    events = summary_events(summary, keys, metric, year_col, order_col)
    best = [F.min(metric).alias(best_name)] if best_name else []
    sizes = summary.groupBy(*keys).agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.min(f"{_FIRST}.{year_col}").alias("first_year"),
        *best,
    )
    later = events.where(~F.col("is_first")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_improvements"),
        F.max(year_col).alias("last_improvement_year"),
    )
    return _null_safe_join(sizes, later, list(keys), "left").select(
        *keys,
        "n_rows",
        "first_year",
        F.coalesce("n_improvements", F.lit(0)).cast("long").alias("n_improvements"),
        "last_improvement_year",
        *([best_name] if best_name else []),
    )


def record_intervals(
    df: DataFrame,
    keys: Sequence[str] = presets.PROBLEM_KEYS,
    metric: str = "time_class",
    year_col: str = "year",
    order_col: str = "row_id",
) -> DataFrame:
    """Years between each non-first improvement and the improvement before it.

    One row per non-first improvement: keys, order_col, year, metric,
    ``previous_year`` (the year of the group's previous improvement, the
    first row counting as one) and ``gap_years``. Works on the small event
    table only, whose size per group is bounded by distinct metric values.
    """
    events = progression_events(df, keys, metric, year_col, order_col)
    w = Window.partitionBy(*keys).orderBy(year_col, order_col)
    ordered = events.select(
        *keys, order_col, year_col, metric, "is_first",
        F.lag(year_col).over(w).alias("previous_year"),
    )
    return ordered.where(~F.col("is_first")).select(
        *keys,
        order_col,
        year_col,
        metric,
        "previous_year",
        (F.col(year_col) - F.col("previous_year")).alias("gap_years"),
    )


def record_drops(df: DataFrame, keys: Sequence[str], metric: str, year_col: str = "year", order_col: str = "row_id") -> DataFrame:
    """How far each strict improvement lowers its group's best ``metric``: keys, year, order_col, ``drop``.

    A group's first known value has no predecessor and therefore no drop. The
    window runs over records only, at most one row per group and value.
    """
    events = summary_events(value_summary(df, keys, metric, year_col, order_col), keys, metric, year_col, order_col)
    before = F.lag(metric).over(Window.partitionBy(*keys).orderBy(year_col, order_col))
    return (
        events.where("is_record")
        .select(*keys, year_col, order_col, (before - F.col(metric)).alias("drop"))
        .where(F.col("drop").isNotNull())
    )
