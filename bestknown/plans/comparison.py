"""Reports of the comparison pipeline: quantum against serial and parallel.

All take the long cleaned table of ``clean_categories`` (one row per
algorithm, tagged by category) and return the numbers behind a chart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bestknown import presets
from bestknown.functions.labels import event_label
from bestknown.operators import compare, keys, periods, records, stats
from bestknown.session import checkpoint_root


def _quantum(cats: DataFrame) -> DataFrame:
    return cats.where(F.col("category") == "quantum")


def gaps(cats: DataFrame) -> DataFrame:
    """Best class per family in each category and the quantum advantage gap."""
    return compare.advantage_gap(compare.best_by_category(cats))


def best_by_family_report(cats: DataFrame, k: int = presets.TOP_GAP_FAMILIES) -> DataFrame:
    """The k families with the largest gap, ranked by quantum class."""
    return compare.top_gap(gaps(cats), k)


def family_stats(cats: DataFrame) -> DataFrame:
    """Count and sample deviation of quantum classes, families with enough values."""
    return stats.family_stats(_quantum(cats))


def top_studied_families(cats: DataFrame, k: int = presets.TOP_STUDIED_FAMILIES) -> DataFrame:
    """Quantum families ranked by how many time classes they have."""
    return stats.top_studied(family_stats(cats), k)


def distribution_report(cats: DataFrame, k: int = presets.TOP_STUDIED_FAMILIES) -> DataFrame:
    """Box statistics of quantum and classical classes for the k most studied families.

    The classical side pools serial and parallel rows of the exact same
    family name and is absent when there are none.
    """
    top = top_studied_families(cats, k).select("family")
    side = F.when(F.col("category") == "quantum", "quantum").otherwise("classical")
    # At most k family names: broadcasting them is bounded by the parameter.
    rows = cats.join(F.broadcast(top), "family", "left_semi").withColumn("side", side)
    return stats.box_stats(rows, ["family", "side"])


def family_box_stats(cats: DataFrame) -> DataFrame:
    """Box statistics of classes for every (category, family)."""
    return stats.box_stats(cats, ["category", "family"])


def approx_box_stats(cats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based quartiles of classes for every (category, family)."""
    return stats.approx_quartiles(cats, ["category", "family"], accuracy=accuracy)


def best_histogram_report(cats: DataFrame) -> DataFrame:
    """Histograms of best quantum and best classical class over families with both."""
    g = gaps(cats)
    sides = g.select(
        F.explode(
            F.array(
                F.struct(F.lit("quantum").alias("side"), F.col("quantum").alias("value")),
                F.struct(F.lit("classical").alias("side"), F.col("classical_best").alias("value")),
            )
        ).alias("s")
    ).select("s.side", "s.value")
    return stats.histogram(sides, "value", keys=["side"], groups=["quantum", "classical"])


def best_pairs_report(cats: DataFrame) -> DataFrame:
    """Each family's best classical and quantum class, with the notable ones flagged.

    The per-family gaps feed both the pairs and the notable top list, so they
    are written once to the checkpoint folder (one row per family) and the
    rows are scanned once.
    """
    return compare.best_pairs(_materialized(gaps(cats)))


def notable_advantage(cats: DataFrame) -> DataFrame:
    """Up to ten families where quantum beats classical by at least 1.5 classes."""
    return compare.notable_advantage(gaps(cats))


def category_events(cats: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Non-first improvement events per (category, family, variation)."""
    rows = cats.where(F.col("category").isin(*categories))
    return records.improvement_events(rows, keys=("category", "family", "variation"))


def cumulative_report(
    cats: DataFrame,
    first_year: int = presets.CUMULATIVE_FIRST_YEAR,
    last_year: int = presets.CUMULATIVE_LAST_YEAR,
) -> DataFrame:
    """Improvements per category and year with a running total; earlier events not carried."""
    events = category_events(cats, presets.CATEGORIES)
    series = periods.count_per_period(
        events, periods.BY_YEAR, first_year=first_year, last_year=last_year,
        groups=presets.CATEGORIES,
    )
    return periods.with_running_total(series, partition=["category"]).select(
        "category", F.col("period").alias("year"), "n", "cumulative"
    )


def classical_improvements_per_decade(cats: DataFrame) -> DataFrame:
    """Improvement events per decade for the serial and parallel categories."""
    events = category_events(cats, presets.CLASSICAL_CATEGORIES)
    return periods.count_per_period(
        events, periods.BY_DECADE, groups=presets.CLASSICAL_CATEGORIES
    )


def tradeoff_report(cats: DataFrame, k: int = presets.TRADEOFF_MIN_ROWS) -> DataFrame:
    """Time and space class of quantum rows, for families with at least k rows having both."""
    return compare.min_support(_quantum(cats), k).select(
        "row_id", "family", "n", "time_class", "space_class"
    )


def tradeoff_frontier(cats: DataFrame, k: int = presets.TRADEOFF_MIN_ROWS) -> DataFrame:
    """Time and space class pairs that no other algorithm of the family beats, for well-supported families.

    A pair is beaten by one that is no higher in both classes and lower in
    one. With ``n_rows`` holding the pair and the earliest of them. The window
    sees a family's distinct pairs, not its rows.
    """
    rows = _quantum(cats).dropna(subset=["time_class", "space_class"])
    yearly = rows.groupBy("family", "time_class", "space_class", "year").agg(F.min("row_id").alias("row_id"), F.count("*").alias("n"))
    pairs = yearly.groupBy("family", "time_class", "space_class").agg(
        F.sum("n").alias("n_rows"), F.min(F.struct("year", "row_id")).alias("first")
    )
    family = Window.partitionBy("family")
    faster = family.orderBy("time_class", "space_class").rowsBetween(Window.unboundedPreceding, -1)
    least_before = F.min("space_class").over(faster)
    judged = pairs.select(
        "*", F.sum("n_rows").over(family).alias("support"), (least_before.isNull() | (F.col("space_class") < least_before)).alias("unbeaten")
    )
    return judged.where((F.col("support") >= k) & F.col("unbeaten")).select(
        "family", "time_class", "space_class", "n_rows", F.col("first.year").alias("first_year"), F.col("first.row_id").alias("first_row_id")
    )


def advantage_over_time(
    cats: DataFrame, first_year: int = presets.CUMULATIVE_FIRST_YEAR, last_year: int = presets.CUMULATIVE_LAST_YEAR
) -> DataFrame:
    """Per year, the families where quantum leads, ties or trails the best classical class known by then.

    A family's standing changes only in years with a row of its own, so the
    changes are summed per year and then over the years; families are never
    multiplied by years. Rows before ``first_year`` count from the start.
    """
    is_quantum = F.col("category") == "quantum"
    yearly = (
        cats.where(F.col("time_class").isNotNull() & (F.col("year") <= last_year))
        .groupBy("family", F.greatest("year", F.lit(first_year)).alias("year"))
        .agg(F.min(F.when(is_quantum, F.col("time_class"))).alias("quantum"), F.min(F.when(~is_quantum, F.col("time_class"))).alias("classical"))
    )
    in_time = Window.partitionBy("family").orderBy("year")
    gap = F.min("classical").over(in_time) - F.min("quantum").over(in_time)
    standing = {
        "n_shared": F.col("gap").isNotNull(),
        "n_quantum_ahead": F.col("gap") > 0,
        "n_tied": F.col("gap") == 0,
        "n_classical_ahead": F.col("gap") < 0,
    }
    states = yearly.select("family", "year", gap.alias("gap")).select(
        "family", "year", *(F.coalesce(flag.cast("long"), F.lit(0)).alias(name) for name, flag in standing.items()),
        F.coalesce("gap", F.lit(0.0)).alias("total_gap"),
    )
    measures = [*standing, "total_gap"]
    changes = states.select("year", *((F.col(m) - F.lag(m, 1, 0).over(in_time)).alias(m) for m in measures))
    per_year = changes.groupBy("year").agg(*(F.sum(m).alias(m) for m in measures))
    axis = periods.period_axis(cats.sparkSession, periods.BY_YEAR, first_year, last_year).select(F.col("period").alias("year"))
    # One row per year of the axis: the window over all of them stays small.
    so_far = Window.orderBy("year")
    totals = axis.join(per_year, "year", "left").select("year", *(F.coalesce(F.sum(m).over(so_far), F.lit(0)).alias(m) for m in measures))
    mean_gap = F.when(F.col("n_shared") > 0, F.col("total_gap") / F.col("n_shared"))
    return totals.select("year", *standing, mean_gap.alias("mean_gap"))


def family_summary(cats: DataFrame) -> DataFrame:
    """One pass over the rows: per (category, family, class) the earliest row and least row id.

    The earliest row carries its event label. Record frontiers, the family
    selection and name resolution of the timeline all read this table, whose
    size is families times distinct classes, so the rows are scanned once.
    """
    # Fixed-width buffers let the rows themselves meet only a hash aggregate;
    # the minimum over text and the labels come after it.
    earliest = cats.groupBy("category", "family", "variation", "time_class", "year").agg(F.min("row_id").alias("row_id"))
    per_class = earliest.groupBy("category", "family", "time_class").agg(
        F.min(F.struct("year", "row_id", "variation")).alias("_row"),
        F.min("row_id").alias("first_row"),
    )
    first = F.struct("_row.year", "_row.row_id", event_label(None, F.col("_row.variation")).alias("label"))
    return per_class.select("category", "family", "time_class", first.alias("_first"), "first_row")


def _materialized(summary: DataFrame) -> DataFrame:
    """Write the (small) summary to the shared checkpoint folder and read it from there.

    Several branches read the summary with different columns pruned, which
    keeps Spark from reusing one computation; a reliable checkpoint makes
    them share one scan of the rows.
    """
    checkpoint_root(summary.sparkSession)
    return summary.checkpoint(eager=True)


def frontier_from_summary(summary: DataFrame) -> DataFrame:
    """Record events per (category, family) from ``family_summary``, numbered by seq."""
    keys_ = ("category", "family")
    events = records.summary_events(
        summary.where(F.col("time_class").isNotNull()), keys_, "time_class", carry=["label"]
    )
    order = Window.partitionBy(*keys_).orderBy("year", "row_id")
    return events.where(F.col("is_record")).select(
        *keys_, F.row_number().over(order).alias("seq"), "row_id", "year", "time_class", "label"
    )


def record_frontier(cats: DataFrame) -> DataFrame:
    """Strict record events per (category, family), variations pooled, with labels."""
    return frontier_from_summary(family_summary(cats))


def category_record_intervals(cats: DataFrame) -> DataFrame:
    """Years between successive records of each family in each category.

    One row per record after a family's first: category, family, seq, row_id,
    year, time_class, previous_year and gap_years. Computed on the frontier,
    whose size per family is bounded by its distinct classes.
    """
    frontier = record_frontier(cats)
    w = Window.partitionBy("category", "family").orderBy("seq")
    return frontier.select(
        "category", "family", "seq", "row_id", "year", "time_class",
        F.lag("year").over(w).alias("previous_year"),
    ).where(F.col("seq") > 1).withColumn("gap_years", F.col("year") - F.col("previous_year"))


def step_series(cats: DataFrame, extend_to: int = presets.TIMELINE_EXTEND_TO) -> DataFrame:
    """Step-line vertices of best-known class per (category, family)."""
    return records.step_vertices(record_frontier(cats), extend_to=extend_to)


def select_families(
    cats: DataFrame,
    n: int = presets.TIMELINE_FAMILIES,
    priority: Sequence[str] = presets.TIMELINE_PRIORITY,
) -> DataFrame:
    """Families for the timeline: listed priority names first, then the most improved.

    ``events`` is a family's quantum record count minus one. Columns: rank,
    family, events.
    """
    return _select_from_frontier(record_frontier(_quantum(cats)), cats.sparkSession, n, priority)


def _select_from_frontier(frontier: DataFrame, spark, n: int, priority: Sequence[str]) -> DataFrame:
    frontier = frontier.where(F.col("category") == "quantum")
    counts = frontier.groupBy("family").agg(
        F.greatest(F.count(F.lit(1)) - 1, F.lit(0)).cast("long").alias("events")
    )
    prio = spark.createDataFrame(
        [(name, i) for i, name in enumerate(priority)], "family string, _prio int"
    )
    order = [F.asc_nulls_last("_prio"), F.desc("events"), F.asc("family")]
    # The priority list is a parameter of fixed length, so it is broadcast.
    top = counts.join(F.broadcast(prio), "family", "left").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "family", "events")


def _resolved(summary: DataFrame, frontier: DataFrame, spark, families: Sequence[str] | None) -> DataFrame:
    if families is None:
        requests = _select_from_frontier(
            frontier, spark, presets.TIMELINE_FAMILIES, presets.TIMELINE_PRIORITY
        ).select(F.col("family").alias("requested"))
    else:
        requests = spark.createDataFrame([(f,) for f in families], "requested string")
    first_rows = summary.groupBy("category", "family").agg(F.min("first_row").alias("first_row"))
    return keys.resolve_family(requests, families=first_rows)


def resolve_family(cats: DataFrame, families: Sequence[str] | None = None) -> DataFrame:
    """Each requested name matched to one family per category (default: selected families)."""
    summary = _materialized(family_summary(cats))
    return _resolved(summary, frontier_from_summary(summary), cats.sparkSession, families)


def timeline_report(
    cats: DataFrame,
    families: Sequence[str] | None = None,
    extend_to: int = presets.TIMELINE_EXTEND_TO,
) -> DataFrame:
    """Step lines of best-known class per category for chosen or given families.

    Selection, name resolution and the step lines all come from one summary
    of the rows, so the table is scanned once.
    """
    summary = _materialized(family_summary(cats))
    frontier = frontier_from_summary(summary)
    resolved = _resolved(summary, frontier, cats.sparkSession, families)
    # Resolved pairs are at most (names x categories): a bounded broadcast.
    picked = frontier.join(
        F.broadcast(resolved.select("category", "family").distinct()), ["category", "family"], "left_semi"
    )
    steps = records.step_vertices(picked, extend_to=extend_to, carry=["label"])
    lines = steps.join(F.broadcast(resolved), ["category", "family"])
    return lines.select(
        "requested",
        "category",
        "family",
        "vertex",
        "x",
        "y",
        "is_event",
        F.when(F.col("is_event"), F.col("label")).otherwise(F.lit("")).alias("label"),
    )


def category_summary(cats: DataFrame) -> DataFrame:
    """Rows, distinct problems (a NULL variation counts) and families per category."""
    return stats.table_summary(cats, by=["category"])


# The reports of a comparison run, by output name; the third has two tables.
COMPARISON_REPORTS = (
    ("best_by_family", best_by_family_report),
    ("distribution", distribution_report),
    ("best_histogram", best_histogram_report),
    ("best_pairs", best_pairs_report),
    ("cumulative", cumulative_report),
    ("tradeoff", tradeoff_report),
    ("timeline", timeline_report),
)
