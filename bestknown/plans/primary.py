"""Period reports of the primary pipeline.

Each report answers "how many per year (or decade)" over the cleaned
algorithm table: problems or families first tackled, strict improvement
events, and families with an improvement (as counts or as a share of all
families). Windows and buckets are applied after first years and records
are found, so events before or after the window are never invented.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bestknown import presets
from bestknown.operators import periods, records
from bestknown.operators.keys import restrict_to_known

_BINS = (periods.BY_YEAR, periods.BY_DECADE)


def _check(bin_by: str) -> None:
    if bin_by not in _BINS:
        raise ValueError(f"unknown bin_by {bin_by!r}; use 'year' or 'decade'")


def _known(per_problem: DataFrame, problems: DataFrame | None, restrict: bool) -> DataFrame:
    """Keep per-problem rows whose problem is listed, when asked.

    Restricting to known problems keeps or drops whole problems, and first
    years and records are judged per problem, so the restriction is applied
    to the small per-problem results instead of to the algorithm rows.
    """
    if not restrict:
        return per_problem
    if problems is None:
        raise ValueError("restricting to known problems needs the problem table")
    return restrict_to_known(per_problem, problems)


def introductions_report(
    algorithms: DataFrame,
    problems: DataFrame | None = None,
    by: str = "problem",
    bin_by: str = periods.BY_YEAR,
    show_cumulative: bool = False,
    restrict_to_problems: bool = False,
) -> DataFrame:
    """Problems (``by='problem'``) or families first tackled per period.

    Columns: period, label, n[, cumulative].
    """
    _check(bin_by)
    if by not in ("problem", "family"):
        raise ValueError(f"unknown by {by!r}; use 'problem' or 'family'")
    firsts = _known(records.first_year(algorithms), problems, restrict_to_problems)
    if by == "family":
        firsts = firsts.groupBy("family").agg(F.min("first_year").alias("first_year"))
    series = periods.count_per_period(firsts, bin_by, year_col="first_year")
    return periods.with_running_total(series) if show_cumulative else series


def improvements_report(
    algorithms: DataFrame,
    problems: DataFrame | None = None,
    bin_by: str = periods.BY_YEAR,
    include_first: bool = False,
    show_cumulative: bool = False,
    restrict_to_problems: bool = False,
    metric: str = "time_class",
) -> DataFrame:
    """Strict improvement events per period. Columns: period, label, n[, cumulative]."""
    _check(bin_by)
    events = records.improvement_events(algorithms, metric=metric, include_first=include_first)
    events = _known(events, problems, restrict_to_problems)
    series = periods.count_per_period(events, bin_by)
    return periods.with_running_total(series) if show_cumulative else series


def family_improvements_report(
    algorithms: DataFrame,
    problems: DataFrame | None = None,
    bin_by: str = periods.BY_YEAR,
    include_first: bool = False,
    show_cumulative: bool = False,
    as_fraction: bool = False,
    restrict_to_problems: bool = False,
) -> DataFrame:
    """Families with at least one improvement per period; records are judged per problem.

    With ``as_fraction`` a ``pct`` column gives n as a percentage of all
    families in scope (improved or not) and no running total is added. The
    running total sums per-period distinct counts, so a family can count
    more than once. Columns: period, label, n[, pct | cumulative].
    """
    _check(bin_by)
    events = records.improvement_events(algorithms, include_first=include_first)
    events = _known(events, problems, restrict_to_problems)
    series = periods.count_per_period(events, bin_by, distinct=["family"])
    if as_fraction:
        in_scope = (
            _known(records.first_year(algorithms), problems, True)
            if restrict_to_problems
            else algorithms
        )
        n_families = in_scope.select(F.count_distinct("family")).scalar()
        return periods.with_share(series, n_families)
    return periods.with_running_total(series) if show_cumulative else series


# The ten reports of the default primary run: (name, what is counted, period kind).
DEFAULT_RUN = (
    ("problems_year", "problems", "year"),
    ("problems_decade", "problems", "decade"),
    ("families_year", "families", "year"),
    ("families_decade", "families", "decade"),
    ("improvements_year", "improvements", "year"),
    ("improvements_decade", "improvements", "decade"),
    ("families_improved_year", "families_improved", "year"),
    ("families_improved_decade", "families_improved", "decade"),
    ("family_share_year", "family_share", "year"),
    ("family_share_decade", "family_share", "decade"),
)


def family_activity(algorithms: DataFrame) -> DataFrame:
    """Per family and year the problems first tackled and the improvements, and whether the family is new.

    Everything that the period reports count derives from this table, which has at
    most one row per family and year.
    """
    events = records.progression_events(algorithms)
    per_year = events.groupBy("family", "year").agg(
        F.count_if("is_first").alias("problems"), F.count_if(~F.col("is_first")).alias("improvements")
    )
    return per_year.withColumn("is_new", F.col("year") == F.min("year").over(Window.partitionBy("family")))


def default_period_reports(algorithms: DataFrame) -> DataFrame:
    """All ten default reports in one table: report, period, label, n, value.

    ``value`` is the percentage for the share reports and NULL otherwise.
    Records are found once. The yearly activity of the families is rolled up to
    years and decades together, and the reports are read off the columns of one
    table of periods.
    """
    whole, spark = "all", algorithms.sparkSession
    in_period = [F.struct(F.lit(by).alias("by"), periods.period_of(by).alias("period")) for by in _BINS]
    places = F.array(*in_period, F.struct(F.lit(whole).alias("by"), F.lit(0).alias("period")))
    placed = family_activity(algorithms).withColumn("place", F.explode(places)).where("place.period is not null")
    per_family = placed.groupBy("family", "place").agg(
        F.sum("problems").alias("problems"), F.sum("improvements").alias("improvements"), F.max("is_new").alias("is_new")
    )
    counts = per_family.groupBy("place.by", "place.period").agg(
        F.sum("problems").alias("problems"),
        F.sum("improvements").alias("improvements"),
        F.count_if("is_new").alias("families"),
        F.count_if(F.col("improvements") > 0).alias("families_improved"),
    )
    axis = spark.range(1).select(F.lit(whole).alias("by"), F.lit(0).alias("period"), F.lit("").alias("label"))
    for by in _BINS:
        axis = axis.union(periods.period_axis(spark, by).select(F.lit(by), "period", "label"))
    # One row per period of the axes, so this window is small.
    n_families = F.max(F.when(F.col("by") == whole, F.col("families"))).over(Window.partitionBy(F.lit(0)))
    table = axis.join(counts, ["by", "period"], "left").select("*", n_families.alias("n_families"))
    share = F.coalesce("families_improved", F.lit(0)) / F.greatest("n_families", F.lit(1)) * F.lit(100.0)
    reports = F.array(*(
        F.struct(
            F.lit(name).alias("report"), F.lit(by).alias("report_by"),
            F.coalesce("families_improved" if what == "family_share" else what, F.lit(0)).cast("long").alias("n"),
            (share if what == "family_share" else F.lit(None).cast("double")).alias("value"),
        )
        for name, what, by in DEFAULT_RUN
    ))
    return table.select("by", "period", "label", F.explode(reports).alias("r")).where("`by` = r.report_by").select(
        "r.report", "period", "label", "r.n", "r.value"
    )


def report_totals(reports: DataFrame) -> DataFrame:
    """Total and peak n per report, and the peak percentage where there is one."""
    return reports.groupBy("report").agg(
        F.sum("n").cast("long").alias("total"),
        F.max("n").cast("long").alias("peak"),
        F.max("value").alias("peak_pct"),
    )
