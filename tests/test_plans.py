"""Physical plans: pruned scans, no Python in report plans, no window over raw rows."""

from __future__ import annotations

import pytest

from bestknown.plans import catalog_jobs, comparison_jobs


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [catalog_jobs.improvements_per_year, catalog_jobs.family_improvement_share_per_decade,
     catalog_jobs.mark_improvements, comparison_jobs.cumulative_report, comparison_jobs.distribution_report],
)
def test_report_plans_stay_in_the_jvm(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_event_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(catalog_jobs.improvements_per_year(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("description" not in s and "authors" not in s for s in scans)


def test_record_marking_windows_only_the_summary(spark, small_dir):
    plan = _plan(catalog_jobs.improvements_per_year(spark, small_dir))
    lines = plan.splitlines()
    window_depths = [i for i, line in enumerate(lines) if "Window [" in line]
    agg_below = [i for i, line in enumerate(lines) if "Aggregate" in line and "time_class" in line]
    # Every window sits above an aggregation of (problem, value): none reads raw rows.
    assert window_depths and agg_below and max(window_depths) < max(agg_below)


@pytest.mark.parametrize(
    "job, scans",
    [(catalog_jobs.problems_introduced_per_year, 1), (catalog_jobs.restrict_to_known, 2),
     (comparison_jobs.best_by_family_report, 3), (comparison_jobs.tradeoff_report, 1)],
)
def test_family_key_is_derived_once_per_scan(spark, small_dir, job, scans):
    # NULL checks on the key (dropped keys, join filters) must not re-derive it below the projection.
    plan = _plan(job(spark, small_dir))
    assert plan.count("FileScan parquet") == scans
    assert plan.count("regexp_extract_all") == scans
