"""Index of the SQL statements that state what the jobs return, by job name."""

from __future__ import annotations

from bestknown.plans import catalog_sql as c
from bestknown.plans import comparison_sql as s
from bestknown.plans import feed_sql as f

# Job name -> DuckDB SQL over the raw tables registered as views by their names.
STATEMENTS = {
    "clean_algorithms": c.CLEAN_ALGORITHMS_SQL,
    "clean_problems": c.CLEAN_PROBLEMS_SQL,
    "normalize_family": c.NORMALIZE_FAMILY_SQL,
    "coerce_numeric": c.COERCE_NUMERIC_SQL,
    "exclude_sentinel": c.EXCLUDE_SENTINEL_SQL,
    "restrict_to_known": c.RESTRICT_TO_KNOWN_SQL,
    "key_coverage": c.KEY_COVERAGE_SQL,
    "dataset_summary": c.DATASET_SUMMARY_SQL,
    "problem_keys": c.PROBLEM_KEYS_SQL,
    "class_label": c.CLASS_LABEL_SQL,
    "event_label": c.EVENT_LABEL_SQL,
    "class_histogram": c.CLASS_HISTOGRAM_SQL,
    "family_filter": c.FAMILY_FILTER_SQL,
    "mark_improvements": c.MARK_IMPROVEMENTS_SQL,
    "mark_space_improvements": c.MARK_SPACE_IMPROVEMENTS_SQL,
    "improvement_events": c.IMPROVEMENT_EVENTS_SQL,
    "first_year": c.FIRST_YEAR_SQL,
    "first_year_family": c.FIRST_YEAR_FAMILY_SQL,
    "current_best_per_problem": c.CURRENT_BEST_PER_PROBLEM_SQL,
    "problem_progression_summary": c.PROBLEM_PROGRESSION_SUMMARY_SQL,
    "space_improvements_per_decade": c.SPACE_IMPROVEMENTS_PER_DECADE_SQL,
    "space_improvements_per_year": c.SPACE_IMPROVEMENTS_PER_YEAR_SQL,
    "problems_introduced_per_year": c.PROBLEMS_INTRODUCED_PER_YEAR_SQL,
    "problems_introduced_per_decade": c.PROBLEMS_INTRODUCED_PER_DECADE_SQL,
    "families_introduced_per_year": c.FAMILIES_INTRODUCED_PER_YEAR_SQL,
    "families_introduced_per_decade": c.FAMILIES_INTRODUCED_PER_DECADE_SQL,
    "known_problems_introduced_per_year": c.KNOWN_PROBLEMS_INTRODUCED_PER_YEAR_SQL,
    "cumulative_problems_introduced_per_year": c.CUMULATIVE_PROBLEMS_INTRODUCED_PER_YEAR_SQL,
    "improvements_per_year": c.IMPROVEMENTS_PER_YEAR_SQL,
    "improvements_per_decade": c.IMPROVEMENTS_PER_DECADE_SQL,
    "improvements_with_firsts_per_year": c.IMPROVEMENTS_WITH_FIRSTS_PER_YEAR_SQL,
    "known_improvements_per_decade": c.KNOWN_IMPROVEMENTS_PER_DECADE_SQL,
    "cumulative_improvements_per_decade": c.CUMULATIVE_IMPROVEMENTS_PER_DECADE_SQL,
    "families_improved_per_year": c.FAMILIES_IMPROVED_PER_YEAR_SQL,
    "families_improved_per_decade": c.FAMILIES_IMPROVED_PER_DECADE_SQL,
    "family_improvement_share_per_year": c.FAMILY_IMPROVEMENT_SHARE_PER_YEAR_SQL,
    "family_improvement_share_per_decade": c.FAMILY_IMPROVEMENT_SHARE_PER_DECADE_SQL,
    "known_family_improvement_share_per_decade": c.KNOWN_FAMILY_IMPROVEMENT_SHARE_PER_DECADE_SQL,
    "cumulative_families_improved_per_year": c.CUMULATIVE_FAMILIES_IMPROVED_PER_YEAR_SQL,
    "report_totals": c.REPORT_TOTALS_SQL,
    "family_progression_summary": c.FAMILY_PROGRESSION_SUMMARY_SQL,
    "record_intervals": c.RECORD_INTERVALS_SQL,
    "primary_report_run": c.DEFAULT_PERIOD_REPORTS_SQL,
    "clean_categories": s.CLEAN_CATEGORIES_SQL,
    "serial_filter": s.SERIAL_FILTER_SQL,
    "category_summary": s.CATEGORY_SUMMARY_SQL,
    "best_by_category": s.BEST_BY_CATEGORY_SQL,
    "advantage_gap": s.ADVANTAGE_GAP_SQL,
    "best_by_family_report": s.BEST_BY_FAMILY_REPORT_SQL,
    "notable_advantage": s.NOTABLE_ADVANTAGE_SQL,
    "best_pairs_report": s.BEST_PAIRS_REPORT_SQL,
    "best_histogram_report": s.BEST_HISTOGRAM_REPORT_SQL,
    "family_stats": s.FAMILY_STATS_SQL,
    "top_studied_families": s.TOP_STUDIED_FAMILIES_SQL,
    "distribution_report": s.DISTRIBUTION_REPORT_SQL,
    "family_box_stats": s.FAMILY_BOX_STATS_SQL,
    "cumulative_report": s.CUMULATIVE_REPORT_SQL,
    "classical_improvements_per_decade": s.CLASSICAL_IMPROVEMENTS_PER_DECADE_SQL,
    "min_support": s.MIN_SUPPORT_SQL,
    "tradeoff_report": s.TRADEOFF_REPORT_SQL,
    "record_frontier": s.RECORD_FRONTIER_SQL,
    "step_series": s.STEP_SERIES_SQL,
    "select_families": s.SELECT_FAMILIES_SQL,
    "resolve_family": s.RESOLVE_FAMILY_SQL,
    "timeline_report": s.TIMELINE_REPORT_SQL,
    "category_record_intervals": s.CATEGORY_RECORD_INTERVALS_SQL,
    "live_catalogue": f.LIVE_CATALOGUE_SQL,
    "gate_count_progress": f.GATE_COUNT_PROGRESS_SQL,
}
