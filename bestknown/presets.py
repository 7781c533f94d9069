"""Domain defaults for the algorithm catalogue.

Everything here is a plain parameter: each operator takes these as keyword
arguments, so another catalogue (a price history, a leaderboard) can pass its
own column names, buckets and labels.
"""

from __future__ import annotations

# Raw table names as published by the loader, one per spreadsheet sheet.
ALGORITHMS_TABLE = "quantum_algorithms"
PROBLEMS_TABLE = "problem_catalog"
SERIAL_TABLE = "serial_algorithms"
PARALLEL_TABLE = "parallel_algorithms"
WORKBOOKS_TABLE = "workbook_files"

# Category of each comparison sheet.
CATEGORIES = ("quantum", "serial", "parallel")
CLASSICAL_CATEGORIES = ("serial", "parallel")

# A problem is a (family, variation) pair and rolls up to its family.
PROBLEM_KEYS = ("family", "variation")
FAMILY_KEYS = ("family",)

# Cleaned algorithm columns: (cleaned name, raw column, kind).
ALGORITHM_FIELDS = (
    ("family", "family_name", "text"),
    ("variation", "variation", "text"),
    ("algorithm", "algorithm_name", "text"),
    ("year", "year", "number"),
    ("time_class", "time_class", "number"),
    ("time_expr", "time_expr", "text"),
    ("time_encoding", "time_encoding", "text"),
    ("space_class", "space_class", "number"),
    ("space_expr", "space_expr", "text"),
    ("looked_at", "looked_at", "number"),
    ("approximate", "approximate", "number"),
    ("heuristic", "heuristic", "number"),
    ("randomized", "randomized", "number"),
    ("model", "model", "text"),
    ("authors", "authors", "text"),
    ("title", "title", "text"),
    ("paper_url", "paper_url", "text"),
    ("doi", "doi", "text"),
    ("description", "description", "text"),
    ("remarks", "remarks", "text"),
)

# The live sheet carries some of the same fields, and a measured gate count.
FEED_TABLE = "sheet_feed"
FEED_FIELDS = (
    ("revision", "revision", "key"),
    *(f for f in ALGORITHM_FIELDS if f[0] in ("family", "variation", "algorithm", "year", "time_class", "looked_at")),
    ("gate_count", "gate_count", "number"),
)

# Cleaned problem columns: (cleaned name, raw column, kind).
PROBLEM_FIELDS = (
    ("family_id", "family_id", "number"),
    ("family", "family_name", "text"),
    ("variation", "variation", "text"),
    ("alias", "alias", "text"),
    ("parents", "parents", "text"),
    ("children", "children", "text"),
    ("description", "description", "text"),
    ("parameters", "parameters", "text"),
    ("upper_bound", "upper_bound", "text"),
    ("lower_bound", "lower_bound", "text"),
    ("domain", "domain", "text"),
)

# Workbook sheet names and their header texts, mapped to the raw column
# names used above. A decoded workbook is renamed with these maps so that
# every cleaning step reads one layout.
ALGORITHMS_SHEET = "Quantum Algorithms"
PROBLEMS_SHEET = "Problems"
SERIAL_SHEET = "Sheet1"
PARALLEL_SHEET = "Parallel Algos"

ALGORITHM_HEADERS = {
    "Family Name": "family_name",
    "Variation": "variation",
    "Algorithm Name": "algorithm_name",
    "Year": "year",
    "Time Complexity Class": "time_class",
    "Time Complexity / Circuit Depth (Worst Only)": "time_expr",
    "Time Encoding": "time_encoding",
    "Space Complexity Class": "space_class",
    "Space (QBit) Complexity (Auxiliary)": "space_expr",
    "Looked at?": "looked_at",
    "Approximate?": "approximate",
    "Heuristic-based?": "heuristic",
    "Randomized?": "randomized",
    "Computational Model": "model",
    "Authors": "authors",
    "Title": "title",
    "Paper/Reference Link": "paper_url",
    "DOI": "doi",
    "Algorithm Description": "description",
    "Remarks": "remarks",
}

PROBLEM_HEADERS = {
    "Old Family #": "family_id",
    "Family Name": "family_name",
    "Variation": "variation",
    "Alias": "alias",
    "Parents": "parents",
    "Children": "children",
    "Problem Description": "description",
    "Parameters": "parameters",
    "Best Known Upper Bound": "upper_bound",
    "Best Known Lower Bound": "lower_bound",
    "Domain": "domain",
}

CLASSICAL_HEADERS = {
    "Family Name": "family_name",
    "Variation": "variation",
    "Year": "year",
    "Time Complexity Class": "time_class",
    "Time Complexity (Worst Only)": "time_expr",
    "Authors": "authors",
    "Parallel?": "parallel",
    "Quantum?": "quantum",
}

# The sheets of a workbook: name -> its headers and their raw column names.
WORKBOOK_SHEETS = {
    ALGORITHMS_SHEET: ALGORITHM_HEADERS,
    PROBLEMS_SHEET: PROBLEM_HEADERS,
    SERIAL_SHEET: CLASSICAL_HEADERS,
    PARALLEL_SHEET: CLASSICAL_HEADERS,
}

# Cell texts of a workbook that mean "no value".
MISSING_CELLS = (
    "#N/A", "#NA", "N/A", "n/a", "NA", "<NA>", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
)

# looked_at value that marks a row as not yet reviewed; such rows are dropped.
EXCLUDED_LOOKED_AT = (0.001,)

# Default yearly window, inclusive.
MIN_YEAR = 1980
CUR_YEAR = 2026

# Decade buckets: (inclusive upper year, label). A year falls in the first
# bucket whose upper bound it does not exceed; later years fall in none.
DECADES = (
    (1990, "80s"),
    (2000, "90s"),
    (2010, "00s"),
    (2020, "10s"),
    (2030, "20s"),
)

# Year range of the cumulative per-category report.
CUMULATIVE_FIRST_YEAR = 1940
CUMULATIVE_LAST_YEAR = 2026

# Complexity names of the integer time classes.
CLASS_LABELS = {
    1: "O(1)",
    2: "O(log n)",
    3: "O(n)",
    4: "O(n log n)",
    5: "O(n²)",
    6: "O(n³)",
    7: "O(n⁴)",
    8: "O(2ⁿ)",
}

# How each integer time class grows: rate of the exponential, power of n, power of log n.
CLASS_GROWTH = {
    1: (0, 0, 0),
    2: (0, 0, 1),
    3: (0, 1, 0),
    4: (0, 1, 1),
    5: (0, 2, 0),
    6: (0, 3, 0),
    7: (0, 4, 0),
    8: (1, 0, 0),
}

# Suffixes removed from event labels, tried once each in this order.
LABEL_SUFFIXES = (" Algorithm", " algorithm", "'s Algorithm", "'s algorithm")
LABEL_MAX_CHARS = 28

# Histogram of classes: 17 half-class bins from 1.0; the last bin is closed.
HISTOGRAM_LOW = 1.0
HISTOGRAM_WIDTH = 0.5
HISTOGRAM_BINS = 17

# Families shown first on the timeline when present, in this order.
TIMELINE_PRIORITY = (
    "Integer Factoring",
    "Multiplication",
    "Sorting",
    "Linear System",
    "Maximum Cardinality Matching",
    "Shortest-Path (Directed Graphs)",
)
TIMELINE_FAMILIES = 6
TIMELINE_EXTEND_TO = 2026

# Report thresholds.
TOP_GAP_FAMILIES = 20
NOTABLE_GAP = 1.5
NOTABLE_FAMILIES = 10
FAMILY_STATS_MIN_VALUES = 4
TOP_STUDIED_FAMILIES = 10
TRADEOFF_MIN_ROWS = 3
BOX_WHISKER_IQR = 1.5

DEFAULT_FILTER_FAMILY = "Lattice Walk Search"
