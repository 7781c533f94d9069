"""Scalar column functions: family keys, number parsing, labels and buckets."""

from __future__ import annotations

from pyspark.sql import functions as F

from bestknown.functions import class_label, clean_text, event_label, normalize_family, parse_number
from bestknown.operators.periods import bucket_of


def _apply(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_family_key_title_cases_each_letter_run(spark):
    got = _apply(spark, ["shor's", "3sum", "APSP", "k-d tree", "  ", None, "shortest-path (directed graphs)"],
                 normalize_family)
    assert got == ["Shor'S", "3Sum", "Apsp", "K-D Tree", None, None, "Shortest-Path (Directed Graphs)"]


def test_family_key_collapses_and_trims_unicode_space(spark):
    got = _apply(spark, ["\tinteger  factoring ", " INTEGER　FACTORING "], normalize_family)
    assert got == ["Integer Factoring", "Integer Factoring"]


def test_family_key_keeps_inner_space_when_not_collapsing(spark):
    got = _apply(spark, ["  integer  factoring "], lambda c: normalize_family(c, collapse=False))
    assert got == ["Integer  Factoring"]


def test_family_key_is_idempotent_and_ignores_case(spark):
    once = _apply(spark, ["éCOLE  normale", "ÉCOLE normale"], normalize_family)
    twice = _apply(spark, once, normalize_family)
    assert once == twice == ["École Normale", "École Normale"]


def test_clean_text_nulls_empty_and_nan(spark):
    assert _apply(spark, ["  x ", "", " nan ", "NaN", None], clean_text) == ["x", None, None, "NaN", None]


def test_parse_number_accepts_plain_decimals_only(spark):
    values = [" 3 ", "1e3", "1d", "1,000", "NaN", "inf", "-2.5", ".5", "5.", "0x1p3", "~4", "TBD", "", None, "1e999"]
    assert _apply(spark, values, parse_number) == [
        3.0, 1000.0, None, None, None, None, -2.5, 0.5, 5.0, None, None, None, None, None, None
    ]


def test_event_label_strips_suffixes_in_order(spark):
    df = spark.createDataFrame(
        [(1, "Shor's Algorithm", "v"), (2, "Grover algorithm", None), (3, None, None),
         (4, "", " Walk Algorithm "), (5, "x" * 40, None)],
        "i int, a string, v string",
    )
    got = [r[0] for r in df.orderBy("i").select(event_label("a", "v")).collect()]
    assert got == ["Shor's", "Grover", "", "Walk", "x" * 28]


def test_class_label_maps_integer_classes(spark):
    got = _apply(spark, [1.0, 5.0, 5.5, 8.0, 9.0, None], class_label, "double")
    assert got == ["O(1)", "O(n²)", "", "O(2ⁿ)", "", ""]


def test_decades_include_their_upper_bound(spark):
    got = _apply(spark, [1900, 1990, 1991, 2000, 2030, 2031], bucket_of, "int")
    assert got == [1, 1, 2, 2, 5, None]
