"""Column expressions: text cleaning, numeric parsing and labels."""

from bestknown.functions.labels import class_label, event_label
from bestknown.functions.numbers import parse_number, truncate_int
from bestknown.functions.text import (
    clean_text,
    collapse_ws,
    normalize_family,
    strip_ws,
    title_case,
)

__all__ = [
    "class_label",
    "clean_text",
    "collapse_ws",
    "event_label",
    "normalize_family",
    "parse_number",
    "strip_ws",
    "title_case",
    "truncate_int",
]
