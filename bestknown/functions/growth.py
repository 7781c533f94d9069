"""Complexity expressions such as ``n^2 log n``, compared by how fast they grow.

An expression is understood if it is one or more factors separated by white
space, each a positive number, ``n``, ``n^a``, ``sqrt(n)``, ``log n``,
``log^a n``, ``2^n`` or ``2^(n/a)``, where ``a`` is a positive decimal number or a
fraction like ``(1/3)``. Case and constant factors don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bestknown.functions.text import strip_ws

# What comes before an amount, the amount (a decimal number or a fraction), and what follows it.
_FACTOR = r"^(n\^|log\^|2\^\(n/|(?=[0-9.]))([0-9]+\.?[0-9]*|\.[0-9]+|\([0-9]+/[0-9]+\))(\)|_n|)$"
# Factors without an amount, and the same ones with it.
_PLAIN = {"n": "n^1", "sqrt(n)": "n^.5", "log_n": "log^1_n", "2^n": "2^(n/1)"}
# "log n" is one factor with a space inside; (?U) lets \s stand for all Unicode white space.
_LOG_FACTOR = r"(?U)(?<!\S)(log(?:\^\S+)?)\s+n(?!\S)"


def growth_struct(exponential, power, logs) -> Column:
    """Rate of the exponential, power of n and power of log n: a struct that orders by growth."""
    fields = {"exponential": exponential, "power": power, "logs": logs}
    return F.struct(*((v if isinstance(v, Column) else F.lit(float(v))).alias(name) for name, v in fields.items()))


def _parts(factor: Column) -> Column:
    """The form of a factor, with ``_`` for its amount, and the amount."""
    ratio = F.split(F.translate(F.regexp_extract(factor, _FACTOR, 2), "()", ""), "/")
    amount = F.try_divide(ratio[0].try_cast("double"), F.coalesce(F.get(ratio, F.lit(1)).try_cast("double"), F.lit(1.0)))
    return F.struct(F.regexp_replace(factor, _FACTOR, "$1_$3").alias("form"), amount.alias("amount"))


def _factor_growth(parts: Column) -> Column:
    form, amount = parts["form"], parts["amount"]
    known = (
        F.when(form == "_", growth_struct(0, 0, 0))
        .when(form == "n^_", growth_struct(0, amount, 0))
        .when(form == "log^__n", growth_struct(0, 0, amount))
        .when(form == "2^(n/_)", growth_struct(1 / amount, 0, 0))
    )
    return F.when(amount > 0, known)


def growth(c: str | Column) -> Column:
    """How fast an expression grows, as a ``growth_struct``; NULL if not understood.

    Amounts are kept to 12 digits, so that n^(1/3) n^(2/3) grows like n.
    """
    # An underscore joins log factors below, so a text that has one already is not understood.
    text = F.lower(strip_ws(F.col(c) if isinstance(c, str) else c))
    joined = F.regexp_replace(F.when(~text.contains("_"), text), _LOG_FACTOR, "$1_n")
    pairs = (F.lit(text) for pair in _PLAIN.items() for text in pair)
    plain = F.create_map(*pairs)
    factors = F.transform(F.split(joined, r"(?U)\s+"), lambda f: F.coalesce(F.try_element_at(plain, f), f))
    grown = F.transform(F.transform(factors, _parts), _factor_growth)

    def add(total: Column, factor: Column) -> Column:
        return growth_struct(*(total[name] + factor[name] for name in ("exponential", "power", "logs")))

    def rounded(total: Column) -> Column:
        digits = (F.format_string("%.11e", total[name]).cast("double") for name in ("exponential", "power", "logs"))
        return F.when(total["power"].isNotNull(), growth_struct(*digits))

    return F.aggregate(grown, growth_struct(0, 0, 0), add, rounded)
