"""Numbers held as text: tolerant parsing and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plandelta.functions.text import col_of


def num(c) -> Column:
    """Text read as a double; NULL when unreadable ('-', '', 'NA', NULL)."""
    return col_of(c).try_cast("double")


def whole(c) -> Column:
    """Text read as a number and rounded to a whole number (half away from zero)."""
    return F.round(num(c), 0).try_cast("bigint")


def number_clean(c) -> Column:
    """Trimmed text with thousands commas removed, read as a number."""
    return F.regexp_replace(F.trim(col_of(c)), ",", "").try_cast("double")


def ratio(numerator, denominator, scale: float = 1.0, digits: int | None = None) -> Column:
    """scale x numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    d = col_of(denominator).cast("double")
    value = F.lit(scale) * col_of(numerator).cast("double") / F.when(d != 0, d)
    return F.round(value, digits) if digits is not None else value


def pct(numerator, denominator, digits: int = 1) -> Column:
    """100 x numerator / denominator rounded to ``digits``; NULL for a 0 denominator."""
    return ratio(numerator, denominator, 100.0, digits)
