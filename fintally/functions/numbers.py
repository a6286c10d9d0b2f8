"""Numeric helpers: rounding, safe ratios and money formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, half to even on the scaled value.

    ``bround`` rounds the exact decimal expansion instead, which differs for
    doubles such as 1.015; scaling and ``rint`` matches the usual float rounding.
    """
    scale = float(10 ** places)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def percent_of(part: Column, whole: Column) -> Column:
    """100 x part / whole as a double; null when the whole is 0 or null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def money_text(c: Column) -> Column:
    """A number as text with comma thousands separators and two decimals, e.g. ``-1,234.50``."""
    return F.format_number(c.cast("double"), 2)
