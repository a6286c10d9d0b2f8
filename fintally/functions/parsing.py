"""Tolerant parsers for the raw text cells of statement exports and expense sheets.

Both parsers are pure column expressions: no Python per row, no dependence on
the session time zone or the clock, and a cell that cannot be read becomes
null instead of failing the job (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fintally.functions.text import missing_as_null, strip_ws

AMOUNT_TYPE = "decimal(18,4)"

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")

_ISO_DATE = "^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_ISO_DATETIME = "^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-5][0-9])$"
_US_DATE = "^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
_NAMED_MONTH = "^([0-9]{2})-([A-Za-z]{3})-([0-9]{4})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: Column | str) -> Column:
    """Parse an amount cell as ``decimal(18,4)``; null when it cannot be read.

    Every character except ASCII digits, ``.`` and ``-`` is deleted. What is
    left must be an optional leading minus and digits with at most one point,
    at least one digit and at most 14 digits before the point. Currency
    words, symbols, ``DR`` and brackets are thus ignored, ``Rs. 500`` reads
    as 0.5 and a comma is never a decimal mark. Extra places round half up.
    """
    cell = missing_as_null(_col(c))
    kept = F.regexp_replace(cell, "[^0-9.\\-]", "")
    # Optional minus, at least one digit (the look-ahead), at most 14 before the point.
    valid = kept.rlike("^-?(?=\\.?[0-9])[0-9]{0,14}(\\.[0-9]*)?$")
    return F.when(valid, kept.try_cast(AMOUNT_TYPE))


def parse_timestamp(c: Column | str) -> Column:
    """Parse a date cell as a wall-clock ``timestamp_ntz``; null when unreadable.

    After trimming white space the first matching pattern wins:
    ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` (space or ``T``), ``MM/dd/yyyy``
    (always month first) and ``dd-MMM-yyyy`` with an English month in any
    case. Impossible dates and times such as ``2023-02-30`` give null.
    Each pattern fixes the width of every field, so once its shape matches
    the fields are read by position.
    """
    text = strip_ws(missing_as_null(_col(c)))

    def n(pos: int, width: int) -> Column:
        return F.substring(text, pos, width).cast("int")

    month_names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    named_month = F.array_position(month_names, F.lower(F.substring(text, 4, 3))).cast("int")
    zero = F.lit(0)
    return (
        F.when(text.rlike(_ISO_DATE), F.try_make_timestamp_ntz(n(1, 4), n(6, 2), n(9, 2), zero, zero, zero))
        .when(text.rlike(_ISO_DATETIME),
              F.try_make_timestamp_ntz(n(1, 4), n(6, 2), n(9, 2), n(12, 2), n(15, 2), n(18, 2)))
        .when(text.rlike(_US_DATE), F.try_make_timestamp_ntz(n(7, 4), n(1, 2), n(4, 2), zero, zero, zero))
        .when(text.rlike(_NAMED_MONTH) & (named_month > 0),
              F.try_make_timestamp_ntz(n(8, 4), named_month, n(1, 2), zero, zero, zero))
    )
