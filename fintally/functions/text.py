"""Text cleaning expressions shared by statements, sheets and portfolios.

All helpers return Spark Columns built from JVM-side functions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that statement exports use for "no value"; a cell equal to one
# of these (exactly, no trimming) is treated as missing.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None", "<NA>")

# ASCII white space: space, tab, newline, carriage return, form feed, vertical tab.
_WS_CHARS = " \t\n\r\f\x0b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included.

    A plain ``trim`` only removes spaces, so the white-space characters are
    given explicitly; no regular expression is needed.
    """
    return F.trim(_col(c), F.lit(_WS_CHARS))


def clean_text(c: Column | str) -> Column:
    """Lower-case and strip white space; null stays null."""
    return F.lower(strip_ws(c))


def missing_as_null(c: Column | str) -> Column:
    """Null when the cell is null or one of the missing-value tokens."""
    c = _col(c)
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def merchant(description: Column | str) -> Column:
    """Merchant name derived from a description, case kept.

    Bracketed spans are deleted, then the first four runs of two or more
    ASCII letters or ``&`` are joined by single spaces. Null gives ``''``.
    """
    no_brackets = F.regexp_replace(_col(description), "\\([^)]*\\)", "")
    tokens = F.regexp_extract_all(no_brackets, F.lit("[A-Za-z&]{2,}"), 0)
    return F.coalesce(F.array_join(F.slice(tokens, 1, 4), " "), F.lit(""))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Other characters, padding included, are kept; null gives ``''``.
    ``initcap`` only capitalises after spaces, so runs are rebuilt piecewise.
    """
    # Each piece is a run of non-letters followed by a run of letters.
    pieces = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit("\\P{L}*\\p{L}*"), 0)

    def fix(piece: Column) -> Column:
        letters = F.regexp_replace(piece, "^\\P{L}*", "")
        return F.concat(
            F.regexp_extract(piece, "^\\P{L}*", 0),
            F.upper(F.substring(letters, 1, 1)),
            F.lower(F.substring(letters, 2, 1 << 30)),
        )

    return F.array_join(F.transform(pieces, fix), "")
