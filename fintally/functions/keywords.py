"""Ordered keyword rules that label a transaction with a spending category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category keyword rules, in priority order: the first category with a keyword
# found inside the text wins; no match gives DEFAULT_CATEGORY.
KEYWORD_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("food", ("starbucks", "restaurant", "cafe", "mcdonald", "burger", "kfc", "pizza")),
    ("groceries", ("supermarket", "grocery", "walmart", "aldi", "lidl")),
    ("travel", ("uber", "lyft", "airbnb", "delta", "indigo", "train", "hotel")),
    ("bills", ("electric", "gas", "water", "phone", "internet", "netflix", "spotify")),
    ("salary", ("payroll", "salary", "deposit", "employer")),
    ("transfer", ("transfer", "upi", "zelle")),
    ("shopping", ("amazon", "flipkart", "macy", "zara", "store")),
    ("entertainment", ("movie", "cinema", "concert", "stadium")),
)

DEFAULT_CATEGORY = "other"


def keyword_category(
    texts: Sequence[Column],
    rules: Sequence[tuple[str, Sequence[str]]] = KEYWORD_RULES,
    default: str = DEFAULT_CATEGORY,
) -> Column:
    """First rule category with a keyword that is a substring of any of ``texts``.

    The texts should already be lower-cased; null texts never match. Texts are
    joined with a newline, which no keyword contains, so a keyword matches the
    joined text exactly when it is inside one of the texts. Each category is
    one regular expression of quoted literals, keeping generated code small.
    """
    joined = F.concat_ws("\n", *[F.coalesce(t, F.lit("")) for t in texts])
    expr = None
    for category, words in rules:
        words = [w for w in words if w]
        if not words:
            continue
        pattern = "|".join("\\Q" + w.replace("\\E", "\\E\\\\E\\Q") + "\\E" for w in words)
        hit = joined.rlike(pattern)
        expr = F.when(hit, F.lit(category)) if expr is None else expr.when(hit, F.lit(category))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
