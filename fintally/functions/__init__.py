"""Column expressions: parsing, text cleaning, keyword rules and numeric helpers."""

from fintally.functions.keywords import DEFAULT_CATEGORY, KEYWORD_RULES, keyword_category
from fintally.functions.numbers import money_text, percent_of, round_half_even
from fintally.functions.parsing import AMOUNT_TYPE, parse_amount, parse_timestamp
from fintally.functions.text import (
    MISSING_TOKENS,
    clean_text,
    merchant,
    missing_as_null,
    strip_ws,
    title_case,
)

__all__ = [
    "AMOUNT_TYPE", "DEFAULT_CATEGORY", "KEYWORD_RULES", "MISSING_TOKENS", "clean_text",
    "keyword_category", "merchant", "missing_as_null", "money_text", "parse_amount",
    "parse_timestamp", "percent_of", "round_half_even", "strip_ws", "title_case",
]
