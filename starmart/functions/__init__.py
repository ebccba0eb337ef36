"""Scalar column functions shared by the cleaning rules and the model."""

from .dates import (
    MIXED_DATE_FORMATS,
    clamped_delay,
    date_from_key,
    date_key,
    lit_date,
    parse_iso_date,
    parse_mixed_date,
)
from .numbers import NUMBER_PATTERN, double_to_money, lit_dec, parse_decimal, round_money
from .text import (
    WHITESPACE,
    fold_accents,
    matches_fully,
    nullify_tokens,
    recode,
    strip_accents,
    strip_ws,
    title_case,
)

__all__ = [
    "MIXED_DATE_FORMATS",
    "NUMBER_PATTERN",
    "WHITESPACE",
    "clamped_delay",
    "date_from_key",
    "date_key",
    "double_to_money",
    "fold_accents",
    "lit_date",
    "lit_dec",
    "matches_fully",
    "nullify_tokens",
    "parse_decimal",
    "parse_iso_date",
    "parse_mixed_date",
    "recode",
    "round_money",
    "strip_accents",
    "strip_ws",
    "title_case",
]
