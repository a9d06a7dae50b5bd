"""Column expressions: missing-value tokens, numbers, flags and region text."""

from evmarket.functions.missing import MISSING_TOKENS, null_if_missing, strip_ws
from evmarket.functions.numbers import (
    coerce_numeric,
    parse_flag,
    parse_percent,
    round0,
    round2,
    truncate_long,
)
from evmarket.functions.text import text_key, title_case

__all__ = [
    "MISSING_TOKENS",
    "null_if_missing",
    "strip_ws",
    "coerce_numeric",
    "parse_flag",
    "parse_percent",
    "round0",
    "round2",
    "truncate_long",
    "text_key",
    "title_case",
]
