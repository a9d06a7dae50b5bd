"""Missing-value tokens and white-space stripping for text delivered as CSV."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that a CSV reader with pandas-style defaults treats as missing. Exact, case-sensitive,
# never trimmed. NA is in the list although it is also a country code, so callers may pass
# their own list.
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Surrounding white space as Python's str.strip() sees it: Unicode White_Space plus the four
# ASCII information separators.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The text, or null when it equals one of ``tokens`` exactly."""
    c = _col(c)
    tokens = list(tokens)
    if not tokens:
        return c
    return F.when(~c.isin(*tokens), c)


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space, tabs and Unicode spaces included; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")
