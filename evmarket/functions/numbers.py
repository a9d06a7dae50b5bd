"""Numbers, percents, flags and rounding for free-text measures."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from evmarket.functions.missing import MISSING_TOKENS, _col, null_if_missing, strip_ws

# A plain decimal number: optional sign, digits with at most one dot and a digit on at least
# one side, optional exponent. Hexadecimal, 'inf', 'NaN' and suffixes such as '1d' are refused.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Flag texts that mean true, compared after lower-casing and without trimming.
TRUE_FLAGS = ("true", "1", "yes")


def coerce_numeric(
    c: Column | str,
    default: float | None = None,
    tokens: Iterable[str] = MISSING_TOKENS,
) -> Column:
    """Free text to double: a decimal number, ignoring surrounding white space, else null.

    With ``default`` given, null and invalid text become that value instead.
    """
    text = strip_ws(null_if_missing(c, tokens))
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    if default is None:
        return value
    return F.coalesce(value, F.lit(float(default)))


def parse_percent(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Percent text with a decimal comma to double: '10,5%' is 10.5, '1.234,5' is null."""
    text = strip_ws(null_if_missing(c, tokens))
    return coerce_numeric(F.translate(text, ",%", "."), tokens=())


def parse_flag(c: Column | str) -> Column:
    """True exactly for 'true', '1' or 'yes' in any case, untrimmed; everything else is false."""
    return F.coalesce(F.lower(_col(c)).isin(*TRUE_FLAGS), F.lit(False))


def round2(c: Column | str) -> Column:
    """Round half to even to two decimals (on the value times 100)."""
    return F.rint(_col(c) * 100) / 100


def round0(c: Column | str) -> Column:
    """Round half to even to a whole number, kept as double."""
    return F.rint(_col(c))


def truncate_long(c: Column | str) -> Column:
    """Cut toward zero to a long; null when the value does not fit."""
    return _col(c).try_cast("long")
