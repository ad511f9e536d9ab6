"""Strict, never-failing conversions of scraped text and decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock time as the scraper writes it: 'yyyy-MM-dd HH:mm:ss'.
WALLCLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
POINT_DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z|^[+-]?(NaN|Infinity|inf)\z"
COMMA_DECIMAL_PATTERN = r"^[+-]?[0-9]+,[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wallclock(c: Column | str) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss' to ``timestamp_ntz``; any other text, or an impossible date, gives NULL.

    No time zone is applied.  The format is checked first because a plain cast would also accept
    date-only text and ISO variants.
    """
    c = _col(c)
    return F.when(c.rlike(WALLCLOCK_PATTERN), c.try_cast("timestamp_ntz"))


def truncate_to_int(c: Column | str) -> Column:
    """Truncate a double toward zero into an int; NULL, NaN and out-of-range values give NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c.try_cast("int"))


def is_number(c: Column | str) -> Column:
    """True for text that is a whole number."""
    return _col(c).rlike(WHOLE_NUMBER_PATTERN)


def parse_whole(c: Column | str, type_name: str) -> Column:
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast(type_name))


def parse_decimal(c: Column | str, allow_comma: bool = False) -> Column:
    """Decimal text with a point to double; with ``allow_comma`` also '12,50' (a decimal comma)."""
    c = _col(c)
    point = F.when(c.rlike(POINT_DECIMAL_PATTERN), c.try_cast("double"))
    if not allow_comma:
        return point
    return F.when(c.rlike(COMMA_DECIMAL_PATTERN), F.regexp_replace(c, ",", ".").try_cast("double")).otherwise(point)
