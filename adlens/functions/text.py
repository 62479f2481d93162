"""Text rules of the log: blank test, tolerant number parsing, request time."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Java's definition of white space; a value made only of these is blank.
_NON_BLANK = r"\P{javaWhitespace}"
_INT_TEXT = r"\A[+-]?[0-9]+\z"
_DOUBLE_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
_TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_not_blank(c: Column | str) -> Column:
    """True when the value has a character that is not white space; NULL is blank."""
    return F.coalesce(_col(c).rlike(_NON_BLANK), F.lit(False))


def java_trim(c: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020, as number parsing does."""
    return F.regexp_replace(_col(c), _EDGE_CONTROL, "")


def parse_int(c: Column | str, default: int | None = 0) -> Column:
    """Parse a plain signed decimal int; junk, blanks and overflow give ``default``.

    Surrounding white space is not allowed, so ``' 12 '`` is junk.
    """
    s = _col(c)
    parsed = F.when(s.rlike(_INT_TEXT), s.try_cast("int"))
    return parsed if default is None else F.coalesce(parsed, F.lit(default))


def parse_double(c: Column | str, default: float | None = 0.0) -> Column:
    """Parse a decimal number, surrounding white space allowed.

    Junk, blanks and NULL give ``default`` (``None`` keeps them NULL).  Words
    such as ``nan`` or ``inf`` are junk.
    """
    s = java_trim(_col(c))
    parsed = F.when(s.rlike(_DOUBLE_TEXT), s.try_cast("double"))
    return parsed if default is None else F.coalesce(parsed, F.lit(default).cast("double"))


def valid_request_time(c: Column | str = "requestdate") -> Column:
    """Timestamp of a ``yyyy-MM-dd HH:mm:ss`` calendar date-time; NULL when invalid."""
    s = _col(c)
    return F.when(s.rlike(_TIME_TEXT), F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")))


def clock_seconds(c: Column | str = "requestdate") -> Column:
    """Seconds from 1970 to a ``yyyy-MM-dd HH:mm:ss`` clock time, whatever the time zone; NULL when invalid."""
    s = _col(c)
    part = lambda at: F.substring(s, at, 2).try_cast("long")
    days = F.unix_date(F.substring(s, 1, 10).try_cast("date")).cast("long")
    valid = F.coalesce(s.rlike(_TIME_TEXT), F.lit(False)) & s.try_cast("timestamp_ntz").isNotNull()
    return F.when(valid, days * 86400 + part(12) * 3600 + part(15) * 60 + part(18))


def request_day(c: Column | str = "requestdate") -> Column:
    """``yyyy-MM-dd`` of a valid request time, else NULL."""
    s = _col(c)
    return F.when(valid_request_time(s).isNotNull(), F.substring(s, 1, 10))


def request_hour(c: Column | str = "requestdate") -> Column:
    """``yyyy-MM-dd HH`` of a valid request time, else NULL."""
    s = _col(c)
    return F.when(valid_request_time(s).isNotNull(), F.substring(s, 1, 13))


def num(c: Column | str) -> Column:
    """A numeric log column with NULL read as 0, as every report does."""
    return F.coalesce(_col(c), F.lit(0))
