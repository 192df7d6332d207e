"""Date-time parsing rules shared by the jobs, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.numbers import PY_WHITESPACE

# A local date-time: year-month-day (1- or 2-digit month and day), 'T' or a space,
# hh:mm:ss and an optional fraction, surrounded by optional white space.
LOCAL_DATETIME_PATTERN = (
    f"^[{PY_WHITESPACE}]*"
    r"([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"
    f"[{PY_WHITESPACE}]*\\z"
)

# RFC 3339 date-time with 'Z' or a numeric offset ('T' and 'Z' in either case).
RFC3339_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z"
)

# The wall-clock part of a payload time string, with an optional offset after it.
_WALL_CLOCK = r"^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)([Zz]|[+-][0-9]{2}:?[0-9]{2})?\s*\z"

DIGITS_PATTERN = r"^[0-9]+\z"

# Largest epoch-millisecond value a Spark timestamp (microseconds in 64 bits) can hold.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def parse_local_datetime(c: Column) -> Column:
    """TIMESTAMP_NTZ for a readable local date-time string, null when unreadable or impossible."""
    return F.when(
        c.rlike(LOCAL_DATETIME_PATTERN), F.regexp_extract(c, LOCAL_DATETIME_PATTERN, 1).try_cast("timestamp_ntz")
    )


def wall_clock(c: Column) -> Column:
    """TIMESTAMP_NTZ of the local date and time written in ``c``, dropping any UTC offset."""
    return F.when(
        c.rlike(_WALL_CLOCK), F.regexp_extract(c, _WALL_CLOCK, 1).try_cast("timestamp_ntz")
    )


def _rfc3339_time(ts: Column) -> Column:
    """TIMESTAMP of an RFC 3339 date-time. Casts refuse offsets above 18 hours; those are taken off by arithmetic."""
    text = F.upper(ts)
    clock = F.concat(F.substring(text, F.lit(1), F.length(text) - 6), F.lit("Z")).try_cast("timestamp")
    ahead = F.substring(text, -6, 6).try_cast("interval hour to minute")
    return F.when(ts.rlike(RFC3339_PATTERN), F.coalesce(text.try_cast("timestamp"), clock - ahead))


def ts_attribute_form(ts: Column) -> Column:
    """How an event-time attribute is written: 'millis', 'rfc3339', 'missing' or 'invalid'."""
    return (
        F.when(ts.isNull(), F.lit("missing"))
        .when(ts.rlike(DIGITS_PATTERN) & (ts.try_cast("bigint") <= MAX_EPOCH_MILLIS), F.lit("millis"))
        .when(_rfc3339_time(ts).isNotNull(), F.lit("rfc3339"))
        .otherwise(F.lit("invalid"))
    )


def ts_attribute_time(ts: Column) -> Column:
    """TIMESTAMP from an event-time attribute: epoch milliseconds or RFC 3339; null otherwise."""
    millis = ts.try_cast("bigint")
    return F.when(
        ts.rlike(DIGITS_PATTERN) & (millis <= MAX_EPOCH_MILLIS), F.timestamp_millis(millis)
    ).otherwise(_rfc3339_time(ts))



def utc_date(c: Column) -> Column:
    """DATE of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(floor_div(F.unix_seconds(c), 86_400).cast("int"))


def floor_div(c: Column, n: int) -> Column:
    """Exact floor of ``c / n`` for BIGINT ``c`` and positive ``n``, without going through DOUBLE.

    ``c - pmod(c, n)`` is a multiple of ``n``, so the truncating integer
    division that follows is exact, also for negative ``c``.
    """
    step = F.lit(int(n)).cast("bigint")
    return F.call_function("div", c - F.pmod(c, step), step)
