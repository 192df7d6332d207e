"""Event-time windows over batch or streaming DataFrames.

Windows are half-open ``[start, end)`` and aligned to the epoch. Sliding
windows start at multiples of the slide and last ``size``; the size need not
be a multiple of the slide. Window bounds are exposed as ``window_start`` and
``window_end`` columns so two windows with equal values stay two rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _seconds(n: int) -> str:
    return f"{int(n)} seconds"


def check_window(size_seconds: int, slide_seconds: int | None = None) -> None:
    """Refuse sizes Spark cannot window: non-positive, or a slide longer than the size."""
    if size_seconds <= 0:
        raise ValueError(f"window size must be positive, got {size_seconds}")
    if slide_seconds is not None and (slide_seconds <= 0 or slide_seconds > size_seconds):
        raise ValueError(
            f"slide must be positive and not longer than the window: size={size_seconds}, slide={slide_seconds}"
        )


def assign_event_time(df: DataFrame, seconds: str, name: str = "event_time") -> DataFrame:
    """Event time from an epoch-seconds column."""
    return df.withColumn(name, F.timestamp_seconds(F.col(seconds)))


def window_column(time: str | Column, size_seconds: int, slide_seconds: int | None = None) -> Column:
    """Spark's window struct for tumbling (no slide) or sliding windows."""
    check_window(size_seconds, slide_seconds)
    t = F.col(time) if isinstance(time, str) else time
    if slide_seconds is None or slide_seconds == size_seconds:
        return F.window(t, _seconds(size_seconds))
    return F.window(t, _seconds(size_seconds), _seconds(slide_seconds))


def windowed(
    df: DataFrame,
    time: str,
    size_seconds: int,
    slide_seconds: int | None,
    keys: Sequence[str],
    aggs: dict[str, Column],
) -> DataFrame:
    """Aggregate per window and keys; output is ``window_start, window_end, *keys, *aggs``."""
    w = window_column(time, size_seconds, slide_seconds).alias("window")
    return df.groupBy(w, *keys).agg(*[c.alias(n) for n, c in aggs.items()]).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys,
        *aggs,
    )


def sliding_sum(
    df: DataFrame,
    time: str,
    key: str,
    value: str,
    size_seconds: int = 30,
    slide_seconds: int = 20,
    name: str = "total",
) -> DataFrame:
    """Sum of ``value`` per key in every sliding window containing each row's time."""
    return windowed(df, time, size_seconds, slide_seconds, [key], {name: F.try_sum(value)})


def sliding_ride_summary(
    rides: DataFrame, time: str = "event_time", size_seconds: int = 60, slide_seconds: int = 30
) -> DataFrame:
    """Passenger total and payload time range per ride status in sliding windows."""
    return windowed(
        rides,
        time,
        size_seconds,
        slide_seconds,
        ["ride_status"],
        {
            "passenger_count": F.try_sum("passenger_count"),
            "min_timestamp": F.min("timestamp"),
            "max_timestamp": F.max("timestamp"),
        },
    )


def tumbling_collect(
    df: DataFrame,
    time: str,
    size_seconds: int,
    element: Column,
    order: Sequence[Column],
    key: str = "key",
    by: Sequence[str] = (),
) -> DataFrame:
    """Every element of each fixed window, in a list under the constant ``key``.

    Elements are ordered by the ``order`` columns (then by the element itself),
    which makes lists independent of arrival order and partitioning. Empty
    windows yield no row. One list is one output value, so it must fit in a
    task's memory: it is bounded by the window's duration, and ``by`` columns
    split each window's list per value of those columns.
    """
    keyed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], element.alias("_e"))
    out = windowed(
        df, time, size_seconds, None, list(by), {"_items": F.sort_array(F.collect_list(keyed))}
    )
    return out.select(
        F.lit(key).alias("key"),
        "window_start",
        "window_end",
        *by,
        F.transform("_items", lambda x: x["_e"]).alias("elements"),
    )
