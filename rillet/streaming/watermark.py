"""Watermark-driven late-data dropping, as a stream and as an exact batch replay.

Streaming semantics (Spark's, and the ones reproduced here): input arrives in
micro-batches; the watermark before a batch is the largest event time seen in
earlier batches minus an allowed delay; a row counts in a window only if the
window's end is later than the watermark before the row's batch, so a row may
count in one of its sliding windows and be dropped from another. Windows are
emitted once, when the watermark passes their end, and their state is freed.

:func:`watermarked_windows` is the streaming operator. :func:`replay_late_drop`
computes the final result of the same stream over a stored table, taking each
row's micro-batch to be the UTC minute of its arrival (publish) time. It needs
no driver loop: per-minute maxima are a small aggregate, a running maximum
over them gives each minute's watermark, and a join brings it back to the rows.

Spark's engine (3.4 and later) filters late rows with the watermark as it
stood before the previous micro-batch, one batch behind the rule above, so a
live stream may keep a few rows the replay drops. The replay is the exact
statement of the rule; the streaming operator is the production path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.times import floor_div
from rillet.operators.windows import check_window, window_column

MICROS = 1_000_000


def watermarked_windows(
    stream: DataFrame,
    time: str,
    delay_seconds: int,
    size_seconds: int,
    slide_seconds: int | None,
    keys: list[str],
    aggs: dict[str, Column],
) -> DataFrame:
    """Windowed aggregate that drops late rows and frees window state (append mode)."""
    w = window_column(time, size_seconds, slide_seconds).alias("window")
    return (
        stream.withWatermark(time, f"{int(delay_seconds)} seconds")
        .groupBy(w, *keys)
        .agg(*[c.alias(n) for n, c in aggs.items()])
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *keys,
            *aggs,
        )
    )


def explode_windows(df: DataFrame, time: str, size_seconds: int, slide_seconds: int) -> DataFrame:
    """One row per (row, window containing its time) with ``window_start``/``window_end``.

    Windows start at multiples of the slide from the epoch and last ``size``.
    """
    check_window(size_seconds, slide_seconds)
    t = F.unix_micros(F.col(time))
    size, slide = size_seconds * MICROS, slide_seconds * MICROS
    first = floor_div(t - F.lit(size), slide) + 1
    last = floor_div(t, slide)
    return (
        df.withColumn("_k", F.explode(F.sequence(first, last)))
        .withColumn("window_start", F.timestamp_micros(F.col("_k") * F.lit(slide)))
        .withColumn("window_end", F.timestamp_micros(F.col("_k") * F.lit(slide) + F.lit(size)))
        .drop("_k")
    )


def minute_of(c: Column) -> Column:
    """UTC minute index of a timestamp, the micro-batch a row arrived in."""
    return floor_div(F.unix_micros(c), 60 * MICROS)


def earlier_maximum(batched: DataFrame, value: Column) -> DataFrame:
    """``(_batch, _max, _prior)``: per minute with rows, its largest ``value`` and that of all minutes before it.

    Minutes are ordered within their day and the days' maxima among each
    other, so one task never orders more than a day's minutes or a row per day.
    An inner join would filter one of the two uses of the minutes down to the
    input, and Spark would compute them twice.
    """
    minutes = batched.groupBy("_batch").agg(F.max(value).alias("_max")).withColumn("_day", floor_div(F.col("_batch"), 1440))
    days = minutes.groupBy("_day").agg(F.max("_max").alias("_day_max"))
    before = (Window.unboundedPreceding, -1)
    earlier_days = days.select("_day", F.max("_day_max").over(Window.orderBy("_day").rowsBetween(*before)).alias("_days_before"))
    same_day = F.max("_max").over(Window.partitionBy("_day").orderBy("_batch").rowsBetween(*before))
    return minutes.withColumn("_today", same_day).join(earlier_days, "_day", "left").where("_batch IS NOT NULL").select(
        "_batch", "_max", F.greatest("_today", "_days_before").alias("_prior")
    )


def join_minutes(batched: DataFrame, minutes: DataFrame) -> DataFrame:
    """``batched`` rows, each with the columns of its minute in ``minutes``.

    The join is by sorting. Left to choose, Spark may take the rows for a small
    table, since it judges them by the size of compressed files, and gather them
    all in the driver to broadcast them.
    """
    return batched.join(minutes.hint("merge"), "_batch")


def replay_late_drop(
    rows: DataFrame,
    time: str,
    arrival: str,
    delay_seconds: int,
    size_seconds: int,
    slide_seconds: int,
    keys: list[str],
    aggs: dict[str, Column],
) -> DataFrame:
    """Final result of a watermarked sliding-window stream, replayed over a table.

    ``rows`` are the valid rows, one per message (first delivery). Each row's
    micro-batch is the UTC minute of ``arrival``.
    """
    batched = rows.withColumn("_batch", minute_of(F.col(arrival)))
    marks = earlier_maximum(batched, F.col(time)).select(
        "_batch", (F.col("_prior") - F.make_dt_interval(secs=F.lit(delay_seconds))).alias("_watermark")
    )
    counted = (
        explode_windows(join_minutes(batched, marks), time, size_seconds, slide_seconds)
        .where(F.col("_watermark").isNull() | (F.col("window_end") > F.col("_watermark")))
    )
    return counted.groupBy("window_start", "window_end", *keys).agg(
        *[c.alias(n) for n, c in aggs.items()]
    )


def late_share(
    rows: DataFrame,
    time: str,
    arrival: str,
    delays_seconds: list[int],
    size_seconds: int,
    slide_seconds: int,
    keys: list[str],
) -> DataFrame:
    """Per key and watermark delay: rows, and rows a late-dropping stream would drop
    from at least one (``dropped_any``) or from all (``dropped_all``) of their windows.

    Micro-batches and watermarks follow :func:`replay_late_drop`. A row's
    windows end between its first and last window end, so the row is dropped
    from some window when the first end is not later than the watermark before
    its batch, and from all when the last end is not. One projection and one
    small join answer every delay at once.
    """
    check_window(size_seconds, slide_seconds)
    size, slide = size_seconds * MICROS, slide_seconds * MICROS
    t = F.unix_micros(F.col(time))
    batched = rows.select(
        *keys,
        minute_of(F.col(arrival)).alias("_batch"),
        ((floor_div(t - F.lit(size), slide) + 1) * F.lit(slide) + F.lit(size)).alias("_first_end"),
        (floor_div(t, slide) * F.lit(slide) + F.lit(size)).alias("_last_end"),
        t.alias("_t"),
    )
    prior = earlier_maximum(batched, F.col("_t"))
    delays = F.explode(F.array(*[F.lit(int(d)) for d in delays_seconds])).alias("delay_seconds")
    expanded = join_minutes(batched, prior).select(*keys, "_first_end", "_last_end", "_prior", delays)
    watermark = F.col("_prior") - F.col("delay_seconds") * F.lit(MICROS)
    return expanded.groupBy(*keys, "delay_seconds").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_first_end") <= watermark).alias("dropped_any"),
        F.count_if(F.col("_last_end") <= watermark).alias("dropped_all"),
    )


def running_total(steps: DataFrame, at: str, amount: str, name: str) -> DataFrame:
    """``steps`` plus ``name``: the sum of ``amount`` over all rows whose ``at`` (microseconds) is not later.

    As in :func:`earlier_maximum`, one task orders a day's rows or a row per day.
    """
    dated = steps.withColumn("_day", floor_div(F.col(at), 86_400 * MICROS))
    days = dated.groupBy("_day").agg(F.sum(amount).alias("_amount"))
    earlier = F.sum("_amount").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    before = days.select("_day", F.coalesce(earlier, F.lit(0)).alias("_days_before"))
    same_day = F.sum(amount).over(Window.partitionBy("_day").orderBy(at))
    return (
        dated.withColumn("_today", same_day).join(before, "_day")
        .withColumn(name, F.col("_today") + F.col("_days_before")).drop("_day", "_today", "_days_before")
    )


def open_groups(
    rows: DataFrame,
    time: str,
    arrival: str,
    delay_seconds: int,
    size_seconds: int,
    slide_seconds: int,
    keys: list[str],
) -> DataFrame:
    """``batch_start, watermark, open_groups``: the window state of a late-dropping stream after each micro-batch.

    Micro-batches and watermarks follow :func:`replay_late_drop`. Rows with a
    null ``time`` only make up batches. A group opened in a later batch always
    ends after this batch's watermark, so the open groups are those opened so
    far less all that end at or before the watermark: two running totals.
    """
    batched = rows.select(*keys, time, minute_of(F.col(arrival)).alias("_batch"))
    delay = F.lit(delay_seconds * MICROS)
    marks = earlier_maximum(batched, F.unix_micros(time)).select(
        "_batch", (F.col("_prior") - delay).alias("_before"), (F.greatest("_prior", "_max") - delay).alias("_after")
    )
    timed = join_minutes(batched.where(F.col(time).isNotNull()), marks.select("_batch", "_before"))
    groups = (
        explode_windows(timed, time, size_seconds, slide_seconds)
        .withColumn("_end", F.unix_micros("window_end"))
        .where(F.col("_before").isNull() | (F.col("_end") > F.col("_before")))
        .groupBy("_end", *keys).agg(F.min("_batch").alias("_batch"))
    )
    opened = groups.groupBy("_batch").agg(F.count(F.lit(1)).alias("_n"))
    minutes = marks.join(opened, "_batch", "left").select(
        (F.col("_batch") * (60 * MICROS)).alias("_start"), "_after", F.coalesce("_n", F.lit(0)).alias("_n")
    )
    held = running_total(minutes, "_start", "_n", "_opened")
    ends = groups.groupBy(F.col("_end").alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
    watermarks = held.select("_start", "_after", "_opened", F.coalesce("_after", "_start").alias("_at"), F.lit(0).cast("bigint").alias("_n"))
    closed = running_total(watermarks.unionByName(ends, allowMissingColumns=True), "_at", "_n", "_closed")
    return closed.where(F.col("_start").isNotNull()).select(
        F.timestamp_micros("_start").alias("batch_start"),
        F.timestamp_micros("_after").alias("watermark"),
        F.when(F.col("_after").isNull(), 0).otherwise(F.col("_opened") - F.col("_closed")).cast("bigint").alias("open_groups"),
    )
