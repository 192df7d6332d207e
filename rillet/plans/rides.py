"""Taxi rides: validate ride messages and summarise them in sliding windows.

The streaming job (see :mod:`rillet.streaming.rides`) reads ride messages,
sends invalid ones to a dead-letter table, and keeps a passenger total and
payload time range per ride status in 60-second windows sliding every 30
seconds, publishing each summary as JSON and appending it to a table.

The report functions here take ``(spark, data_dir)`` and read
``<data_dir>/ride_messages.parquet`` (``message_id, publish_time,
attributes, value``) as a batch. They give the same final rows as the stream
and answer the questions asked of it: errors, lateness, hourly totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.fingerprint import fingerprint
from rillet.functions.times import wall_clock
from rillet.operators import aggregates, messages, windows
from rillet.operators.audit import output_row_counts
from rillet.sources.files import read_named
from rillet.sources.messages import json_object_message
from rillet.streaming.watermark import late_share, open_groups, replay_late_drop

SIZE_SECONDS = 60
SLIDE_SECONDS = 30
VALID_COLUMNS = ["message_id", "event_time", "ride_id", "ride_status", "timestamp", "passenger_count"]
SUMMARY_COLUMNS = ["window_start", "window_end", "ride_status", "passenger_count", "min_timestamp", "max_timestamp"]


def ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "ride_messages")


def _routed(spark: SparkSession, data_dir: str):
    return messages.ingest_rides(ride_messages(spark, data_dir))


def summary_messages(summary: DataFrame) -> DataFrame:
    """The JSON message published for each windowed summary row."""
    return summary.select(
        "window_start",
        "window_end",
        "ride_status",
        F.decode(
            json_object_message("ride_status", "passenger_count", "min_timestamp", "max_timestamp"), "UTF-8"
        ).alias("payload"),
    )


def summary_table_rows(summary: DataFrame) -> DataFrame:
    """Summary rows as stored in the table: payload times as wall-clock TIMESTAMP_NTZ."""
    return summary.select(
        "window_start",
        "window_end",
        "ride_status",
        "passenger_count",
        wall_clock(F.col("min_timestamp")).alias("min_timestamp"),
        wall_clock(F.col("max_timestamp")).alias("max_timestamp"),
    )


def valid_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ride messages, one per message id, with event time from the ts attribute."""
    return _routed(spark, data_dir).valid.select(*VALID_COLUMNS)


def ride_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected ride messages, one per message id, with the first failing check."""
    return _routed(spark, data_dir).errors.select("message_id", "error", "payload", "error_step_id")


def ride_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time, attribute form and publish lag of every message."""
    return messages.ride_event_times(ride_messages(spark, data_dir)).select(
        "message_id", "publish_time", "event_time", "ts_form", "lag_seconds"
    )


def ride_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger total and payload time range per ride status, no windows."""
    return aggregates.summarize_rides(_routed(spark, data_dir).valid)


def ride_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final rows of the streaming ride job: summary per sliding window and status."""
    return windows.sliding_ride_summary(
        _routed(spark, data_dir).valid, "event_time", SIZE_SECONDS, SLIDE_SECONDS
    ).select(*SUMMARY_COLUMNS)


def ride_summary_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON message the ride job publishes for each summary row."""
    return summary_messages(ride_summary_job(spark, data_dir))


def ride_summary_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the ride job appends to its summary table."""
    return summary_table_rows(ride_summary_job(spark, data_dir))


def ride_late_drop_summary(spark: SparkSession, data_dir: str, delay_seconds: int = 0) -> DataFrame:
    """Sliding summary of a watermarked stream: late messages dropped from closed windows."""
    valid = _routed(spark, data_dir).valid
    return replay_late_drop(
        valid,
        "event_time",
        "publish_time",
        delay_seconds,
        SIZE_SECONDS,
        SLIDE_SECONDS,
        ["ride_status"],
        {
            "passenger_count": F.try_sum("passenger_count"),
            "min_timestamp": F.min("timestamp"),
            "max_timestamp": F.max("timestamp"),
        },
    ).select(*SUMMARY_COLUMNS)


def ride_late_share(spark: SparkSession, data_dir: str, delays_seconds: tuple[int, ...] = (0, 60, 600)) -> DataFrame:
    """Per ride status and watermark delay: valid messages, and how many a late-dropping
    summary job would drop from some or all of their 60 s / 30 s windows.

    Use it to choose the live job's late delay.
    """
    return late_share(
        _routed(spark, data_dir).valid,
        "event_time",
        "publish_time",
        list(delays_seconds),
        SIZE_SECONDS,
        SLIDE_SECONDS,
        ["ride_status"],
    ).select("ride_status", "delay_seconds", "messages", "dropped_any", "dropped_all")


def ride_state_size(spark: SparkSession, data_dir: str, delay_seconds: int = 600) -> DataFrame:
    """Open (window, status) groups that the late-dropping summary holds after each publish minute.

    It shows how much state a watermark delay costs.
    """
    tagged = messages.tag_rides(ride_messages(spark, data_dir)).select(
        "publish_time", F.when(F.col("error").isNull(), F.col("event_time")).alias("event_time"), "ride_status"
    )
    return open_groups(
        tagged, "event_time", "publish_time", delay_seconds, SIZE_SECONDS, SLIDE_SECONDS, ["ride_status"]
    ).withColumnRenamed("batch_start", "publish_minute")


def ride_summary_by_publish_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding summary with event time taken from the publish time (ts not read)."""
    checked = messages.first_delivery(messages.ride_payload_checks(ride_messages(spark, data_dir)))
    return windows.sliding_ride_summary(checked, "publish_time", SIZE_SECONDS, SLIDE_SECONDS).select(
        *SUMMARY_COLUMNS
    )


def ride_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly passengers, messages and distinct rides per status."""
    return windows.windowed(
        _routed(spark, data_dir).valid,
        "event_time",
        3600,
        None,
        ["ride_status"],
        {
            "passengers": F.try_sum("passenger_count"),
            "messages": F.count(F.lit(1)),
            "rides": F.count_distinct("ride_id"),
        },
    )


def ride_window_ride_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride ids seen in each fixed 60-second window, ordered by event time then id."""
    valid = _routed(spark, data_dir).valid.where(F.col("ride_id").isNotNull())
    return windows.tumbling_collect(
        valid, "event_time", 60, F.col("ride_id"), [F.col("event_time"), F.col("ride_id")]
    )


def ride_dead_letter_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per error text."""
    return aggregates.count_by_key(_routed(spark, data_dir).errors, "error", "messages")


def approx_distinct_rides_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct rides per sliding window and status.

    Groups here are many and small, so an exact two-phase distinct count is
    cheaper than a HyperLogLog sketch per group, and within any error bound.
    """
    return windows.windowed(
        _routed(spark, data_dir).valid,
        "event_time",
        SIZE_SECONDS,
        SLIDE_SECONDS,
        ["ride_status"],
        {"messages": F.count(F.lit(1)), "distinct_rides": F.count_distinct("ride_id")},
    )


def ride_output_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the summary table and the error table."""
    tagged = messages.tag_rides(ride_messages(spark, data_dir)).select(
        "message_id", "event_time", "ride_status", "timestamp", "passenger_count", "error"
    )
    valid = messages.first_delivery(tagged.where(F.col("error").isNull()).drop("error"))
    rejected = tagged.where(F.col("error").isNotNull()).select("message_id").distinct()
    summary = windows.sliding_ride_summary(valid, "event_time", SIZE_SECONDS, SLIDE_SECONDS)
    return output_row_counts({"summary_table": summary, "error_table": rejected})


def ride_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride messages delivered more than once, and how many times."""
    return messages.redeliveries(read_named(spark, data_dir, "ride_messages"))


def ride_dead_letter_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-independent checksum and row count of the dead letters."""
    errors = _routed(spark, data_dir).errors
    return fingerprint(
        errors, F.col("message_id"), F.col("error"), F.col("payload"), F.col("error_step_id")
    )


# ---------------------------------------------------------------- SQL statements (DuckDB)
# DuckDB statements of what the reports above return, over the view ``ride_messages``.

RIDE_REDELIVERIES_SQL = """
SELECT message_id, count(*)::BIGINT AS deliveries FROM ride_messages GROUP BY message_id HAVING count(*) > 1
"""
