"""Streaming ride summary job.

Each message is read and parsed once, by a query that writes the fields the
others need to a table in the checkpoint folder. Two more queries read that table:

* the error query appends dead letters (``message_id, error, payload,
  error_step_id``) to the error table;
* the summary query keeps a passenger total and payload time range per ride
  status in 60-second windows sliding every 30 seconds (event time from the
  ``ts`` attribute). For every window that changed in a micro-batch it publishes
  a JSON message and appends a table row.

By default every valid message counts however late it arrives: the aggregation
keeps one small state row (sum, min, max) per window and status, and every
message id. With ``late_delay_seconds`` a watermark drops messages whose window
has closed, frees each window's state and message ids, and emits one final row
per window. Each micro-batch is a partition of its own in the tables and the
topic, so a replay after a failure replaces its own output and a restart from
the checkpoint neither loses nor repeats rows. The current summary of a window
is the one published last (:func:`current_summary`).

Run the job::

    python -m rillet.streaming.rides --input_subscription topics/rides \
        --output_topic topics/ride_summaries --output_table out/ride_summary \
        --output_err_table out/ride_errors --checkpoint ck/rides
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.jsonmsg import payload_text
from rillet.functions.times import wall_clock
from rillet.operators import messages
from rillet.operators.windows import window_column
from rillet.sources.messages import json_object_message, open_message_stream, publish_batch
from rillet.sources.tables import write_batch
from rillet.streaming.common import (
    streaming_session,
    drop_redeliveries,
    latest_rows,
    once_per_window,
    open_table_stream,
    start_foreach_batch,
    start_table,
    window_attributes,
    window_bounds,
)

KEYS = ["window_start", "window_end", "ride_status"]
SIZE_SECONDS, SLIDE_SECONDS = 60, 30


def summarize_stream(valid: DataFrame, size_seconds: int = SIZE_SECONDS, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Summary per sliding window and ride status.

    Every message counts however late (emit with update mode; one small state
    row per window and status). Messages that already carry their ``window``
    (:func:`rillet.streaming.common.once_per_window`) are dropped once it has
    closed, which also frees its state (emit with append mode: one final row
    per window).
    """
    w = F.col("window") if "window" in valid.columns else window_column("event_time", size_seconds, slide_seconds).alias("window")
    return valid.groupBy(w, "ride_status").agg(
        F.try_sum("passenger_count").alias("passenger_count"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "ride_status",
        "passenger_count",
        "min_timestamp",
        "max_timestamp",
    )


def tagged_rides(raw: DataFrame) -> DataFrame:
    """What the queries need of each message: its summary fields, or its error and payload."""
    payload = F.when(F.col("error").isNotNull(), payload_text(F.col("value"))).alias("payload")
    return messages.tag_rides(raw).select("message_id", "event_time", "ride_status", "timestamp", "passenger_count", "error", payload)


def rides_once(valid: DataFrame, late_delay_seconds: int | None = None) -> DataFrame:
    """Each valid ride once; with a late delay, once per window, under a watermark."""
    if late_delay_seconds is None:
        return drop_redeliveries(valid)
    return once_per_window(valid, window_column("event_time", SIZE_SECONDS, SLIDE_SECONDS), late_delay_seconds)


def errors_once(errors: DataFrame, late_delay_seconds: int | None = None) -> DataFrame:
    """Each dead letter once; with a late delay, its id is forgotten a day after it was read."""
    if late_delay_seconds is None:
        return drop_redeliveries(errors)
    return errors.withColumn("read_at", F.current_timestamp()).withWatermark("read_at", "1 day").dropDuplicatesWithinWatermark(["message_id"])


def _write_summaries(summary_table: str, output_topic: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            table_rows = batch.select(
                *KEYS,
                "passenger_count",
                wall_clock(F.col("min_timestamp")).alias("min_timestamp"),
                wall_clock(F.col("max_timestamp")).alias("max_timestamp"),
            )
            write_batch(table_rows, summary_table, batch_id)
            published = batch.select(
                F.current_timestamp().alias("publish_time"),
                window_attributes().alias("attributes"),
                json_object_message("ride_status", "passenger_count", "min_timestamp", "max_timestamp").alias("value"),
            )
            publish_batch(published, output_topic, batch_id)
        finally:
            batch.unpersist()

    return handle


def _write_errors(error_table: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, error_table, batch_id)

    return handle


def run_ride_summary(
    spark: SparkSession,
    input_subscription: str,
    output_topic: str,
    output_table: str,
    output_err_table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    late_delay_seconds: int | None = None,
) -> list[StreamingQuery]:
    """Start the reading query, the error query and the summary query; returns their handles.

    ``late_delay_seconds`` switches the summary to late dropping (see
    :func:`summarize_stream`).
    """
    tagged = tagged_rides(open_message_stream(spark, input_subscription, max_files_per_trigger))
    read_query = start_table(tagged, f"{checkpoint}/messages", f"{checkpoint}/read", available_now)

    def read() -> DataFrame:
        return open_table_stream(spark, f"{checkpoint}/messages", tagged.schema, max_files_per_trigger)

    errors = errors_once(read().where("error IS NOT NULL"), late_delay_seconds)
    error_query = start_foreach_batch(
        errors.select("message_id", "error", "payload", F.lit(messages.RIDE_ERROR_STEP).alias("error_step_id")),
        _write_errors(output_err_table), f"{checkpoint}/errors", available_now=available_now,
    )
    summary_query = start_foreach_batch(
        summarize_stream(rides_once(read().where("error IS NULL"), late_delay_seconds), SIZE_SECONDS, SLIDE_SECONDS),
        _write_summaries(output_table, output_topic),
        f"{checkpoint}/summary",
        output_mode="update" if late_delay_seconds is None else "append",
        available_now=available_now,
    )
    return [read_query, error_query, summary_query]


def current_summary(spark: SparkSession, output_topic: str) -> DataFrame:
    """Latest published summary per window and status, with its payload fields."""
    published = spark.read.parquet(output_topic)
    rows = published.select(
        *window_bounds(),
        F.from_json(
            F.decode("value", "UTF-8"),
            "ride_status string, passenger_count bigint, min_timestamp string, max_timestamp string",
        ).alias("m"),
        "publish_time", "batch_id",
    ).select("window_start", "window_end", "m.*", "publish_time", "batch_id")
    return latest_rows(rows, KEYS, ["publish_time", "batch_id"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Streaming ride summaries in sliding windows.")
    parser.add_argument("--input_subscription", required=True, help="message topic folder to read")
    parser.add_argument("--output_topic", required=True, help="topic folder for summary messages")
    parser.add_argument("--output_table", required=True, help="summary table folder")
    parser.add_argument("--output_err_table", required=True, help="dead-letter table folder")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    parser.add_argument("--max_files_per_trigger", type=int, default=1000, help="bound on files per micro-batch")
    parser.add_argument("--continuous", action="store_true", help="keep running instead of draining")
    parser.add_argument("--late_delay_seconds", type=int, default=None, help="drop messages later than this")
    args = parser.parse_args(argv)
    spark = streaming_session("ride_summary")
    queries = run_ride_summary(
        spark, args.input_subscription, args.output_topic, args.output_table, args.output_err_table,
        args.checkpoint, available_now=not args.continuous, late_delay_seconds=args.late_delay_seconds,
        max_files_per_trigger=args.max_files_per_trigger,
    )
    for q in queries:
        q.awaitTermination()


if __name__ == "__main__":
    main()
