"""Streaming player score job.

Reads score messages, decodes the JSON payload, takes event time from its
epoch-seconds ``timestamp`` and keeps each player's total score per sliding
window (default 30 s every 20 s). Every micro-batch publishes the updated
totals as UTF-8 JSON arrays ``[player, total]``, with the window bounds in
the message attributes. With ``late_delay_seconds``, scores arriving after
their window closed are dropped and each window is published once. Each
micro-batch is a partition of its own in the output topic, so a replayed batch
replaces its own output only. The current total of a window is the one
published last (:func:`current_totals`).

Run the job::

    python -m rillet.streaming.scores --input_subscription topics/scores \
        --output_topic topics/player_totals --window_size 30 --slide_size 20 --checkpoint ck/scores
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators import messages
from rillet.operators.windows import check_window, window_column
from rillet.sources.messages import json_array_message, open_message_stream, publish_batch
from rillet.streaming.common import (
    streaming_session,
    drop_redeliveries,
    latest_rows,
    once_per_window,
    start_foreach_batch,
    window_attributes,
    window_bounds,
)

KEYS = ["window_start", "window_end", "player"]


def totals_stream(valid: DataFrame, size_seconds: int = 30, slide_seconds: int = 20) -> DataFrame:
    """Total per sliding window and player.

    Every score counts however late (update mode). Scores that already carry
    their ``window`` (:func:`once_per_window`) are dropped once it has closed,
    which also frees its state (append mode).
    """
    w = F.col("window") if "window" in valid.columns else window_column("event_time", size_seconds, slide_seconds).alias("window")
    return valid.groupBy(w, "player").agg(F.try_sum("score").alias("total")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "player", "total"
    )


def _publish_totals(output_topic: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        published = batch.select(
            F.current_timestamp().alias("publish_time"),
            window_attributes().alias("attributes"),
            json_array_message("player", "total").alias("value"),
        )
        publish_batch(published, output_topic, batch_id)

    return handle


def run_player_scores(
    spark: SparkSession,
    input_subscription: str,
    output_topic: str,
    checkpoint: str,
    window_size: int = 30,
    slide_size: int = 20,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    late_delay_seconds: int | None = None,
) -> StreamingQuery:
    """Start the score query; returns its handle."""
    check_window(window_size, slide_size)
    raw = open_message_stream(spark, input_subscription, max_files_per_trigger)
    if late_delay_seconds is None:
        valid = messages.ingest_scores(drop_redeliveries(raw), dedupe=False).valid
    else:
        window = window_column("event_time", window_size, slide_size)
        valid = once_per_window(messages.ingest_scores(raw, dedupe=False).valid, window, late_delay_seconds)
    return start_foreach_batch(
        totals_stream(valid, window_size, slide_size),
        _publish_totals(output_topic),
        checkpoint,
        output_mode="update" if late_delay_seconds is None else "append",
        available_now=available_now,
    )


def current_totals(spark: SparkSession, output_topic: str) -> DataFrame:
    """Latest published total per window and player."""
    published = spark.read.parquet(output_topic)
    pair = F.from_json(F.decode("value", "UTF-8"), "array<variant>")
    rows = published.select(
        *window_bounds(),
        F.try_variant_get(pair[0], "$", "string").alias("player"),
        F.try_variant_get(pair[1], "$", "bigint").alias("total"),
        "publish_time", "batch_id",
    )
    return latest_rows(rows, KEYS, ["publish_time", "batch_id"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Streaming player score totals in sliding windows.")
    parser.add_argument("--input_subscription", required=True)
    parser.add_argument("--output_topic", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--window_size", type=int, default=30, help="window length in seconds")
    parser.add_argument("--slide_size", type=int, default=20, help="window period in seconds")
    parser.add_argument("--max_files_per_trigger", type=int, default=1000, help="bound on files per micro-batch")
    parser.add_argument("--continuous", action="store_true")
    parser.add_argument("--late_delay_seconds", type=int, default=None, help="drop scores later than this")
    args = parser.parse_args(argv)
    spark = streaming_session("player_scores")
    run_player_scores(
        spark, args.input_subscription, args.output_topic, args.checkpoint,
        args.window_size, args.slide_size, available_now=not args.continuous,
        late_delay_seconds=args.late_delay_seconds, max_files_per_trigger=args.max_files_per_trigger,
    ).awaitTermination()


if __name__ == "__main__":
    main()
