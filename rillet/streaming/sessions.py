"""Streaming job: each player's scores grouped into sessions of play that end after a break.

A late score can lengthen a session or join two. The stream therefore stores
spans: per micro-batch, the stretches of play that its own scores form. Spans
are never changed, and a replayed batch replaces its own. Joining all spans
that lie less than the break apart gives the sessions, whatever order the
scores arrived in. The only streaming state is the message ids seen.

Run the job::

    python -m rillet.streaming.sessions --input_subscription topics/scores --spans out/spans \
        --output_table out/sessions --checkpoint ck/sessions
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators import messages
from rillet.sources.messages import open_message_stream
from rillet.sources.tables import overwrite_table, write_batch
from rillet.streaming.common import drop_redeliveries, start_foreach_batch, streaming_session

GAP_SECONDS = 1800


def join_spans(spans: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Spans (``session_start, session_end, messages, total``) less than the gap apart become one, per key."""
    in_order = Window.partitionBy(*keys).orderBy("session_start")
    reached = F.max(F.unix_micros("session_end")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # A difference beyond 64 bits is null, and a break all the same.
    near = F.try_subtract(F.unix_micros("session_start"), F.col("_reached")) < gap_seconds * 1_000_000
    breaks = F.when(F.coalesce(near, F.lit(False)), 0).otherwise(1)
    numbered = spans.withColumn("_reached", reached).withColumn(
        "_session", F.sum(breaks).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages"),
        F.sum("total").alias("total"),
    ).drop("_session")


def score_spans(scores: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Spans of play (``player, session_start, session_end, messages, total``) in valid scores.

    They are joined within stretches of 2**32 microseconds (72 minutes) only,
    so a player with a third of all scores is spread over many tasks.
    """
    single = scores.select(
        "player",
        F.shiftright(F.unix_micros("event_time"), 32).alias("_stretch"),
        F.col("event_time").alias("session_start"),
        F.col("event_time").alias("session_end"),
        F.lit(1).cast("bigint").alias("messages"),
        F.col("score").cast("decimal(38,0)").alias("total"),
    )
    return join_spans(single, ["player", "_stretch"], gap_seconds).drop("_stretch")


def sessions(spans: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The sessions that all spans together form; a total beyond 64 bits is null."""
    return join_spans(spans, ["player"], gap_seconds).select(
        "player", "session_start", "session_end", "messages", F.col("total").try_cast("bigint").alias("total")
    )


def run_player_sessions(
    spark: SparkSession,
    input_subscription: str,
    spans_table: str,
    checkpoint: str,
    gap_seconds: int = GAP_SECONDS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that stores spans of play; :func:`write_sessions` turns them into sessions."""
    raw = open_message_stream(spark, input_subscription, max_files_per_trigger)
    valid = messages.ingest_scores(drop_redeliveries(raw), dedupe=False).valid
    return start_foreach_batch(
        valid,
        lambda batch, batch_id: write_batch(score_spans(batch, gap_seconds), spans_table, batch_id),
        checkpoint,
        available_now=available_now,
    )


def write_sessions(spark: SparkSession, spans_table: str, output_table: str, gap_seconds: int = GAP_SECONDS) -> None:
    """Overwrite the session table with the sessions of all spans stored so far."""
    overwrite_table(sessions(spark.read.parquet(spans_table), gap_seconds), output_table)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Sessions of play from streamed scores.")
    parser.add_argument("--input_subscription", required=True)
    parser.add_argument("--spans", required=True, help="path of the stored spans")
    parser.add_argument("--output_table", required=True, help="session table (name or path), overwritten")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--gap_seconds", type=int, default=GAP_SECONDS, help="break that ends a session")
    parser.add_argument("--max_files_per_trigger", type=int, default=1000, help="bound on files per micro-batch")
    args = parser.parse_args(argv)
    spark = streaming_session("player_sessions")
    run_player_sessions(
        spark, args.input_subscription, args.spans, args.checkpoint, args.gap_seconds,
        max_files_per_trigger=args.max_files_per_trigger,
    ).awaitTermination()
    write_sessions(spark, args.spans, args.output_table, args.gap_seconds)


if __name__ == "__main__":
    main()
