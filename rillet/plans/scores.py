"""Game scores: decode score messages and total them per player in event-time windows.

The streaming job (see :mod:`rillet.streaming.scores`) reads score messages,
takes event time from the payload's epoch-seconds ``timestamp`` and publishes
each player's total per sliding window as a JSON array ``[player, total]``.

Report functions take ``(spark, data_dir)`` and read
``<data_dir>/score_messages.parquet`` as a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.times import floor_div, utc_date
from rillet.operators import aggregates, messages, windows
from rillet.sources.files import read_named
from rillet.streaming.watermark import replay_late_drop

SIZE_SECONDS = 30
SLIDE_SECONDS = 20
TOTAL_COLUMNS = ["window_start", "window_end", "player", "total"]


def score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "score_messages")


def _routed(spark: SparkSession, data_dir: str):
    return messages.ingest_scores(score_messages(spark, data_dir))


def sliding_totals(valid: DataFrame, size_seconds: int, slide_seconds: int) -> DataFrame:
    """Each player's total score in every sliding window."""
    return windows.sliding_sum(valid, "event_time", "player", "score", size_seconds, slide_seconds)


def valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded score messages, one per message id, with event time from the payload."""
    return _routed(spark, data_dir).valid.select("message_id", "player", "score", "event_time")


def score_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score messages that fail decoding or validation, with the reason."""
    return _routed(spark, data_dir).errors.select("message_id", "error", "payload")


def score_dead_letter_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected score messages per error text."""
    return aggregates.count_by_key(_routed(spark, data_dir).errors, "error", "messages")


def player_score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total score and message count per player."""
    return _routed(spark, data_dir).valid.groupBy("player").agg(
        F.try_sum("score").alias("total"), F.count(F.lit(1)).alias("messages")
    )


def player_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and message count per player."""
    return aggregates.mean_by_key(_routed(spark, data_dir).valid, "player", "score", "mean_score", "messages")


def player_sliding_totals(
    spark: SparkSession, data_dir: str, size_seconds: int = 70, slide_seconds: int = 60
) -> DataFrame:
    """Batch sliding-window totals per player (size need not be a multiple of the slide)."""
    return sliding_totals(_routed(spark, data_dir).valid, size_seconds, slide_seconds).select(*TOTAL_COLUMNS)


def player_scores_job(
    spark: SparkSession, data_dir: str, size_seconds: int = SIZE_SECONDS, slide_seconds: int = SLIDE_SECONDS
) -> DataFrame:
    """Final rows of the streaming score job: totals per sliding window and player."""
    return sliding_totals(_routed(spark, data_dir).valid, size_seconds, slide_seconds).select(*TOTAL_COLUMNS)


def score_tumbling_lists(spark: SparkSession, data_dir: str, size_seconds: int = 4) -> DataFrame:
    """Every valid score of each fixed window, ordered by time, player and score."""
    valid = _routed(spark, data_dir).valid
    element = F.struct("event_time", "player", "score")
    return windows.tumbling_collect(
        valid, "event_time", size_seconds, element, [F.col("event_time"), F.col("player"), F.col("score")]
    )


def player_scores_late_drop(spark: SparkSession, data_dir: str, delay_seconds: int = 0) -> DataFrame:
    """Sliding totals of a watermarked stream: late scores dropped from closed windows."""
    return replay_late_drop(
        _routed(spark, data_dir).valid,
        "event_time",
        "publish_time",
        delay_seconds,
        SIZE_SECONDS,
        SLIDE_SECONDS,
        ["player"],
        {"total": F.try_sum("score")},
    ).select(*TOTAL_COLUMNS)


def approx_distinct_players_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and approximate distinct players per UTC hour."""
    hourly = aggregates.approx_distinct_by_key(
        _routed(spark, data_dir).valid,
        [windows.window_column("event_time", 3600).alias("window")],
        "player",
        "distinct_players",
        extra={"messages": F.count(F.lit(1))},
    )
    return hourly.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "messages",
        "distinct_players",
    )


def daily_leaderboard(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best players of each UTC day by total score; ties at the last place all stay.

    Spark keeps only each task's own best ``k`` before the shuffle that ranks them.
    """
    totals = _routed(spark, data_dir).valid.groupBy(utc_date(F.col("event_time")).alias("day"), "player").agg(
        F.sum(F.col("score").cast("decimal(38,0)")).alias("total")
    )
    rank = F.rank().over(Window.partitionBy("day").orderBy(F.desc("total")))
    return totals.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "day", "player", F.col("rank").cast("bigint").alias("rank"), F.col("total").try_cast("bigint").alias("total")
    )


def score_message_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages per whole minute of lag between event time and publish time."""
    valid = _routed(spark, data_dir).valid
    lag_micros = F.unix_micros(F.col("publish_time")) - F.unix_micros(F.col("event_time"))
    return aggregates.count_by_key(
        valid.select(floor_div(lag_micros, 60_000_000).alias("lag_minutes")),
        "lag_minutes",
        "messages",
    )
