"""Fixed windows with allowed lateness: an on-time pane, then a late pane whenever more scores arrive.

A player's window ``[start, end)`` gives its ON_TIME pane once the largest event
time seen reaches ``end``. Every later micro-batch that adds scores to the window
gives a LATE pane with the totals so far, until event time has passed
``end + lateness``; scores arriving after that are ignored.

Two built-in aggregates over the same validated scores do this. One, in append
mode, emits each window when it closes. The other, in update mode, keeps windows
open for the lateness and logs every change of a total. :func:`read_panes` puts the
two together. State is a count and a total per open window and player, and the
message ids of open windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.times import floor_div
from rillet.operators import messages
from rillet.operators.windows import check_window, window_column
from rillet.sources.messages import open_message_stream
from rillet.sources.tables import write_batch
from rillet.streaming.common import once_per_window, open_table_stream, start_foreach_batch, start_table
from rillet.streaming.watermark import MICROS

ON_TIME = "ON_TIME"
LATE = "LATE"
CHANGE = "CHANGE"
#: Scores timed outside these are dead letters. One far in the future would close every window.
FIRST_TIME, LAST_TIME = "0001-01-01 00:00:00", "2262-04-11 00:00:00"
#: Spark's watermark starts at 1970 and would take earlier scores for late ones, so event times are moved by some 2,000 years.
_MOVED_SECONDS = 64_000_000_000


def window_totals(scores: DataFrame, size_seconds: int, delay_seconds: int) -> DataFrame:
    """``window_start, window_end, player, scores, total`` of a stream, each window open until ``delay_seconds`` after its end."""
    check_window(size_seconds)
    moved = floor_div(F.lit(_MOVED_SECONDS), size_seconds) * F.lit(size_seconds * MICROS)
    back = lambda c: F.timestamp_micros(F.unix_micros(c) - moved)
    shifted = scores.withColumn("event_time", F.timestamp_micros(F.unix_micros("event_time") + moved))
    return (
        once_per_window(shifted, window_column("event_time", size_seconds), delay_seconds)
        .groupBy("window", "player").agg(F.count("*").alias("scores"), F.try_sum("score").alias("total"))
        .select(back(F.col("window.start")).alias("window_start"), back(F.col("window.end")).alias("window_end"), "player", "scores", "total")
    )


def run_late_panes(
    spark: SparkSession,
    input_subscription: str,
    output_table: str,
    err_table: str,
    checkpoint: str,
    size_seconds: int = 10,
    lateness_seconds: int = 10,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Stream score messages into a table that :func:`read_panes` reads, and scores timed too far off into dead letters."""
    tagged = messages.tag_scores(open_message_stream(spark, input_subscription, max_files_per_trigger)).where("error IS NULL")
    in_range = F.col("event_time").between(F.lit(FIRST_TIME).cast("timestamp"), F.lit(LAST_TIME).cast("timestamp"))
    rows = tagged.select("message_id", "player", "score", "event_time", in_range.alias("in_range"))
    started = [start_table(rows, f"{checkpoint}/scores", f"{checkpoint}/read", available_now)]

    def scores() -> DataFrame:
        return open_table_stream(spark, f"{checkpoint}/scores", rows.schema, max_files_per_trigger)

    def start(rows: DataFrame, table: str, name: str, mode: str) -> None:
        write = lambda df, batch_id: write_batch(df, table, batch_id)
        started.append(start_foreach_batch(rows, write, f"{checkpoint}/{name}", output_mode=mode, available_now=available_now))

    far = scores().where("NOT in_range").dropDuplicates(["message_id"]).select(
        "message_id", F.lit("event time out of range").alias("error"),
        F.to_json(F.struct("player", "score", F.unix_seconds("event_time").alias("timestamp"))).alias("payload"),
        F.lit("late_panes").alias("error_step_id"),
    )
    closed = window_totals(scores().where("in_range"), size_seconds, 0)
    changes = window_totals(scores().where("in_range"), size_seconds, lateness_seconds)
    start(far, err_table, "errors", "append")
    start(closed.withColumn("timing", F.lit(ON_TIME)), output_table, "on_time", "append")
    start(changes.withColumn("timing", F.lit(CHANGE)), output_table, "changes", "update")
    return started


def read_panes(table: DataFrame) -> DataFrame:
    """The panes of all windows closed so far: ``window_start, window_end, player, pane_index, timing, scores, total``.

    A change is a late pane if it counts more scores than the window's on-time
    pane. A player whose first score was late has no on-time pane; such changes
    become late panes as soon as any window that ends no earlier has closed.
    """
    of_window = Window.partitionBy("window_start", "player")
    on_time = F.max(F.when(F.col("timing") == ON_TIME, F.col("scores"))).over(of_window)
    closed = table.where(F.col("timing") == ON_TIME).agg(F.max("window_end").alias("closed"))
    panes = table.withColumn("on_time", F.coalesce(on_time, F.lit(0))).join(F.broadcast(closed)).where(
        (F.col("timing") == ON_TIME) | ((F.col("scores") > F.col("on_time")) & (F.col("window_end") <= F.col("closed")))
    )
    return panes.select(
        "window_start", "window_end", "player",
        (F.row_number().over(of_window.orderBy("scores")) - 1).cast("bigint").alias("pane_index"),
        F.when(F.col("timing") == ON_TIME, F.lit(ON_TIME)).otherwise(F.lit(LATE)).alias("timing"), "scores", "total",
    )
