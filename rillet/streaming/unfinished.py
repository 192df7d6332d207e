"""Taxi pickups that no drop-off follows in time, each reported once, soon after its deadline.

The clock is the publish time of the messages, which are read in publish order.
Pickups and drop-offs wait in a folder beside the checkpoint until the clock has
passed their event time by the limit and the wait; after that no pickup can need
them. Micro-batches write to two such folders in turn: each reads what the one
before has left and replaces what is older, so it can be repeated after a failure.

Run the job::

    python -m rillet.streaming.unfinished --input_subscription topics/rides \
        --output_table out/unfinished --late_table out/late_pickups --checkpoint ck/unfinished
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.times import floor_div
from rillet.operators.messages import plain_status, tag_rides
from rillet.sources.messages import open_message_stream
from rillet.sources.tables import write_batch
from rillet.streaming.common import start_foreach_batch, streaming_session

LIMIT_SECONDS = 3600
WAIT_SECONDS = 600
MICROS = 1_000_000
#: Waiting messages. One row without a message_id holds the clock as its publish_time.
WAITING = "message_id bigint, ride_id string, pickup boolean, event_time timestamp, publish_time timestamp, deadline timestamp, batch_id bigint"
REPORT_COLUMNS = ["message_id", "ride_id", "event_time AS picked_up_at", "deadline"]


def _folder(checkpoint: str, batch_id: int) -> str:
    return f"{checkpoint.rstrip('/')}/waiting/{batch_id % 2}"


def unfinished(messages: DataFrame, limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """The pickups among waiting ``messages`` that no drop-off of their ride follows within the limit, published by their deadline."""
    limit = limit_seconds * MICROS
    span = floor_div(F.unix_micros("event_time"), limit)
    pickups = messages.where("pickup AND publish_time <= deadline").withColumn("span", span).alias("p")
    # A drop-off ends pickups of its own stretch of time or of the one before.
    ends = messages.where("NOT pickup").withColumn("span", F.explode(F.array(span, span - 1))).alias("e")
    passed = F.unix_micros("e.event_time") - F.unix_micros("p.event_time")
    same = (F.col("p.ride_id") == F.col("e.ride_id")) & (F.col("p.span") == F.col("e.span"))
    return pickups.join(ends, same & passed.between(0, limit) & (F.col("e.publish_time") <= F.col("p.deadline")), "left_anti").drop("span")


def _handle(output_table: str, late_table: str, checkpoint: str, limit_seconds: int, wait_seconds: int):
    allowed = (limit_seconds + wait_seconds) * MICROS
    # Event times at the very end of the calendar leave no room for a deadline.
    deadline = F.timestamp_micros(F.least(F.unix_micros("event_time"), F.lit(2**63 - 1 - allowed)) + allowed)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            clock = batch.agg(F.max("publish_time").alias("publish_time"))
            status = plain_status()
            new = batch.where(F.col("error").isNull() & F.col("ride_id").isNotNull() & status.isin("pickup", "dropoff", "finished")).select(
                "message_id", "ride_id", (status == "pickup").alias("pickup"), "event_time", "publish_time", deadline.alias("deadline"), F.lit(False).alias("known")
            )
            if batch_id:
                before = spark.read.schema(WAITING).parquet(_folder(checkpoint, batch_id - 1)).drop("batch_id").withColumn("known", F.lit(True))
                clock = clock.unionByName(before.where("message_id IS NULL").select("publish_time")).agg(F.max("publish_time").alias("publish_time"))
                new = new.unionByName(before.where("message_id IS NOT NULL"))
            now = F.timestamp_micros(F.lit(clock.select(F.unix_micros("publish_time")).first()[0]))
            # A message delivered again has the same publish time, so its first copy is still waiting.
            messages = new.groupBy("message_id", "ride_id", "pickup", "event_time", "publish_time", "deadline").agg(F.max("known").alias("known"))
            due = unfinished(messages, limit_seconds).where(F.col("deadline") < now)
            write_batch(due.selectExpr(*REPORT_COLUMNS), output_table, batch_id)
            write_batch(messages.where("pickup AND publish_time > deadline AND NOT known").selectExpr(*REPORT_COLUMNS), late_table, batch_id)
            waiting = messages.where(F.greatest("deadline", "publish_time") >= now).drop("known")
            held = waiting.unionByName(clock, allowMissingColumns=True).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            held.write.mode("overwrite").parquet(_folder(checkpoint, batch_id))
        finally:
            batch.unpersist()

    return handle


def run_unfinished_rides(
    spark: SparkSession, input_subscription: str, output_table: str, late_table: str, checkpoint: str,
    limit_seconds: int = LIMIT_SECONDS, wait_seconds: int = WAIT_SECONDS, available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the query; pickups published after their own deadline go to ``late_table``."""
    rides = tag_rides(open_message_stream(spark, input_subscription, max_files_per_trigger)).select(
        "message_id", "publish_time", "event_time", "ride_id", "ride_status", "error"
    )
    handler = _handle(output_table, late_table, checkpoint, limit_seconds, wait_seconds)
    return start_foreach_batch(rides, handler, checkpoint, available_now=available_now)


def report_rest(spark: SparkSession, output_table: str, checkpoint: str, limit_seconds: int = LIMIT_SECONDS) -> None:
    """Once the stream has ended for good, report the pickups that still wait for a drop-off."""
    waiting = spark.read.schema(WAITING).parquet(f"{checkpoint.rstrip('/')}/waiting/*")
    last = waiting.agg(F.max("batch_id")).first()[0]
    rest = unfinished(waiting.where((F.col("batch_id") == last) & F.col("message_id").isNotNull()), limit_seconds)
    write_batch(rest.selectExpr(*REPORT_COLUMNS), output_table, last + 1, writer="end")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Report taxi pickups without a drop-off.")
    for name in ("input_subscription", "output_table", "late_table", "checkpoint"):
        parser.add_argument(f"--{name}", required=True)
    parser.add_argument("--limit_seconds", type=int, default=LIMIT_SECONDS, help="longest ride")
    parser.add_argument("--wait_seconds", type=int, default=WAIT_SECONDS, help="time allowed for messages to arrive")
    parser.add_argument("--continuous", action="store_true")
    args = vars(parser.parse_args(argv))
    available_now = not args.pop("continuous")
    run_unfinished_rides(streaming_session("unfinished_rides"), **args, available_now=available_now).awaitTermination()


if __name__ == "__main__":
    main()
