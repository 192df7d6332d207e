"""Trips: each taxi ride put back together from its messages.

The job reads all stored ride messages and writes one row per ride: start, end,
passengers, meter total and whether it was completed. Neither the order of
arrival nor lateness matters.

Run the job::

    python -m rillet.plans.trips --input topics/rides --output_table out/trips --err_table out/ride_errors
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.messages import first_delivery, ingest_rides, tag_rides
from rillet.sources.messages import read_messages
from rillet.sources.tables import overwrite_table, write_dead_letters


def trips(messages: DataFrame) -> DataFrame:
    """One row per ride id of the valid messages; messages without one belong to no ride."""
    valid = first_delivery(
        tag_rides(messages).where("error IS NULL AND ride_id IS NOT NULL")
        .select("message_id", "event_time", "ride_id", "ride_status", "passenger_count", "meter_increment")
    )
    # ASCII case and surrounding spaces of a status don't matter.
    had = lambda statuses: F.max(F.col("ride_status").rlike(f"^ *(?i:{statuses}) *\\z"))
    return valid.groupBy("ride_id").agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.count(F.lit(1)).alias("messages"),
        F.max("passenger_count").alias("max_passengers"),
        F.sum("meter_increment").alias("meter_total"),
        (had("pickup") & had("dropoff|finished")).alias("completed"),
    )


def run_trips(spark: SparkSession, topic: str, output_table: str, err_table: str) -> None:
    """Write the rides of a whole message topic and append its dead letters."""
    messages = read_messages(spark, topic)
    write_dead_letters(ingest_rides(messages).errors, err_table, extra=("message_id",))
    overwrite_table(trips(messages), output_table)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Rebuild taxi rides from their messages.")
    parser.add_argument("--input", required=True, help="topic folder of ride messages")
    parser.add_argument("--output_table", required=True, help="ride table (name or path), overwritten")
    parser.add_argument("--err_table", required=True, help="dead-letter table (name or path)")
    args = parser.parse_args(argv)
    run_trips(SparkSession.builder.appName("trips").getOrCreate(), args.input, args.output_table, args.err_table)


if __name__ == "__main__":
    main()
