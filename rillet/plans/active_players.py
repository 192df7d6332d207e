"""Distinct players per day, week and 30 days, from one stored summary per day of play.

A summary is a HyperLogLog sketch. Summaries of the same day, and of different
days, are merged without counting anyone twice, so each run only adds what the
new messages hold, late scores change the day that they belong to, and messages
read again change nothing.

Run the job::

    python -m rillet.plans.active_players --input new_score_messages \
        --summaries out/player_days --output_table out/active_players
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.times import utc_date
from rillet.operators.messages import tag_scores
from rillet.sources.files import read_table
from rillet.sources.tables import append_table, overwrite_table

#: Sketches of 2**14 registers have a standard error of 0.8% and are exact for small numbers.
LOG_REGISTERS = 14
SPANS = (1, 7, 30)


def daily_summaries(messages: DataFrame) -> DataFrame:
    """``day, players, first_published, last_published`` per UTC date of play; ``day`` is null for messages without a valid score."""
    valid, published = F.col("error").isNull(), utc_date(F.col("publish_time"))
    # Sketches pass over empty texts, which are names too.
    player = F.when(valid, F.concat(F.lit("="), F.col("player")))
    return tag_scores(messages).groupBy(F.when(valid, utc_date(F.col("event_time"))).alias("day")).agg(
        F.hll_sketch_agg(player, LOG_REGISTERS).alias("players"),
        F.min(published).alias("first_published"), F.max(published).alias("last_published"),
    )


def _distinct(players: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(players)), F.lit(0).cast("bigint"))


def players_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """``players``: the estimated number of distinct players from ``first`` to ``last``, both included."""
    return summaries.where(F.col("day").between(F.lit(first), F.lit(last))).agg(_distinct(F.col("players")).alias("players"))


def active_players(summaries: DataFrame) -> DataFrame:
    """``day, players_1d, players_7d, players_30d`` for every date from the first to the last with a message published."""
    reported = summaries.agg(F.sequence(F.min("first_published"), F.max("last_published")).alias("days")).select(F.explode("days").alias("reported"))
    spans = reported.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(SPANS) - 1)))).withColumn("day", F.date_sub("reported", F.col("age")))
    stored = summaries.groupBy("day").agg(F.hll_union_agg("players").alias("players"))
    return spans.join(stored, "day", "left").groupBy(F.col("reported").alias("day")).agg(
        *[_distinct(F.when(F.col("age") < days, F.col("players"))).alias(f"players_{days}d") for days in SPANS]
    )


def run_active_players(spark: SparkSession, input_table: str, summaries: str, output_table: str) -> None:
    """Add the messages of ``input_table`` to the stored ``summaries`` and overwrite the report."""
    append_table(daily_summaries(read_table(spark, input_table)), summaries)
    overwrite_table(active_players(read_table(spark, summaries)), output_table)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Distinct players per day, week and 30 days.")
    parser.add_argument("--input", required=True, help="table of new score messages (name or Parquet path)")
    parser.add_argument("--summaries", required=True, help="table of daily summaries, appended to")
    parser.add_argument("--output_table", required=True, help="report (name or path), overwritten")
    args = parser.parse_args(argv)
    run_active_players(SparkSession.builder.appName("active_players").getOrCreate(), args.input, args.summaries, args.output_table)


if __name__ == "__main__":
    main()
