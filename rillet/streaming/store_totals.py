"""Running totals per store, brought up to date after each delivery of transaction files.

Each run reads the files that it hasn't seen yet (the checkpoint remembers
them) and stores what they add, one row per file and store. A run that is
repeated after a failure replaces its own rows. The totals follow from these
rows and the delivery log, so a file logged late still gets its date. Every run
that finds new files writes the totals as a version of their own.

Run the job::

    python -m rillet.streaming.store_totals --landing landing/ --delivery_log deliveries \
        --file_totals out/file_totals --totals out/store_totals --err_table out/errors --checkpoint ck/totals
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.times import utc_date
from rillet.operators.transactions import ingest_transactions
from rillet.sources.files import read_table
from rillet.sources.tables import write_batch
from rillet.streaming.common import start_foreach_batch, streaming_session
from rillet.streaming.transactions import ERROR_COLUMNS, LINE_SCHEMA

FILE_TOTALS_SCHEMA = "file_name string, store_id string, sales double, lines bigint, writer string, batch_id bigint"


def _add_files(file_totals: str, err_table: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = ingest_transactions(batch)
        added = routed.valid.groupBy("file_name", "store_id").agg(F.sum("amount").alias("sales"), F.count(F.lit(1)).alias("lines"))
        write_batch(added, file_totals, batch_id)
        write_batch(routed.errors.select(*ERROR_COLUMNS), err_table, batch_id)

    return handle


def totals_history(file_totals: DataFrame, log: DataFrame) -> DataFrame:
    """``store_id, as_of, sales, lines``: each store's totals after every UTC date on which files of it arrived.

    A file arrives when ``log`` (file_name, delivered_at) first has it. Files
    without a date come last, with ``as_of`` null.
    """
    arrived = log.groupBy("file_name").agg(utc_date(F.min("delivered_at")).alias("as_of"))
    daily = file_totals.join(arrived, "file_name", "left").groupBy("store_id", "as_of").agg(F.sum("sales").alias("sales"), F.sum("lines").alias("lines"))
    so_far = Window.partitionBy("store_id").orderBy(F.col("as_of").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("store_id", "as_of", F.sum("sales").over(so_far).alias("sales"), F.sum("lines").over(so_far).alias("lines"))


def run_store_totals(
    spark: SparkSession, landing: str, delivery_log: str, file_totals: str, totals: str, err_table: str, checkpoint: str,
    max_files_per_trigger: int = 1000,
) -> None:
    """Add the new files of the landing folder and write the totals' next version."""
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", int(max_files_per_trigger)).parquet(landing)
    start_foreach_batch(lines, _add_files(file_totals, err_table), checkpoint).awaitTermination()
    stored = spark.read.schema(FILE_TOTALS_SCHEMA).parquet(file_totals)
    version = stored.agg(F.max("batch_id")).first()[0] or 0
    write_batch(totals_history(stored, read_table(spark, delivery_log)), totals, version, writer="totals")


def read_totals(spark: SparkSession, totals: str, version: int | None = None) -> DataFrame:
    """The totals as of a version (``batch_id``), by default the last."""
    table = spark.read.parquet(totals)
    version = table.agg(F.max("batch_id")).first()[0] if version is None else version
    return table.where(F.col("batch_id") == version).select("store_id", "as_of", "sales", "lines")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Add newly delivered transaction files to the stores' running totals.")
    for name in ("landing", "delivery_log", "file_totals", "totals", "err_table", "checkpoint"):
        parser.add_argument(f"--{name}", required=True)
    parser.add_argument("--max_files_per_trigger", type=int, default=1000, help="bound on files read at once")
    run_store_totals(streaming_session("store_totals"), **vars(parser.parse_args(argv)))


if __name__ == "__main__":
    main()
