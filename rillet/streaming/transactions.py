"""Streaming ingest of arriving transaction files.

Each new file in the landing folder is new input; the file source's
checkpoint records which files were read, so after a stop the job resumes
with the files it has not seen and never reads a file twice (a file resent
under a new name is new input). Every line is validated once; valid rows and
dead letters are written to partition ``batch_id`` of their tables, so a
micro-batch replayed after a failure replaces its own output.

Landing files hold line records ``line_id, file_name, line_no, value`` as
delivered by the collector (Parquet). Run the job::

    python -m rillet.streaming.transactions --landing landing/ \
        --valid_table out/transactions --err_table out/transaction_errors --checkpoint ck/txn
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rillet.operators.transactions import ingest_transactions
from rillet.sources.tables import write_batch
from rillet.streaming.common import start_foreach_batch, streaming_session

LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
    ]
)

VALID_COLUMNS = ["line_id", "file_name", "store_id", "txn_date", "product_name", "qty", "amount"]
ERROR_COLUMNS = ["line_id", "file_name", "error", "payload", "error_step_id"]


def _write_outputs(valid_table: str, err_table: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            routed = ingest_transactions(batch)
            write_batch(routed.valid.select(*VALID_COLUMNS), valid_table, batch_id)
            write_batch(routed.errors.select(*ERROR_COLUMNS), err_table, batch_id)
        finally:
            batch.unpersist()

    return handle


def run_transaction_ingest(
    spark: SparkSession,
    landing: str,
    valid_table: str,
    err_table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 100,
) -> StreamingQuery:
    """Start the ingest query over the landing folder; returns its handle.

    ``max_files_per_trigger`` bounds each micro-batch, so a large backlog is
    worked off in steps instead of one unbounded batch.
    """
    lines = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", int(max_files_per_trigger))
        .parquet(landing)
    )
    return start_foreach_batch(lines, _write_outputs(valid_table, err_table), checkpoint, available_now=available_now)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Validate arriving transaction files.")
    parser.add_argument("--landing", required=True)
    parser.add_argument("--valid_table", required=True)
    parser.add_argument("--err_table", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--continuous", action="store_true")
    parser.add_argument("--max_files_per_trigger", type=int, default=100)
    args = parser.parse_args(argv)
    spark = streaming_session("transaction_ingest")
    run_transaction_ingest(
        spark, args.landing, args.valid_table, args.err_table, args.checkpoint,
        available_now=not args.continuous, max_files_per_trigger=args.max_files_per_trigger,
    ).awaitTermination()


if __name__ == "__main__":
    main()
