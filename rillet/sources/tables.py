"""Table sinks: append, overwrite under a declared schema, dead letters.

A table is addressed by a catalog name or by a directory path (Parquet). Both
append and overwrite create the table when it is missing. Retries of
transient write failures are Spark's task retries; streaming writers use
:func:`write_batch` so that a replayed micro-batch replaces its own output
instead of adding a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEAD_LETTER_COLUMNS = ("error", "payload", "error_step_id")


def _is_path(target: str) -> bool:
    return "/" in target or target.startswith(("file:", "s3", "gs:", "hdfs:", "abfs"))


def append_table(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a table, creating it if needed."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if _is_path(target):
        writer.parquet(target)
    else:
        writer.saveAsTable(target)


def overwrite_table(df: DataFrame, target: str, schema: StructType | None = None) -> None:
    """Replace a table's contents, casting to a declared schema first when given."""
    out = df.to(schema) if schema is not None else df
    writer = out.write.mode("overwrite")
    if _is_path(target):
        writer.parquet(target)
    else:
        writer.saveAsTable(target)


def write_dead_letters(errors: DataFrame, target: str, extra: tuple[str, ...] = ()) -> None:
    """Append rejected records (``error, payload, error_step_id`` and ``extra`` columns)."""
    append_table(errors.select(*extra, *DEAD_LETTER_COLUMNS), target)


def stream_name(spark: SparkSession) -> str:
    """The id of the stream whose micro-batch is being handled. It lies in the stream's checkpoint,
    so a restart keeps it and a new checkpoint gets another."""
    name = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if name is None:
        raise RuntimeError("micro-batches can only be written from within a stream, or with a writer named")
    return name


def write_batch(df: DataFrame, path: str, batch_id: int, writer: str | None = None) -> None:
    """Write one micro-batch's rows as partition ``writer, batch_id`` of a Parquet table, idempotently.

    The writer is the stream at work unless it is named. A replay of the same
    batch after a failure overwrites that partition only, so the table never
    holds a batch twice, and streams that share a table leave each other's rows
    alone.
    """
    (
        df.withColumn("writer", F.lit(writer or stream_name(df.sparkSession)))
        .withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("writer", "batch_id")
        .parquet(path)
    )
