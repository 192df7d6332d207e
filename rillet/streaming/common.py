"""Shared pieces of the streaming jobs: redelivery dedup, latest rows, run helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def drop_redeliveries(messages: DataFrame) -> DataFrame:
    """Each message id once, however far apart and in whatever order it is delivered.

    Call it on the raw stream, before any watermark, so that no late message
    is lost. Its state keeps every id seen and so grows with the stream: hold
    it in RocksDB (see :func:`streaming_session`).
    """
    return messages.dropDuplicates(["message_id"])


def once_per_window(rows: DataFrame, window: Column, delay_seconds: int) -> DataFrame:
    """Rows with their ``window``, each message once per window, and a watermark of ``delay_seconds`` on ``event_time``.

    Rows of closed windows are dropped. A message id is forgotten when its
    window closes, so the state does not grow with the stream.
    """
    return (
        rows.withWatermark("event_time", f"{int(delay_seconds)} seconds").withColumn("window", window)
        .dropDuplicates(["message_id", "window"])
    )


def start_table(rows: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write a stream to a table that other streams read (:func:`open_table_stream`), every row exactly once.

    With ``available_now`` it returns when all there is has been written.
    """
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def open_table_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows that :func:`start_table` writes, as a stream."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", int(max_files_per_trigger)) if max_files_per_trigger else reader).parquet(path)


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a stream whose micro-batches go to ``handler(batch_df, batch_id)``.

    ``available_now`` processes what is there and stops (a backfill or a
    scheduled run); otherwise the query keeps running on ``processing_time``.
    """
    writer = df.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_rows(table: DataFrame, keys: list[str], order: str | Sequence[str] = "batch_id") -> DataFrame:
    """The row with the largest ``order`` value per key: the current state of an update log.

    ``batch_id`` orders the rows of one stream. A log that several streams
    write, or one stream with a new checkpoint, needs a time first, such as
    ``("publish_time", "batch_id")``: the stream that wrote last is right.
    """
    order = [order] if isinstance(order, str) else list(order)
    cols = [c for c in table.columns if c not in (*keys, *order, "writer")]
    latest = table.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def window_attributes() -> Column:
    """Message attributes carrying a row's window bounds as epoch microseconds."""
    return F.create_map(
        F.lit("window_start_us"), F.unix_micros("window_start").cast("string"),
        F.lit("window_end_us"), F.unix_micros("window_end").cast("string"),
    )


def window_bounds() -> list[Column]:
    """``window_start, window_end`` read back from :func:`window_attributes`."""
    attrs = F.col("attributes")
    return [
        F.timestamp_micros(attrs["window_start_us"].cast("bigint")).alias("window_start"),
        F.timestamp_micros(attrs["window_end_us"].cast("bigint")).alias("window_end"),
    ]


def compact_updates(table: DataFrame, keys: list[str], target: str, order: str | Sequence[str] = "batch_id") -> None:
    """Fold a per-batch update log into its current rows (one per key), written to a new table.

    Long-running streams leave one folder of small files per micro-batch; this
    batch job rewrites the current state compactly. The log itself is kept.
    """
    latest_rows(table, keys, order).write.mode("errorifexists").parquet(target)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def streaming_session(app_name: str) -> SparkSession:
    """The active session for a streaming job, keeping window and dedup state in RocksDB
    (on local disk, checkpointed to shared storage) unless a state store is already chosen."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    return spark
