"""Deliveries: the log of delivered transaction files held against the lines loaded from them.

Report functions take ``(spark, data_dir)`` and read ``txn_deliveries``
(``delivery_id, file_name, delivered_at``) and ``txn_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.times import parse_local_datetime, utc_date
from rillet.operators.transactions import ingest_transactions
from rillet.plans.store_sales import LOCAL_DATETIME_SQL, TRANSACTION_CTES, lines
from rillet.sources.files import read_named


def _delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file name: its log entries and its earliest known delivery."""
    return read_named(spark, data_dir, "txn_deliveries").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("delivered_at").alias("first_delivered_at")
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, logged or loaded: deliveries, lines, and line numbers that are missing.

    No lines: the file was lost or empty. No deliveries: it was not logged.
    Missing lines: it was loaded in part.
    """
    numbered = F.count_distinct(F.when(F.col("line_no") >= 1, F.col("line_no")))
    loaded = lines(spark, data_dir).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), (F.greatest(F.max("line_no"), F.lit(0)) - numbered).alias("missing_lines")
    )
    none = F.lit(0).cast("bigint")
    return _delivered(spark, data_dir).join(loaded, "file_name", "full").select(
        "file_name",
        F.coalesce("deliveries", none).alias("deliveries"),
        "first_delivered_at",
        F.coalesce("lines", none).alias("lines"),
        F.coalesce("missing_lines", none).alias("missing_lines"),
    )


def transaction_late_lines(spark: SparkSession, data_dir: str, days: int = 1) -> DataFrame:
    """Valid lines dated more than ``days`` days before their file was first delivered, with the lag."""
    arrived = _delivered(spark, data_dir).select("file_name", utc_date(F.col("first_delivered_at")).alias("delivery_date"))
    sold = parse_local_datetime(F.col("txn_date")).cast("date")
    lag = F.date_diff("delivery_date", sold).cast("bigint")
    return (
        ingest_transactions(lines(spark, data_dir)).valid.select("line_id", "file_name", "txn_date")
        .join(arrived, "file_name")
        .select("line_id", "file_name", "txn_date", "delivery_date", lag.alias("lag_days"))
        .where(F.col("lag_days") > days)
    )


# ---------------------------------------------------------------- SQL statements (DuckDB)
# DuckDB statements of what the reports above return, over views of the tables' names.

DELIVERY_RECONCILIATION_SQL = """
WITH d AS (
    SELECT file_name, count(*) AS deliveries, min(delivered_at) AS first_delivered_at FROM txn_deliveries GROUP BY file_name
), l AS (
    SELECT file_name, count(*) AS lines,
           greatest(max(line_no), 0) - count(DISTINCT line_no) FILTER (WHERE line_no >= 1) AS missing_lines
    FROM txn_lines GROUP BY file_name
)
SELECT file_name, coalesce(deliveries, 0)::BIGINT AS deliveries, first_delivered_at,
       coalesce(lines, 0)::BIGINT AS lines, coalesce(missing_lines, 0)::BIGINT AS missing_lines
FROM d FULL JOIN l USING (file_name)
"""

TRANSACTION_LATE_LINES_SQL = TRANSACTION_CTES + f"""
, arrived AS (
    SELECT file_name, CAST(min(delivered_at) AT TIME ZONE 'UTC' AS DATE) AS delivery_date FROM txn_deliveries GROUP BY file_name
), dated AS (
    SELECT line_id, file_name, txn_date, delivery_date, delivery_date - CAST({LOCAL_DATETIME_SQL} AS DATE) AS lag_days
    FROM valid JOIN arrived USING (file_name)
)
SELECT line_id, file_name, txn_date, delivery_date, lag_days::BIGINT AS lag_days FROM dated WHERE lag_days > 1
"""
