"""Store sales: validate CSV transaction lines and summarise sales per store.

The batch job reads raw CSV lines, sends invalid ones to a dead-letter table
with the reason of their first failure, and appends one summary row per store
(total sales, first and last date, quantity per product) to a store table.
The reports below answer the questions a data team asks of the same input:
per-product totals, error reasons, per-file balance, daily sales, quantiles.

Every report function takes ``(spark, data_dir)`` and reads
``<data_dir>/txn_lines.parquet`` (``line_id, file_name, line_no, value``).

Run the job::

    python -m rillet.plans.store_sales --input 'landing/*.csv' \
        --output_table out/stores --err_table out/store_errors
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.fingerprint import fingerprint
from rillet.functions.times import parse_local_datetime
from rillet.operators import aggregates
from rillet.operators.audit import diff_outputs
from rillet.operators.filters import strictly_below
from rillet.operators.transactions import (
    ingest_transactions,
    is_valid,
    parse_lines,
    strict_check,
    tag_transactions,
)
from rillet.sources.files import read_named, read_text_lines
from rillet.sources.tables import append_table, write_dead_letters

VALID_COLUMNS = ["line_id", "store_id", "txn_date", "product_name", "qty", "amount"]
# The fields compared by the loose-versus-strict diff.
_TUPLE = ["store_id", "txn_date", "product_name", "qty", "amount"]


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "txn_lines")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_transactions(lines(spark, data_dir)).valid


# ---------------------------------------------------------------- the job


def summarize(raw_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(store summaries, dead letters) for raw lines in a ``value`` column."""
    routed = ingest_transactions(raw_lines)
    return aggregates.summarize_stores(routed.valid), routed.errors


def run_store_sales(spark: SparkSession, input_path: str, output_table: str, err_table: str) -> None:
    """Read CSV lines from a path or glob, append dead letters and store summaries.

    The input is scanned once per output. Both scans are column-pruned text
    reads; at scale that is cheaper than caching the whole input.
    """
    summary, errors = summarize(read_text_lines(spark, input_path))
    write_dead_letters(errors, err_table)
    append_table(summary, output_table)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Summarise store sales from CSV transaction lines.")
    parser.add_argument("--input", required=True, help="path or glob of CSV files")
    parser.add_argument("--output_table", required=True, help="store summary table (name or path)")
    parser.add_argument("--err_table", required=True, help="dead-letter table (name or path)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("store_sales").getOrCreate()
    run_store_sales(spark, args.input, args.output_table, args.err_table)


# ---------------------------------------------------------------- reports


def store_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per store: sales, date range and per-product quantities."""
    return aggregates.summarize_stores(_valid(spark, data_dir))


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed fields of every valid line."""
    return _valid(spark, data_dir).select(*VALID_COLUMNS)


def transaction_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid line with the reason of its first failure."""
    return ingest_transactions(lines(spark, data_dir)).errors.select(
        "line_id", "error", "payload", "error_step_id"
    )


def strict_transaction_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict (exactly six fields) validation of every line, tagged main or error."""
    return strict_check(lines(spark, data_dir)).select(
        "line_id", "output", "store_id", "txn_date", "product_name", "qty", "amount", "error"
    )


def store_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, sales and line count per store and product."""
    return aggregates.store_product_totals(_valid(spark, data_dir)).select(
        "store_id", "product_name", "qty", "sales", "lines"
    )


def transaction_error_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per error text."""
    errors = ingest_transactions(lines(spark, data_dir)).errors
    return aggregates.count_by_key(errors, "error", "lines")


def transaction_ingest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input file: lines read, accepted and rejected (lines = valid + rejected)."""
    tagged = tag_transactions(lines(spark, data_dir))
    ok = F.col("ok")
    return tagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("valid"),
        F.count_if(~ok).alias("rejected"),
    )


def store_sales_totals(valid: DataFrame) -> DataFrame:
    """Total sales per store, in one aggregation."""
    return valid.groupBy("store_id").agg(F.sum("amount").alias("sales"))


def stores_below_mean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores whose total sales lie strictly below the mean store total (NaN totals ignored)."""
    totals = store_sales_totals(_valid(spark, data_dir))
    mean = totals.agg(F.avg(F.when(~F.isnan("sales"), F.col("sales"))).alias("m")).scalar()
    return (
        aggregates.with_scalar(totals, mean, "mean_sales")
        .where(strictly_below(F.col("sales"), F.col("mean_sales")))
        .select("store_id", "sales", "mean_sales")
    )


def store_output_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the store table and the error table, from one scan."""
    tagged = tag_transactions(lines(spark, data_dir))
    ok = F.col("ok")
    counts = tagged.agg(
        F.count_distinct(F.when(ok, F.col("store_id"))).alias("store_table"),
        F.count_if(~ok).alias("error_table"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("store_table").alias("output"), F.col("store_table").alias("row_count")),
                F.struct(F.lit("error_table").alias("output"), F.col("error_table").alias("row_count")),
            )
        ).alias("r")
    ).select("r.output", "r.row_count")


def strict_vs_loose_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuples accepted a different number of times by loose and strict validation.

    A line valid under both rules yields the same tuple on both sides, so only
    lines valid under exactly one rule can make a difference: those few lines
    are the only ones shuffled.
    """
    narrowed = (
        parse_lines(lines(spark, data_dir))
        .select(*_TUPLE, is_valid(strict=False).alias("in_left"), is_valid(strict=True).alias("in_right"))
        .where(F.col("in_left") != F.col("in_right"))
    )
    return diff_outputs(
        narrowed.where("in_left").select(*_TUPLE), narrowed.where("in_right").select(*_TUPLE)
    )


def resent_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts delivered in more than one file: how many files and lines carry each.

    Resent files repeat their lines under a new name; every copy is counted as
    a sale, so these are the lines to check first when totals look high.
    Counts combine map-side, so one text repeated a third of the time (a
    blank line, a header) is one partial row per task.
    """
    raw = read_named(spark, data_dir, "txn_lines")
    return (
        raw.groupBy("value")
        .agg(F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("files") > 1)
    )


def txn_lines_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-independent checksum and row count of the raw line table."""
    raw = lines(spark, data_dir)
    return fingerprint(raw, F.col("line_id"), F.col("file_name"), F.col("line_no"), F.col("value"))


def approx_store_qty_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line quantity per store, exact line count.

    ``percentile_approx`` keeps a bounded quantile summary per store that merges
    map-side, so a store holding a third of all lines is no harder than others.
    """
    q = F.percentile_approx("qty", [0.5, 0.9], 10000)
    return (
        _valid(spark, data_dir)
        .groupBy("store_id")
        .agg(q.alias("q"), F.count(F.lit(1)).alias("lines"))
        .select("store_id", F.col("q")[0].alias("qty_p50"), F.col("q")[1].alias("qty_p90"), "lines")
    )


def approx_distinct_txn_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct transaction ids per store, exact line count."""
    return aggregates.approx_distinct_by_key(
        _valid(spark, data_dir), ["store_id"], "txn_id", "distinct_txns", extra={"lines": F.count(F.lit(1))}
    )


def store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and lines per store and calendar day of the (local) transaction time."""
    valid = _valid(spark, data_dir)
    day = parse_local_datetime(F.col("txn_date")).cast("date").cast("timestamp_ntz")
    return (
        valid.select("store_id", "amount", day.alias("window_start"))
        .where(F.col("window_start").isNotNull())
        .groupBy("store_id", "window_start")
        .agg(F.sum("amount").alias("sales"), F.count(F.lit(1)).alias("lines"))
        .select(
            "store_id",
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
            "sales",
            "lines",
        )
    )


def product_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per product name."""
    return aggregates.count_by_key(_valid(spark, data_dir), "product_name", "n")


def mean_qty_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quantity and line count per product name."""
    return aggregates.mean_by_key(_valid(spark, data_dir), "product_name", "qty", "mean_qty", "lines")


# ---------------------------------------------------------------- SQL statements (DuckDB)
# DuckDB statements of what the reports above return, over the table registered
# as the view ``txn_lines``; the test suite compares both.

TRANSACTION_CTES = r"""
WITH parts AS (
    SELECT line_id, file_name, value, string_split(value, ',') AS p FROM txn_lines
), checked AS (
    SELECT *, len(p) AS n,
        CASE WHEN len(p) >= 5 AND regexp_matches(p[5],
            '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+(_[0-9]+)*[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')
        THEN TRY_CAST(regexp_replace(p[5], '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}_]', '', 'g') AS BIGINT) END AS qty,
        CASE WHEN len(p) >= 6 AND regexp_matches(p[6],
            '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?(([0-9]+(_[0-9]+)*(\.([0-9]+(_[0-9]+)*)?)?|\.[0-9]+(_[0-9]+)*)([eE][+-]?[0-9]+(_[0-9]+)*)?|(?i:inf|infinity|nan))[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')
        THEN CASE WHEN lower(p[6]) LIKE '%nan%' THEN 'nan'::DOUBLE
             ELSE TRY_CAST(regexp_replace(p[6], '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}_]', '', 'g') AS DOUBLE) END
        END AS amount
    FROM parts
), valid AS (
    SELECT line_id, file_name, p[1] AS txn_date, p[2] AS txn_id, p[3] AS store_id, p[4] AS product_name, qty, amount
    FROM checked WHERE n >= 6 AND qty IS NOT NULL AND amount IS NOT NULL
)
"""

VALID_TRANSACTIONS_SQL = TRANSACTION_CTES + """
SELECT line_id, store_id, txn_date, product_name, qty, amount FROM valid
"""

STORE_PRODUCT_TOTALS_SQL = TRANSACTION_CTES + """
SELECT store_id, product_name, sum(qty)::BIGINT AS qty, sum(amount) AS sales, count(*)::BIGINT AS lines
FROM valid GROUP BY store_id, product_name
"""

PRODUCT_LINE_COUNTS_SQL = TRANSACTION_CTES + """
SELECT product_name, count(*)::BIGINT AS n FROM valid GROUP BY product_name
"""

MEAN_QTY_BY_PRODUCT_SQL = TRANSACTION_CTES + """
SELECT product_name, avg(qty) AS mean_qty, count(*)::BIGINT AS lines FROM valid GROUP BY product_name
"""

TRANSACTION_INGEST_BALANCE_SQL = TRANSACTION_CTES + """
SELECT c.file_name, count(*)::BIGINT AS lines, count(v.line_id)::BIGINT AS valid,
       (count(*) - count(v.line_id))::BIGINT AS rejected
FROM checked c LEFT JOIN valid v ON c.line_id = v.line_id
GROUP BY c.file_name
"""

STORE_OUTPUT_ROW_COUNTS_SQL = TRANSACTION_CTES + """
SELECT 'store_table' AS output, count(DISTINCT store_id)::BIGINT AS row_count FROM valid
UNION ALL
SELECT 'error_table', ((SELECT count(*) FROM txn_lines) - (SELECT count(*) FROM valid))::BIGINT
"""

STORE_DAILY_SALES_SQL = TRANSACTION_CTES + r"""
, dated AS (
    SELECT store_id, amount,
        CASE WHEN regexp_matches(txn_date, '^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\s*$')
             THEN date_trunc('day', TRY_CAST(replace(trim(txn_date), 'T', ' ') AS TIMESTAMP)) END AS day
    FROM valid
)
SELECT store_id, day AS window_start, day + INTERVAL 1 DAY AS window_end, sum(amount) AS sales, count(*)::BIGINT AS lines
FROM dated WHERE day IS NOT NULL GROUP BY store_id, day
"""

LOCAL_DATETIME_SQL = r"""
CASE WHEN regexp_matches(txn_date, '^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\s*$')
     THEN TRY_CAST(replace(trim(txn_date), 'T', ' ') AS TIMESTAMP) END
"""

STORE_SALES_JOB_SQL = TRANSACTION_CTES + f"""
, per_product AS (
    SELECT store_id, product_name, sum(qty)::BIGINT AS qty, sum(amount) AS sales,
           min({LOCAL_DATETIME_SQL}) AS start_date, max({LOCAL_DATETIME_SQL}) AS end_date
    FROM valid GROUP BY store_id, product_name
)
SELECT store_id, sum(sales) AS sales, min(start_date) AS start_date, max(end_date) AS end_date,
       list(struct_pack(product_name := product_name, qty := qty) ORDER BY product_name) AS products
FROM per_product GROUP BY store_id
"""

STRICT_VS_LOOSE_DIFF_SQL = TRANSACTION_CTES + """
, sides AS (
    SELECT p[3] AS store_id, p[1] AS txn_date, p[4] AS product_name, qty, amount,
           CASE WHEN n >= 6 THEN 1 ELSE 0 END - CASE WHEN n = 6 THEN 1 ELSE 0 END AS delta
    FROM checked WHERE qty IS NOT NULL AND amount IS NOT NULL AND n >= 6
), diff AS (
    SELECT store_id, txn_date, product_name, qty, amount, sum(delta) AS d
    FROM sides GROUP BY store_id, txn_date, product_name, qty, amount
)
SELECT CASE WHEN d > 0 THEN 'only_left' ELSE 'only_right' END AS side,
       store_id, txn_date, product_name, qty, amount, abs(d)::BIGINT AS copies
FROM diff WHERE d <> 0
"""

STORES_BELOW_MEAN_SALES_SQL = TRANSACTION_CTES + """
, totals AS (SELECT store_id, sum(amount) AS sales FROM valid GROUP BY store_id),
m AS (SELECT avg(sales) FILTER (WHERE NOT isnan(sales)) AS mean_sales FROM totals)
SELECT store_id, sales, mean_sales FROM totals, m
WHERE NOT isnan(sales) AND NOT isnan(mean_sales) AND sales < mean_sales
"""

RESENT_TRANSACTION_LINES_SQL = """
SELECT value, count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS lines
FROM txn_lines GROUP BY value HAVING count(DISTINCT file_name) > 1
"""

TXN_LINES_FINGERPRINT_SQL = """
SELECT count(*)::BIGINT AS row_count,
       coalesce(sum(('0x' || substr(sha1(concat_ws(chr(31), line_id::VARCHAR, file_name, line_no::VARCHAR, value)), 1, 15))::UBIGINT::DECIMAL(38,0)), 0)::DECIMAL(38,0) AS fingerprint
FROM txn_lines
"""


if __name__ == "__main__":
    main()
