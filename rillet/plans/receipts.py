"""Receipts: transaction lines put back together into whole transactions.

The job rebuilds one receipt per transaction id and counts the lines of resent
files once. :func:`products_bought_together` reads the same transactions as
baskets and tells which products sell together more often than by chance.

Run the job::

    python -m rillet.plans.receipts --input txn_lines_table --output_table out/receipts --err_table out/receipt_errors
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.times import parse_local_datetime
from rillet.operators.aggregates import with_scalar
from rillet.operators.transactions import ingest_transactions
from rillet.plans.store_sales import TRANSACTION_CTES, lines
from rillet.sources.files import read_table
from rillet.sources.tables import overwrite_table, write_dead_letters


def without_resends(raw_lines: DataFrame) -> DataFrame:
    """``(value, copies)``: each line text with the most copies that any one file holds of it.

    Repeats within a file are sales of their own; a file delivered again under
    another name adds nothing.
    """
    per_file = raw_lines.groupBy("value", "file_name").agg(F.count(F.lit(1)).alias("copies"))
    return per_file.groupBy("value").agg(F.max("copies").alias("copies"))


def receipts(raw_lines: DataFrame) -> DataFrame:
    """One row per transaction id of the valid lines (``file_name, value``).

    Different texts are parsed once each. Several ``store_ids`` show a
    conflict. A quantity beyond 64 bits is null.
    """
    sold = ingest_transactions(without_resends(raw_lines)).valid
    qty = F.sum(F.col("qty").cast("decimal(19,0)") * F.col("copies").cast("decimal(18,0)"))
    return sold.groupBy("txn_id").agg(
        F.sort_array(F.collect_set("store_id")).alias("store_ids"),
        F.min(parse_local_datetime(F.col("txn_date"))).alias("sold_at"),
        F.sum("copies").alias("lines"),
        qty.try_cast("bigint").alias("qty"),
        F.sum(F.col("amount") * F.col("copies")).alias("amount"),
    )


def run_receipts(spark: SparkSession, input_table: str, output_table: str, err_table: str) -> None:
    """Write the receipts of a whole line table (``file_name, value``) and append its dead letters."""
    raw_lines = read_table(spark, input_table).select("file_name", "value")
    write_dead_letters(ingest_transactions(raw_lines).errors, err_table)
    overwrite_table(receipts(raw_lines), output_table)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Rebuild receipts from transaction lines.")
    parser.add_argument("--input", required=True, help="table of lines with their file names (name or Parquet path)")
    parser.add_argument("--output_table", required=True, help="receipt table (name or path), overwritten")
    parser.add_argument("--err_table", required=True, help="dead-letter table (name or path)")
    args = parser.parse_args(argv)
    run_receipts(SparkSession.builder.appName("receipts").getOrCreate(), args.input, args.output_table, args.err_table)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same transaction: how often, and how much more often than by chance.

    Baskets hold each product once, so repeated and resent lines change
    nothing. The pairs come from an equi-join by transaction, which adaptive
    execution splits where one id holds very many products.
    """
    baskets = ingest_transactions(lines(spark, data_dir)).valid.select("txn_id", "product_name").distinct()
    sellers = baskets.groupBy("product_name").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        baskets.select("txn_id", F.col("product_name").alias("product_a"))
        .join(baskets.select("txn_id", F.col("product_name").alias("product_b")), "txn_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
        .join(sellers.select(F.col("product_name").alias("product_a"), F.col("n").alias("with_a")), "product_a")
        .join(sellers.select(F.col("product_name").alias("product_b"), F.col("n").alias("with_b")), "product_b")
    )
    transactions = baskets.agg(F.count_distinct("txn_id").alias("n")).scalar()
    lift = F.col("together").cast("double") * F.col("_all") / (F.col("with_a").cast("double") * F.col("with_b"))
    return with_scalar(pairs, transactions, "_all").select(
        "product_a", "product_b", "together", "with_a", "with_b", lift.alias("lift")
    )


# ---------------------------------------------------------------- SQL statements (DuckDB)
# DuckDB statements of what the reports above return, over the view ``txn_lines``.

PRODUCTS_BOUGHT_TOGETHER_SQL = TRANSACTION_CTES + """
, baskets AS (SELECT DISTINCT txn_id, product_name FROM valid),
sellers AS (SELECT product_name, count(*) AS n FROM baskets GROUP BY product_name),
pairs AS (
    SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS together
    FROM baskets a JOIN baskets b ON a.txn_id = b.txn_id AND a.product_name < b.product_name GROUP BY ALL
)
SELECT product_a, product_b, together::BIGINT AS together, a.n::BIGINT AS with_a, b.n::BIGINT AS with_b,
       together::DOUBLE * (SELECT count(DISTINCT txn_id) FROM baskets) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN sellers a ON a.product_name = product_a JOIN sellers b ON b.product_name = product_b
"""


if __name__ == "__main__":
    main()
