"""Product reports: what buyers of a basket also take, and product names that are typing errors of each other.

Run the suggestions job::

    python -m rillet.plans.products --input txn_lines_table --output_table out/suggestions
"""

from __future__ import annotations

import argparse

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.transactions import ingest_transactions
from rillet.plans.store_sales import lines
from rillet.sources.files import read_table
from rillet.sources.tables import overwrite_table

#: A set of products is frequent if one in this many transactions holds it.
ONE_IN = 10_000
MAX_EDITS = 2


def suggestions(raw_lines: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """``basket, suggestion, together, with_basket, confidence`` for every frequent set of three products or more.

    Frequent sets stand in two transactions at least, and in one of every
    ``one_in``. That also bounds the number of frequent products, which Spark's
    FP-growth keeps on the driver, to ``one_in`` times the mean basket.
    """
    baskets = ingest_transactions(raw_lines).valid.groupBy("txn_id").agg(F.collect_set("product_name").alias("items")).select("items")
    transactions = baskets.count()
    least = max(2, -(-transactions // one_in))
    # FP-growth takes a share and rounds the number of transactions up; half a transaction less makes that exact.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(1, transactions)), minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.select(F.sort_array("items").alias("items"), "freq").where((F.size("items") > 1) & (F.col("freq") >= least))
    held = sets.where(F.size("items") > 2).select("items", F.col("freq").alias("together"), F.explode("items").alias("suggestion"))
    parts = held.withColumn("basket", F.array_remove("items", F.col("suggestion")))
    return parts.join(sets.select(F.col("items").alias("basket"), F.col("freq").alias("with_basket")), "basket").select(
        "basket", "suggestion", "together", "with_basket", (F.col("together") / F.col("with_basket")).alias("confidence")
    )


def run_suggestions(spark: SparkSession, input_table: str, output_table: str, one_in: int = ONE_IN) -> None:
    """Write the suggestions from a whole line table (``value``)."""
    overwrite_table(suggestions(read_table(spark, input_table), one_in), output_table)


def _digits(name: Column) -> Column:
    return F.regexp_replace(name, "[^0-9]", "")


def misspellings(names: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``name_a, name_b, edits, lines_a, lines_b``: pairs among the different ``names`` (name, lines) within ``max_edits`` edits.

    Lower case is compared, and names with other digits are other products. A
    name is cut into one piece more than there may be edits, so at least one
    piece stands unchanged in the other name, moved by no more places than
    there are edits. An equi-join by such pieces finds all pairs.
    """
    plain = names.select("name", "lines", F.lower("name").alias("plain"), _digits(F.col("name")).alias("digits")).withColumn("length", F.length("plain"))
    pieces = max_edits + 1
    bound = lambda length, k: F.floor(length * k / pieces).cast("int")
    piece = lambda k, length, moved: F.struct(
        F.lit(k).alias("piece"), length.alias("size"),
        F.substring(F.col("plain"), bound(length, k) + moved + 1, bound(length, k + 1) - bound(length, k)).alias("part"),
    )
    cut_up = F.array(*[piece(k, F.col("length"), 0) for k in range(pieces)])
    # The other name is as long or longer.
    searched = F.array_distinct(F.array(*[
        F.when((bound(F.col("length") - shorter, k) + moved >= 0) & (F.col("length") >= shorter), piece(k, F.col("length") - shorter, moved))
        for shorter in range(pieces) for k in range(pieces) for moved in range(-max_edits, max_edits + 1)
    ]))
    short = plain.select("digits", F.inline(cut_up), F.struct("name", "lines", "plain").alias("a"))
    long = plain.select("digits", F.explode(F.array_compact(searched)).alias("s"), F.struct("name", "lines", "plain").alias("b")).select("digits", "s.*", "b")
    edits = F.levenshtein(F.col("a.plain"), F.col("b.plain"), max_edits)
    pairs = short.join(long, ["digits", "size", "piece", "part"]).where("a.name != b.name").select("a", "b", edits.alias("edits")).where("edits >= 0")
    first, second = F.least("a", "b"), F.greatest("a", "b")
    return pairs.select(
        first["name"].alias("name_a"), second["name"].alias("name_b"), F.col("edits").cast("bigint").alias("edits"),
        first["lines"].alias("lines_a"), second["lines"].alias("lines_b"),
    ).distinct()


def misspelt_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of product names that differ by a typing error or two, with the lines sold under each."""
    sold = ingest_transactions(lines(spark, data_dir)).valid
    return misspellings(sold.groupBy(F.col("product_name").alias("name")).agg(F.count("*").alias("lines")))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Suggest products from what was bought together.")
    parser.add_argument("--input", required=True, help="table of transaction lines (name or Parquet path)")
    parser.add_argument("--output_table", required=True, help="suggestion table (name or path), overwritten")
    parser.add_argument("--one_in", type=int, default=ONE_IN, help="a set must stand in one of this many transactions")
    args = parser.parse_args(argv)
    run_suggestions(SparkSession.builder.appName("product_suggestions").getOrCreate(), args.input, args.output_table, args.one_in)


if __name__ == "__main__":
    main()
