"""Keyed and global aggregates.

All of these are built-in Spark aggregates, so they aggregate partially on the
map side before the shuffle: a hot key (one store with a third of all lines)
costs one partial row per map task, not a third of the data in one reducer.
A sum of whole numbers that exceeds 64 bits is null; it fails neither the job
nor the other groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.times import parse_local_datetime

#: Base-2 logarithm of a distinct-count sketch's buckets.
SKETCH_BITS = 14


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by_key(df: DataFrame, key: str | Sequence[str], name: str = "count") -> DataFrame:
    """Occurrences of each key value."""
    return df.groupBy(*_cols(key)).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, key: str | Sequence[str], value: str, name: str = "total") -> DataFrame:
    """Sum of ``value`` per key; null where it exceeds 64 bits."""
    return df.groupBy(*_cols(key)).agg(F.try_sum(value).alias(name))


def mean_by_key(
    df: DataFrame, key: str | Sequence[str], value: str, name: str = "mean", count_name: str | None = None
) -> DataFrame:
    """Arithmetic mean of ``value`` per key, from partial (sum, count) pairs; optional count."""
    aggs = [F.avg(value).alias(name)]
    if count_name:
        aggs.append(F.count(value).alias(count_name))
    return df.groupBy(*_cols(key)).agg(*aggs)


def global_mean(df: DataFrame, value: str | Column, name: str = "mean") -> DataFrame:
    """One row holding the mean of ``value`` over the whole input; null (never NaN) when empty."""
    v = F.col(value) if isinstance(value, str) else value
    return df.agg(F.avg(v).alias(name))


def mean_value(df: DataFrame, value: str | Column) -> Column:
    """The global mean as a scalar subquery column; bind it with :func:`with_scalar`."""
    return global_mean(df, value, "m").scalar()


def with_scalar(df: DataFrame, value: Column, name: str) -> DataFrame:
    """``df`` plus column ``name`` holding a scalar (a one-row subquery), computed once.

    Each place a scalar subquery appears in a plan runs it again, and
    Catalyst copies it into every filter that reads the column. Binding it in
    a generator keeps it in one place: filters on ``name`` stay above it.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def store_product_totals(valid: DataFrame) -> DataFrame:
    """Quantity, sales, line count and date range per (store_id, product_name)."""
    dated = valid.select("store_id", "product_name", "qty", "amount", parse_local_datetime(F.col("txn_date")).alias("_when"))
    return dated.groupBy("store_id", "product_name").agg(
        F.try_sum("qty").alias("qty"),
        F.sum("amount").alias("sales"),
        F.count(F.lit(1)).alias("lines"),
        F.min("_when").alias("start_date"),
        F.max("_when").alias("end_date"),
    )


def nest_store_products(product_totals: DataFrame) -> DataFrame:
    """One row per store: totals plus ``products`` sorted by product name.

    Input has at most one row per (store, product), so the second shuffle is
    small: it moves one partial row per store and product, never raw lines.
    """
    return product_totals.groupBy("store_id").agg(
        F.sum("sales").alias("sales"),
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.sort_array(F.collect_list(F.struct("product_name", "qty"))).alias("products"),
    )


def summarize_stores(valid: DataFrame) -> DataFrame:
    """Per store: total amount, first and last readable date, quantity per product.

    Every valid line counts; unreadable dates are ignored for the range but
    their sales still count. ``sales`` propagates NaN and infinities.
    """
    return nest_store_products(store_product_totals(valid)).select(
        "store_id", "sales", "start_date", "end_date", "products"
    )


def summarize_rides(rides: DataFrame, keys: Sequence[str | Column] = ("ride_status",)) -> DataFrame:
    """Per key: passenger total and the smallest and largest payload time string."""
    return rides.groupBy(*keys).agg(
        F.try_sum("passenger_count").alias("passenger_count"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )


def approx_distinct_by_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    value: str,
    name: str = "distinct",
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Distinct ``value`` count per key by a HyperLogLog sketch, in one aggregation.

    Sketches merge map-side. Small groups are kept as lists of hashes and come
    out exact; large ones are off by about 1%. ``extra`` adds other aggregates.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS))
    return df.groupBy(*key_cols).agg(sketch.alias(name), *[c.alias(n) for n, c in (extra or {}).items()])
