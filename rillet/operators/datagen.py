"""Synthetic transaction lines and ride messages, generated in parallel by Spark.

Every field is derived from a hash of (seed, row id), so the output does not
depend on partitioning or on the number of files, and a SQL engine with the
same hash can reproduce it. Each file is one partition of ``spark.range``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Ride statuses a generated ride message can carry.
RIDE_STATUSES = ["pickup", "dropoff", "enroute", "finished"]


def _u(seed: int, salt: str) -> Column:
    """A uniform double in [0, 1) from the row id, the seed and a per-field salt."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), F.col("id"))
    return F.pmod(h, F.lit(1 << 30)) / F.lit(float(1 << 30))


def _between(seed: int, salt: str, lo: int, hi: int, step: int = 1) -> Column:
    """``lo``, ``lo + step`` and so on, up to ``hi``."""
    return (F.floor(_u(seed, salt) * ((hi - lo) // step + 1)) * step + lo).cast("bigint")


def _uniform(seed: int, salt: str, lo: float, hi: float) -> Column:
    return F.lit(lo) + _u(seed, salt) * F.lit(hi - lo)


def _uuid(seed: int, salt: str) -> Column:
    h = F.sha2(F.concat_ws(":", F.lit(seed), F.lit(salt), F.col("id").cast("string")), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def generate_transactions(
    spark: SparkSession, rows_per_file: int, files: int, date: str = "2026-03-01 00:00:00", seed: int = 0
) -> DataFrame:
    """CSV lines ``date,txn_id,store_id,product_name,qty,amount``: 21 stores, 5 products,
    quantity 1-90 and amount = quantity x a rate of 2-100."""
    qty = _between(seed, "qty", 1, 90)
    rate = _between(seed, "rate", 2, 100)
    line = F.concat_ws(
        ",",
        F.lit(date),
        _uuid(seed, "txn"),
        F.concat(F.lit("store-"), _between(seed, "store", 0, 20).cast("string")),
        F.concat(F.lit("product-"), _between(seed, "product", 1, 5).cast("string")),
        qty.cast("string"),
        (qty * rate).cast("string"),
    )
    return spark.range(0, rows_per_file * files, numPartitions=files).select(line.alias("value"))


def generate_rides(
    spark: SparkSession, rows_per_file: int, files: int, timestamp: str = "2026-03-01T00:00:00", seed: int = 0
) -> DataFrame:
    """JSON ride payloads with nine fields and four statuses, one per row (``value``)."""
    status = F.element_at(F.array(*[F.lit(s) for s in RIDE_STATUSES]), _between(seed, "status", 1, 4).cast("int"))
    payload = F.struct(
        _uuid(seed, "ride").alias("ride_id"),
        _between(seed, "point", 100, 999, step=3).alias("point_idx"),
        _u(seed, "meter").alias("meter_increment"),
        _between(seed, "passengers", 1, 90).alias("passenger_count"),
        status.alias("ride_status"),
        _between(seed, "reading", 1, 199).alias("meter_reading"),
        F.lit(timestamp).alias("timestamp"),
        _uniform(seed, "lat", 40.699, 40.720).alias("latitude"),
        _uniform(seed, "lon", -74.747, -73.969).alias("longitude"),
    )
    return spark.range(0, rows_per_file * files, numPartitions=files).select(F.to_json(payload).alias("value"))
