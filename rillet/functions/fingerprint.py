"""Order-independent table checksums.

Each row is rendered as text with fields joined by U+001F, hashed with SHA-1,
and the first 15 hex digits (60 bits) are read as an unsigned integer. The sum
of those integers over all rows, as DECIMAL(38,0), is the fingerprint. A sum
is commutative, so row order and partitioning do not matter, and unlike XOR it
does not cancel repeated rows. Partial sums combine map-side, so the whole
computation is one small shuffle of one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_SEPARATOR = "\x1f"


def row_digest(*cols: Column) -> Column:
    """DECIMAL(38,0) value of the first 15 hex digits of SHA-1 over the joined row text."""
    text = F.concat_ws(FIELD_SEPARATOR, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
    hex15 = F.substring(F.sha1(F.encode(text, "UTF-8")), 1, 15)
    return F.conv(hex15, 16, 10).cast("decimal(38,0)")


def fingerprint(df: DataFrame, *cols: Column) -> DataFrame:
    """One row: ``row_count`` and ``fingerprint`` (sum of row digests) of ``df``."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(row_digest(*cols)), F.lit(0).cast("decimal(38,0)"))
        .cast("decimal(38,0)")
        .alias("fingerprint"),
    )
