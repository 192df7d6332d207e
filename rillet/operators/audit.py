"""Run checks over job outputs: fingerprints, row counts and output diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.fingerprint import fingerprint


def table_fingerprint(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row ``row_count, fingerprint`` over ``columns`` (default: all) of ``df``; null and empty text differ."""
    cols = columns or df.columns
    return fingerprint(df, *[F.concat(F.lit("="), F.col(c).cast("string")) for c in cols])


def output_row_counts(outputs: dict[str, DataFrame]) -> DataFrame:
    """One row ``output, row_count`` per named output, each counted where it lies."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output"), "row_count")
        for name, df in outputs.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def diff_outputs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between two outputs, as bags.

    Output: ``side`` ('only_left' or 'only_right'), the row's columns, and
    ``copies``, the difference. Both sides are counted per distinct row with
    map-side partial counts, so only one row per distinct value is shuffled.
    NaN and null compare equal to themselves, as in grouping.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_d")).unionByName(right.select(*cols, F.lit(-1).alias("_d")))
    delta = tagged.groupBy(*cols).agg(F.sum("_d").alias("_delta")).where(F.col("_delta") != 0)
    return delta.select(
        F.when(F.col("_delta") > 0, F.lit("only_left")).otherwise(F.lit("only_right")).alias("side"),
        *cols,
        F.abs("_delta").cast("bigint").alias("copies"),
    )
