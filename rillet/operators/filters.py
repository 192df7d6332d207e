"""Projections and filters, including filters against a dataset-wide mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.aggregates import mean_value, with_scalar


def project_fields(df: DataFrame, *columns: str) -> DataFrame:
    """Keep only ``columns``; the scan reads nothing else."""
    return df.select(*columns)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` (pushed down to Parquet scans)."""
    return df.where(F.col(column) == F.lit(value))


def strictly_below(value: Column, bound: Column) -> Column:
    """``value < bound`` with Python's float semantics: false when either side is NaN or null."""
    return F.coalesce((value < bound) & ~F.isnan(value) & ~F.isnan(bound), F.lit(False))


def below_global_mean(df: DataFrame, column: str, over: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` is strictly below its mean over ``over`` (default ``df``).

    The mean is a one-row scalar subquery, computed once and broadcast; the
    mean is taken before any later filter on ``df``.
    """
    mean = mean_value(over if over is not None else df, column)
    return with_scalar(df, mean, "_mean").where(strictly_below(F.col(column), F.col("_mean"))).drop("_mean")
