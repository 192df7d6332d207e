"""Number routing: split values into even/odd, or divisible/not-divisible/error outputs.

Report functions take ``(spark, data_dir)`` and read
``<data_dir>/number_values.parquet`` (``value_id, value``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import routing
from rillet.sources.files import read_named


def number_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "number_values")


def route_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer values tagged even (divisible_by) or odd (not_divisible_by)."""
    return routing.route_parity(number_values(spark, data_dir)).select("value_id", "number", "output")


def route_divisible(spark: SparkSession, data_dir: str, divisor: int = 6) -> DataFrame:
    """Every value routed to divisible_by, not_divisible_by or error for ``divisor``."""
    return routing.route_divisible(number_values(spark, data_dir), divisor)


# ---------------------------------------------------------------- SQL statements (DuckDB)
# DuckDB statements of what the reports above return, over the view ``number_values``.

ROUTE_PARITY_SQL = r"""
WITH parsed AS (
    SELECT value_id, CASE WHEN regexp_matches(value, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(value) AS BIGINT) END AS number
    FROM number_values
)
SELECT value_id, number, CASE WHEN number % 2 = 0 THEN 'divisible_by' ELSE 'not_divisible_by' END AS output
FROM parsed WHERE number IS NOT NULL
"""

ROUTE_DIVISIBLE_SQL = r"""
WITH parsed AS (
    SELECT value_id, value, CASE WHEN regexp_matches(value, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(value) AS BIGINT) END AS number
    FROM number_values
), tagged AS (
    SELECT *, CASE WHEN value IS NULL THEN 'unsupported operand type(s) for %: ''NoneType'' and ''int'''
                   WHEN number IS NULL THEN 'not all arguments converted during string formatting' END AS error
    FROM parsed
)
SELECT value_id,
       CASE WHEN error IS NOT NULL THEN 'error' WHEN number % 6 = 0 THEN 'divisible_by' ELSE 'not_divisible_by' END AS output,
       number, value AS payload, error, CASE WHEN error IS NOT NULL THEN 'DivisibleByDoFn' END AS error_step_id
FROM tagged
"""
