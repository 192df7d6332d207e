"""Multi-output routing: one tag column, then one filter per tag.

A row-level operator that has several outputs (valid rows and dead letters,
even and odd numbers, ...) first computes a tag column in a single projection
and then exposes each output as a filter on that tag. Nothing is shuffled.
Callers that consume several outputs of a large input should persist the
tagged frame once, in the job, so the input is scanned only once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.numbers import plain_int

# Output tags, and the step id written on error rows.
DIVISIBLE = "divisible_by"
NOT_DIVISIBLE = "not_divisible_by"
ERROR = "error"
DIVISIBLE_STEP = "DivisibleByDoFn"

# Python's error texts for `value % divisor` on bad operands.
STRING_MOD_ERROR = "not all arguments converted during string formatting"
NONE_MOD_ERROR = "unsupported operand type(s) for %: 'NoneType' and 'int'"
ZERO_MOD_ERROR = "integer modulo by zero"


class Routed(NamedTuple):
    """Outputs of a validating operator: accepted rows and dead letters."""

    valid: DataFrame
    errors: DataFrame


def split_by_tag(tagged: DataFrame, tag: str, *tags: str) -> dict[str, DataFrame]:
    """One DataFrame per tag value, each a filter over ``tagged``."""
    return {t: tagged.where(F.col(tag) == t) for t in tags}


def route_parity(df: DataFrame, value: str = "value", key: str = "value_id") -> DataFrame:
    """Integer values tagged ``divisible_by`` (even) or ``not_divisible_by`` (odd).

    Values that are not an optionally signed run of ASCII digits within 64 bits
    (nulls included) are left out; there is no error output.
    """
    number = plain_int(F.col(value))
    return (
        df.select(F.col(key), number.alias("number"))
        .where(F.col("number").isNotNull())
        .withColumn(
            "output",
            F.when(F.try_mod(F.col("number"), F.lit(2)) == 0, F.lit(DIVISIBLE)).otherwise(
                F.lit(NOT_DIVISIBLE)
            ),
        )
    )


def route_divisible(
    df: DataFrame, divisor: int = 6, value: str = "value", key: str = "value_id"
) -> DataFrame:
    """Every row tagged ``divisible_by``, ``not_divisible_by`` or ``error`` for ``divisor``.

    Numeric strings count as numbers. Other strings, nulls and a zero divisor
    are errors carrying the text Python raises for ``value % divisor``; a zero
    divisor rejects every non-null value.
    """
    v = F.col(value)
    number = plain_int(v)
    d = F.lit(int(divisor))
    error = (
        F.when(v.isNull(), F.lit(NONE_MOD_ERROR))
        .when(d == 0, F.lit(ZERO_MOD_ERROR))
        .when(number.isNull(), F.lit(STRING_MOD_ERROR))
    )
    output = (
        F.when(error.isNotNull(), F.lit(ERROR))
        .when(F.try_mod(number, d) == 0, F.lit(DIVISIBLE))
        .otherwise(F.lit(NOT_DIVISIBLE))
    )
    return df.select(
        F.col(key),
        output.alias("output"),
        number.alias("number"),
        v.alias("payload"),
        error.alias("error"),
        F.when(error.isNotNull(), F.lit(DIVISIBLE_STEP)).alias("error_step_id"),
    )

