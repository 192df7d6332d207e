"""Validation of CSV transaction lines into valid rows and dead letters.

A line is ``txn_date,txn_id,store_id,product_name,qty,amount``: a bare comma
split with no quoting, trimming or header handling. Quantities must be int()
literals and amounts float() literals (see :mod:`rillet.functions.numbers`).
The first failure wins and is reported with Python's own error text, so the
dead-letter table reads the same as one written by a Python parser.

Validation is map-side only (no shuffle) and works on batches and streams
alike: one generator parses each line once, then the validity test and the
error text are plain expressions over the parsed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.numbers import python_float, python_int
from rillet.functions.pyrepr import float_error, int_error
from rillet.operators.routing import Routed

# Step id written on dead letters, and the error texts of a short line and of a strict field count.
ERROR_STEP = "error_at_stage_ParseAndValidate"
INDEX_ERROR = "list index out of range"
FIELD_COUNT_ERROR = "Invalid data. Does not match the number of elements"
FIELDS = ("txn_date", "txn_id", "store_id", "product_name", "qty", "amount")
MAIN = "main"
ERROR = "error"


def parse_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """``lines`` plus the split fields, the parsed ``qty`` and ``amount`` and the field count.

    The split and both number parses run once per line inside generators
    (the split in a first one, so the fields below read a column instead of
    splitting again): Catalyst can neither copy them into later expressions
    nor push the validity filters beneath them (and below a repartition that
    spreads the work over the cores).
    """
    split = lines.select("*", F.inline(F.array(F.struct(F.split(F.col(value), ",", -1).alias("_parts")))))
    parts = F.col("_parts")
    qty_text, amount_text = F.get(parts, 4), F.get(parts, 5)
    return split.select(
        "*",
        F.inline(
            F.array(
                F.struct(
                    F.size(parts).alias("_n"),
                    F.get(parts, 0).alias("txn_date"),
                    F.get(parts, 1).alias("txn_id"),
                    F.get(parts, 2).alias("store_id"),
                    F.get(parts, 3).alias("product_name"),
                    qty_text.alias("_qty_text"),
                    amount_text.alias("_amount_text"),
                    python_int(qty_text).alias("qty"),
                    python_float(amount_text).alias("amount"),
                )
            )
        ),
    ).drop("_parts")


def is_valid(strict: bool = False) -> Column:
    """Validity of a parsed line: the field count, then quantity and amount."""
    n = F.col("_n")
    count_ok = (n == 6) if strict else (n >= 6)
    return count_ok & F.col("qty").isNotNull() & F.col("amount").isNotNull()


def error_text(strict: bool = False) -> Column:
    """The first failure of a parsed line, as Python words it; null when the line is valid.

    Loose rules check fewer than 5 fields, quantity, a missing sixth field,
    amount. Strict rules check for exactly 6 fields first, then quantity and
    amount.
    """
    n, qty, amount = F.col("_n"), F.col("qty"), F.col("amount")
    if strict:
        return (
            F.when(n != 6, F.lit(FIELD_COUNT_ERROR))
            .when(qty.isNull(), int_error(F.col("_qty_text")))
            .when(amount.isNull(), float_error(F.col("_amount_text")))
        )
    return (
        F.when(n < 5, F.lit(INDEX_ERROR))
        .when(qty.isNull(), int_error(F.col("_qty_text")))
        .when(n == 5, F.lit(INDEX_ERROR))
        .when(amount.isNull(), float_error(F.col("_amount_text")))
    )


def tag_transactions(lines: DataFrame, value: str = "value", strict: bool = False) -> DataFrame:
    """Every line with its parsed fields, ``ok``, ``error`` (null when valid) and ``output`` tag.

    Other columns of ``lines`` (ids, file names) are carried through.
    """
    keep = [c for c in lines.columns if c != value]
    ok = is_valid(strict)
    return parse_lines(lines, value).select(
        *keep,
        F.col(value).alias("payload"),
        *FIELDS,
        ok.alias("ok"),
        F.when(~ok, error_text(strict)).alias("error"),
        F.when(ok, F.lit(MAIN)).otherwise(F.lit(ERROR)).alias("output"),
    )


def ingest_transactions(lines: DataFrame, value: str = "value", strict: bool = False) -> Routed:
    """Split raw lines into valid transactions and dead letters.

    ``valid`` carries the other input columns plus ``txn_date, txn_id,
    store_id, product_name, qty, amount``; ``errors`` carries the other input
    columns plus ``error, payload, error_step_id``.
    """
    tagged = tag_transactions(lines, value, strict)
    keep = [c for c in lines.columns if c != value]
    valid = tagged.where(F.col("ok")).select(*keep, *FIELDS)
    errors = tagged.where(~F.col("ok")).select(*keep, "error", "payload", F.lit(ERROR_STEP).alias("error_step_id"))
    return Routed(valid, errors)


def strict_check(lines: DataFrame, value: str = "value") -> DataFrame:
    """Strict validation of each line: ``output`` main/error, parsed fields on main rows only."""
    tagged = tag_transactions(lines, value, strict=True)
    keep = [c for c in lines.columns if c != value]
    main = F.col("ok")
    return tagged.select(
        *keep,
        "output",
        *[F.when(main, F.col(c)).alias(c) for c in ("store_id", "txn_date", "product_name", "qty", "amount")],
        "error",
    )
