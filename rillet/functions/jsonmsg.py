"""Strict JSON-object payload checks, as column expressions over Spark variants.

A payload is accepted when it is valid UTF-8 holding exactly one standard JSON
object: double quotes, no trailing text, no duplicate keys, no NaN/Infinity.
Spark's variant parser already rejects single quotes, NaN and duplicate keys,
but it stops after the first complete value, so trailing text is caught by
parsing the payload wrapped two ways: as ``[payload]`` (which must hold one
element) and as ``{"k": payload}``. Any trailing text breaks at least one. Only
a payload with a closing bracket can end the list early and needs the second parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MALFORMED = "malformed JSON"

# White space that JSON allows before a value.
_WHITE_SPACE = " \t\n\r"


def payload_text(value: Column) -> Column:
    """Message bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def with_object(df: DataFrame, value: str = "value", name: str = "_obj") -> DataFrame:
    """``df`` plus a VARIANT column ``name`` holding ``[payload]`` when the bytes in
    ``value`` are one strict JSON object, else null.

    Keys of the object are then read with :func:`field` as ``$[0].<key>``. The
    parsed payload passes through a generator, so it is parsed once per row:
    Catalyst neither inlines the parse into later expressions nor pushes filters
    below it. The parse itself stays outside, where Spark compiles it and counts
    the width of a variant (2 KB) in when it guesses the size of the rows; fields
    read from it would else pass for a table small enough to broadcast.
    """
    text = F.col(value).cast("string")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    wrapped = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    ok = (
        F.is_valid_utf8(text)
        & F.ltrim(text, F.lit(_WHITE_SPACE)).startswith("{")
        & listed.isNotNull()
        & F.try_variant_get(listed, "$[1]", "variant").isNull()
        & (~text.contains("]") | wrapped.isNotNull())
    )
    parsed = df.withColumn("_parsed", F.when(ok, listed))
    return parsed.select("*", F.inline(F.array(F.struct(F.col("_parsed").alias(name))))).drop("_parsed")


def field(obj: Column, key: str) -> Column:
    """The variant value of ``key`` in a parsed object; SQL null when the key is absent."""
    return F.try_variant_get(obj, f"$[0].{key}", "variant")


def kind(v: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID (JSON null), ..."""
    return F.schema_of_variant(v)


def is_json_string(v: Column) -> Column:
    return kind(v) == "STRING"


def is_json_integer(v: Column) -> Column:
    """An integer literal (no fraction or exponent) that fits in 64 bits."""
    return kind(v) == "BIGINT"


def is_json_number(v: Column) -> Column:
    k = kind(v)
    return (k == "BIGINT") | (k == "DOUBLE") | k.startswith("DECIMAL")


def first_failure(obj: Column, checks: list[tuple[str, str]]) -> Column:
    """Error text of the first failing key check, or null when all pass.

    ``checks`` lists ``(key, kind)`` with kind ``string``, ``integer`` or ``number``.
    A missing key gives the key in single quotes (Python's KeyError text); all
    keys are checked for presence before any is checked for type; a present key
    of the wrong type or JSON null gives ``invalid value for 'key'``.
    """
    tests = {"string": is_json_string, "integer": is_json_integer, "number": is_json_number}
    expr = F.when(obj.isNull(), F.lit(MALFORMED))
    for key, _ in checks:
        expr = expr.when(field(obj, key).isNull(), F.lit(f"'{key}'"))
    for key, kind_name in checks:
        expr = expr.when(~tests[kind_name](field(obj, key)), F.lit(f"invalid value for '{key}'"))
    return expr
