"""Number parsing with Python's literal syntax, as column expressions.

Raw CSV fields and message values are checked with a pattern first and then
cast with ``try_cast``; Spark's own casts accept forms Python rejects
(``10.9d``, ``0x1p3``) and reject some Python accepts (``1_000``, ``-nan``).
Everything here stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() and int()/float() treat as white space.
PY_WHITESPACE = r"\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_DIGITS = r"[0-9]+(?:_[0-9]+)*"
_WS = f"[{PY_WHITESPACE}]*"

# An integer as int() reads it: sign, ASCII digits, single underscores between digits.
INT_PATTERN = rf"^{_WS}[+-]?{_DIGITS}{_WS}\z"

# A float as float() reads it: decimal digits with fraction and exponent, or inf/infinity/nan.
FLOAT_PATTERN = (
    rf"^{_WS}[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
    rf"|(?i:inf|infinity|nan)){_WS}\z"
)

# A plain integer: optional white space and sign, ASCII digits, no underscores.
PLAIN_INT_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"


def _strip_ws_and_underscores(c: Column) -> Column:
    return F.regexp_replace(c, f"[{PY_WHITESPACE}_]", "")


def _only(c: Column, chars: str) -> Column:
    """True when every character of ``c`` is one of ``chars`` (no regex)."""
    return F.length(F.translate(c, chars, "")) == 0


def python_int(c: Column) -> Column:
    """The value int() gives for ``c`` as BIGINT, or null when it is not a 64-bit int literal.

    Up to 18 plain ASCII digits always fit and are cast directly; anything
    else goes through the full pattern.
    """
    plain = F.length(c).between(1, 18) & _only(c, "0123456789")
    return F.when(plain, c.cast("bigint")).when(
        c.rlike(INT_PATTERN), _strip_ws_and_underscores(c).try_cast("bigint")
    )


def python_float(c: Column) -> Column:
    """The value float() gives for ``c`` as DOUBLE, or null when it is not a float literal."""
    cleaned = _strip_ws_and_underscores(c)
    # Digits with at most one dot and at least one digit: cast directly, no regex.
    digits_and_dot = _only(c, "0123456789.") & (F.length(F.translate(c, "0123456789", "")) <= 1)
    plain = digits_and_dot & (F.length(F.translate(c, ".", "")) >= 1)
    return F.when(plain, c.try_cast("double")).when(
        c.rlike(FLOAT_PATTERN),
        F.when(F.lower(cleaned).endswith("nan"), F.lit(float("nan"))).otherwise(
            cleaned.try_cast("double")
        ),
    )


def plain_int(c: Column) -> Column:
    """BIGINT for an optionally signed run of ASCII digits with surrounding white space."""
    return F.when(c.rlike(PLAIN_INT_PATTERN), F.regexp_replace(c, r"\s", "").try_cast("bigint"))
