"""Python ``repr()`` of a string and Python-style error texts, as column expressions.

Dead-letter records carry the message Python raises for a bad field, e.g.
``invalid literal for int() with base 10: 'x'``. The quoted part is the
field's ``repr``: single quotes unless the text holds a single quote and no
double quote, backslash escapes for ``\\``, tab, newline and carriage return,
and ``\\xhh`` / ``\\uhhhh`` / ``\\Uhhhhhhhh`` for other non-printable characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters str.isprintable() rejects: controls, format, surrogates, private use,
# unassigned, and separators other than the ASCII space.
NON_PRINTABLE = r"[\p{Cc}\p{Cf}\p{Cs}\p{Co}\p{Cn}\p{Zl}\p{Zp}\p{Zs}&&[^ ]]"


def _escape_code_point(ch: Column) -> Column:
    cp = F.ascii(ch)
    return (
        F.when(cp < 0x100, F.format_string("\\x%02x", cp))
        .when(cp < 0x10000, F.format_string("\\u%04x", cp))
        .otherwise(F.format_string("\\U%08x", cp))
    )


def py_repr(c: Column) -> Column:
    """Python's ``repr`` of the string in ``c``."""
    use_double = c.contains("'") & ~c.contains('"')
    body = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    body = F.replace(body, F.lit("\t"), F.lit("\\t"))
    body = F.replace(body, F.lit("\n"), F.lit("\\n"))
    body = F.replace(body, F.lit("\r"), F.lit("\\r"))
    # Rare slow path: spell out each remaining non-printable code point.
    spelled = F.array_join(
        F.transform(
            F.regexp_extract_all(body, F.lit("(?s)."), 0),
            lambda ch: F.when(ch.rlike(NON_PRINTABLE), _escape_code_point(ch)).otherwise(ch),
        ),
        "",
    )
    body = F.when(body.rlike(NON_PRINTABLE), spelled).otherwise(body)
    return F.when(use_double, F.concat(F.lit('"'), body, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.replace(body, F.lit("'"), F.lit("\\'")), F.lit("'"))
    )


def int_error(field: Column) -> Column:
    """The ValueError text of ``int(field)``."""
    return F.concat(F.lit("invalid literal for int() with base 10: "), py_repr(field))


def float_error(field: Column) -> Column:
    """The ValueError text of ``float(field)``."""
    return F.concat(F.lit("could not convert string to float: "), py_repr(field))
