"""Format-preserving pseudonyms for personal data, by a keyed Feistel network.

Card numbers (Luhn check), phone numbers, social security numbers, IP
addresses, e-mail addresses, dates and credentials are found and validated,
and each is replaced by another value of its own format: digits stay digits, a
card keeps a right check digit, a date stays a date. The replacement is a
permutation chosen by a secret key. Equal values get equal pseudonyms in every
document, so records stay linked, different values never collide (but for dates
with slashes, of which some have the day first), and nobody without the key can
go back.

A value becomes a row of symbols, each with a number of possible values. Eight
rounds shift one half of the symbols by amounts that a keyed SHA-256 digest of
the other half yields. All of it is built-in column functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import let, with_text

ROUNDS = 8
#: What may hold personal data, most specific first.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"""\b(?i:password|passwd|secret|token|api_key)\s{0,2}[=:]\s{0,2}["']?[A-Za-z0-9+/_-]{8,}|\bAKIA[0-9A-Z]{16}\b""",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "date": r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d./])\d{2}([./])\d{2}\1\d{4}(?![\d/])",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?:(?<![\w+])\+?1[ .-]?)?(?:\(\d{3}\) ?|(?<!\d)\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|(?<!\w)\+[2-9]\d{0,2}(?:[ .()-]{1,2}\d{2,8}){2,4}(?!\d)|(?<![\w+])\+[1-9]\d{9,14}(?!\d)",
    "card": r"(?<![\dA-Za-z])\d(?:[ -]?\d){12,18}(?![\dA-Za-z])",
}
ANY = "|".join(PATTERNS.values())
#: No pattern matches without one of these, so texts that lack them need no search.
NEEDED = "[0-9@=:]|AKIA"
#: Dates are permuted among FIRST_DAY and the DAYS[0] x DAYS[1] - 1 days after it (to 2194).
FIRST_DAY = "1800-01-01"
DAYS = (360, 400)
#: With slashes the month comes first, unless it can't be one.
DATE_FORMATS = [
    (r"^\d{4}-", "yyyy-MM-dd"), (r"^\d{2}\.", "dd.MM.yyyy"), (r"^(?:1[3-9]|[2-9]\d)/", "dd/MM/yyyy"), (r"^\d{2}/", "MM/dd/yyyy"),
]

_SYMBOLS = "array<struct<first:int,value:int,size:int>>"


def _permuted(symbols: Column, key: Column) -> Column:
    """The symbols after all rounds; ``value`` stays within 0 to ``size`` - 1."""

    def one_round(state: Column, number: Column) -> Column:
        moves = lambda i: (i < F.floor(F.size(state) / 2)) == (number % 2 == 0)
        rest = F.array_join(F.transform(F.filter(state, lambda s, i: ~moves(i)), lambda s: s["value"].cast("string")), ",")
        digest = F.sha2(F.concat_ws("|", key, number.cast("string"), rest), 256)
        return let(digest, lambda d: F.transform(state, lambda s, i: F.struct(
            s["first"].alias("first"),
            F.when(moves(i), F.pmod(s["value"] + F.pmod(F.xxhash64(d, i), s["size"]), s["size"])).otherwise(s["value"]).cast("int").alias("value"),
            s["size"].alias("size"),
        ))).cast(_SYMBOLS)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), symbols.cast(_SYMBOLS), one_round)


def _symbol(first: Column | int, value: Column, size: Column | int) -> Column:
    as_column = lambda x: F.lit(x) if isinstance(x, int) else x
    return F.struct(as_column(first).cast("int").alias("first"), value.cast("int").alias("value"), as_column(size).cast("int").alias("size"))


def _by_character(value: Column, fixed_start: Column, fixed_end: Column, key: Column, national: Column | None = None) -> Column:
    """Permute the ASCII letters and digits between two numbers of characters that stay, each within its class.

    ``national`` is set for ten-digit phone numbers: area and exchange codes
    that start with 2 to 9 still do.
    """
    characters = F.split(value, "")
    n_digits = lambda text: F.length(F.regexp_replace(text, r"\D", ""))
    place = lambda i: n_digits(F.substring(value, F.lit(1), i)) - n_digits(value) + 10

    def symbol(c: Column, i: Column) -> Column:
        code = F.ascii(c)
        kept = _symbol(code, F.lit(0), 1)
        found = (
            F.when((i < fixed_start) | (i >= F.length(value) - fixed_end), kept)
            .when(c.between("a", "z"), _symbol(97, code - 97, 26))
            .when(c.between("A", "Z"), _symbol(65, code - 65, 26))
        )
        if national is not None:
            leads = national & place(i).isin(0, 3)
            found = (
                found.when(national & c.between("0", "9") & (place(i) < 0), kept)
                .when(leads & c.between("2", "9"), _symbol(50, code - 50, 8))
                .when(leads & c.between("0", "1"), _symbol(48, code - 48, 2))
            )
        return found.when(c.between("0", "9"), _symbol(48, code - 48, 10)).otherwise(kept)

    changed = _permuted(F.transform(characters, symbol), key)
    return F.array_join(F.transform(changed, lambda s: F.char(s["first"] + s["value"])), "")


def _luhn(digits: Column, doubled_first: int) -> Column:
    """Luhn sum over a digit string read from its end; every other digit counts double."""
    weigh = lambda d, i: F.when(i % 2 == doubled_first, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda c, i: weigh(c.cast("int"), i)), F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: Column) -> Column:
    """All digits but the first are permuted and the last is the right check digit again."""
    digits = lambda text: F.regexp_replace(text, r"\D", "")
    changed = let(_by_character(value, F.lit(1), F.lit(1), key), lambda v: F.concat(
        F.substring(v, F.lit(1), F.length(v) - 1),
        F.pmod(10 - _luhn(F.substring(digits(v), F.lit(1), F.length(digits(v)) - 1), 0), F.lit(10)).cast("string"),
    ))
    return F.when(_luhn(digits(value), 1) % 10 == 0, changed)


def _address(value: Column, key: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    changed = _permuted(F.transform(parts, lambda x: _symbol(0, x, 256)), key)
    return F.when(F.forall(parts, lambda x: x < 256), F.array_join(F.transform(changed, lambda s: s["value"].cast("string")), "."))


def _date(value: Column, key: Column) -> Column:
    found = None
    for shape, layout in DATE_FORMATS:
        day = F.datediff(F.to_date(F.try_to_timestamp(value, F.lit(layout))), F.lit(FIRST_DAY).cast("date"))
        changed = let(
            _permuted(F.array(_symbol(0, F.floor(day / DAYS[1]), DAYS[0]), _symbol(0, day % DAYS[1], DAYS[1])), key),
            lambda s: F.date_add(F.lit(FIRST_DAY).cast("date"), F.get(s, F.lit(0))["value"] * DAYS[1] + F.get(s, F.lit(1))["value"]),
        )
        valid = F.when(day.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(changed, layout))
        found = F.when(value.rlike(shape), valid) if found is None else found.when(value.rlike(shape), valid)
    return found


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one value that a pattern has found; values that fail their validation stay."""
    whole = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    keyed = lambda kind: F.concat(key, F.lit(f"|{kind}"))
    none = F.lit(0)
    top_level = F.length(F.substring_index(value, ".", -1))
    named = F.length(F.regexp_extract(value, r"""^(?:AKIA|\w+\s{0,2}[=:]\s{0,2}["']?)""", 0))
    in_america = F.length(F.regexp_replace(value, r"\D", "")).isin(10, 11) & ~value.rlike(r"^\+[2-9]")
    # Without spaces nothing tells where the country code ends; it has three digits at most.
    abroad = F.when(in_america, 0).when(value.rlike(r"^\+\d+$"), 4).otherwise(F.length(F.regexp_extract(value, r"^\+\d+", 0)))
    area, group, serial = (F.split(value, "-")[i] for i in range(3))
    social = ~area.isin("000", "666") & (area < "900") & (group != "00") & (serial != "0000")
    return F.coalesce(
        F.when(value.contains("@"), _by_character(value, none, top_level, keyed("email")))
        .when(whole("secret"), _by_character(value, named, none, keyed("secret")))
        .when(whole("address"), _address(value, keyed("address")))
        .when(whole("date"), _date(value, keyed("date")))
        .when(whole("social"), F.when(social, _by_character(value, none, none, keyed("social"))))
        .when(whole("phone"), _by_character(value, abroad, none, keyed("phone"), in_america))
        .otherwise(_card(value, keyed("card"))),
        value,
    )


def pseudonymise_text(text: Column, key: str) -> Column:
    """``(text, found)``: the text with every value in it replaced, and the number of values that changed.

    A null text stays null.
    """
    def replaced(values: Column) -> Column:
        changed = F.transform(values, lambda v: pseudonym(v, F.lit(key)))
        between = F.split(text, ANY, -1)
        together = let(changed, lambda new: F.struct(
            F.array_join(F.transform(between, lambda gap, i: F.concat(gap, F.coalesce(F.get(new, i), F.lit("")))), "").alias("text"),
            F.size(F.filter(new, lambda v, i: v != F.get(values, i))).cast("long").alias("found"),
        ))
        return F.when(F.size(values) > 0, together).otherwise(unchanged)

    unchanged = F.struct(text.alias("text"), F.lit(0).cast("long").alias("found"))
    searched = let(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), replaced)
    return F.when(text.rlike(NEEDED), searched).otherwise(unchanged)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """The documents with personal data in ``text`` replaced; all other columns and rows stay."""
    return with_text(docs, pseudonymise_text(F.col("text"), key)["text"])


def session_key(spark: SparkSession) -> str:
    """The secret in the session setting ``rillet.pseudonyms.key``.

    A session without one gets a random secret, which links equal values until
    the session ends. Set it to link them for longer.
    """
    key = spark.conf.get("rillet.pseudonyms.key", None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set("rillet.pseudonyms.key", key)
    return key


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with pseudonyms in it, and how many values were replaced."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    changed = pseudonymise_text(F.col("text"), session_key(spark))
    return docs.select("doc_id", F.inline(F.array(changed))).select("doc_id", "text", F.col("found").alias("n_replaced"))
