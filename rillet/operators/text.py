"""Word tokens, length filters and word counts.

A token is a maximal run of Unicode letters (category L), Unicode numbers
(category N, so ``²`` counts), underscore and the ASCII apostrophe. Anything
else separates tokens: white space, hyphens, the curly apostrophe, combining
marks, emoji. Case is kept; lengths are in code points.

Word jobs count each distinct word once and then filter the counts, so the
raw tokens are shuffled once, as map-side partial counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.aggregates import with_scalar

# Characters that make up a word token.
WORD_PATTERN = r"[\p{L}\p{N}_']+"


def tokens(c: Column) -> Column:
    """Array of the word tokens of a text column."""
    return F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0)


def tokenize_words(lines: DataFrame, value: str = "value", key: str | None = "line_id") -> DataFrame:
    """One row per token occurrence: ``key`` (if given), 1-based ``position``, ``word``, ``length``."""
    keep = [key] if key else []
    return lines.select(*keep, F.posexplode(tokens(F.col(value))).alias("pos", "word")).select(
        *keep,
        (F.col("pos") + 1).cast("bigint").alias("position"),
        "word",
        F.length("word").cast("bigint").alias("length"),
    )


def word_counts(words: DataFrame) -> DataFrame:
    """``word, count, length`` for every distinct word."""
    return (
        words.groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("length", F.length("word").cast("bigint"))
    )


def filter_by_length(words: DataFrame, lower: float, upper: float | None = None) -> DataFrame:
    """Rows whose ``length`` lies within inclusive bounds; no upper bound when ``upper`` is None."""
    cond = F.col("length") >= F.lit(lower)
    if upper is not None:
        cond = cond & (F.col("length") <= F.lit(upper))
    return words.where(cond)


def mean_length_of_counts(counts: DataFrame) -> DataFrame:
    """``tokens, characters, mean_length`` over every occurrence, from per-word counts."""
    return counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.sum(F.col("count") * F.col("length")), F.lit(0)).cast("bigint").alias("characters"),
    ).withColumn(
        "mean_length",
        F.when(F.col("tokens") > 0, F.col("characters") / F.col("tokens")),
    )


def at_least_mean_length(counts: DataFrame) -> DataFrame:
    """Words at least as long as the mean token length (every occurrence counted).

    The mean is a one-row aggregate used as a scalar subquery, bound once.
    ``counts`` is read twice (for the mean and for the filter); callers pass
    it through :func:`rillet.sources.tables.reuse` first.
    """
    mean = mean_length_of_counts(counts).select("mean_length").scalar()
    return with_scalar(counts, mean, "mean_length").where(F.col("length") >= F.col("mean_length"))


def python_tuple_line(word: Column, count: Column) -> Column:
    """``('word', n)`` as Python prints a tuple; double quotes when the word holds an apostrophe."""
    quote = F.when(word.contains("'"), F.lit('"')).otherwise(F.lit("'"))
    return F.concat(F.lit("("), quote, word, quote, F.lit(", "), count.cast("string"), F.lit(")"))
