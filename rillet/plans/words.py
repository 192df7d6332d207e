"""Words: tokenise text, count words, and select short and longer-than-average ones.

The job reads text files, counts short words (length 1 to 3) and words at
least as long as the mean token length, and writes both counts as text files
of ``('word', count)`` lines. Words are counted once, as map-side partial
counts; both outputs and the mean are then computed from the per-word counts,
which are far smaller than the token stream.

Report functions take ``(spark, data_dir)`` and read
``<data_dir>/text_lines.parquet`` (``line_id, file_name, value``).

Run the job::

    python -m rillet.plans.words --input 'corpus/*.txt' --output out/words
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators import text
from rillet.sources.files import read_named, read_text_lines, write_text_lines

SMALL_OUTPUT = "small_words"
LARGE_OUTPUT = "larger_than_average_words"


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "text_lines")


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_counts(text.tokenize_words(text_lines(spark, data_dir)))


def word_length_outputs(counts: DataFrame, small_min: int = 1, small_max: int = 3) -> DataFrame:
    """``output, word, count`` rows of both job outputs, from per-word counts."""
    small = text.filter_by_length(counts, small_min, small_max).select(
        F.lit(SMALL_OUTPUT).alias("output"), "word", "count"
    )
    large = text.at_least_mean_length(counts).select(F.lit(LARGE_OUTPUT).alias("output"), "word", "count")
    return small.unionByName(large)


def run_word_lengths(
    spark: SparkSession, input_path: str, output_dir: str, small_min: int = 1, small_max: int = 3
) -> None:
    """Write ``<output_dir>/small_words`` and ``<output_dir>/larger_than_average_words``."""
    # Per-word counts (one row per distinct word) feed the mean and both outputs;
    # the job keeps them cached while it writes.
    counts = text.word_counts(text.tokenize_words(read_text_lines(spark, input_path), key=None)).persist()
    try:
        outputs = word_length_outputs(counts, small_min, small_max)
        for name in (SMALL_OUTPUT, LARGE_OUTPUT):
            rows = outputs.where(F.col("output") == name)
            write_text_lines(
                rows.select(text.python_tuple_line(F.col("word"), F.col("count")).alias("line")),
                f"{output_dir.rstrip('/')}/{name}",
            )
    finally:
        counts.unpersist()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Count short and longer-than-average words.")
    parser.add_argument("--input", required=True, help="path or glob of text files")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--small_word_min", type=int, default=1)
    parser.add_argument("--small_word_max", type=int, default=3)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("word_lengths").getOrCreate()
    run_word_lengths(spark, args.input, args.output, args.small_word_min, args.small_word_max)


def word_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both outputs of the word job: short words (1-3) and words at least the mean length."""
    return word_length_outputs(_counts(spark, data_dir))


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its line, position and length."""
    return text.tokenize_words(text_lines(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct word."""
    return _counts(spark, data_dir).select("word", "count")


def small_word_counts(spark: SparkSession, data_dir: str, lower: int = 4, upper: int | None = 5) -> DataFrame:
    """Occurrences of each word whose length lies within inclusive bounds."""
    return text.filter_by_length(_counts(spark, data_dir), lower, upper).select("word", "count")


def long_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word at least as long as the mean token length."""
    return text.at_least_mean_length(_counts(spark, data_dir)).select("word", "count", "mean_length")


def mean_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, total characters and mean token length."""
    return text.mean_length_of_counts(_counts(spark, data_dir))


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences and distinct words per token length."""
    return _counts(spark, data_dir).groupBy("length").agg(
        F.sum("count").cast("bigint").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")
    )


def word_count_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts rendered as the ``('word', n)`` lines the job writes."""
    counts = _counts(spark, data_dir)
    return counts.select("word", text.python_tuple_line(F.col("word"), F.col("count")).alias("line"))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts.

    Counts are exact (one map-side-combined shuffle of partial counts); the
    top ``k`` is taken with a per-partition bounded selection, so no task ever
    sorts the whole vocabulary.
    """
    top = _counts(spark, data_dir).orderBy(F.desc("count"), F.asc("word")).limit(int(k))
    ranked = Window.orderBy(F.desc("estimated_count"), F.asc("word"))
    return top.select("word", F.col("count").alias("estimated_count")).select(
        F.row_number().over(ranked).cast("bigint").alias("rank"), "word", "estimated_count"
    )


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token count and approximate distinct words (HyperLogLog++, 0.5% error)."""
    tokens = text.tokenize_words(text_lines(spark, data_dir), key=None)
    return tokens.agg(
        F.count(F.lit(1)).alias("tokens"), F.approx_count_distinct("word", 0.005).alias("distinct_words")
    )



# ---------------------------------------------------------------- SQL statements (DuckDB)
# DuckDB statements of what the reports above return, over the view ``text_lines``.

_TOKEN_CTE = r"""
WITH tokens AS (
    SELECT line_id, unnest(regexp_extract_all(value, '[\p{L}\p{N}_'']+')) AS word FROM text_lines
), counts AS (
    SELECT word, count(*)::BIGINT AS count, length(word)::BIGINT AS length FROM tokens GROUP BY word
)
"""

WORD_COUNTS_SQL = _TOKEN_CTE + "SELECT word, count FROM counts"

MEAN_WORD_LENGTH_SQL = _TOKEN_CTE + """
SELECT coalesce(sum(count), 0)::BIGINT AS tokens, coalesce(sum(count * length), 0)::BIGINT AS characters,
       CASE WHEN sum(count) > 0 THEN sum(count * length) / sum(count) END AS mean_length
FROM counts
"""

WORD_LENGTH_HISTOGRAM_SQL = _TOKEN_CTE + """
SELECT length, sum(count)::BIGINT AS tokens, count(*)::BIGINT AS distinct_words FROM counts GROUP BY length
"""

SMALL_WORD_COUNTS_SQL = _TOKEN_CTE + "SELECT word, count FROM counts WHERE length BETWEEN 4 AND 5"

LONG_WORD_COUNTS_SQL = _TOKEN_CTE + """
, m AS (SELECT sum(count * length) / sum(count) AS mean_length FROM counts)
SELECT word, count, mean_length FROM counts, m WHERE length >= mean_length
"""

WORD_LENGTH_JOB_SQL = _TOKEN_CTE + """
, m AS (SELECT sum(count * length) / sum(count) AS mean_length FROM counts)
SELECT 'small_words' AS output, word, count FROM counts WHERE length BETWEEN 1 AND 3
UNION ALL
SELECT 'larger_than_average_words', word, count FROM counts, m WHERE length >= mean_length
"""

WORD_COUNT_TEXT_LINES_SQL = _TOKEN_CTE + """
SELECT word, '(' || CASE WHEN contains(word, '''') THEN '"' || word || '"' ELSE '''' || word || '''' END
       || ', ' || count::VARCHAR || ')' AS line
FROM counts
"""


if __name__ == "__main__":
    main()
