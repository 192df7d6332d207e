"""Word counts, cold days and number routing."""

from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

import pyrules
from rillet.operators import routing, text
from rillet.plans import numbers, weather, words


def test_tokens_and_length_outputs(spark):
    # Made-up text lines with a curly apostrophe, a hyphen and accents.
    lines = spark.createDataFrame([(1, "It's a dog’s well-kept café"), (2, "a Dog, a dog"), (3, "")], "line_id long, value string")
    tokens = text.tokenize_words(lines)
    assert tokens.count() == 11
    counts = text.word_counts(tokens)
    outputs = {(r["output"], r["word"]): r["count"] for r in words.word_length_outputs(counts).collect()}
    small = {w: c for (o, w), c in outputs.items() if o == "small_words"}
    large = {w: c for (o, w), c in outputs.items() if o == "larger_than_average_words"}
    assert small == {"a": 3, "dog": 2, "Dog": 1, "s": 1}
    assert large == {"dog": 2, "Dog": 1, "It's": 1, "well": 1, "kept": 1, "café": 1}


def test_mean_equal_length_is_kept(spark):
    lines = spark.createDataFrame([(1, "ab cd")], "line_id long, value string")
    counts = text.word_counts(text.tokenize_words(lines))
    assert {r["word"] for r in text.at_least_mean_length(counts).collect()} == {"ab", "cd"}


def test_word_counts_match_python(spark, odd_dir):
    pdf = pd.read_parquet(f"{odd_dir}/text_lines.parquet")
    expected = Counter(w for v in pdf.value for w in pyrules.words(v))
    got = {r["word"]: r["count"] for r in words.word_counts(spark, odd_dir).collect()}
    assert got == dict(expected)
    mean = words.mean_word_length(spark, odd_dir).first()
    assert mean["tokens"] == sum(expected.values())
    assert mean["characters"] == sum(len(w) * c for w, c in expected.items())
    top = words.approx_top_words(spark, odd_dir).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    ranked = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[: len(top)]
    assert [(r["word"], r["estimated_count"]) for r in top] == ranked
    approx = words.approx_distinct_words(spark, odd_dir).first()
    assert abs(approx["distinct_words"] - len(expected)) <= 0.02 * len(expected)


def test_tuple_lines(spark):
    df = spark.createDataFrame([("harbour", 3), ("It's", 1)], "word string, count long")
    got = [r[0] for r in df.select(text.python_tuple_line(F.col("word"), F.col("count"))).collect()]
    assert got == [str(("harbour", 3)), str(("It's", 1))]


def test_cold_days_compare_with_the_mean_of_every_month(spark):
    # The mean is 20: the sentinel counts, the null does not.
    rows = [(2020, 6, 1, -30.0), (2020, 6, 2, 20.0), (2020, 6, 2, 19.5), (2020, 6, 2, 19.5), (2021, 12, 9, 71.0), (2021, 12, 9, None)]
    df = spark.createDataFrame(rows, "year long, month long, day long, mean_temp double")
    cold = lambda month: sorted(tuple(r) for r in weather.cold_days(df, month).collect())
    assert cold(6) == [(2020, 6, 1, -30.0), (2020, 6, 2, 19.5), (2020, 6, 2, 19.5)]
    assert cold(12) == [] and cold(1) == []
    assert weather.cold_days(df.where("mean_temp IS NULL"), 12).count() == 0


def test_cold_day_counts_agree_with_job(spark, odd_dir):
    counts = {r["month"]: r["cold_days"] for r in weather.cold_day_counts_by_month(spark, odd_dir).collect()}
    for month in (1, 7):
        assert weather.cold_days_job(spark, odd_dir, month).count() == counts.get(month, 0)


def test_parity_and_divisibility_follow_integer_rules(spark):
    numbers_in = [0, 1, 2, 35, 70, 71, 10**12, 10**12 + 1]
    df = spark.createDataFrame([(i, str(n)) for i, n in enumerate(numbers_in)], "value_id long, value string")
    hits = lambda frame: {r["number"] for r in frame.collect() if r["output"] == "divisible_by"}
    assert hits(routing.route_parity(df)) == {n for n in numbers_in if n % 2 == 0}
    for divisor in (1, 5, 7, 11):
        assert hits(routing.route_divisible(df, divisor)) == {n for n in numbers_in if n % divisor == 0}


def test_values_that_are_no_numbers_carry_the_reason(spark):
    df = spark.createDataFrame([(0, "forty"), (1, None), (2, "6")], "value_id long, value string")
    reason = lambda divisor: {r["payload"]: r["error"] for r in routing.route_divisible(df, divisor).collect() if r["output"] == "error"}
    text, nothing = "not all arguments converted during string formatting", "unsupported operand type(s) for %: 'NoneType' and 'int'"
    assert reason(3) == {"forty": text, None: nothing}
    assert reason(0)["6"] == "integer modulo by zero"


def test_route_tables_cover_rows(spark, odd_dir):
    assert numbers.route_divisible(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/number_values.parquet").count()


def test_length_filter_without_upper_bound(spark):
    # Made-up text line.
    lines = spark.createDataFrame([(1, "a bb ccc dddd eeeee")], "line_id long, value string")
    counts = text.word_counts(text.tokenize_words(lines))
    assert sorted(r["word"] for r in text.filter_by_length(counts, 3).collect()) == ["ccc", "dddd", "eeeee"]
    assert sorted(r["word"] for r in text.filter_by_length(counts, 2, 3).collect()) == ["bb", "ccc"]
