"""Batch jobs end to end: files in, tables and text files out."""

import uuid

from rillet.plans import store_sales, weather, words


def _write_lines(tmp_path, name, lines):
    folder = tmp_path / uuid.uuid4().hex / name
    folder.mkdir(parents=True)
    (folder / "part-0.txt").write_bytes(("\n".join(lines) + "\n").encode())
    return str(folder)


def test_store_sales_job_appends_to_both_tables(spark, tmp_path):
    # Made-up lines; a carriage return inside a line does not end it.
    src = _write_lines(tmp_path, "in", ["2025-01-02 03:04:05,t,pier,rope\rknot,3,7.5", "2025-01-02 03:04:05,t,pier", ""])
    out, err = str(tmp_path / "stores"), str(tmp_path / "errors")
    for runs in (1, 2):
        store_sales.run_store_sales(spark, f"{src}/*.txt", out, err)
        stores = spark.read.parquet(out).collect()
        assert [(r["store_id"], r["sales"], r["products"][0]["product_name"]) for r in stores] == [("pier", 7.5, "rope\rknot")] * runs
        assert spark.read.parquet(err).count() == 2 * runs


def test_cold_days_job_replaces_its_table(spark, tmp_path):
    src, out = str(tmp_path / "readings"), str(tmp_path / "cold")
    rows = [(1999, 11, d, float(t)) for d, t in enumerate((40, 12, 55, 12), 1)]
    spark.createDataFrame(rows, "year int, month int, day int, mean_temp float").write.parquet(src)
    weather.run_cold_days(spark, src, out, 11)
    assert sorted(r["day"] for r in spark.read.parquet(out).collect()) == [2, 4]
    weather.run_cold_days(spark, src, out, 10)
    replaced = spark.read.parquet(out)
    assert replaced.count() == 0
    assert replaced.dtypes == [("year", "bigint"), ("month", "bigint"), ("day", "bigint"), ("mean_temp", "double")]


def test_word_length_job_writes_tuple_lines(spark, tmp_path):
    # Made-up text lines.
    src = _write_lines(tmp_path, "text", ["It's a dog’s well-kept café", "a Dog, a dog"])
    out = str(tmp_path / "words")
    words.run_word_lengths(spark, f"{src}/*.txt", out)
    small = sorted(r[0] for r in spark.read.text(f"{out}/small_words").collect())
    large = sorted(r[0] for r in spark.read.text(f"{out}/larger_than_average_words").collect())
    assert small == sorted(["('a', 3)", "('dog', 2)", "('Dog', 1)", "('s', 1)"])
    assert "(\"It's\", 1)" in large and "('café', 1)" in large
