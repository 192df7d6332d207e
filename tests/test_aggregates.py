"""Keyed and global aggregates on small hand-built inputs."""

import re

from pyspark.sql import functions as F

from rillet.operators import aggregates


def test_keyed_aggregates_treat_nulls_and_case_as_given(spark):
    rows = [("Oslo", 4), ("Oslo", None), ("oslo", -9), (None, 7), (None, 8), ("", 0)]
    df = spark.createDataFrame(rows, "town string, snow long")
    counted = {r["town"]: r["count"] for r in aggregates.count_by_key(df, "town").collect()}
    assert counted == {"Oslo": 2, "oslo": 1, None: 2, "": 1}
    means = {r["town"]: (r["mean"], r["n"]) for r in aggregates.mean_by_key(df, "town", "snow", "mean", "n").collect()}
    assert means == {"Oslo": (4.0, 1), "oslo": (-9.0, 1), None: (7.5, 2), "": (0.0, 1)}


def test_a_sum_beyond_64_bits_is_null_and_spares_the_other_groups(spark):
    most = 2**63 - 1
    df = spark.createDataFrame([("a", most), ("a", 1), ("b", most), ("b", -1)], "k string, v long")
    assert {r["k"]: r["total"] for r in aggregates.sum_by_key(df, "k", "v").collect()} == {"a": None, "b": most - 1}


def test_global_mean_of_nothing_is_null(spark):
    empty = spark.createDataFrame([], "value double")
    assert aggregates.global_mean(empty, "value").first()["mean"] is None
    some = spark.createDataFrame([(1.0,), (None,), (3.0,)], "value double")
    assert aggregates.global_mean(some, "value").first()["mean"] == 2.0


def test_with_scalar_binds_once(spark):
    df = spark.range(5).select(F.col("id").cast("double").alias("v"))
    out = aggregates.with_scalar(df, aggregates.mean_value(df, "v"), "m").where(F.col("v") > F.col("m"))
    assert sorted(r["v"] for r in out.collect()) == [3.0, 4.0]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert len(set(re.findall(r"subquery#(\d+)", plan))) == 1
