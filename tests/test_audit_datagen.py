"""Output diffs, row counts and the synthetic data generators."""

from collections import Counter

from pyspark.sql import functions as F

from rillet.operators import audit, datagen, messages
from rillet.operators.transactions import ingest_transactions


def test_diff_outputs_is_a_bag_difference(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k long, v string")
    right = spark.createDataFrame([(1, "a"), (2, None), (2, None), (4, "d")], "k long, v string")
    got = {(r["side"], r["k"], r["v"], r["copies"]) for r in audit.diff_outputs(left, right).collect()}
    lc, rc = Counter(map(tuple, left.collect())), Counter(map(tuple, right.collect()))
    expected = set()
    for row in set(lc) | set(rc):
        if lc[row] != rc[row]:
            expected.add(("only_left" if lc[row] > rc[row] else "only_right", *row, abs(lc[row] - rc[row])))
    assert got == expected
    assert audit.diff_outputs(left, left).count() == 0


def test_output_row_counts(spark):
    counts = audit.output_row_counts({"a": spark.range(3), "b": spark.range(0)})
    assert {r["output"]: r["row_count"] for r in counts.collect()} == {"a": 3, "b": 0}


def test_generated_transactions_are_valid_and_stable(spark):
    one = datagen.generate_transactions(spark, 500, 1, seed=7)
    four = datagen.generate_transactions(spark, 125, 4, seed=7)
    assert sorted(r[0] for r in one.collect()) == sorted(r[0] for r in four.collect())
    lines = one.withColumn("line_id", F.monotonically_increasing_id())
    routed = ingest_transactions(lines)
    assert routed.errors.count() == 0
    stats = routed.valid.agg(
        F.min("qty"), F.max("qty"), F.count_distinct("store_id"), F.count_distinct("product_name"),
        F.min(F.col("amount") / F.col("qty")), F.max(F.col("amount") / F.col("qty")),
    ).first()
    assert 1 <= stats[0] and stats[1] <= 90 and stats[2] <= 21 and stats[3] <= 5
    assert 2 <= stats[4] and stats[5] <= 100


def test_generated_rides_pass_validation(spark):
    rides = datagen.generate_rides(spark, 100, 2, seed=3)
    msgs = rides.select(
        F.monotonically_increasing_id().alias("message_id"),
        F.current_timestamp().alias("publish_time"),
        F.create_map(F.lit("ts"), F.lit("2026-03-01T00:00:00Z")).alias("attributes"),
        F.encode("value", "UTF-8").alias("value"),
    )
    routed = messages.ingest_rides(msgs)
    assert routed.errors.count() == 0 and routed.valid.count() == 200
    assert {r[0] for r in routed.valid.select("ride_status").distinct().collect()} <= set(datagen.RIDE_STATUSES)


def test_fingerprint_tells_null_from_empty_text(spark):
    prints = {audit.table_fingerprint(spark.createDataFrame([(v,)], "v string")).first()["fingerprint"] for v in (None, "", "=")}
    assert len(prints) == 3
