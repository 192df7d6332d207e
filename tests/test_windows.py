"""Event-time windows: tumbling lists, sliding sums, sliding ride summaries."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import pyrules
from rillet.operators import windows

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _at(seconds):
    return BASE + timedelta(seconds=seconds)


def _seconds(value):
    return int(value.replace(tzinfo=timezone.utc).timestamp() - BASE.timestamp())


def test_tumbling_lists_are_ordered_half_open_and_keep_repeats(spark):
    rows = [("late", 14.999999), ("edge", 15), ("early", -0.5), ("twice", 7), ("twice", 7), ("first", 0)]
    df = spark.createDataFrame([(v, _at(t)) for v, t in rows], "value string, event_time timestamp").repartition(3)
    out = windows.tumbling_collect(df, "event_time", 15, F.col("value"), [F.col("event_time"), F.col("value")])
    assert {_seconds(r["window_start"]): r["elements"] for r in out.collect()} == {
        -15: ["early"], 0: ["first", "twice", "twice", "late"], 15: ["edge"],
    }


def test_sliding_sum_counts_a_score_in_every_window_that_holds_it(spark):
    rng = random.Random(8)
    rows = [(rng.choice("xyz"), rng.randrange(-40, 90), rng.randrange(-200, 400)) for _ in range(120)]
    df = spark.createDataFrame([(p, s, _at(t)) for p, s, t in rows], "player string, score long, event_time timestamp")
    for size, slide in ((50, 20), (45, 45), (7, 3)):
        expected = defaultdict(int)
        for player, score, t in rows:
            for start in pyrules.sliding_starts((int(BASE.timestamp()) + t) * 1_000_000, size, slide):
                expected[start // 1_000_000 - int(BASE.timestamp()), player] += score
        out = windows.sliding_sum(df, "event_time", "player", "score", size, slide).collect()
        assert {(_seconds(r["window_start"]), r["player"]): r["total"] for r in out} == expected


def test_ride_summary_keeps_statuses_and_time_texts_as_written(spark):
    rows = [(31, "dropoff", "2026-03-02T9:00:00", 0), (59, "dropoff", "2026-03-02T10:00:00-04:00", 6), (60, "Dropoff", "z", 2), (60, "dropoff", "a", 1)]
    df = spark.createDataFrame([(_at(t), s, x, n) for t, s, x, n in rows], "event_time timestamp, ride_status string, timestamp string, passenger_count long")
    got = {
        (_seconds(r["window_start"]), r["ride_status"]): (r["passenger_count"], r["min_timestamp"], r["max_timestamp"])
        for r in windows.sliding_ride_summary(df).collect()
    }
    first, second = "2026-03-02T10:00:00-04:00", "2026-03-02T9:00:00"
    assert got == {
        (0, "dropoff"): (6, first, second), (30, "dropoff"): (7, first, "a"),
        (30, "Dropoff"): (2, "z", "z"), (60, "Dropoff"): (2, "z", "z"), (60, "dropoff"): (1, "a", "a"),
    }


def test_slide_longer_than_window_is_refused():
    with pytest.raises(ValueError):
        windows.window_column("event_time", 10, 20)


def test_tumbling_lists_split_by_key(spark):
    df = spark.createDataFrame(
        [("a", "p", _at(0)), ("b", "q", _at(1)), ("c", "p", _at(2))], "value string, who string, event_time timestamp"
    )
    out = windows.tumbling_collect(df, "event_time", 4, F.col("value"), [F.col("event_time")], by=["who"])
    assert {r["who"]: r["elements"] for r in out.collect()} == {"p": ["a", "c"], "q": ["b"]}
