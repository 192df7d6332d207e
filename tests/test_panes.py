"""On-time and late panes of a live stream, against a plain statement of the rule."""

import json
import uuid
from datetime import datetime, timezone

from rillet.streaming.panes import read_panes, run_late_panes

BASE = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _deliver(spark, folder, first_id, scores):
    """One file of made-up score messages: (event second, player, score)."""
    rows = [
        (first_id + i, BASE, {}, json.dumps({"player": p, "score": s, "timestamp": int(BASE.timestamp()) + t}).encode())
        for i, (t, p, s) in enumerate(scores)
    ]
    spark.createDataFrame(rows, "message_id long, publish_time timestamp, attributes map<string,string>, value binary").coalesce(1).write.mode("append").parquet(folder)


def test_on_time_late_expired_and_far_scores(spark, tmp_path):
    root = str(tmp_path / uuid.uuid4().hex)
    far = int(datetime(2600, 1, 1, tzinfo=timezone.utc).timestamp() - BASE.timestamp())
    steps = [
        [(2, "ida", 5), (8, "ida", 6), (4, "olav", 1)],
        [(14, "olav", 2)],  # closes window 0
        [(3, "ida", 7), (9, "kari", 4), (far, "ida", 100)],  # late, but within 10 seconds of its end
        [(33, "ida", 8)],  # closes windows 10 and ends the lateness of window 0
        [(1, "ida", 9)],  # too late
        [(95, "ida", 1)],
    ]
    for number, step in enumerate(steps):
        _deliver(spark, f"{root}/in", 100 * number, step)
        for query in run_late_panes(spark, f"{root}/in", f"{root}/panes", f"{root}/errors", f"{root}/ck"):
            query.awaitTermination()
    start = lambda r: int(r["window_start"].replace(tzinfo=timezone.utc).timestamp() - BASE.timestamp())
    got = {(start(r), r["player"], r["pane_index"]): (r["timing"], r["scores"], r["total"]) for r in read_panes(spark.read.parquet(f"{root}/panes")).collect()}
    assert got == {
        (0, "ida", 0): ("ON_TIME", 2, 11), (0, "olav", 0): ("ON_TIME", 1, 1),
        (0, "ida", 1): ("LATE", 3, 18), (0, "kari", 0): ("LATE", 1, 4),
        (10, "olav", 0): ("ON_TIME", 1, 2), (30, "ida", 0): ("ON_TIME", 1, 8),
    }
    errors = spark.read.parquet(f"{root}/errors").collect()
    assert [(r["message_id"], r["error"]) for r in errors] == [(202, "event time out of range")]


def test_scores_around_1970_are_windowed_like_any_other(spark, tmp_path):
    root = str(tmp_path / uuid.uuid4().hex)
    from_1970 = lambda second: second - int(BASE.timestamp())
    steps = [[(from_1970(s), "ida", 1) for s in (-100, 0, 5)], [(from_1970(25), "ida", 1)], [(from_1970(-99), "ida", 1), (from_1970(60), "ida", 1)], [(from_1970(100), "ida", 1)]]
    for number, step in enumerate(steps):
        _deliver(spark, f"{root}/in", 100 * number, step)
        for query in run_late_panes(spark, f"{root}/in", f"{root}/panes", f"{root}/errors", f"{root}/ck"):
            query.awaitTermination()
    panes = read_panes(spark.read.parquet(f"{root}/panes")).selectExpr("unix_seconds(window_start)", "pane_index", "timing", "scores").collect()
    assert {tuple(p) for p in panes} == {(-100, 0, "ON_TIME", 1), (0, 0, "ON_TIME", 2), (20, 0, "ON_TIME", 1), (60, 0, "ON_TIME", 1)}
