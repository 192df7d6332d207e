"""Streaming jobs against batch results, restarts, and watermark replays against Spark's engine."""

import json
import uuid
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import pyrules
from rillet.operators import messages as message_ops
from rillet.plans import rides, scores, store_sales
from rillet.streaming import rides as ride_stream
from rillet.streaming import scores as score_stream
from rillet.streaming import transactions as txn_stream
from rillet.streaming.watermark import late_share, open_groups, replay_late_drop, watermarked_windows


def _root(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def _stage_in_order(df, topic, slices=4):
    """Write rows as ``slices`` files, one after another in publish-time order."""
    t = F.unix_micros("publish_time")
    bounds = df.agg(F.min(t).alias("lo"), (F.max(t) - F.min(t) + 1).alias("span")).first()
    sliced = df.withColumn("_s", F.floor((t - F.lit(bounds["lo"])) * slices / F.lit(bounds["span"])))
    for i in range(slices):
        sliced.where(F.col("_s") == i).drop("_s").coalesce(1).write.mode("append").parquet(topic)


def _halves(df):
    t = F.unix_micros("publish_time")
    mid = df.agg(((F.min(t) + F.max(t)) / 2).alias("m")).first()["m"]
    return df.where(t < F.lit(mid)), df.where(t >= F.lit(mid))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ride_stream_equals_batch_across_restart(spark, small_dir, tmp_path):
    root = _root(tmp_path)
    source = spark.read.parquet(f"{small_dir}/ride_messages.parquet")
    for part in _halves(source):
        _stage_in_order(part, f"{root}/in")
        for q in ride_stream.run_ride_summary(
            spark, f"{root}/in", f"{root}/topic", f"{root}/table", f"{root}/errors", f"{root}/ck",
            max_files_per_trigger=1,
        ):
            q.awaitTermination()
    cols = rides.SUMMARY_COLUMNS
    assert _rows(ride_stream.current_summary(spark, f"{root}/topic"), cols) == _rows(
        rides.ride_summary_job(spark, small_dir), cols
    )
    errors = spark.read.parquet(f"{root}/errors")
    assert errors.count() == errors.select("message_id").distinct().count()
    assert _rows(errors, ["message_id", "error"]) == _rows(rides.ride_dead_letters(spark, small_dir), ["message_id", "error"])
    table = spark.read.parquet(f"{root}/table")
    assert set(table.columns) >= {"window_start", "min_timestamp", "batch_id"}
    assert dict(table.dtypes)["min_timestamp"] == "timestamp_ntz"


def test_score_stream_equals_batch(spark, small_dir, tmp_path):
    root = _root(tmp_path)
    source = spark.read.parquet(f"{small_dir}/score_messages.parquet")
    for part in _halves(source):
        _stage_in_order(part, f"{root}/in")
        score_stream.run_player_scores(spark, f"{root}/in", f"{root}/topic", f"{root}/ck", 30, 20).awaitTermination()
    cols = scores.TOTAL_COLUMNS
    got = score_stream.current_totals(spark, f"{root}/topic").select(
        F.unix_micros("window_start").alias("window_start"), F.unix_micros("window_end").alias("window_end"), "player", "total"
    )
    want = scores.player_scores_job(spark, small_dir).select(
        F.unix_micros("window_start").alias("window_start"), F.unix_micros("window_end").alias("window_end"), "player", "total"
    )
    assert _rows(got, cols) == _rows(want, cols)
    payload = spark.read.parquet(f"{root}/topic").select(F.decode("value", "UTF-8")).first()[0]
    assert payload.startswith("[") and payload.endswith("]")


def test_transaction_ingest_restart_reads_each_file_once(spark, small_dir, tmp_path):
    root = _root(tmp_path)
    lines = spark.read.parquet(f"{small_dir}/txn_lines.parquet")
    half = F.pmod(F.xxhash64("file_name"), F.lit(2))
    for h in (0, 1, 1):
        if h == 0 or not (tmp_path / "second").exists():
            lines.where(half == h).repartition("file_name").write.mode("append").parquet(f"{root}/landing")
            if h == 1:
                (tmp_path / "second").mkdir()
        txn_stream.run_transaction_ingest(
            spark, f"{root}/landing", f"{root}/valid", f"{root}/errors", f"{root}/ck"
        ).awaitTermination()
    valid = spark.read.parquet(f"{root}/valid")
    assert valid.count() == valid.select("line_id").distinct().count()
    assert _rows(valid, ["line_id", "qty"]) == _rows(store_sales.valid_transactions(spark, small_dir), ["line_id", "qty"])
    assert spark.read.parquet(f"{root}/errors").count() == store_sales.transaction_dead_letters(spark, small_dir).count()


BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _score_messages(spark, rows):
    """Made-up score messages: (message_id, publish second, player, score, event second)."""
    data = [
        (mid, BASE + timedelta(seconds=pub), {}, f'{{"player": "{p}", "score": {s}, "timestamp": {int(BASE.timestamp()) + ev}}}'.encode())
        for mid, pub, p, s, ev in rows
    ]
    return spark.createDataFrame(data, "message_id long, publish_time timestamp, attributes map<string,string>, value binary")


def _simulate_late_drop(rows, size, slide, delay=0):
    """Brute-force statement of the rule: batches are publish minutes in order; the watermark
    before a batch is the largest earlier event second minus the delay; a score counts in a
    window when the window's end is later than that watermark."""
    totals = {}
    seen_max = None
    for minute in sorted({pub // 60 for _, pub, *_ in rows}):
        wm = None if seen_max is None else seen_max - delay
        batch = [r for r in rows if r[1] // 60 == minute]
        for _, _, player, score, ev in batch:
            start = (ev // slide) * slide
            while start > ev - size:
                if wm is None or start + size > wm:
                    totals[(start, player)] = totals.get((start, player), 0) + score
                start -= slide
        batch_max = max(ev for *_, ev in batch)
        seen_max = batch_max if seen_max is None else max(seen_max, batch_max)
    return totals


def test_late_drop_replay_matches_rule(spark):
    # One micro-batch per publish minute; some scores arrive after their windows closed.
    rows = [
        (1, 5, "ann", 10, 0), (2, 10, "bob", 1, 15), (3, 40, "ann", 5, 41),
        (4, 65, "ann", 7, 100), (5, 70, "bob", 2, 30), (6, 75, "cy", 3, 95),
        (7, 130, "ann", 4, 35), (8, 131, "bob", 6, 99), (9, 135, "cy", 8, 160),
        (10, 190, "ann", 9, 150), (11, 200, "bob", 1, 200), (12, 250, "cy", 2, 119),
        (13, 251, "dee", 5, -7),
    ]
    valid = message_ops.ingest_scores(_score_messages(spark, rows)).valid
    for delay in (0, 30):
        replayed = replay_late_drop(valid, "event_time", "publish_time", delay, 30, 20, ["player"], {"total": F.sum("score")})
        got = {
            (int(r["window_start"].replace(tzinfo=timezone.utc).timestamp() - BASE.timestamp()), r["player"]): r["total"]
            for r in replayed.collect()
        }
        assert got == _simulate_late_drop(rows, 30, 20, delay)


def test_watermarked_stream_drops_late_scores(spark, tmp_path):
    # Spark's engine filters late rows with the watermark of the batch before, so this
    # checks only what both agree on: an on-time score counts, a very late one does not.
    rows = [(1, 5, "ann", 10, 0), (2, 65, "bob", 1, 500), (3, 125, "cy", 1, 900), (4, 185, "ann", 4, 1)]
    msgs = _score_messages(spark, rows)
    root = _root(tmp_path)
    minute = F.floor(F.unix_micros("publish_time") / 60_000_000)
    for m in sorted({r[1] // 60 for r in rows}):
        msgs.where(minute == F.lit(int(BASE.timestamp()) // 60 + m)).coalesce(1).write.mode("append").parquet(f"{root}/in")
    _score_messages(spark, [(99, 100000, "zz", 0, 100000)]).coalesce(1).write.mode("append").parquet(f"{root}/in")
    out = []
    stream = spark.readStream.schema(msgs.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    agg = watermarked_windows(
        message_ops.ingest_scores(stream, dedupe=False).valid, "event_time", 0, 30, 20, ["player"], {"total": F.sum("score")}
    )
    q = (
        agg.writeStream.outputMode("append")
        .foreachBatch(lambda df, _: out.extend(df.collect()))
        .option("checkpointLocation", f"{root}/ck")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    ann = sorted(r["total"] for r in out if r["player"] == "ann")
    assert ann == [10, 10]


def test_ride_stream_late_drop_mode(spark, small_dir, tmp_path):
    root = _root(tmp_path)
    _stage_in_order(spark.read.parquet(f"{small_dir}/ride_messages.parquet"), f"{root}/in", slices=6)
    for q in ride_stream.run_ride_summary(
        spark, f"{root}/in", f"{root}/topic", f"{root}/table", f"{root}/errors", f"{root}/ck",
        max_files_per_trigger=1, late_delay_seconds=0,
    ):
        q.awaitTermination()
    published = spark.read.parquet(f"{root}/topic")
    dropped = ride_stream.current_summary(spark, f"{root}/topic")
    # Append mode: each window and status is published once, when it closes.
    assert published.count() == dropped.count()
    full = {(r["window_start"], r["ride_status"]): r["passenger_count"] for r in rides.ride_summary_job(spark, small_dir).collect()}
    for r in dropped.collect():
        assert r["passenger_count"] <= full[(r["window_start"], r["ride_status"])]


def test_compact_updates_keeps_latest_row(spark, tmp_path):
    from rillet.streaming.common import compact_updates

    log = spark.createDataFrame([("w1", 1, 0), ("w1", 5, 2), ("w2", 3, 1)], "k string, total long, batch_id long")
    target = str(tmp_path / uuid.uuid4().hex)
    compact_updates(log, ["k"], target)
    assert sorted(map(tuple, spark.read.parquet(target).collect())) == [("w1", 5), ("w2", 3)]


def test_late_drop_replay_matches_rule_across_hours(spark):
    import random

    rng = random.Random(7)
    rows = []
    for i in range(300):
        pub = rng.randrange(0, 5 * 3600)
        ev = pub - rng.choice([rng.randrange(0, 30), rng.randrange(0, 900), rng.randrange(0, 7200)])
        rows.append((i, pub, f"p{rng.randrange(4)}", rng.randrange(-5, 50), ev))
    valid = message_ops.ingest_scores(_score_messages(spark, rows)).valid
    for delay in (0, 45):
        replayed = replay_late_drop(valid, "event_time", "publish_time", delay, 30, 20, ["player"], {"total": F.sum("score")})
        got = {
            (int(r["window_start"].replace(tzinfo=timezone.utc).timestamp() - BASE.timestamp()), r["player"]): r["total"]
            for r in replayed.collect()
        }
        assert got == _simulate_late_drop(rows, 30, 20, delay)


@pytest.mark.parametrize("replay", [
    lambda rows: replay_late_drop(rows, "event_time", "publish_time", 0, 30, 20, ["player"], {"total": F.sum("score")}),
    lambda rows: late_share(rows, "event_time", "publish_time", [0], 30, 20, ["player"]),
    lambda rows: open_groups(rows, "event_time", "publish_time", 0, 30, 20, ["player"]),
], ids=["late_drop", "late_share", "open_groups"])
def test_replays_never_gather_their_rows_for_a_broadcast(spark, replay, tmp_path, capsys):
    # The few made-up rows pass for a small table, as those of a well compressed large file do.
    topic = _root(tmp_path)
    _score_messages(spark, [(1, 5, "ann", 10, 0), (2, 65, "bob", 1, 15)]).write.parquet(topic)
    replay(message_ops.ingest_scores(spark.read.parquet(topic)).valid).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [_batch" in line]
    assert "SortMergeJoin" in joins[-1]


@pytest.mark.parametrize("replay, scans", [
    (lambda rows: replay_late_drop(rows, "event_time", "publish_time", 0, 30, 20, ["player"], {"total": F.sum("score")}), 2),
    (lambda rows: late_share(rows, "event_time", "publish_time", [0], 30, 20, ["player"]), 2),
], ids=["late_drop", "late_share"])
def test_replays_parse_their_messages_no_more_than_needed(spark, replay, scans, tmp_path, capsys):
    topic = _root(tmp_path)
    _score_messages(spark, [(1, 5, "ann", 10, 0), (2, 65, "bob", 1, 15)]).write.parquet(topic)
    result = replay(message_ops.ingest_scores(spark.read.parquet(topic)).valid)
    result.collect()
    result.explain()
    assert capsys.readouterr().out.partition("== Initial Plan ==")[0].count("FileScan") == scans


def test_rows_without_arrival_time_only_move_the_watermark(spark):
    # Made-up scores. The first never arrived, so it counts nowhere, but the watermark starts from its time.
    at = lambda s: None if s is None else BASE + timedelta(seconds=s)
    rows = spark.createDataFrame(
        [("ann", 1, at(None), at(100)), ("ann", 2, at(65), at(5)), ("bob", 4, at(70), at(95)), (None, 8, at(130), at(119))],
        "player string, score long, publish_time timestamp, event_time timestamp",
    )
    totals = replay_late_drop(rows, "event_time", "publish_time", 0, 30, 30, ["player"], {"total": F.sum("score")})
    assert {(r["player"], r["total"]) for r in totals.collect()} == {("bob", 4), (None, 8)}
    shares = late_share(rows, "event_time", "publish_time", [0], 30, 30, ["player"])
    assert {(r["player"], r["messages"], r["dropped_all"]) for r in shares.collect()} == {("ann", 1, 1), ("bob", 1, 0), (None, 1, 0)}
    state = open_groups(rows, "event_time", "publish_time", 0, 30, 30, ["player"])
    assert [r["open_groups"] for r in state.orderBy("batch_start").collect()] == [1, 2]


def test_score_stream_late_drop_mode(spark, small_dir, tmp_path):
    root = _root(tmp_path)
    _stage_in_order(spark.read.parquet(f"{small_dir}/score_messages.parquet"), f"{root}/in", slices=6)
    score_stream.run_player_scores(
        spark, f"{root}/in", f"{root}/topic", f"{root}/ck", 30, 20, max_files_per_trigger=1, late_delay_seconds=0
    ).awaitTermination()
    published = spark.read.parquet(f"{root}/topic")
    current = score_stream.current_totals(spark, f"{root}/topic")
    assert published.count() == current.count()
    full = {
        (r["s"], r["player"]): r["total"]
        for r in scores.player_scores_job(spark, small_dir).select(F.unix_micros("window_start").alias("s"), "player", "total").collect()
    }
    for r in current.select(F.unix_micros("window_start").alias("s"), "player", "total").collect():
        assert (r["s"], r["player"]) in full


def test_late_drop_mode_releases_window_state(spark, tmp_path):
    # Made-up scores, then one far-future score that moves the watermark past every earlier window.
    root = _root(tmp_path)
    rows = [(i, 60 * i + 1, f"p{i % 3}", 1, 60 * i) for i in range(1, 6)]
    _score_messages(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/in")
    # Spark filters late rows with the watermark of the batch before, so one batch passes first.
    _score_messages(spark, [(98, 3000, "p0", 1, 310)]).coalesce(1).write.mode("append").parquet(f"{root}/in")
    _score_messages(spark, [(99, 4000, "late", 1, 5)]).coalesce(1).write.mode("append").parquet(f"{root}/in")
    _score_messages(spark, [(100, 5000, "zz", 0, 100000)]).coalesce(1).write.mode("append").parquet(f"{root}/in")
    q = score_stream.run_player_scores(
        spark, f"{root}/in", f"{root}/topic", f"{root}/ck", 30, 20, max_files_per_trigger=1, late_delay_seconds=0
    )
    q.awaitTermination()
    aggregation_state = [
        op["numRowsTotal"] for p in q.recentProgress for op in p["stateOperators"] if op["operatorName"] == "stateStoreSave"
    ]
    # Only the far-future score's two windows remain in the aggregation state.
    assert aggregation_state and aggregation_state[-1] <= 2
    players = {r["player"] for r in score_stream.current_totals(spark, f"{root}/topic").collect()}
    assert "late" not in players and {"p0", "p1", "p2"} <= players


def test_late_share_matches_rule(spark):
    import random

    from rillet.streaming.watermark import late_share

    rng = random.Random(5)
    rows = []
    for i in range(250):
        pub = rng.randrange(0, 3 * 3600)
        ev = pub - rng.choice([rng.randrange(0, 20), rng.randrange(0, 600), rng.randrange(0, 5000)])
        rows.append((i, pub, f"p{rng.randrange(3)}", 1, ev))
    valid = message_ops.ingest_scores(_score_messages(spark, rows)).valid
    delays = [0, 45, 600]
    got = {
        (r["player"], r["delay_seconds"]): (r["messages"], r["dropped_any"], r["dropped_all"])
        for r in late_share(valid, "event_time", "publish_time", delays, 30, 20, ["player"]).collect()
    }
    base = int(BASE.timestamp())
    expected = {}
    for delay in delays:
        for _, pub, player, _, ev in rows:
            batch = (base + pub) // 60
            earlier = [base + e for _, p, _, _, e in rows if (base + p) // 60 < batch]
            wm = max(earlier) - delay if earlier else None
            ends = [s // 1_000_000 + 30 for s in pyrules.sliding_starts((base + ev) * 1_000_000, 30, 20)]
            m, a, b = expected.get((player, delay), (0, 0, 0))
            dropped = [wm is not None and e <= wm for e in ends]
            expected[(player, delay)] = (m + 1, a + any(dropped), b + all(dropped))
    assert got == expected


def _deliver(messages, folder):
    messages.coalesce(1).write.mode("append").parquet(folder)


def test_messages_published_hours_behind_still_count_once(spark, tmp_path):
    """A valid and a malformed message come hours late, and one message is repeated after hours."""
    root = _root(tmp_path)
    schema = "message_id long, publish_time timestamp, attributes map<string,string>, value binary"

    def ride(message_id, hours, value=None):
        # Made-up payloads; "{]" is damaged on purpose.
        payload = value or json.dumps({"ride_status": "pickup", "passenger_count": message_id, "timestamp": f"t{message_id}"})
        return (message_id, BASE + timedelta(hours=hours), {"ts": "2024-01-01T00:00:10Z"}, payload.encode())

    for rows in ([ride(1, 9)], [ride(2, 10), ride(3, 10, "{]")], [ride(4, 0), ride(5, 1, "{]"), ride(1, 20)]):
        _deliver(spark.createDataFrame(rows, schema), f"{root}/in")
        for q in ride_stream.run_ride_summary(spark, f"{root}/in", f"{root}/topic", f"{root}/table", f"{root}/errors", f"{root}/ck"):
            q.awaitTermination()
    assert {r["passenger_count"] for r in ride_stream.current_summary(spark, f"{root}/topic").collect()} == {1 + 2 + 4}
    assert sorted(r["message_id"] for r in spark.read.parquet(f"{root}/errors").collect()) == [3, 5]


def test_late_drop_mode_keeps_a_late_score_in_its_open_window(spark, tmp_path):
    # Windows last 30 s and start every 20 s: second 95 lies in [80, 110) alone, second 85 in [60, 90) and [80, 110).
    root = _root(tmp_path)
    for number, (player, second) in enumerate([("zoe", 101), ("zoe", 102), ("uma", 95), ("uma", 85), ("zoe", 9000), ("zoe", 9001)]):
        _deliver(_score_messages(spark, [(number, 0, player, 1, second)]), f"{root}/in")
    score_stream.run_player_scores(
        spark, f"{root}/in", f"{root}/topic", f"{root}/ck", 30, 20, max_files_per_trigger=1, late_delay_seconds=0
    ).awaitTermination()
    totals = {
        (int(r["window_start"].replace(tzinfo=timezone.utc).timestamp() - BASE.timestamp()), r["player"]): r["total"]
        for r in score_stream.current_totals(spark, f"{root}/topic").collect()
    }
    assert totals[80, "uma"] == 2 and (60, "uma") not in totals


def _made_up_message(spark, player, score):
    value = F.encode(F.lit(json.dumps({"player": player, "score": score, "timestamp": 1_772_000_000})), "UTF-8")
    return spark.range(1).select(F.lit(score).cast("bigint").alias("message_id"), F.current_timestamp().alias("publish_time"), F.create_map().cast("map<string,string>").alias("attributes"), value.alias("value"))


def test_jobs_that_share_a_topic_keep_each_others_messages(spark, tmp_path):
    root = _root(tmp_path)
    # Two jobs with inputs of their own, then the first again with a new checkpoint.
    for player, folder, checkpoint in (("ida", "a", "ck1"), ("olav", "b", "ck2"), ("ida", "a", "ck3")):
        if checkpoint != "ck3":
            _made_up_message(spark, player, 7).write.mode("append").parquet(f"{root}/{folder}")
        score_stream.run_player_scores(spark, f"{root}/{folder}", f"{root}/topic", f"{root}/{checkpoint}", 30, 30).awaitTermination()
    topic = spark.read.parquet(f"{root}/topic")
    assert sorted(r[0] for r in topic.select(F.decode("value", "UTF-8")).collect()) == ['["ida",7]', '["ida",7]', '["olav",7]']
    assert topic.select("message_id").distinct().count() == 3
    assert {(r.player, r.total) for r in score_stream.current_totals(spark, f"{root}/topic").collect()} == {("ida", 7), ("olav", 7)}


def test_late_drop_mode_forgets_message_ids(spark, tmp_path):
    root = _root(tmp_path)
    rows = [(i, i, "ida", 1, 40 * i) for i in range(12)]
    for row in rows:
        _score_messages(spark, [row]).coalesce(1).write.mode("append").parquet(f"{root}/in")
    query = score_stream.run_player_scores(spark, f"{root}/in", f"{root}/topic", f"{root}/ck", 30, 20, max_files_per_trigger=1, late_delay_seconds=0)
    query.awaitTermination()
    ids, windows = ([p["stateOperators"][i]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]] for i in (1, 0))
    assert max(ids[-3:]) <= 4 and max(windows[-3:]) <= 4
