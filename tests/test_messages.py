"""Ride and score message validation against brute-force Python."""

import json
from datetime import datetime, timezone

import pandas as pd
import pytest

import pyrules
from rillet.operators import messages
from rillet.plans import rides, scores, taxis

MESSAGE_SCHEMA = "message_id long, publish_time timestamp, attributes map<string,string>, value binary"
T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)

# Made-up ride payloads, one per validation rule.
RIDE_PAYLOADS = [
    (b'{"ride_status": "enroute", "timestamp": "2026-03-01T00:00:01-04:00", "passenger_count": 2}', None),
    (b'{"ride_status": "enroute", "timestamp": "t", "passenger_count": 2,}', "malformed JSON"),
    (b'{"ride_status": "enroute", "passenger_count": 2}', "'timestamp'"),
    (b"{}", "'timestamp'"),
    (b'{"timestamp": "t", "ride_status": "x"}', "'passenger_count'"),
    (b'{"timestamp": "t", "passenger_count": 1}', "'ride_status'"),
    (b"{'timestamp': 't', 'passenger_count': 1, 'ride_status': 'x'}", "malformed JSON"),
    (b'{"timestamp": "t", "passenger_count": 1, "ride_status": "x"} trailing', "malformed JSON"),
    (b'{"timestamp": "t", "passenger_count": 1, "ride_status": "x"}]', "malformed JSON"),
    (b'{"timestamp": "t", "passenger_count": 1, "ride_status": "x"},"y":1', "malformed JSON"),
    (b'\xff{"timestamp": "t", "passenger_count": 1, "ride_status": "x"}', "malformed JSON"),
    (b'{"timestamp": "t", "passenger_count": null, "ride_status": "x"}', "invalid value for 'passenger_count'"),
    (b'{"timestamp": "t", "passenger_count": "3", "ride_status": "x"}', "invalid value for 'passenger_count'"),
    (b'{"timestamp": "t", "passenger_count": 1.5, "ride_status": "x"}', "invalid value for 'passenger_count'"),
    (b'{"timestamp": "t", "passenger_count": 3.0, "ride_status": "x"}', "invalid value for 'passenger_count'"),
    (b'{"timestamp": "t", "passenger_count": 1e2, "ride_status": "x"}', "invalid value for 'passenger_count'"),
    (b'{"timestamp": "t", "passenger_count": 99999999999999999999, "ride_status": "x"}', "invalid value for 'passenger_count'"),
    (b'{"timestamp": 5, "passenger_count": 1, "ride_status": "x"}', "invalid value for 'timestamp'"),
    (b'{"timestamp": "t", "passenger_count": 1, "ride_status": null}', "invalid value for 'ride_status'"),
    (b'{"timestamp": "t", "passenger_count": NaN, "ride_status": "x"}', "malformed JSON"),
    (b'{"timestamp": "t", "timestamp": "u", "passenger_count": 1, "ride_status": "x"}', "malformed JSON"),
    (b"[1, 2]", "malformed JSON"),
    (b"", "malformed JSON"),
    (b"null", "malformed JSON"),
    (b'  {"timestamp": "t", "passenger_count": -0, "ride_status": " PICKUP "}  ', None),
]


def _messages(spark, payloads, attrs):
    rows = [(i, T0, attrs[i % len(attrs)], p) for i, (p, _) in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_ride_rules(spark):
    df = _messages(spark, RIDE_PAYLOADS, [{"ts": "2026-03-01T00:00:01Z"}])
    routed = messages.ingest_rides(df)
    got = {r["message_id"]: None for r in routed.valid.collect()}
    got.update({r["message_id"]: r["error"] for r in routed.errors.collect()})
    assert got == {i: e for i, (_, e) in enumerate(RIDE_PAYLOADS)}
    assert got == {i: pyrules.ride_error(p, {"ts": "2026-03-01T00:00:01Z"}) for i, (p, _) in enumerate(RIDE_PAYLOADS)}


def test_ride_ts_attribute(spark):
    ok = RIDE_PAYLOADS[0][0]
    attrs = [{"ts": "1772323596000"}, {"origin": "x"}, {"ts": "soon"}, {"ts": "2026-03-01T00:00:01.5+01:00"}]
    df = _messages(spark, [(ok, None)] * 4, attrs)
    routed = messages.ingest_rides(df)
    errors = {r["message_id"]: r["error"] for r in routed.errors.collect()}
    assert errors == {1: "invalid ts attribute", 2: "invalid ts attribute"}
    times = {r["message_id"]: r["event_time"] for r in routed.valid.collect()}
    assert times[0] == datetime(2026, 3, 1, 0, 6, 36)
    assert times[3] == datetime(2026, 2, 28, 23, 0, 1, 500000)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_ride_table_matches_python(spark, data_root, name):
    d = str(data_root / name)
    pdf = pd.read_parquet(f"{d}/ride_messages.parquet").drop_duplicates("message_id")
    expected = {
        r.message_id: pyrules.ride_error(bytes(r.value), dict(r.attributes) if r.attributes is not None else None)
        for r in pdf.itertuples()
    }
    got = {r["message_id"]: None for r in rides.valid_rides(spark, d).collect()}
    dead = rides.ride_dead_letters(spark, d).collect()
    got.update({r["message_id"]: r["error"] for r in dead})
    assert got == expected
    payloads = {r.message_id: bytes(r.value).decode("utf-8", "replace") for r in pdf.itertuples()}
    assert all(r["payload"] == payloads[r["message_id"]] for r in dead)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_score_table_matches_python(spark, data_root, name):
    d = str(data_root / name)
    pdf = pd.read_parquet(f"{d}/score_messages.parquet").drop_duplicates("message_id")
    expected = {r.message_id: pyrules.score_error(bytes(r.value)) for r in pdf.itertuples()}
    # Payload times in milliseconds read as seconds lie beyond Python's datetime range.
    valid = scores.valid_scores(spark, d).drop("event_time").collect()
    got = {r["message_id"]: None for r in valid}
    got.update({r["message_id"]: r["error"] for r in scores.score_dead_letters(spark, d).collect()})
    assert got == expected
    objs = {r.message_id: json.loads(bytes(r.value)) for r in pdf.itertuples() if expected[r.message_id] is None}
    for r in valid:
        o = objs[r["message_id"]]
        assert (r["player"], r["score"]) == (o["player"], o["score"])


def test_event_times_cover_every_message(spark, odd_dir):
    times = rides.ride_event_times(spark, odd_dir)
    forms = {r["ts_form"] for r in times.collect()}
    assert forms <= {"millis", "rfc3339", "missing", "invalid"}
    assert times.count() == times.select("message_id").distinct().count()
    assert times.where("(event_time is null) != (ts_form in ('missing', 'invalid'))").count() == 0


def test_score_dead_letter_reasons_sum_to_dead_letters(spark, odd_dir):
    reasons = scores.score_dead_letter_reasons(spark, odd_dir).collect()
    assert sum(r["messages"] for r in reasons) == scores.score_dead_letters(spark, odd_dir).count()


def test_ride_output_row_counts_agree(spark, odd_dir):
    counts = {r["output"]: r["row_count"] for r in rides.ride_output_row_counts(spark, odd_dir).collect()}
    assert counts == {
        "summary_table": rides.ride_summary_job(spark, odd_dir).count(),
        "error_table": rides.ride_dead_letters(spark, odd_dir).count(),
    }


@pytest.mark.parametrize("report", [taxis.impossible_ride_messages, rides.ride_late_drop_summary])
def test_parsed_rides_are_not_taken_for_a_small_table(spark, data_root, report, capsys):
    table = data_root / "sf0.01" / "ride_messages.parquet"
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(table.stat().st_size // 20))
    try:
        report(spark, str(table.parent)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_only_the_fields_asked_for_are_read_from_strict_payloads(spark, capsys):
    # Made-up payloads, some with text behind the object.
    ok = b'{"timestamp": "t", "passenger_count": 1, "ride_status": "x", "stops": [[1], {"a": "]"}]}'
    payloads = [(ok, None), (ok + b" \n", None), (ok + b"]", "malformed JSON"), (ok + b"], [{}", "malformed JSON"), (ok + b"}", "malformed JSON"),
                (ok + b", {}", "malformed JSON"), (b"\x0b" + ok, "malformed JSON"), (b"[" + ok + b"]", "malformed JSON")]
    tagged = messages.tag_rides(_messages(spark, payloads, [{"ts": "1772323596000"}]))
    assert {r["message_id"]: r["error"] for r in tagged.collect()} == {i: e for i, (_, e) in enumerate(payloads)}
    tagged.select("latitude").explain()
    plan = capsys.readouterr().out
    assert "$[0].latitude" in plan and "$[0].longitude" not in plan
