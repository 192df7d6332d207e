"""Windowed ride and score reports against plain-Python recomputations from the raw tables."""

import json
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

import pyrules
from rillet.plans import rides, scores

DATASETS = ["odd", "sf0.001"]


def _us(col):
    return F.unix_micros(col)


@pytest.fixture(scope="module")
def ride_rows(data_root):
    return {name: pyrules.valid_rides(pd.read_parquet(data_root / name / "ride_messages.parquet")) for name in DATASETS}


@pytest.mark.parametrize("name", DATASETS)
def test_sliding_ride_summary(spark, data_root, ride_rows, name):
    expected = {}
    for _, t, _, status, ts, pc, _ in ride_rows[name]:
        for start in pyrules.sliding_starts(t, 60, 30):
            k = (start, status)
            p, lo, hi = expected.get(k, (0, ts, ts))
            expected[k] = (p + pc, min(lo, ts), max(hi, ts))
    df = rides.ride_summary_job(spark, str(data_root / name))
    got = {
        (r["s"], r["ride_status"]): (r["passenger_count"], r["min_timestamp"], r["max_timestamp"])
        for r in df.select(_us("window_start").alias("s"), "*").collect()
    }
    assert got == expected


@pytest.mark.parametrize("name", DATASETS)
def test_hourly_passengers_and_lists(spark, data_root, ride_rows, name):
    hour = 3_600_000_000
    expected = defaultdict(lambda: [0, 0, set()])
    lists = defaultdict(list)
    for _, t, rid, status, _, pc, _ in ride_rows[name]:
        e = expected[((t // hour) * hour, status)]
        e[0] += pc
        e[1] += 1
        if rid is not None:
            e[2].add(rid)
            lists[(t // 60_000_000) * 60_000_000].append((t, rid))
    d = str(data_root / name)
    got = {
        (r["s"], r["ride_status"]): (r["passengers"], r["messages"], r["rides"])
        for r in rides.ride_hourly_passengers(spark, d).select(_us("window_start").alias("s"), "*").collect()
    }
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in expected.items()}
    got_lists = {
        r["s"]: r["elements"] for r in rides.ride_window_ride_lists(spark, d).select(_us("window_start").alias("s"), "*").collect()
    }
    assert got_lists == {k: [rid for _, rid in sorted(v)] for k, v in lists.items()}


@pytest.mark.parametrize("name", DATASETS)
def test_publish_time_summary(spark, data_root, name):
    pdf = pd.read_parquet(data_root / name / "ride_messages.parquet").drop_duplicates("message_id")
    expected = {}
    for r in pdf.itertuples():
        if pyrules.ride_error(bytes(r.value), {"ts": "0"}) is not None:
            continue
        o = json.loads(bytes(r.value))
        for start in pyrules.sliding_starts(int(r.publish_time.value // 1000), 60, 30):
            k = (start, o["ride_status"])
            p, lo, hi = expected.get(k, (0, o["timestamp"], o["timestamp"]))
            expected[k] = (p + o["passenger_count"], min(lo, o["timestamp"]), max(hi, o["timestamp"]))
    df = rides.ride_summary_by_publish_time(spark, str(data_root / name))
    got = {
        (r["s"], r["ride_status"]): (r["passenger_count"], r["min_timestamp"], r["max_timestamp"])
        for r in df.select(_us("window_start").alias("s"), "*").collect()
    }
    assert got == expected


def _valid_scores(pdf):
    out = []
    for r in pdf.drop_duplicates("message_id").itertuples():
        if pyrules.score_error(bytes(r.value)) is not None:
            continue
        o = json.loads(bytes(r.value))
        ts = o["timestamp"]
        t = ts * 1_000_000 if isinstance(ts, int) else round(ts * 1_000_000)
        out.append((r.message_id, o["player"], o["score"], int(t), int(r.publish_time.value // 1000)))
    return out


@pytest.mark.parametrize("name", DATASETS)
def test_score_windows_and_lag(spark, data_root, name):
    rows = _valid_scores(pd.read_parquet(data_root / name / "score_messages.parquet"))
    d = str(data_root / name)
    totals = defaultdict(int)
    for _, player, score, t, _ in rows:
        for start in pyrules.sliding_starts(t, 70, 60):
            totals[(start, player)] += score
    got = {
        (r["s"], r["player"]): r["total"]
        for r in scores.player_sliding_totals(spark, d).select(_us("window_start").alias("s"), "player", "total").collect()
    }
    assert got == dict(totals)
    lists = defaultdict(list)
    for _, player, score, t, _ in rows:
        lists[(t // 4_000_000) * 4_000_000].append((t, player, score))
    got_lists = {
        r["s"]: [tuple(e) for e in r["e"]]
        for r in scores.score_tumbling_lists(spark, d)
        .select(_us("window_start").alias("s"), F.transform("elements", lambda x: F.struct(_us(x["event_time"]), x["player"], x["score"])).alias("e"))
        .collect()
    }
    assert got_lists == {k: sorted(v) for k, v in lists.items()}
    lag = defaultdict(int)
    for _, _, _, t, pub in rows:
        lag[(pub - t) // 60_000_000] += 1
    assert {r["lag_minutes"]: r["messages"] for r in scores.score_message_lag(spark, d).collect()} == dict(lag)


def _wall_clock(s):
    import re
    from datetime import datetime

    m = re.fullmatch(r"\s*(\d{4}-\d{1,2}-\d{1,2})[T ](\d{1,2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:?\d{2})?\s*", s or "")
    if not m:
        return None
    y, mo, d = (int(x) for x in m.group(1).split("-"))
    h, mi, se = (int(x) for x in m.group(2).split(":"))
    try:
        base = datetime(y, mo, d, h, mi, se)
    except ValueError:
        return None
    micros = int((m.group(3) or ".0")[1:].ljust(6, "0")[:6])
    return base.replace(microsecond=micros)


@pytest.mark.parametrize("name", DATASETS)
def test_messages_and_table_rows(spark, data_root, name):
    d = str(data_root / name)
    summary = {
        (r["s"], r["ride_status"]): r
        for r in rides.ride_summary_job(spark, d).select(_us("window_start").alias("s"), "*").collect()
    }
    for r in rides.ride_summary_messages(spark, d).select(_us("window_start").alias("s"), "*").collect():
        row = summary[(r["s"], r["ride_status"])]
        assert json.loads(r["payload"]) == {
            "ride_status": row["ride_status"],
            "passenger_count": row["passenger_count"],
            "min_timestamp": row["min_timestamp"],
            "max_timestamp": row["max_timestamp"],
        }
    for r in rides.ride_summary_table_rows(spark, d).select(_us("window_start").alias("s"), "*").collect():
        row = summary[(r["s"], r["ride_status"])]
        assert r["min_timestamp"] == _wall_clock(row["min_timestamp"])
        assert r["max_timestamp"] == _wall_clock(row["max_timestamp"])


@pytest.mark.parametrize("name", DATASETS)
def test_event_times(spark, data_root, name):
    pdf = pd.read_parquet(data_root / name / "ride_messages.parquet").drop_duplicates("message_id")
    got = {
        r["message_id"]: (r["ts_form"], r["e"], r["lag_seconds"])
        for r in rides.ride_event_times(spark, str(data_root / name)).select("*", _us("event_time").alias("e")).collect()
    }
    for r in pdf.itertuples():
        attrs = dict(r.attributes) if r.attributes is not None else {}
        t = pyrules.ride_event_micros(attrs)
        form, e, lag = got[r.message_id]
        assert e == t
        if "ts" not in attrs:
            assert form == "missing"
        elif t is None:
            assert form == "invalid"
        else:
            assert form == ("millis" if attrs["ts"].isdigit() else "rfc3339")
            assert lag == pytest.approx((r.publish_time.value // 1000 - t) / 1e6)


def _local_datetime(s):
    import re
    from datetime import datetime

    m = re.fullmatch(r"\s*(\d{4})-(\d{1,2})-(\d{1,2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?\s*", s)
    if not m:
        return None
    try:
        base = datetime(*(int(m.group(i)) for i in range(1, 7)))
    except ValueError:
        return None
    return base.replace(microsecond=int((m.group(7) or ".0")[1:].ljust(6, "0")[:6]))


@pytest.mark.parametrize("name", DATASETS)
def test_store_summary_and_below_mean(spark, data_root, name):
    import math

    from rillet.plans import store_sales

    pdf = pd.read_parquet(data_root / name / "txn_lines.parquet")
    stores = {}
    for r in pdf.itertuples():
        if pyrules.transaction_error(r.value) is not None:
            continue
        p = r.value.split(",")
        s = stores.setdefault(p[2], {"sales": 0.0, "dates": [], "products": defaultdict(int)})
        s["sales"] += pyrules.python_float(p[5])
        when = _local_datetime(p[0])
        if when is not None:
            s["dates"].append(when)
        s["products"][p[3]] += pyrules.python_int(p[4])
    d = str(data_root / name)
    got = {r["store_id"]: r for r in store_sales.store_sales_job(spark, d).collect()}
    assert set(got) == set(stores)
    for store, s in stores.items():
        r = got[store]
        if math.isnan(s["sales"]):
            assert math.isnan(r["sales"])
        else:
            assert r["sales"] == pytest.approx(s["sales"], rel=1e-9)
        assert r["start_date"] == (min(s["dates"]) if s["dates"] else None)
        assert r["end_date"] == (max(s["dates"]) if s["dates"] else None)
        assert [(x["product_name"], x["qty"]) for x in r["products"]] == sorted(s["products"].items())
    finite = [s["sales"] for s in stores.values() if not math.isnan(s["sales"])]
    mean = sum(finite) / len(finite) if finite else None
    expected = {k for k, s in stores.items() if mean is not None and s["sales"] < mean}
    assert {r["store_id"] for r in store_sales.stores_below_mean_sales(spark, d).collect()} == expected


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    from rillet.plans import store_sales

    d = str(data_root / "sf0.001")

    def snap(df):
        cols = [F.unix_micros(F.col(c)).alias(c) if t == "timestamp" else F.col(c).cast("string").alias(c) for c, t in df.dtypes]
        return sorted(map(tuple, df.select(cols).collect()), key=repr)

    queries = [rides.ride_hourly_passengers, rides.ride_summary_table_rows, store_sales.store_daily_sales, scores.score_message_lag]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([snap(q(spark, d)) for q in queries])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
