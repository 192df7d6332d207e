"""Taxi, product and season reports against plain Python over whole tables."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rillet.plans import products, rides, store_sales, taxis, trips
from rillet.sources.scratch import cut

TABLES = ["odd", "sf0.001"]
ORDER = ["pickup", "enroute", "dropoff", "finished"]


def _status(text):
    return "".join(c.lower() if c.isascii() else c for c in text.strip(" "))


@pytest.mark.parametrize("name", TABLES)
def test_impossible_messages_match_python(spark, data_root, name):
    by_ride = defaultdict(list)
    for r in rides.valid_rides(spark, str(data_root / name)).select("message_id", "ride_id", "ride_status", F.unix_micros("event_time").alias("t")).collect():
        if r.ride_id is not None and _status(r.ride_status) in ORDER:
            by_ride[r.ride_id].append((r.t, ORDER.index(_status(r.ride_status)), r.message_id))
    got = taxis.impossible_ride_messages(spark, str(data_root / name)).withColumn("event_time", F.unix_micros("event_time"))
    assert {tuple(r) for r in got.collect()} == {
        (m, r, t, p) for r, found in by_ride.items() for m, t, p in _problems(sorted(found))
    }


def _problems(found):
    seen = set()
    for t, rank, message_id in found:
        if 3 in seen or (2 in seen and rank != 3):
            yield message_id, t, "after end"
        elif rank == 0 and 0 in seen:
            yield message_id, t, "second pickup"
        elif rank != 0 and 0 not in seen:
            yield message_id, t, "no pickup"
        seen.add(rank)


@pytest.mark.parametrize("name", TABLES)
def test_rides_under_way_match_python(spark, data_root, name):
    table = trips.trips(rides.ride_messages(spark, str(data_root / name))).select(F.unix_micros("started_at"), F.unix_micros("ended_at"))
    spans = [tuple(r) for r in table.collect()]
    hour, expected = 3600 * 10**6, set()
    for start in {s // hour * hour for s, _ in spans}:
        moments = {start} | {s for s, _ in spans if start <= s < start + hour}
        level, at = max((sum(s <= m <= e for s, e in spans), -m) for m in moments)
        expected.add((start, level, -at))
    got = taxis.rides_under_way(spark, str(data_root / name)).select(F.unix_micros("hour_start"), "rides", F.unix_micros("peak_at"))
    assert {tuple(r) for r in got.collect()} == expected


def _metres(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_free_taxi_equals_comparison_of_all_pairs(spark):
    draw, base = random.Random(3), datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(900):
        lat, lon = draw.choice([(40.7, -74.0), (0.0, 179.9999), (89.99, 0.0), (-35.0, 18.0)])
        spread = draw.choice([0.001, 0.1, 3.0])
        place = (max(-89.9, min(89.9999, lat + draw.uniform(-spread, spread))), (lon + draw.uniform(-spread, spread) + 180) % 360 - 180)
        rows.append((i, base + timedelta(seconds=draw.randrange(6000)), draw.choice(["pickup", "dropoff", "finished"]), *place))
    rows += [(1000, base + timedelta(hours=9), "pickup", 0.0, 0.0), (1001, rows[0][1], "dropoff", 1.0, 1.0), (1002, rows[0][1], "dropoff", 1.0, 1.0), (1003, rows[0][1], "pickup", 1.0, 1.0)]
    got = {r.message_id: r for r in taxis.nearest_free(spark.createDataFrame(rows, "message_id bigint, event_time timestamp, status string, latitude double, longitude double")).collect()}
    pickups = [r for r in rows if r[2] == "pickup"]
    assert len(got) == len(pickups)
    for message_id, at, _, *place in pickups:
        free = [(round(_metres(place, t[3:]), 4), at - t[1], t[0]) for t in rows if t[2] != "pickup" and timedelta(0) <= at - t[1] <= timedelta(minutes=10)]
        distance, _, taxi = min(free, default=(None, None, None))
        assert got[message_id].taxi_message_id == taxi
        assert got[message_id].distance_m == (None if taxi is None else pytest.approx(distance, abs=0.001))


def test_search_for_taxis_never_broadcasts_the_neighbouring_cells(spark, monkeypatch, capsys, tmp_path):
    plans = []
    monkeypatch.setattr(taxis, "cut", lambda frame: (frame.explain(), plans.append(capsys.readouterr().out), cut(frame))[-1])
    at = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [(i, at + timedelta(seconds=i), "pickup" if i % 2 else "dropoff", 40.7, -74.0) for i in range(20)]
    schema = "message_id bigint, event_time timestamp, status string, latitude double, longitude double"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/places")
    assert taxis.nearest_free(spark.read.parquet(f"{tmp_path}/places")).count() == 10
    searches = [p for p in plans if "[span" in p and "Inner" in p]
    assert searches and all("SortMergeJoin [span" in p and "BroadcastHashJoin [span" not in p for p in searches)


def test_nearest_free_taxi_runs_over_the_table(spark, odd_dir):
    pickups = rides.valid_rides(spark, odd_dir).where("lower(trim(ride_status)) = 'pickup'").count()
    got = taxis.nearest_free_taxi(spark, odd_dir)
    assert 0 < got.count() <= pickups and got.where("distance_m IS NOT NULL").count() > 0


@pytest.mark.parametrize("one_in", [10_000, 40])
@pytest.mark.parametrize("name", TABLES)
def test_suggestions_equal_full_enumeration(spark, data_root, name, one_in):
    raw = store_sales.lines(spark, str(data_root / name))
    baskets = defaultdict(set)
    for r in products.ingest_transactions(raw).valid.select("txn_id", "product_name").collect():
        baskets[r.txn_id].add(r.product_name)
    held = Counter(frozenset(c) for b in baskets.values() for n in range(2, len(b) + 1) for c in combinations(b, n))
    expected = {
        (tuple(sorted(s - {p})), p, n, held[s - {p}], n / held[s - {p}])
        for s, n in held.items() if len(s) > 2 and n >= 2 and n * one_in >= len(baskets) for p in s
    }
    got = {(tuple(r.basket), *r[1:]) for r in products.suggestions(raw, one_in).collect()}
    assert got == expected


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_misspellings_equal_all_pairs(spark, odd_dir, max_edits):
    sold = store_sales.valid_transactions(spark, odd_dir).groupBy("product_name").count().collect()
    draw = random.Random(8)
    names = {r[0]: r[1] for r in sold[:150]} | {"".join(draw.choices("abÄ1 ", k=draw.randint(0, 6))): i for i, _ in enumerate(range(150))}
    digits = lambda s: "".join(c for c in s if c in "0123456789")
    expected = {
        (a, b, e, names[a], names[b]) for a, b in combinations(sorted(names), 2)
        if digits(a) == digits(b) and abs(len(a) - len(b)) <= 2 and (e := _edits(a.lower(), b.lower())) <= max_edits
    }
    got = products.misspellings(spark.createDataFrame(list(names.items()), "name string, lines bigint"), max_edits)
    assert {tuple(r) for r in got.collect()} == expected
    assert expected or not max_edits
