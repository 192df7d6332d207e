"""Jobs that keep results between runs, and unseasonable days, against plain Python over whole tables."""

import math
from calendar import isleap
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from statistics import median

import pytest
from pyspark.sql import functions as F

from rillet.operators.messages import tag_rides
from rillet.plans import active_players, scores, store_sales, weather
from rillet.streaming import store_totals, unfinished

TABLES = ["odd", "sf0.001"]
EPOCH = date(1970, 1, 1)


def _thirds(table):
    """Folders with a third of the messages each, in publish order; the rows at the borders are in both."""
    t = F.unix_micros("publish_time")
    times = sorted(r[0] for r in table.select(t).collect())
    bounds = [times[0], times[len(times) // 3], times[2 * len(times) // 3], times[-1]]
    for i in range(3):
        yield table.where(t.between(bounds[i], bounds[i + 1]))


@pytest.mark.parametrize("name", TABLES)
@pytest.mark.parametrize("limit,wait", [(3600, 600), (120, 5)])
def test_unfinished_rides_are_reported_once(spark, data_root, tmp_path, name, limit, wait):
    root = str(tmp_path)
    messages = spark.read.parquet(str(data_root / name / "ride_messages.parquet"))
    for part in _thirds(messages):
        part.write.mode("append").parquet(f"{root}/in")
        unfinished.run_unfinished_rides(spark, f"{root}/in", f"{root}/out", f"{root}/late", f"{root}/ck", limit, wait).awaitTermination()
    for _ in range(2):  # repeated after a failure
        unfinished.report_rest(spark, f"{root}/out", f"{root}/ck", limit)
    micros = 10**6
    pickups, ends = [], defaultdict(list)
    valid = tag_rides(messages).where("error IS NULL").distinct()
    for r in valid.select("message_id", "ride_id", "ride_status", F.unix_micros("event_time").alias("t"), F.unix_micros("publish_time").alias("p")).collect():
        status = "".join(c.lower() if c.isascii() else c for c in r.ride_status.strip(" "))
        if r.ride_id is not None and status == "pickup":
            pickups.append(r)
        elif r.ride_id is not None and status in ("dropoff", "finished"):
            ends[r.ride_id].append(r)
    due, late = set(), set()
    for r in pickups:
        deadline = r.t + (limit + wait) * micros
        if r.p > deadline:
            late.add((r.message_id, r.ride_id, r.t, deadline))
        elif not any(0 <= e.t - r.t <= limit * micros and e.p <= deadline for e in ends[r.ride_id]):
            due.add((r.message_id, r.ride_id, r.t, deadline))
    for folder, expected in (("out", due), ("late", late)):
        found = spark.read.schema("message_id bigint, ride_id string, picked_up_at timestamp, deadline timestamp").parquet(f"{root}/{folder}")
        got = [tuple(r) for r in found.select("message_id", "ride_id", F.unix_micros("picked_up_at"), F.unix_micros("deadline")).collect()]
        assert sorted(got) == sorted(expected)
    assert due


def test_waiting_messages_are_forgotten(spark, tmp_path):
    root, start = str(tmp_path), datetime(2026, 5, 1, tzinfo=timezone.utc)
    for hour in range(4):
        at = start + timedelta(hours=2 * hour)
        value = f'{{"ride_id": "r{hour}", "ride_status": "pickup", "passenger_count": 1, "timestamp": "t"}}'.encode()
        row = (hour, at, {"ts": at.strftime("%Y-%m-%dT%H:%M:%S.000000Z")}, value)
        spark.createDataFrame([row], "message_id bigint, publish_time timestamp, attributes map<string,string>, value binary").write.mode("append").parquet(f"{root}/in")
        unfinished.run_unfinished_rides(spark, f"{root}/in", f"{root}/out", f"{root}/late", f"{root}/ck").awaitTermination()
        assert spark.read.parquet(f"{root}/ck/waiting/{hour % 2}").where("message_id IS NOT NULL").count() == 1
    assert {r.message_id for r in spark.read.parquet(f"{root}/out").collect()} == {0, 1, 2}


@pytest.mark.parametrize("name", TABLES)
def test_store_totals_equal_a_full_count_after_each_delivery(spark, data_root, tmp_path, name):
    root, data = str(tmp_path), str(data_root / name)
    raw, log = store_sales.lines(spark, data), spark.read.parquet(f"{data}/txn_deliveries.parquet")
    arrived = {}
    for r in log.where("delivered_at IS NOT NULL").select("file_name", F.unix_micros("delivered_at").alias("t")).collect():
        day = EPOCH + timedelta(days=r.t // (86_400 * 10**6))
        arrived[r.file_name] = min(day, arrived.get(r.file_name, day))
    sold = store_sales.ingest_transactions(raw).valid.select("file_name", "store_id", "amount").collect()
    files = sorted({r.file_name for r in raw.select("file_name").distinct().collect()})
    versions = []
    for run in range(3):
        raw.where(F.col("file_name").isin(files[run::3])).repartition(2).write.mode("append").parquet(f"{root}/landing")
        store_totals.run_store_totals(
            spark, f"{root}/landing", f"{data}/txn_deliveries.parquet", f"{root}/files", f"{root}/totals", f"{root}/errors", f"{root}/ck", 1
        )
        loaded = {f for i in range(run + 1) for f in files[i::3]}
        dated = [(r.store_id, arrived.get(r.file_name), r.amount) for r in sold if r.file_name in loaded]
        expected = {}
        for store, as_of in {d[:2] for d in dated}:
            amounts = [a for s, day, a in dated if s == store and (as_of is None or (day is not None and day <= as_of))]
            expected[store, as_of] = (pytest.approx(sum(amounts), nan_ok=True), len(amounts))
        got = {(r.store_id, r.as_of): (r.sales, r.lines) for r in store_totals.read_totals(spark, f"{root}/totals").collect()}
        assert got == expected
        versions.append(spark.read.parquet(f"{root}/totals").agg(F.max("batch_id")).first()[0])
    assert store_totals.read_totals(spark, f"{root}/totals", versions[0]).count() > 0
    errors = spark.read.parquet(f"{root}/errors").select("line_id", "error")
    assert sorted(map(tuple, errors.collect())) == sorted(map(tuple, store_sales.ingest_transactions(raw).errors.select("line_id", "error").collect()))


@pytest.mark.parametrize("name", TABLES)
def test_active_players_match_python(spark, data_root, tmp_path, name):
    root = str(tmp_path)
    messages = spark.read.parquet(str(data_root / name / "score_messages.parquet"))
    for i, part in enumerate(_thirds(messages)):
        part.write.parquet(f"{root}/in{i}")
        active_players.run_active_players(spark, f"{root}/in{i}", f"{root}/days", f"{root}/out")
    day = lambda micros: micros // (86_400 * 10**6)
    played = defaultdict(set)
    for r in scores.valid_scores(spark, str(data_root / name)).select("player", F.unix_micros("event_time").alias("t")).collect():
        played[day(r.t)].add(r.player)
    published = [day(r[0]) for r in messages.select(F.unix_micros("publish_time")).collect()]
    got = {(r.day - EPOCH).days: r[1:] for r in spark.read.parquet(f"{root}/out").collect()}
    assert sorted(got) == list(range(min(published), max(published) + 1))
    for d, estimates in got.items():
        for span, estimate in zip((1, 7, 30), estimates, strict=True):
            true = len(set().union(*(played[d - i] for i in range(span))))
            assert abs(estimate - true) <= (0.05 * true if true >= 20 else 0)


def test_summaries_answer_any_span_and_count_nameless_players(spark):
    at = lambda d: datetime(2026, 1, d, tzinfo=timezone.utc)
    rows = [(i, at(9), None, f'{{"player": "{p}", "score": 1, "timestamp": {at(d).timestamp()}}}'.encode()) for i, (p, d) in enumerate([("", 1), ("a", 1), ("A", 2), ("a", 3)])]
    summaries = active_players.daily_summaries(spark.createDataFrame(rows, "message_id bigint, publish_time timestamp, attributes map<string,string>, value binary"))
    between = lambda first, last: active_players.players_between(summaries, date(2026, 1, first), date(2026, 1, last)).first()[0]
    assert (between(1, 1), between(1, 3), between(2, 3), between(4, 8)) == (2, 3, 2, 0)


def _normals(temperatures):
    """Per day: the median of all days within a week of an anniversary."""
    for day in temperatures:
        near = set()
        for year in range(min(temperatures).year - 1, max(temperatures).year + 2):
            back = day.replace(year=year, day=28 if (day.month, day.day) == (2, 29) and not isleap(year) else day.day)
            near |= {back + timedelta(days=i) for i in range(-7, 8)}
        yield day, median(temperatures[d] for d in near if d in temperatures)


@pytest.mark.parametrize("name", [*TABLES, None])
def test_unseasonable_days_match_python(spark, data_root, name):
    if name:
        table = weather.readings(spark, str(data_root / name))
    else:  # around the ends of years and of February, in leap years and others
        days = [date(y, 1, 1) + timedelta(days=i) for y in (1999, 2000, 2001, 2004) for i in (*range(0, 12), *range(48, 70), *range(350, 365))]
        rows = [(1, d.year, d.month, d.day, float((d.toordinal() * 37) % 90)) for d in days]
        rows += [(1, 2001, 2, 29, 5.0), (1, 2001, 1, 1, 9999.9), (1, 2001, 1, 2, None), (1, 2001, 1, 3, math.nan), rows[0], (*rows[0][:4], 80.0)]
        table = spark.createDataFrame(rows, "station_number bigint, year bigint, month bigint, day bigint, mean_temp double")
    readings = defaultdict(lambda: defaultdict(set))
    for r in table.collect():
        try:
            day = date(r.year, r.month, r.day)
        except ValueError:
            continue
        if r.mean_temp is not None and not math.isnan(r.mean_temp) and r.mean_temp != 9999.9:
            readings[r.station_number][day].add(r.mean_temp)
    expected = {}
    for station, by_day in readings.items():
        means = {d: sum(t) / len(t) for d, t in by_day.items()}
        expected |= {(station, d): pytest.approx((means[d], n, means[d] - n)) for d, n in _normals(means) if abs(means[d] - n) > 15}
    got = {(r.station_number, r.day): (r.temperature, r.normal, r.departure) for r in weather.unseasonable_days(table).collect()}
    assert got == expected and (got or name)
