"""Taxi reports: impossible rides, rides under way, and the nearest free taxi.

Report functions take ``(spark, data_dir)`` and read ``ride_messages``.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.times import floor_div
from rillet.operators.messages import first_delivery, plain_status, tag_rides
from rillet.plans.rides import ride_messages
from rillet.plans.trips import trips
from rillet.sources.scratch import cut
from rillet.streaming.watermark import MICROS, running_total

#: The order of a ride's messages; at equal times the earlier status goes first.
STATUSES = ["pickup", "enroute", "dropoff", "finished"]
EARTH_RADIUS_M = 6_371_000
IDLE_SECONDS = 600
#: Edge lengths of the search cells as shares of the earth's radius: 400 m, 3, 25, 200 and 1,600 km, and the whole earth.
CELLS = [2.0**-14, 2.0**-11, 2.0**-8, 2.0**-5, 2.0**-2, 2.0]


def impossible_messages(rides: DataFrame) -> DataFrame:
    """``message_id, ride_id, event_time, problem`` of the valid rides that break the order of a ride.

    Whether a message comes after a pickup, drop-off or end only depends on the
    first of these in its ride, so no task has to order a whole ride.
    """
    known = rides.where("ride_id IS NOT NULL").withColumn("status", plain_status()).where(F.col("status").isin(STATUSES))
    place = F.struct("event_time", F.array_position(F.array(*map(F.lit, STATUSES)), F.col("status")).alias("rank"), "message_id")
    placed = known.select("message_id", "ride_id", "event_time", "status", place.alias("place"))
    firsts = placed.groupBy("ride_id").agg(*[F.min(F.when(F.col("status") == s, F.col("place"))).alias(s) for s in STATUSES])
    after = lambda status: F.coalesce(F.col("place") > F.col(status), F.lit(False))
    is_pickup = F.col("status") == "pickup"
    problem = (
        F.when(after("finished") | (after("dropoff") & (F.col("status") != "finished")), "after end")
        .when(is_pickup & after("pickup"), "second pickup")
        .when(~is_pickup & ~after("pickup"), "no pickup")
    )
    return placed.join(firsts, "ride_id").select("message_id", "ride_id", "event_time", problem.alias("problem")).where("problem IS NOT NULL")


def busiest_moments(rides: DataFrame) -> DataFrame:
    """``hour_start, rides, peak_at``: for each hour in which a ride starts, the most rides under way at one moment.

    ``rides`` has started_at and ended_at, both included. One task orders the
    moments of a day at most.
    """
    hour = 3600 * MICROS
    start, end = F.unix_micros("started_at"), F.unix_micros("ended_at") + 1
    moment = lambda at, change, starts: F.struct(at.alias("at"), F.lit(change).cast("bigint").alias("change"), F.lit(starts).alias("starts"))
    # The hour's first moment is looked at too: rides from before may be under way.
    moments = F.inline(F.array(moment(start, 1, True), moment(end, -1, False), moment(floor_div(start, hour) * hour, 0, False)))
    changes = rides.select(moments).groupBy("at").agg(F.sum("change").alias("change"), F.max("starts").alias("starts"))
    levels = running_total(changes, "at", "change", "rides").withColumn("hour", floor_div(F.col("at"), hour))
    peaks = levels.groupBy("hour").agg(F.max(F.struct("rides", (-F.col("at")).alias("before"))).alias("peak"), F.max("starts").alias("starts"))
    return peaks.where("starts").select(
        F.timestamp_micros(F.col("hour") * hour).alias("hour_start"), "peak.rides", F.timestamp_micros(-F.col("peak.before")).alias("peak_at")
    )


def _haversine(a: str, b: str) -> Column:
    """The square of half the straight line between two places (columns ``latitude, longitude``) on a sphere of radius 1."""
    angle = lambda side, name: F.radians(F.col(f"{side}.{name}"))
    lat = F.sin((angle(a, "latitude") - angle(b, "latitude")) / 2)
    lon = F.sin((angle(a, "longitude") - angle(b, "longitude")) / 2)
    return F.least(F.lit(1.0), lat * lat + F.cos(angle(a, "latitude")) * F.cos(angle(b, "latitude")) * lon * lon)


def _cell(edge: float) -> list[Column]:
    """The cube of an edge length that a place on the unit sphere lies in. Cubes know neither poles nor a date line."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(x / edge) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_free(places: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """``message_id, taxi_message_id, distance_m`` for each pickup among ``places`` (message_id, event_time, status, latitude, longitude).

    Pickups look for free taxis in their own and the neighbouring cells. A taxi
    found within one edge length is the nearest, since all others are farther
    away. Pickups without one look again in larger cells, and in the end
    everywhere. So pairs are only compared where taxis are few.
    """
    idle = idle_seconds * MICROS
    places = places.select("message_id", "event_time", "status", "latitude", "longitude")
    span = floor_div(F.unix_micros("event_time"), idle)
    # A taxi is of use to pickups in its own stretch of time and in the next.
    taxis = cut(places.where(F.col("status").isin("dropoff", "finished")).withColumn("span", F.explode(F.array(span, span + 1))).drop("status"))
    waiting = cut(places.where("status = 'pickup'").withColumn("span", span).drop("status"))
    found = []
    for edge in CELLS:
        offsets = F.array(*[F.struct(*[F.lit(o).alias(n) for n, o in zip("xyz", offset, strict=True)]) for offset in product((-1, 0, 1), repeat=3)])
        cells = dict(zip("xyz", _cell(edge), strict=True))
        around = waiting.withColumn("o", F.explode(offsets)).withColumns({n: c + F.col(f"o.{n}") for n, c in cells.items()})
        p, t = around.alias("p"), taxis.withColumns(cells).alias("t")
        passed = F.unix_micros("p.event_time") - F.unix_micros("t.event_time")
        # Spark doesn't count the 27 copies of each pickup, and would broadcast them.
        near = p.join(t.hint("merge"), [F.col(f"p.{k}") == F.col(f"t.{k}") for k in ("span", "x", "y", "z")]).where(passed.between(0, idle))
        best = F.min(F.struct(_haversine("p", "t").alias("h"), passed.alias("passed"), F.col("t.message_id").alias("taxi")))
        nearest = near.groupBy(F.col("p.message_id").alias("message_id")).agg(best.alias("best"))
        # A little less than the edge, for rounding.
        if edge != CELLS[-1]:
            nearest = nearest.where(2 * F.sqrt("best.h") < edge * (1 - 1e-9))
        nearest = cut(nearest)
        found.append(nearest)
        waiting = cut(waiting.join(nearest, "message_id", "left_anti"))
        if waiting.isEmpty():
            break
    distance = 2 * EARTH_RADIUS_M * F.asin(F.sqrt("best.h"))
    result = waiting.select("message_id", F.lit(None).cast("bigint").alias("taxi_message_id"), F.lit(None).cast("double").alias("distance_m"))
    for nearest in found:
        result = result.unionByName(nearest.select("message_id", F.col("best.taxi").alias("taxi_message_id"), distance.alias("distance_m")))
    return result


def _valid(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return first_delivery(tag_rides(ride_messages(spark, data_dir)).where("error IS NULL").select("message_id", "event_time", "ride_status", *columns))


def impossible_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that contradict the order of a ride, such as points after its drop-off; they point to faulty meters."""
    return impossible_messages(_valid(spark, data_dir, "ride_id"))


def rides_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many taxis each hour needs: the most rides under way at one moment, and when."""
    return busiest_moments(trips(ride_messages(spark, data_dir)))


def nearest_free_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pickup, the nearest taxi that dropped off its passengers in the ten minutes before."""
    located = _valid(spark, data_dir, "latitude", "longitude").where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    return nearest_free(located.withColumn("status", plain_status()))
