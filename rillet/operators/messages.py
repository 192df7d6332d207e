"""Validation of JSON message payloads (taxi rides and game scores).

Messages are rows of ``message_id, publish_time, attributes, value``. Each
payload is parsed once (see :func:`rillet.functions.jsonmsg.with_object`),
one projection tags every message with its first failure, and two filters
split valid rows from dead letters. Duplicate deliveries of a
message (same ``message_id``, same content) are removed after validation,
when rows are narrow, with a hash distinct that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions import jsonmsg
from rillet.functions.times import ts_attribute_form, ts_attribute_time
from rillet.operators.routing import Routed

# Step id written on ride dead letters, and the error text for an unreadable ts attribute.
RIDE_ERROR_STEP = "ERROR_IN_STEP_ParseMessages"
INVALID_TS = "invalid ts attribute"

# Keys a ride payload must hold, in the order they are checked, with their JSON kind.
RIDE_KEYS = [("timestamp", "string"), ("passenger_count", "integer"), ("ride_status", "string")]

# Keys a score payload must hold, in the order they are checked, with their JSON kind.
SCORE_KEYS = [("player", "string"), ("score", "integer"), ("timestamp", "number")]

# Largest |seconds| a Spark timestamp (64-bit microseconds) can hold.
MAX_EPOCH_SECONDS = 9_223_372_036_854


def first_delivery(df: DataFrame) -> DataFrame:
    """One row per message: repeated deliveries are identical rows (same id, same content).

    A whole-row hash distinct keeps one copy. It combines map-side and needs
    no sort, unlike keeping the first row per id, whose string buffers force a
    sort-based aggregate. Aggregates that ignore duplicates (max, min) let
    Catalyst drop it altogether.
    """
    return df.distinct()


def redeliveries(messages: DataFrame) -> DataFrame:
    """Message ids delivered more than once, with their number of deliveries.

    Counts combine map-side, so a message repeated a third of the time still
    costs one partial row per task.
    """
    return (
        messages.groupBy("message_id")
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") > 1)
    )


def tag_rides(messages: DataFrame) -> DataFrame:
    """Every message with ride fields, ``event_time`` from the ts attribute and ``error``."""
    messages = jsonmsg.with_object(messages)
    obj = F.col("_obj")
    ts = F.col("attributes").getItem("ts")
    event_time = ts_attribute_time(ts)
    error = F.coalesce(
        jsonmsg.first_failure(obj, RIDE_KEYS),
        F.when(event_time.isNull(), F.lit(INVALID_TS)),
    )
    ride_id = jsonmsg.field(obj, "ride_id")
    number = lambda key: F.when(jsonmsg.is_json_number(jsonmsg.field(obj, key)), F.try_variant_get(obj, f"$[0].{key}", "double")).alias(key)
    fields = [
        event_time.alias("event_time"),
        F.when(jsonmsg.is_json_string(ride_id), ride_id.cast("string")).alias("ride_id"),
        F.try_variant_get(obj, "$[0].ride_status", "string").alias("ride_status"),
        F.try_variant_get(obj, "$[0].timestamp", "string").alias("timestamp"),
        F.try_variant_get(obj, "$[0].passenger_count", "bigint").alias("passenger_count"),
        number("meter_increment"),
        number("latitude"),
        number("longitude"),
        error.alias("error"),
    ]
    return messages.select("message_id", "publish_time", "value", *fields)


def plain_status() -> Column:
    """The ride status without surrounding spaces and in lower case (ASCII only)."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim("ride_status"), upper, upper.lower())


def ingest_rides(messages: DataFrame, dedupe: bool = True) -> Routed:
    """Valid rides (``message_id, event_time, ride_id, ride_status, timestamp,
    passenger_count``, plus ``publish_time``) and dead letters (``message_id,
    error, payload, error_step_id``)."""
    tagged = tag_rides(messages)
    valid = tagged.where(F.col("error").isNull()).select(
        "message_id", "event_time", "ride_id", "ride_status", "timestamp", "passenger_count", "publish_time"
    )
    errors = tagged.where(F.col("error").isNotNull()).select(
        "message_id",
        "error",
        jsonmsg.payload_text(F.col("value")).alias("payload"),
        F.lit(RIDE_ERROR_STEP).alias("error_step_id"),
    )
    if dedupe:
        valid, errors = first_delivery(valid), first_delivery(errors)
    return Routed(valid, errors)


def ride_payload_checks(messages: DataFrame) -> DataFrame:
    """Rides whose payload passes the JSON and key checks, ignoring the ts attribute."""
    messages = jsonmsg.with_object(messages)
    obj = F.col("_obj")
    fields = [
        F.try_variant_get(obj, "$[0].ride_status", "string").alias("ride_status"),
        F.try_variant_get(obj, "$[0].timestamp", "string").alias("timestamp"),
        F.try_variant_get(obj, "$[0].passenger_count", "bigint").alias("passenger_count"),
    ]
    return messages.where(jsonmsg.first_failure(obj, RIDE_KEYS).isNull()).select("message_id", "publish_time", *fields)


def ride_event_times(messages: DataFrame) -> DataFrame:
    """Event time of each message from its ts attribute, the attribute's form and the lag."""
    ts = F.col("attributes").getItem("ts")
    event_time = ts_attribute_time(ts)
    return first_delivery(
        messages.select(
            "message_id",
            "publish_time",
            event_time.alias("event_time"),
            ts_attribute_form(ts).alias("ts_form"),
        )
    ).withColumn(
        "lag_seconds",
        (F.unix_micros(F.col("publish_time")) - F.unix_micros(F.col("event_time"))) / 1e6,
    )


def tag_scores(messages: DataFrame) -> DataFrame:
    """Every message with score fields, ``event_time`` from the payload and ``error``."""
    messages = jsonmsg.with_object(messages)
    obj = F.col("_obj")
    seconds = F.try_variant_get(obj, "$[0].timestamp", "decimal(38,6)")
    in_range = F.abs(seconds) < MAX_EPOCH_SECONDS
    error = F.coalesce(
        jsonmsg.first_failure(obj, SCORE_KEYS),
        F.when(~F.coalesce(in_range, F.lit(False)), F.lit("invalid value for 'timestamp'")),
    )
    fields = [
        F.try_variant_get(obj, "$[0].player", "string").alias("player"),
        F.try_variant_get(obj, "$[0].score", "bigint").alias("score"),
        F.when(in_range, F.timestamp_seconds(seconds)).alias("event_time"),
        error.alias("error"),
    ]
    return messages.select("message_id", "publish_time", "value", *fields)


def ingest_scores(messages: DataFrame, dedupe: bool = True) -> Routed:
    """Valid scores (``message_id, player, score, event_time``, plus
    ``publish_time``) and dead letters (``message_id, error, payload``)."""
    tagged = tag_scores(messages)
    valid = tagged.where(F.col("error").isNull()).select(
        "message_id", "player", "score", "event_time", "publish_time"
    )
    errors = tagged.where(F.col("error").isNotNull()).select(
        "message_id", "error", jsonmsg.payload_text(F.col("value")).alias("payload")
    )
    if dedupe:
        valid, errors = first_delivery(valid), first_delivery(errors)
    return Routed(valid, errors)
