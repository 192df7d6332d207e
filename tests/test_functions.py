"""Column expressions against Python's own int(), float() and repr()."""

import hashlib

import pytest
from pyspark.sql import functions as F

import pyrules
from rillet.functions.fingerprint import fingerprint
from rillet.functions.numbers import python_float, python_int
from rillet.functions.pyrepr import py_repr
from rillet.functions.times import parse_local_datetime, ts_attribute_form, ts_attribute_time, wall_clock

# Made-up field texts, many deliberately malformed.
NUMBER_TEXTS = [
    "6", "+5", "-0", " 12 ", "1_05", "1__05", "_1", "1_", "6.0", "x", "", " ", "12a",
    "99999999999999999999", "9223372036854775807", "-9223372036854775808", "9223372036854775808",
    "1.234e+03", "10.9a", "12.5d", "1f", "0x1p3", "0x1F", "inf", "-Infinity", "NaN", "-nan", "nAn",
    "1.", ".5", ".", "1e", "e5", "1_000.000_1", "1.5_", "3\r", "\t7\n", " 8　", "\u0663",
    "1e400", "+.5e-3", "infinity", "infinit", "1 2",
]


def test_number_syntax_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in NUMBER_TEXTS], "t string")
    rows = df.select("t", python_int(F.col("t")).alias("i"), python_float(F.col("t")).alias("f")).collect()
    for r in rows:
        assert r["i"] == pyrules.python_int(r["t"]), r["t"]
        expected = pyrules.python_float(r["t"])
        if expected is None or r["f"] is None:
            assert expected is None and r["f"] is None, r["t"]
        elif expected != expected:
            assert r["f"] != r["f"], r["t"]
        else:
            assert r["f"] == expected, r["t"]


# Made-up strings with quotes, escapes and non-printable characters.
REPR_TEXTS = [
    "plain", "it's", 'say "hi"', "both ' and \"", "back\\slash", "tab\there", "line\nbreak", "cr\r",
    "bell\x07", "nbsp\xa0", "zero\u200bwidth", "café", "你好", "emoji \U0001F600",
    "sep\u2028", "del\x7f", "", "'", '"',
]


def test_py_repr_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in REPR_TEXTS], "t string")
    for r in df.select("t", py_repr(F.col("t")).alias("r")).collect():
        assert r["r"] == repr(r["t"])


def test_local_datetime_rules(spark):
    cases = {
        "2026-03-04 10:11:12": "2026-03-04 10:11:12",
        "2026-3-4T10:11:12.5": "2026-03-04 10:11:12.500000",
        " 2026-03-04T10:11:12.123456 ": "2026-03-04 10:11:12.123456",
        "2026-02-30 10:11:12": None,
        "N/A": None,
        "": None,
        "03/04/2026 10:11": None,
        "2026-03-04": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {
        r["t"]: r["p"]
        for r in df.select(
            "t", F.date_format(parse_local_datetime(F.col("t")), "yyyy-MM-dd HH:mm:ss[.SSSSSS]").alias("p")
        ).collect()
    }
    for k, v in cases.items():
        if v is None:
            assert got[k] is None, k
        else:
            assert got[k] is not None and got[k].startswith(v[:19]), k


def test_ts_attribute_forms(spark):
    cases = {
        "1772323596000": "millis",
        "2026-03-01T00:04:36.997Z": "rfc3339",
        "2026-03-01T00:04:36+00:00": "rfc3339",
        "2026-03-01t00:04:36z": "rfc3339",
        "2026-02-30T00:04:36Z": "invalid",
        "2026-03-01 00:04:36Z": "invalid",
        "yesterday": "invalid",
        "": "invalid",
        None: "missing",
    }
    df = spark.createDataFrame([(k,) for k in cases], "ts string")
    rows = df.select("ts", ts_attribute_form(F.col("ts")).alias("f"), ts_attribute_time(F.col("ts")).alias("t")).collect()
    for r in rows:
        assert r["f"] == cases[r["ts"]], r["ts"]
        assert (r["t"] is not None) == (r["f"] in ("millis", "rfc3339")), r["ts"]


def test_wall_clock_drops_offset(spark):
    df = spark.createDataFrame([("2026-03-04T09:22:05.48098-04:00",), ("2026-03-04T09:22:05",), ("junk",)], "s string")
    got = [r[0] for r in df.select(F.date_format(wall_clock(F.col("s")), "yyyy-MM-dd HH:mm:ss.SSSSS")).collect()]
    assert got == ["2026-03-04 09:22:05.48098", "2026-03-04 09:22:05.00000", None]


def test_fingerprint_is_sum_of_sha1_prefixes(spark):
    rows = [(1, "a", 1, "x,y"), (2, "bé", 2, ""), (2, "bé", 2, "")]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string")
    got = fingerprint(df, *[F.col(c) for c in df.columns]).first()
    expected = sum(
        int(hashlib.sha1("\x1f".join(str(v) for v in r).encode()).hexdigest()[:15], 16) for r in rows
    )
    assert got["row_count"] == 3
    assert int(got["fingerprint"]) == expected


@pytest.mark.parametrize("n", [1, 7])
def test_fingerprint_ignores_partitioning(spark, n):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 7).cast("string").alias("v"))
    base = fingerprint(df, F.col("id"), F.col("v")).first()
    again = fingerprint(df.repartition(n), F.col("id"), F.col("v")).first()
    assert base == again


def test_any_offset_of_a_day_is_read(spark):
    from rillet.functions.times import ts_attribute_form, ts_attribute_time

    cases = {"2026-03-01T00:30:00.25+19:30": "2026-02-28 05:00:00.25", "2026-03-01T00:30:00-23:59": "2026-03-02 00:29:00",
             "2026-03-01T00:30:00+24:00": None, "2026-03-01T00:30:00+01:60": None}
    df = spark.createDataFrame([(k,) for k in cases], "ts string")
    got = {r[0]: (r[1], r[2]) for r in df.select("ts", ts_attribute_time(F.col("ts")).cast("string"), ts_attribute_form(F.col("ts"))).collect()}
    assert got == {k: (v, "rfc3339" if v else "invalid") for k, v in cases.items()}


def test_event_times_are_read_by_casts(spark, capsys):
    # Made-up ts attributes: offsets on both sides of the 18 hours that casts allow, and dates that don't exist.
    cases = {
        "2026-03-01T00:00:00.123456789-18:00": "2026-03-01 18:00:00.123456",
        "2026-03-01t00:00:00+18:01": "2026-02-28 05:59:00",
        "2026-03-29T02:30:00-23:59": "2026-03-30 02:29:00",
        "2026-03-01T00:00:00-00:00": "2026-03-01 00:00:00",
        "2026-02-30T00:00:00+18:30": None,
        "2026-02-30T00:00:00Z": None,
        "2026-03-01T00:00:60Z": None,
        "12": "1970-01-01 00:00:00.012",
        "": None,
        None: None,
    }
    times = spark.createDataFrame([(k,) for k in cases], "ts string").select("ts", ts_attribute_time(F.col("ts")).alias("t"))
    assert {r[0]: r[1] for r in times.select("ts", F.col("t").cast("string")).collect()} == cases
    times.explain()
    assert "regexp_" not in capsys.readouterr().out  # taking texts apart by patterns costs several times a cast
