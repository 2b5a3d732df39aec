"""Scalar rules: timestamp parsing, UTC calendar fields, names and coordinates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wayline.functions import (
    e7_to_degrees,
    normalize_confidence,
    parse_analysis_timestamp,
    parse_schedule_timestamp,
    truncate_place_name,
    utc_date,
    utc_hour,
    weekday_abbrev,
    weekday_name,
)

CASES = [
    # text, analysis rule, schedule rule
    ("2020-01-02T08:15:30.123Z", dt.datetime(2020, 1, 2, 8, 15, 30, 123000),
     dt.datetime(2020, 1, 2, 8, 15, 30, 123000)),
    ("2020-01-02T08:15:30Z", dt.datetime(2020, 1, 2, 8, 15, 30), dt.datetime(2020, 1, 2, 8, 15, 30)),
    ("2020-01-02T08:15:30+02:00", dt.datetime(2020, 1, 2, 6, 15, 30), dt.datetime(2020, 1, 2, 6, 15, 30)),
    ("2020-01-02T23:15:30-05:00", dt.datetime(2020, 1, 3, 4, 15, 30), dt.datetime(2020, 1, 3, 4, 15, 30)),
    ("2020-01-02 08:15:30", dt.datetime(2020, 1, 2, 8, 15, 30), dt.datetime(2020, 1, 2, 8, 15, 30)),
    ("2020-01-02", None, dt.datetime(2020, 1, 2)),
    ("", None, None),
    ("not-a-time", None, None),
    ("10:00:00", None, None),
    ("2020", None, None),
    ("2020-02-30T10:00:00Z", None, None),
    ("2020-01-02T08:15:30ZZ", None, None),
    (None, None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "s string")
    return df.select("s", parse_analysis_timestamp("s").alias("a"),
                     parse_schedule_timestamp("s").alias("b")).collect()


def test_parsing_rules(parsed):
    got = {r.s: (r.a, r.b) for r in parsed}
    for text, analysis_ts, schedule_ts in CASES:
        assert got[text] == (analysis_ts, schedule_ts), text


def test_calendar_fields_ignore_session_zone(spark):
    df = spark.createDataFrame([("2020-03-01T23:30:00-05:00",)], "s string").select(
        parse_analysis_timestamp("s").alias("t"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        r = df.select(utc_date("t").alias("d"), utc_hour("t").alias("h"),
                      weekday_name("t").alias("n"), weekday_abbrev("t").alias("a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (r.d, r.h, r.n, r.a) == (dt.date(2020, 3, 2), 4, "Monday", "Mon")


def test_pre_epoch_calendar(spark):
    r = spark.createDataFrame([("1969-12-31T23:00:00Z",)], "s string").select(
        parse_analysis_timestamp("s").alias("t")).select(
        utc_date("t").alias("d"), utc_hour("t").alias("h"), weekday_name("t").alias("n")).first()
    assert (r.d, r.h, r.n) == (dt.date(1969, 12, 31), 23, "Wednesday")


def test_names_confidence_and_coordinates(spark):
    df = spark.createDataFrame(
        [("Central Library East", "low", 401234567), ("Café Blue Door", None, -1001234567),
         (None, "High ", 0)], "n string, c string, e long")
    got = df.select(truncate_place_name("n").alias("t"), normalize_confidence("c").alias("c"),
                    e7_to_degrees("e").alias("d")).collect()
    assert [r.t for r in got] == ["Central Li", "Café Blue ", None]
    assert [r.c for r in got] == ["LOW", "UNKNOWN", "HIGH "]
    assert [r.d for r in got] == [40.1234567, -100.1234567, 0.0]
    with pytest.raises(ValueError):
        truncate_place_name(F.col("n"), -1)
