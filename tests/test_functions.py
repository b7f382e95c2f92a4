"""Column functions on small rows built here, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside.functions import columns as C


def _eval(spark, expr, values, ddl="v STRING"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_minutes_seconds(spark):
    values = ["25", "3:48", "0:00", "", None, "12:5", " 7", "1:60", "abc", "40:00"]
    assert _eval(spark, C.minutes_seconds("v"), values) == [1500, 228, 0, 0, 0, 0, 0, 120, 0, 2400]
    assert _eval(spark, C.minutes_unparsed("v"), values) == [
        False, False, False, False, None, True, True, False, True, False]


def test_feed_keys(spark):
    feeds = ["", "seasons[]=2021&team_ids[]=13", "seasons[]=2019&game_ids[]=1012", "seasons[]=2023",
             "seasons[]=x&&team_ids[]="]
    seasons = _eval(spark, C.feed_value("v", "seasons[]"), feeds)
    teams = _eval(spark, C.feed_value("v", "team_ids[]"), feeds)
    games = _eval(spark, C.feed_value("v", "game_ids[]"), feeds)
    parts = _eval(spark, C.feed_parts("v"), feeds)
    assert seasons == [None, 2021, 2019, 2023, None]
    assert teams == [None, 13, None, None, None]
    assert games == [None, None, 1012, None, None]
    assert parts == [0, 2, 2, 1, 2]


def test_calendar_date_ignores_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = _eval(spark, C.calendar_date("v"), ["2021-10-20T00:00:00.000Z", "2022-05-15", "bad", None])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2021, 10, 20), dt.date(2022, 5, 15), None, None]


def test_full_name_and_label(spark):
    df = spark.createDataFrame([("Ann", "Lee "), (None, "X"), ("Bo", None)], "f STRING, l STRING")
    assert [r[0] for r in df.select(C.player_full_name("f", "l")).collect()] == ["Ann Lee ", None, None]
    df = spark.createDataFrame([("Cedar, Bears", 3)], "n STRING, i BIGINT")
    assert df.select(C.team_label("n", "i")).first()[0] == "Cedar, Bears (ID: 3)"


def test_utc_hour_ignores_session_zone(spark):
    from courtside.plans.requests import utc_hour
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 10, 45, tzinfo=dt.timezone.utc),)],
                                   "t TIMESTAMP")
        got = df.select(F.unix_micros(utc_hour("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == int(dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
