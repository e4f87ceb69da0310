"""Wall times in a time zone, whatever the session's own zone is."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from compare import normalized
from wayfarer.functions.times import wall_time_of_ms
from wayfarer.plans import sentiment


@pytest.fixture(params=["UTC", "Asia/Kolkata"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("tz", ["America/New_York", "Australia/Lord_Howe", "Asia/Kathmandu", "UTC"])
def test_clock_shows_daylight_saving(zoned, tz):
    # Around both changes of 2016 in New York, the start of 1970, before it, and a part of a second.
    instants = [1457848799999, 1457848800000, 1478411999000, 1478412000000, 0, -1, 1467331200123]
    rows = zoned.createDataFrame([(ms,) for ms in instants], "ms long").select("ms", wall_time_of_ms("ms", tz).alias("t")).collect()
    for r in rows:
        assert r.t == (dt.datetime(1970, 1, 1, tzinfo=dt.UTC) + dt.timedelta(milliseconds=r.ms)).astimezone(ZoneInfo(tz)).replace(tzinfo=None)


def test_an_unknown_zone_is_an_error(spark):
    with pytest.raises(PySparkException):
        spark.range(1).select(wall_time_of_ms("id", "Nowhere/Town")).collect()


def test_weekly_mood_does_not_depend_on_the_session(zoned, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        hours = sentiment.weekly_mood(zoned, data_dir)
        days = hours.groupBy("weekday").agg(F.sum("n_tweets").alias("n_tweets"), F.sum("score").alias("score"))
        assert normalized(map(tuple, days.collect())) == normalized(map(tuple, sentiment.weekday_sentiment(zoned, data_dir).collect()))
    local = sentiment.weekly_mood_local_time(zoned, small_dir)
    assert local.agg(F.sum("n_tweets")).first() == sentiment.weekly_mood(zoned, small_dir).agg(F.sum("n_tweets")).first()
