"""Operators checked against brute force, exact round trips and their own edge cases."""

from __future__ import annotations

import glob
import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff, duck_connection, duck_rows, spark_rows
from wayfarer.functions.geo import MAX_DISTANCE_KM, haversine_km, valid_point
from wayfarer.functions.times import parse_utc_time
from wayfarer.operators import nearest
from wayfarer.operators.paths import path_stats, usable_checkins, with_previous
from wayfarer.plans import checkins, quality, sentiment, sessions
from wayfarer.plans.reference_sql import reference_sql
from wayfarer.sources.tables import load_checkins, load_cities

# Made-up time strings covering every rule of a valid time.
TIMES = {
    "2015-3-9 23:3:27": "2015-03-09 23:03:27",
    "2016-02-29 23:59:59": "2016-02-29 23:59:59",
    "2015-03-08 02:30:00": "2015-03-08 02:30:00",
    "2015-02-30 10:00:00": None,
    "2015-13-01 00:00:00": None,
    "2015-03-09 24:00:00": None,
    "2015-03-09 23:60:00": None,
    "2015-03-09 23:00:60": None,
    " 2015-03-09 23:03:27": None,
    "2015-03-09 23:03:27 ": None,
    "2015-03-09T23:03:27": None,
    "2015-03-09 23:03:27.5": None,
    "15-06-01 10:00": None,
    "0000-01-01 00:00:00": None,
    "": None,
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_parse_utc_time_rules_and_zone_independence(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(k,) for k in TIMES] + [(None,)], "utc_time string")
        got = {r[0]: r[1] for r in df.select("utc_time", parse_utc_time("utc_time").cast("string")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == {**TIMES, None: None}


def test_haversine_properties(spark):
    rng = random.Random(3)
    rows = [(rng.uniform(-90, 90), rng.uniform(-180, 180), rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(500)]
    rows += [(0.0, 0.0, 0.0, 180.0), (90.0, 0.0, -90.0, 0.0), (10.0, 179.9, 10.0, -179.9)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = df.select(
        haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")
    ).collect()
    assert all(abs(r.x - r.y) < 1e-9 and 0 <= r.x <= MAX_DISTANCE_KM + 1e-9 for r in out)
    assert abs(out[-3].x - MAX_DISTANCE_KM) < 1e-6 and out[-1].x < 25


def _brute_force(spark, points, cities):
    c = nearest.valid_cities(cities).select("city", "country", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))
    pairs = points.where(valid_point("lat", "lon")).crossJoin(c)
    pairs = pairs.withColumn("d", haversine_km("lat", "lon", "c_lat", "c_lon"))
    best = pairs.groupBy("pid").agg(F.min(F.struct("d", "city", "country")).alias("b"))
    return best.select("pid", "b.city", "b.country", F.col("b.d").alias("distance_km"))


def test_grid_index_equals_brute_force_on_hard_points(spark, small_dir):
    rng = random.Random(11)
    cities = load_cities(spark, small_dir)
    city_pts = [(r.lat, r.lon) for r in nearest.valid_cities(cities).collect()]
    pts = []
    for _ in range(3000):  # uniform on the sphere
        pts.append((math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)))
    for la, lo in rng.sample(city_pts, 100):  # just around cities, and exactly on them
        pts.append((la, lo))
        pts.append((max(-90.0, min(90.0, la + rng.uniform(-0.5, 0.5))), max(-180.0, min(180.0, lo + rng.uniform(-0.5, 0.5)))))
    pts += [(90.0, 0.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0), (45.0, 180.0), (-17.0, -179.99), (1.0, 2.0)]
    pts += [(float("nan"), 0.0), (None, 1.0), (95.0, 0.0), (0.0, 181.0)]
    points = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "pid long, lat double, lon double")
    got = nearest.assign_nearest_city(spark, points, cities).select("pid", "city", "country", "distance_km")
    problem = diff(spark_rows(got), spark_rows(_brute_force(spark, points, cities)), digits=12)
    assert problem is None, problem


def test_ties_go_to_the_smaller_city_then_country(spark):
    # Made-up cities: three share one exact point; two more share another.
    cities = spark.createDataFrame(
        [("Beta", 10.0, 20.0, "BB", "Bland", "Other"), ("Alpha", 10.0, 20.0, "ZZ", "Zed", "Other"),
         ("Alpha", 10.0, 20.0, "AA", "Aland", "Other"), ("Gamma", -5.0, 100.0, "GG", "Gland", "Other"),
         ("Delta", -5.0, 100.0, "DD", "Dland", "Other")],
        "city string, lat double, lon double, country_code string, country string, city_type string",
    )
    points = spark.createDataFrame([(1, 10.5, 20.5), (2, -5.0, 100.0), (3, 10.0, 20.0)], "pid long, lat double, lon double")
    got = {r.pid: (r.city, r.country) for r in nearest.assign_nearest_city(spark, points, cities).collect()}
    assert got == {1: ("Alpha", "Aland"), 2: ("Delta", "Dland"), 3: ("Alpha", "Aland")}


def test_no_valid_city_gives_no_match(spark):
    cities = spark.createDataFrame([("X", float("nan"), 0.0, "XX", "Xland", "Other")], "city string, lat double, lon double, country_code string, country string, city_type string")
    points = spark.createDataFrame([(1, 1.0, 1.0)], "pid long, lat double, lon double")
    assert nearest.assign_nearest_city(spark, points, cities).count() == 0


@pytest.mark.parametrize("bucket_seconds", [1, 600, 86_400 * 1000])
def test_session_paths_do_not_depend_on_buckets(spark, odd_dir, bucket_seconds):
    usable = usable_checkins(load_checkins(spark, odd_dir))
    base = path_stats(usable)
    other = path_stats(usable, bucket_seconds=bucket_seconds)
    assert diff(spark_rows(other), spark_rows(base), digits=10) is None
    cols = ["session_id", "checkin_id", "utc_s", "lat", "lon"]
    a = with_previous(usable.select(*cols)).select("session_id", "seq", "checkin_id", "prev.checkin_id")
    b = with_previous(usable.select(*cols), bucket_seconds=bucket_seconds).select("session_id", "seq", "checkin_id", "prev.checkin_id")
    assert diff(spark_rows(a), spark_rows(b)) is None


def test_late_checkins_with_small_slices(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(quality, "ORDER_CHUNK_ROWS", 7)
    got = quality.late_checkins(spark, odd_dir)
    want = duck_rows(duck_connection(odd_dir), reference_sql("late_checkins"))
    assert diff(spark_rows(got), want) is None


def test_session_histogram_law(spark, odd_dir):
    h = checkins.session_length_histogram(spark, odd_dir)
    total = h.agg(F.sum(F.col("session_length") * F.col("n_sessions"))).first()[0]
    assert total == load_checkins(spark, odd_dir).count()


def test_longest_sessions_export_writes_one_file(spark, small_dir):
    out = f"{tempfile.mkdtemp()}/export"
    rows = sessions.longest_sessions_export(spark, small_dir, output_path=out)
    parts = glob.glob(f"{out}/part-*")
    assert len(parts) == 1
    lines = open(parts[0], encoding="utf-8").read().splitlines()
    assert len(lines) == rows.count()
    # Text fields may themselves end in spaces, so only the leading numeric fields are split off.
    fields = [ln.split("    ", 3) for ln in lines]
    ranked = sessions.top_sessions_by_distance(spark, small_dir).select("session_id", "rank").collect()
    rank = {r.session_id: r.rank for r in ranked}
    seen = [rank[int(f[0])] for f in fields]
    assert seen == sorted(seen)
    got = sorted((int(f[0]), round(float(f[1]), 6), int(f[2])) for f in fields)
    want = sorted((r.session_id, round(r.distance_km, 6), r.checkin_id) for r in rows.collect())
    assert got == want
    rebuilt = {
        "    ".join("" if v is None else str(v) for v in (r.user_id, r.utc_time, r.tz_offset_min)) for r in rows.collect()
    }
    assert all(any(f[3].startswith(x) for x in rebuilt) for f in fields[:50])
    with pytest.raises(Exception):
        sessions.longest_sessions_export(spark, small_dir, output_path=out)


def test_city_weekday_sentiment_text_round_trip(spark, odd_dir):
    out = f"{tempfile.mkdtemp()}/scores"
    result = sentiment.city_weekday_sentiment(spark, odd_dir, output_path=out)
    lines = [ln for p in glob.glob(f"{out}/part-*") for ln in open(p, encoding="utf-8").read().split("\n") if ln]
    parsed = sorted((ln.rsplit("  ", 2)[0], ln.rsplit("  ", 2)[1], int(ln.rsplit("  ", 2)[2])) for ln in lines)
    assert parsed == sorted(tuple(r) for r in result.collect())
    with pytest.raises(Exception):
        sentiment.city_weekday_sentiment(spark, odd_dir, output_path=out)


def test_validation_and_dedup_tables(spark, odd_dir):
    base = tempfile.mkdtemp()
    quarantine = quality.checkin_validation(spark, odd_dir, output_dir=f"{base}/checkins")
    clean = spark.read.parquet(f"{base}/checkins/clean")
    assert dict(clean.dtypes)["utc_time"] == "timestamp_ntz"
    assert clean.count() + quarantine.count() == load_checkins(spark, odd_dir).count()
    assert spark.read.parquet(f"{base}/checkins/quarantine").count() == quarantine.count()
    tq = quality.tweet_validation(spark, odd_dir, output_dir=f"{base}/tweets")
    assert spark.read.parquet(f"{base}/tweets/clean").count() + tq.count() == spark.read.parquet(f"{odd_dir}/tweets.parquet").count()
    deduped = checkins.checkin_dedup(spark, odd_dir, output_path=f"{base}/dedup")
    assert os.path.isdir(f"{base}/dedup")
    assert deduped.agg(F.sum("n_rows")).first()[0] == load_checkins(spark, odd_dir).count()
    assert deduped.count() == deduped.select("checkin_id").distinct().count()
