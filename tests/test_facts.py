"""Which version of a check-in stays in the fact table, and how the tables are stored; all rows are made up."""

from __future__ import annotations

import os
import uuid

from wayfarer.plans import facts
from wayfarer.sources.tables import CHECKIN_SCHEMA, CITY_SCHEMA, with_table_order


def checkin(number: int, time: str = "2015-03-31 23:30:00", offset: int | None = 60, lat: float | None = 1.0, label: str | None = "x"):
    return number, 1, 1, time, offset, lat, 2.0, label, ""


def test_a_broken_later_version_never_replaces_a_clean_one(spark):
    rows = [
        checkin(1, label="old"), checkin(1, label="new"), checkin(1, "2015-02-30 10:00:00"), checkin(1, lat=None), checkin(1, offset=None),
        checkin(2, offset=841), checkin(3, label=None), checkin(2, "2015-4-1 0:0:0", label="late"),
    ]
    got = facts.last_clean_checkins(with_table_order(spark.createDataFrame(rows, CHECKIN_SCHEMA).coalesce(1))).collect()
    assert {(r.checkin_id, r.category) for r in got} == {(1, "new"), (2, "late"), (3, None)} and len(got) == 3


def test_checkins_are_stored_by_utc_month(spark, scratch):
    data = f"{scratch}/facts-{uuid.uuid4().hex[:8]}"
    rows = [checkin(1), checkin(2, "2015-4-1 0:0:0", offset=-60)]
    spark.createDataFrame(rows, CHECKIN_SCHEMA).write.parquet(f"{data}/checkins.parquet")
    spark.createDataFrame([("Town", 1.0, 2.0, "XX", "Land", "Other")], CITY_SCHEMA).write.parquet(f"{data}/cities.parquet")
    table = facts.checkin_fact_table(spark, data, output_path=f"{data}/facts")
    assert {(r.checkin_id, str(r.local_ts), r.city) for r in table.collect()} == {(1, "2015-04-01 00:30:00", "Town"), (2, "2015-03-31 23:00:00", "Town")}
    assert {f for f in os.listdir(f"{data}/facts") if "=" in f} == {"month=2015-03-01", "month=2015-04-01"}
    stored = spark.read.parquet(f"{data}/facts").where("month = date'2015-04-01'")
    assert [r.checkin_id for r in stored.collect()] == [2]


def test_delivering_posts_again_changes_nothing(spark, odd_dir, scratch):
    data = f"{scratch}/again-{uuid.uuid4().hex[:8]}"
    for name in ("tweets", "cities", "positive_words", "negative_words"):
        rows = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        (rows.union(rows) if name == "tweets" else rows).write.parquet(f"{data}/{name}.parquet")
    once, twice = facts.tweet_fact_table(spark, odd_dir), facts.tweet_fact_table(spark, data)
    assert once.count() == twice.count() > 0
    assert once.exceptAll(twice).isEmpty()
