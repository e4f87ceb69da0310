"""Runs of rows over slices of time, home cities and trips, on small made-up histories."""

from __future__ import annotations

import random
from itertools import groupby

from pyspark.sql import functions as F

from wayfarer.operators.trips import find_trips, home_cities, number_runs

ROWS = "user_id long, utc_s long, checkin_id long, lat double, lon double, away boolean"


def test_runs_keep_their_number_across_slices(spark):
    rng, rows, want = random.Random(3), [], {}
    for user in range(12):
        flags, at = [rng.random() < (0.9 if user % 2 else 0.4) for _ in range(user * 9)], rng.randint(-900, 900)
        run = 0
        for away, same in groupby(flags):
            run += away
            for _ in same:
                at += rng.choice([0, 1, 30, 700])  # several rows a slice, and slices without rows
                rows.append((user, at, len(rows), 1.0, 1.0, away))
                if away:
                    want[len(rows) - 1] = run
    rng.shuffle(rows)
    got = number_runs(spark.createDataFrame(rows, ROWS), "user_id", "away", bucket_seconds=100).collect()
    assert {r.checkin_id: r.run_no for r in got} == want and len(got) == len(want)


def test_trips_begin_and_end_anywhere(spark):
    day = 86_400
    stays = [  # user, time, id, city
        (1, 0, 1, "Away"), (1, day, 2, "Home"), (1, 2 * day, 3, "Home"), (1, 3 * day, 4, "Beta"), (1, 4 * day, 5, "Alfa"),
        (1, 5 * day, 5, "Alfa"), (2, 0, 6, "Home"), (3, 0, 7, "Beta"), (3, 1, 8, "Alfa"), (3, 2, 8, "Beta"),
    ]
    placed = spark.createDataFrame([(*s, 1.0, 1.0, "Land") for s in stays], "user_id long, utc_s long, checkin_id long, city string, lat double, lon double, country string")
    placed = placed.withColumn("utc_ts", F.expr("timestampadd(SECOND, utc_s, timestamp_ntz'1970-01-01 00:00:00')"))
    homes = {r.user_id: (r.city, r.n_home, r.n_total) for r in home_cities(placed).collect()}
    assert homes == {1: ("Home", 2, 5), 2: ("Home", 1, 1), 3: ("Beta", 2, 2)}
    trips = find_trips(placed, home_cities(placed)).orderBy("user_id", "trip_no").collect()
    got = [(r.user_id, r.trip_no, r.start_utc.day, r.end_utc.day, r.n_checkins, r.n_cities, r.dest_city) for r in trips]
    assert got == [(1, 1, 1, 1, 1, 1, "Away"), (1, 2, 4, 6, 2, 2, "Alfa"), (3, 1, 1, 1, 1, 1, "Alfa")]
