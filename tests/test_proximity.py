"""Labels near a point against the distance of every pair; all places are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from wayfarer.functions.geo import haversine_km
from wayfarer.operators.proximity import labels_near


@pytest.mark.parametrize("max_km", [0.5, 900.0])
def test_labels_near_equal_those_of_all_pairs(spark, max_km):
    rng, spread = random.Random(5), max_km / 111
    centres = [(0.0, 0.0), (51.5, 0.0), (89.99, 10.0), (-90.0, 0.0), (10.0, 180.0), (-45.3, -180.0)]

    def somewhere():
        lat, lon = rng.choice(centres)
        lat = max(-90.0, min(90.0, lat + rng.uniform(-2, 2) * spread))
        lon += rng.uniform(-2, 2) * spread
        return lat, lon - 360 if lon > 180 else lon + 360 if lon < -180 else lon

    points = spark.createDataFrame([somewhere() for _ in range(150)] * 2 + [(-90.0, 77.0)], "lat double, lon double")
    places = spark.createDataFrame([(*somewhere(), f"kind {i % 7}") for i in range(200)], "lat double, lon double, label string")
    other = places.select("label", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    pairs = points.crossJoin(other).where(haversine_km("lat", "lon", "p_lat", "p_lon") <= max_km)
    got = [tuple(r) for r in labels_near(points, places, max_km).collect()]
    assert len(got) == len(set(got)) and set(got) == {tuple(r) for r in pairs.select("lat", "lon", "label").collect()}


def test_a_busy_spot_is_not_paired(spark):
    """4,000 points and 4,000 places of one label within 100 m would make 16 million pairs."""
    near = lambda n: spark.range(n).select((F.lit(10) + F.col("id") * 1e-7).alias("lat"), F.lit(20.0).alias("lon"), F.lit("bar").alias("label"))
    found = labels_near(near(4_000), near(4_000), 0.5)
    assert found.count() == 4_000
