"""What kinds of places stand near a point: a distance join of two tables that counts every match once."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.geo import EARTH_RADIUS_KM, haversine_km

CUBE = ["cx", "cy", "cz"]


def _cube(side: float) -> list[Column]:
    """The cube of a grid in space that holds a point of the unit sphere; there is no seam at the poles or at longitude 180."""
    p, l = F.radians("lat"), F.radians("lon")
    axes = F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)
    return [F.floor(x / side).alias(c) for x, c in zip(axes, CUBE)]


def labels_near(points: DataFrame, places: DataFrame, max_km: float) -> DataFrame:
    """``lat, lon, label``: for each distinct point, every label with a place at most ``max_km`` away, once.

    ``points`` has valid points ``lat`` and ``lon``, ``places`` also a ``label``.

    At a busy spot, pairing all points with all places would be quadratic.
    Most answers need no pair: in a small cube whose corners are no farther
    apart than ``max_km``, every point is near every label. Only for labels of
    the surrounding cubes that a point did not get so are distances measured.
    """
    chord = 2 * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2)
    small, large = chord / math.sqrt(3) * 0.9999, chord * 1.0001
    points, places = points.select("lat", "lon").distinct(), places.select("lat", "lon", "label").distinct()

    labels = places.select("label", *_cube(small)).distinct()
    sure = points.select("lat", "lon", *_cube(small)).join(labels, CUBE).select("lat", "lon", "label")

    steps = F.array(*[F.struct(*[F.lit(x).alias(c) for x, c in zip(step, CUBE)]) for step in itertools.product((-1, 0, 1), repeat=3)])
    around = points.select("lat", "lon", *_cube(large), F.explode(steps).alias("step"))
    around = around.select("lat", "lon", *[(F.col(c) + F.col(f"step.{c}")).alias(c) for c in CUBE])
    placed = places.select("label", *_cube(large), F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    unsure = around.join(placed.select("label", *CUBE).distinct(), CUBE).join(sure, ["lat", "lon", "label"], "left_anti")
    measured = unsure.join(placed, ["label", *CUBE]).where(haversine_km("lat", "lon", "p_lat", "p_lon") <= max_km)
    return sure.unionByName(measured.select("lat", "lon", "label").distinct())
