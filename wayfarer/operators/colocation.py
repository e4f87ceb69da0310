"""Users seen at the same place at the same time, and the components they form.

Two usable rows (valid time and point) are *close* when they lie at most
``max_km`` apart and at most ``max_s`` seconds apart. Users are linked when
rows of two different users are close.

Emitting every close pair would be quadratic at a busy venue, so links are
thinned without changing the connected components:

* Rows in one small cube of space and one slot of time are all close, so each
  of their users is linked only to the smallest one, the *leader*.
* What is left are rows of different cubes or slots. They are looked for only
  in the surroundings of each row in space and time, and link the leaders.

Cubes divide the space around the unit sphere, so there is no seam at
longitude 180 or the poles. Each row is copied to the few large cubes that its
surroundings reach into, however many other points lie there: what is shuffled
grows with the rows, not with the density of a city.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.geo import EARTH_RADIUS_KM, haversine_km
from wayfarer.operators import components
from wayfarer.sources.sinks import saved_table

# Sides of the searched blocks: in distances of max_km, and in slots of max_s.
# Larger ones need fewer copies of a row and more comparisons.
BLOCK_REACH = 8
BLOCK_SLOTS = 4


def _axes() -> list[Column]:
    """The point ``lat``, ``lon`` on the unit sphere."""
    p, l = F.radians("lat"), F.radians("lon")
    return [F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)]


def _spots(rows: DataFrame, chord: float, max_s: int) -> DataFrame:
    """Rows with their ``slot`` of time and ``leader``, the smallest user of their small cube in that slot."""
    side = chord / math.sqrt(3) * 0.9999  # no two points of a cube are farther apart than the chord
    cube = [F.floor(x / side) for x in _axes()]
    # A slot holds max_s + 1 whole seconds, so its rows are at most max_s apart.
    rows = rows.select("user_id", "utc_s", "lat", "lon", F.floor(F.col("utc_s") / (max_s + 1)).alias("slot"))
    return rows.withColumn("leader", F.min("user_id").over(Window.partitionBy(*cube, "slot")))


def _links_between_spots(spots: DataFrame, chord: float, max_km: float, max_s: int) -> DataFrame:
    """``a, b``: leaders of close rows that don't share a leader."""
    # Rows of one point, slot and leader are close to the same others as their first and last one.
    spots = spots.groupBy("lat", "lon", "slot", "leader").agg(F.min("utc_s").alias("first"), F.max("utc_s").alias("last"))
    reach = chord * 1.0001
    side = reach * BLOCK_REACH
    # Blocks are told apart by a hash; what meets by chance is sorted out by distance and time.
    home = F.xxhash64(*[F.floor(x / side) for x in _axes()], F.floor(F.col("slot") / BLOCK_SLOTS))
    there = spots.select(home.alias("block"), *[F.col(c).alias(f"b_{c}") for c in spots.columns if c != "slot"])

    # Later rows look for earlier ones: in their own slot and the one before.
    around = spots
    for name, x in zip("xyz", _axes()):
        sides = F.array_distinct(F.array(F.floor((x - reach) / side), F.floor((x + reach) / side)))
        around = around.withColumn(name, F.explode(sides))
    slots = F.array_distinct(F.array(F.floor((F.col("slot") - 1) / BLOCK_SLOTS), F.floor(F.col("slot") / BLOCK_SLOTS)))
    around = around.withColumn("t", F.explode(slots))
    around = around.select(F.xxhash64("x", "y", "z", "t").alias("block"), "lat", "lon", "first", "last", "leader")

    close = (
        (F.col("leader") != F.col("b_leader"))
        & (F.col("first") - F.col("b_last") <= max_s)
        & (F.col("b_first") - F.col("last") <= max_s)
        & (haversine_km("lat", "lon", "b_lat", "b_lon") <= max_km)
    )
    return around.join(there, "block").where(close).select(F.col("leader").alias("a"), F.col("b_leader").alias("b"))


def user_links(rows: DataFrame, max_km: float, max_s: int) -> DataFrame:
    """Distinct ``(u, v)`` with ``u < v`` whose connected components are those of all linked users.

    ``rows`` has ``user_id``, ``lat``, ``lon`` and the time ``utc_s`` in whole seconds.
    """
    chord = 2 * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2)
    spots = saved_table(_spots(rows, chord, max_s), "spots")
    links = spots.select(F.col("user_id").alias("a"), F.col("leader").alias("b")).unionByName(
        _links_between_spots(spots, chord, max_km, max_s)
    )
    return links.where("a != b").select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``user_id, component_id``: the smallest user id reachable over ``(u, v)`` links."""
    found = components.connected_components(links.select(F.col("u").alias("a"), F.col("v").alias("b")))
    return found.select(F.col("node").alias("user_id"), F.col("component").alias("component_id"))
