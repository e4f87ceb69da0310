"""Exact nearest-city search for check-ins and tweets.

The city list is a small, fixed dimension table. Checking every city for
every point costs one haversine per (point, city) pair, so instead we build
a grid index once, from the cities alone:

* The sphere is cut into cells of ``GRID_DEG`` degrees. Every point ``p`` of
  a cell with centre ``c`` lies within the angle ``rho = radians(GRID_DEG)``
  of ``c`` (half a cell along the meridian plus at most half a cell along
  the parallel).
* By the triangle inequality, a city ``k`` can only be the nearest city of a
  point of that cell if ``angle(c, k) <= min_j angle(c, j) + 2 rho``. Every
  other city is provably farther than the best one, so dropping it changes
  no answer. ``SLACK_KM`` absorbs floating-point rounding.

Angles between cell centres and cities are compared through dot products of
unit vectors, which cost three multiplications per pair instead of six
trigonometric calls. The index (one row per cell, holding an array of
candidate cities, about three on average) has a size fixed by the grid and
the city list, never by the fact tables. It is broadcast behind a size check
and joined to the points on the cell id, so the fact table streams through
with no shuffle; the nearest candidate is then picked inside the row with
``array_min`` over ``struct(distance, city, country)``, which also applies
the tie rule (smaller city, then country, in code-point order).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.geo import EARTH_RADIUS_KM, haversine_km, valid_point

# The index is built in two levels: coarse cells check every city, fine cells
# check only their coarse cell's candidates. Both sizes divide 90 and 180.
COARSE_GRID_DEG = 6
GRID_DEG = 1
SLACK_KM = 1.0

# Sizes up to which the city list and the index are shipped to every task;
# longer ones are joined in other ways.
MAX_BROADCAST_CITIES = 50_000
MAX_BROADCAST_CANDIDATES = 1_000_000


def point_cell(lat: str | Column = "lat", lon: str | Column = "lon", grid_deg: int = GRID_DEG) -> Column:
    """Grid cell id of a valid point; latitude 90 and longitude 180 fall in the last cell."""
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    row = F.least(F.floor(la / grid_deg), F.lit(90 // grid_deg - 1)) + 90 // grid_deg
    col = F.least(F.floor(lo / grid_deg), F.lit(180 // grid_deg - 1)) + 180 // grid_deg
    return (row * (360 // grid_deg) + col).cast("int")


def valid_cities(cities: DataFrame) -> DataFrame:
    """Cities rows with a valid point, reduced to the fields a match carries."""
    cc = F.col("country_code") if "country_code" in cities.columns else F.lit(None).cast("string")
    return cities.where(valid_point("lat", "lon")).select(
        "city", "country", cc.alias("country_code"), "lat", "lon"
    )


def _sized_cities(cities: DataFrame) -> DataFrame:
    """Valid cities, with a broadcast hint if there are at most ``MAX_BROADCAST_CITIES``."""
    valid = valid_cities(cities)
    small = valid.limit(MAX_BROADCAST_CITIES + 1).count() <= MAX_BROADCAST_CITIES
    return F.broadcast(valid) if small else valid


def _unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def _grid_cells(spark: SparkSession, grid_deg: int) -> DataFrame:
    """``cell, clat, clon, x, y, z``: every cell of a grid with its centre and unit vector."""
    lon_cells = 360 // grid_deg
    clat = (F.floor(F.col("id") / lon_cells) - 90 // grid_deg) * grid_deg + grid_deg / 2
    clon = (F.col("id") % lon_cells - 180 // grid_deg) * grid_deg + grid_deg / 2
    x, y, z = _unit_vector(clat, clon)
    return spark.range((180 // grid_deg) * lon_cells).select(
        F.col("id").cast("int").alias("cell"), clat.alias("clat"), clon.alias("clon"), x.alias("x"), y.alias("y"), z.alias("z")
    )


def _keep_possible(pairs: DataFrame, grid_deg: int) -> DataFrame:
    """From ``cell, c, dot`` pairs, the sorted candidates per cell that can be nearest in it.

    A cell's points lie within ``rho = radians(grid_deg)`` of its centre, so
    a city farther from the centre than the nearest one plus ``2 rho`` (plus
    slack for rounding) is never nearest inside the cell.
    """
    best = pairs.groupBy("cell").agg(F.max("dot").alias("best_dot"))
    best_angle = F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("best_dot"))))
    reach = F.least(F.lit(math.pi), best_angle + (2 * math.radians(grid_deg) + SLACK_KM / EARTH_RADIUS_KM))
    bounds = best.select("cell", F.cos(reach).alias("min_dot"))
    near = pairs.join(F.broadcast(bounds), "cell").where(F.col("dot") >= F.col("min_dot"))
    # Sorted by (city, country): on equal distance the earlier position wins.
    return near.groupBy("cell").agg(F.array_sort(F.collect_list("c")).alias("candidates"))


def _dot(c: Column) -> Column:
    return F.col("x") * c["kx"] + F.col("y") * c["ky"] + F.col("z") * c["kz"]


def build_city_index(spark: SparkSession, cities: DataFrame) -> DataFrame:
    """One row per fine grid cell: ``cell`` and ``candidates``, the cities that can be nearest there.

    Coarse cells are paired with every city of the checked, broadcast city
    list (a nested-loop join whose pairs stay in the task that made them);
    each fine cell is then paired only with the candidates of the coarse cell
    holding its centre, a superset of the cities that can be nearest in the
    fine cell. Angles are compared through dot products of unit vectors.
    Both aggregations combine map-side before their cell-sized shuffles.
    """
    kx, ky, kz = _unit_vector(F.col("lat"), F.col("lon"))
    city = valid_cities(cities).select(
        F.struct(
            "city",
            "country",
            "country_code",
            F.radians("lat").alias("rlat"),
            F.radians("lon").alias("rlon"),
            F.cos(F.radians("lat")).alias("cos_rlat"),
            kx.alias("kx"),
            ky.alias("ky"),
            kz.alias("kz"),
        ).alias("c")
    )
    coarse_cells = _grid_cells(spark, COARSE_GRID_DEG)
    coarse = _keep_possible(city.crossJoin(F.broadcast(coarse_cells)).select("cell", "c", _dot(F.col("c")).alias("dot")), COARSE_GRID_DEG)
    fine_cells = _grid_cells(spark, GRID_DEG).withColumn("parent", point_cell("clat", "clon", COARSE_GRID_DEG))
    fine_pairs = fine_cells.join(coarse.withColumnRenamed("cell", "parent"), "parent").select(
        "cell", "x", "y", "z", F.explode("candidates").alias("c")
    )
    fine = _keep_possible(fine_pairs.select("cell", "c", _dot(F.col("c")).alias("dot")), GRID_DEG)
    # Only what the distance computation and the answer need travels with the index.
    kept = ["city", "country", "country_code", "rlat", "rlon", "cos_rlat"]
    return fine.select("cell", F.transform("candidates", lambda c: F.struct(*[c[k].alias(k) for k in kept])).alias("candidates"))


def _index_for_join(spark: SparkSession, cities: DataFrame) -> DataFrame:
    """The city index, broadcast when its candidate count is within bounds.

    The index depends on the city list alone; it is cached so that the size
    check and the join share one build.
    """
    index = build_city_index(spark, cities).cache()
    total = index.select(F.coalesce(F.sum(F.size("candidates")), F.lit(0))).first()[0]
    return F.broadcast(index) if total <= MAX_BROADCAST_CANDIDATES else index


# Candidate positions measured with generated code; longer lists finish with a
# higher-order function over the remaining positions.
WRITTEN_OUT = 6


def _candidate_km(c: Column, p1: Column, l1: Column, cos_p1: Column) -> Column:
    """Haversine km from the row's point to candidate ``c``, as :func:`haversine_km` computes it.

    Each candidate carries its latitude and longitude in radians and the
    cosine of its latitude, and the point's own terms are computed once per
    row. The clamp uses ``least``, which is safe here because the term is
    never NULL for a present candidate.
    """
    s_lat = F.sin((c["rlat"] - p1) / 2)
    s_lon = F.sin((c["rlon"] - l1) / 2)
    a = s_lat * s_lat + cos_p1 * c["cos_rlat"] * (s_lon * s_lon)
    return F.asin(F.sqrt(F.least(a, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def _best(lat: str, lon: str) -> Column:
    """``struct(distance_km, pos)`` of the nearest candidate of a row.

    Candidates are sorted by (city, country), so the least distance at the
    first position where it occurs applies the tie rule: equal distances go
    to the smaller city, then country. The first ``WRITTEN_OUT`` positions
    (most lists are shorter) are written out as plain column arithmetic, so
    they compile to generated code; only rows with longer lists evaluate a
    higher-order function over the rest, and a later position wins only when
    strictly nearer.
    """
    p1 = F.radians(F.col(lat))
    l1 = F.radians(F.col(lon))
    cos_p1 = F.cos(p1)
    cands = F.col("candidates")
    n = F.size(cands)
    kms = [F.when(n > i, _candidate_km(F.get(cands, i), p1, l1, cos_p1)) for i in range(WRITTEN_OUT)]
    head_km = F.least(*kms)
    head_pos = F.when(kms[0] == head_km, F.lit(0))
    for i in range(1, WRITTEN_OUT):
        head_pos = head_pos.when(kms[i] == head_km, F.lit(i))
    head = F.struct(head_km.alias("distance_km"), head_pos.alias("pos"))
    rest = F.slice(cands, WRITTEN_OUT + 1, F.greatest(n - WRITTEN_OUT, F.lit(1)))
    tail = F.array_min(
        F.transform(
            rest,
            lambda c, i: F.struct(_candidate_km(c, p1, l1, cos_p1).alias("distance_km"), (i + WRITTEN_OUT).alias("pos")),
        )
    )
    return F.when((n > WRITTEN_OUT) & (tail["distance_km"] < head_km), tail).otherwise(head)


def assign_nearest_city(
    spark: SparkSession,
    points: DataFrame,
    cities: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    keep_invalid: bool = False,
) -> DataFrame:
    """Add ``city``, ``country``, ``country_code`` and ``distance_km`` to each row.

    Rows with an invalid point are dropped, or kept with NULL city fields when
    ``keep_invalid`` is set. No city list row with a valid point means no match.
    """
    index = _index_for_join(spark, cities)
    tagged = points.withColumn("_cell", F.when(valid_point(lat, lon), point_cell(lat, lon)))
    joined = tagged.join(index, tagged["_cell"] == index["cell"], "left" if keep_invalid else "inner")
    chosen = joined.select(*[tagged[c] for c in points.columns], "candidates", _best(lat, lon).alias("_best"))
    city = F.get(F.col("candidates"), F.col("_best.pos"))
    return chosen.select(
        *points.columns,
        city["city"].alias("city"),
        city["country"].alias("country"),
        city["country_code"].alias("country_code"),
        F.col("_best.distance_km").alias("distance_km"),
    )


def nearest_city_by_id(spark: SparkSession, checkins: DataFrame, cities: DataFrame) -> DataFrame:
    """Closest city per ``checkin_id`` over all valid points of its rows.

    Repeated ids collapse to the least-distance pair, ties to the smaller
    city, then country.
    """
    matched = assign_nearest_city(spark, checkins.select("checkin_id", "lat", "lon"), cities)
    best = F.min(F.struct("distance_km", "city", "country"))
    return matched.groupBy("checkin_id").agg(best.alias("b")).select(
        "checkin_id", "b.city", "b.country", "b.distance_km"
    )


def pairwise_city_distances(spark: SparkSession, points: DataFrame, cities: DataFrame, key: str = "checkin_id") -> DataFrame:
    """Distance from every valid point to every valid city.

    This is the full pairing behind nearest-city search; its size is the
    number of points times the number of cities. Up to
    ``MAX_BROADCAST_CITIES`` cities are broadcast, so that the point table is
    not shuffled.
    """
    pts = points.where(valid_point("lat", "lon")).select(key, F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    city = _sized_cities(cities)
    return pts.crossJoin(city).select(
        key, "city", "country", haversine_km("p_lat", "p_lon", "lat", "lon").alias("distance_km")
    )
