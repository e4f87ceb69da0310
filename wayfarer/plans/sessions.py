"""Session jobs: path lengths, legs, trajectories, durations and city moves.

All path-order work goes through :mod:`wayfarer.operators.paths`, which
splits every session into time buckets before windowing, so a session
holding a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.geo import haversine_km, valid_point
from wayfarer.operators.medians import grouped_medians
from wayfarer.operators.nearest import assign_nearest_city
from wayfarer.operators.colocation import connected_components, user_links
from wayfarer.operators.ranking import stationary_rank
from wayfarer.operators.paths import (
    ORDER_KEY,
    path_stats,
    session_legs as ordered_legs,
    trajectories,
    usable_checkins,
    with_previous,
    with_utc_time,
)
from wayfarer.sources.sinks import write_single_text_file
from wayfarer.sources.tables import CHECKIN_COLUMNS, load_checkins, load_cities

MIN_CHECKINS = 4
MIN_KM = 50.0
TOP_SESSIONS = 100
MAX_SPEED_KMH = 1000.0
EXPORT_SEPARATOR = "    "


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_checkins(load_checkins(spark, data_dir).select(*CHECKIN_COLUMNS))


def session_path_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable row count and path length of every session with a usable row."""
    return path_stats(_usable(spark, data_dir))


def session_distance(spark: SparkSession, data_dir: str, min_checkins: int = MIN_CHECKINS) -> DataFrame:
    """Path length of each session with at least ``min_checkins`` usable rows."""
    return session_path_stats(spark, data_dir).where(F.col("n_checkins") >= min_checkins)


def sessions_over_distance(
    spark: SparkSession, data_dir: str, min_km: float = MIN_KM, min_checkins: int = MIN_CHECKINS
) -> DataFrame:
    """All sessions of :func:`session_distance` strictly longer than ``min_km``."""
    return session_distance(spark, data_dir, min_checkins).where(F.col("distance_km") > min_km)


def _ranked_top(sessions: DataFrame, k: int) -> DataFrame:
    order = [F.desc("distance_km"), F.asc("session_id")]
    top = sessions.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *sessions.columns)


def top_sessions_by_distance(spark: SparkSession, data_dir: str, k: int = TOP_SESSIONS) -> DataFrame:
    """The ``k`` farthest-travelling sessions over 50 km, ranked; ties to the smaller id."""
    return _ranked_top(sessions_over_distance(spark, data_dir), k)


def longest_sessions_rows(spark: SparkSession, data_dir: str, k: int = TOP_SESSIONS) -> DataFrame:
    """Every check-in row of the top ``k`` sessions, with the session's distance.

    The top-k list has at most ``k`` rows, so it is broadcast and the
    check-ins stream past it with no shuffle of the fact table.
    """
    top = top_sessions_by_distance(spark, data_dir, k).select("session_id", "distance_km", "rank")
    rows = load_checkins(spark, data_dir, table_order=True)
    return rows.join(F.broadcast(top), "session_id").select(
        "session_id", "distance_km", *[c for c in CHECKIN_COLUMNS if c != "session_id"], "rank", "src_file", "src_row"
    )


EXPORT_COLUMNS = ["session_id", "distance_km"] + [c for c in CHECKIN_COLUMNS if c != "session_id"]


def longest_sessions_export(
    spark: SparkSession, data_dir: str, output_path: str | None = None, k: int = TOP_SESSIONS
) -> DataFrame:
    """Rows of the ``k`` farthest sessions; with ``output_path``, also one text file.

    The file has one line per row, fields in column order joined by four
    spaces, NULL as an empty field, sorted by rank and then table order. It
    fails if ``output_path`` exists.
    """
    rows = longest_sessions_rows(spark, data_dir, k)
    if output_path is not None:
        write_single_text_file(rows, output_path, EXPORT_SEPARATOR, ["rank", "src_file", "src_row"], EXPORT_COLUMNS)
    return rows.select(*EXPORT_COLUMNS)


def session_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable row in session path order with the leg from the previous one."""
    return ordered_legs(_usable(spark, data_dir))


def session_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered array of usable points per session."""
    return trajectories(_usable(spark, data_dir))


def session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last valid time per session and the seconds between them."""
    df = with_utc_time(load_checkins(spark, data_dir)).where(F.col("utc_ts").isNotNull())
    g = df.groupBy("session_id").agg(
        F.min("utc_ts").alias("first_utc"),
        F.max("utc_ts").alias("last_utc"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return g.select(
        "session_id",
        "first_utc",
        "last_utc",
        F.timestamp_diff("SECOND", F.col("first_utc"), F.col("last_utc")).alias("duration_s"),
        "n_rows",
    )


def _legs_with_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs with their length, time and speed; a leg that takes no time has no speed."""
    rows = with_previous(_usable(spark, data_dir).select("session_id", *ORDER_KEY))
    legs = rows.where(F.col("prev").isNotNull()).select(
        "session_id",
        F.col("prev.checkin_id").alias("prev_checkin_id"),
        "checkin_id",
        haversine_km(F.col("prev.lat"), F.col("prev.lon"), "lat", "lon").alias("leg_km"),
        (F.col("utc_s") - F.col("prev.utc_s")).alias("gap_s"),
    )
    speed = F.when(F.col("gap_s") != 0, F.col("leg_km") * 3600 / F.col("gap_s"))
    return legs.withColumn("speed_kmh", speed)


def _implausible(max_kmh: float) -> Column:
    return (F.col("leg_km") > 0) & ((F.col("gap_s") == 0) | (F.col("speed_kmh") > max_kmh))


def implausible_speed_legs(spark: SparkSession, data_dir: str, max_kmh: float = MAX_SPEED_KMH) -> DataFrame:
    """Legs with positive length that imply travel faster than ``max_kmh``."""
    return _legs_with_speed(spark, data_dir).where(_implausible(max_kmh))


def session_speed_profile(spark: SparkSession, data_dir: str, max_kmh: float = MAX_SPEED_KMH) -> DataFrame:
    """Median and greatest leg speed of each session with a leg.

    A session is ``teleporting`` if its median speed exceeds ``max_kmh``;
    ``n_implausible`` counts its single legs that do, or that take no time.
    """
    speeds = _legs_with_speed(spark, data_dir).groupBy("session_id", "speed_kmh").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(_implausible(max_kmh), 1)).alias("n_implausible")
    )
    totals = speeds.groupBy("session_id").agg(
        F.sum("n").alias("n_legs"), F.max("speed_kmh").alias("max_kmh"), F.sum("n_implausible").alias("n_implausible")
    )
    return totals.join(grouped_medians(speeds, "session_id", "speed_kmh", "n"), "session_id", "left").select(
        "session_id",
        "n_legs",
        F.col("median").alias("median_kmh"),
        "max_kmh",
        "n_implausible",
        F.coalesce(F.col("median") > max_kmh, F.lit(False)).alias("teleporting"),
    )


def placed_usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows with the nearest city of their point."""
    usable = _usable(spark, data_dir).select("session_id", "user_id", *ORDER_KEY, "utc_ts")
    return assign_nearest_city(spark, usable, load_cities(spark, data_dir))


def session_city_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cities per session and the cities of its first and last usable rows.

    First and last rows come from ``min``/``max`` of a struct led by the path
    order, which are ordinary partial aggregates: no window is needed.
    """
    df = placed_usable(spark, data_dir)
    rec = F.struct(*[F.col(c) for c in ORDER_KEY], "city", "country")
    g = df.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_checkins"),
        F.count_distinct(F.struct("city", "country")).alias("n_cities"),
        F.min(rec).alias("_first"),
        F.max(rec).alias("_last"),
    )
    return g.select(
        "session_id", "n_checkins", "n_cities", F.col("_first.city").alias("first_city"), F.col("_last.city").alias("last_city")
    )


def session_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per (origin city, destination city) over sessions with two or more usable rows."""
    df = placed_usable(spark, data_dir)
    rec = F.struct(*[F.col(c) for c in ORDER_KEY], "city", "country")
    g = df.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"), F.min(rec).alias("o"), F.max(rec).alias("d"))
    g = g.where(F.col("n") >= 2).select(
        F.col("o.city").alias("origin_city"),
        F.col("o.country").alias("origin_country"),
        F.col("d.city").alias("dest_city"),
        F.col("d.country").alias("dest_country"),
    )
    return g.groupBy("origin_city", "origin_country", "dest_city", "dest_country").agg(
        F.count(F.lit(1)).alias("n_sessions")
    )


def city_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per consecutive pair of usable rows whose nearest cities differ."""
    rows = with_previous(placed_usable(spark, data_dir), carry=["city", "country"])
    moved = rows.where(
        F.col("prev").isNotNull()
        & ~((F.col("prev.city") == F.col("city")) & (F.col("prev.country") == F.col("country")))
    )
    return moved.select(
        "session_id",
        "user_id",
        F.col("prev.city").alias("from_city"),
        F.col("prev.country").alias("from_country"),
        F.col("city").alias("to_city"),
        F.col("country").alias("to_country"),
    )


def city_transition_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves and distinct sessions per ordered (from city, to city) pair."""
    return city_moves(spark, data_dir).groupBy("from_city", "from_country", "to_city", "to_country").agg(
        F.count(F.lit(1)).alias("n_moves"), F.count_distinct("session_id").alias("n_sessions")
    )


def user_longest_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's session with the greatest path length; ties to the smaller id.

    A user belongs to every session where it has any row, usable or not.
    """
    stats = session_path_stats(spark, data_dir)
    members = load_checkins(spark, data_dir).select("user_id", "session_id").distinct()
    joined = members.join(stats, "session_id")
    best = joined.groupBy("user_id").agg(F.min(F.struct((-F.col("distance_km")).alias("neg"), "session_id")).alias("b"))
    return best.select("user_id", F.col("b.session_id").alias("session_id"), (-F.col("b.neg")).alias("distance_km"))


def user_radius_of_gyration(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMS great-circle distance of each user's valid points from their mean point.

    Two passes: the centre per user, then the mean squared distance to it.
    The join of rows to centres is on ``user_id``; adaptive query execution
    splits the partition of a very busy user across tasks.
    """
    pts = load_checkins(spark, data_dir).where(valid_point("lat", "lon")).select("user_id", "lat", "lon")
    centre = pts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.avg("lat").alias("centre_lat"), F.avg("lon").alias("centre_lon")
    )
    d = haversine_km("lat", "lon", "centre_lat", "centre_lon")
    sq = pts.join(centre, "user_id").groupBy("user_id").agg(F.avg(d * d).alias("_ms"))
    return centre.join(sq, "user_id").select(
        "user_id", "n_points", "centre_lat", "centre_lon", F.sqrt("_ms").alias("radius_km")
    )


# Rank accuracy of the percentile sketch: the returned value's rank is within
# n / QUANTILE_ACCURACY of the exact rank.
QUANTILE_ACCURACY = 10_000


def session_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile of session path length.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    sessions are never sorted globally; each returned value is the length of
    a real session.
    """
    q = F.percentile_approx("distance_km", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = session_distance(spark, data_dir).agg(F.count(F.lit(1)).alias("n_sessions"), q.alias("_q"))
    return g.select(
        "n_sessions", F.col("_q")[0].alias("p50_km"), F.col("_q")[1].alias("p90_km"), F.col("_q")[2].alias("p99_km")
    )


def city_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary visiting rate of each city of the movement network.

    Nodes are the cities of :func:`city_transition_flows`; a damped random
    walk (damping 0.85, uniform restart, dangling cities restarting
    uniformly) moves along flows in proportion to their move counts.
    """
    flows = city_transition_flows(spark, data_dir)
    ranked = stationary_rank(
        flows, ["from_city", "from_country"], ["to_city", "to_country"], "n_moves"
    )
    return ranked.select(F.col("to_city").alias("city"), F.col("to_country").alias("country"), "rank")


COLOCATED_KM = 0.1
COLOCATED_SECONDS = 3600


def colocated_user_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of users linked by usable rows within 0.1 km and one hour of each other.

    One row per user with at least one link; ``component_id`` is the
    smallest user id of the component and ``n_users`` its size.
    """
    links = user_links(_usable(spark, data_dir), COLOCATED_KM, COLOCATED_SECONDS)
    comps = connected_components(links)
    sizes = comps.groupBy("component_id").agg(F.count(F.lit(1)).alias("n_users"))
    return comps.join(sizes, "component_id").select("user_id", "component_id", "n_users")
