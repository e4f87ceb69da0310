"""Session paths: usable rows, ordered legs and path lengths.

A session is every check-in with one ``session_id``, whatever its user. Its
*usable* rows have a valid time and a valid point; they are ordered by time,
then ``checkin_id``, ``lat``, ``lon``, and consecutive usable rows form the
legs of the session's path.

Skew. One session may hold a large share of all rows, and a window
partitioned by ``session_id`` alone would put it in a single task. Every
operator here therefore windows over ``(session_id, bucket)`` where the
bucket is the row's time cut into ``bucket_seconds`` slices. Because the
path order starts with time, bucket order agrees with path order, so the
legs that cross a bucket boundary can be stitched from one small summary row
per bucket (its first and last row). The answers are exact; only the
summary table, whose size is the number of (session, bucket) pairs, is
shuffled a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.geo import haversine_km, valid_point
from wayfarer.functions.times import epoch_seconds, parse_utc_time, timestamp_of

ORDER_KEY = ["utc_s", "checkin_id", "lat", "lon"]
DEFAULT_BUCKET_SECONDS = 86_400


def with_utc_time(checkins: DataFrame) -> DataFrame:
    """Add ``utc_ts`` (parsed ``timestamp_ntz`` or NULL) and ``utc_s`` (epoch seconds)."""
    return checkins.withColumn("utc_ts", parse_utc_time("utc_time")).withColumn("utc_s", epoch_seconds("utc_ts"))


def usable_checkins(checkins: DataFrame) -> DataFrame:
    """Rows with a valid time and a valid point, repeats included."""
    return with_utc_time(checkins).where(F.col("utc_ts").isNotNull() & valid_point("lat", "lon"))


def _bucketed(usable: DataFrame, bucket_seconds: int) -> DataFrame:
    return usable.withColumn("_bucket", F.floor(F.col("utc_s") / F.lit(bucket_seconds)))


def _record(carry: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in ORDER_KEY + carry])


def path_stats(
    usable: DataFrame, key: str = "session_id", bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """``key, n_checkins, distance_km`` for every key with a usable row.

    ``distance_km`` sums the great-circle legs between consecutive usable rows
    in path order; it is 0 for a single row.
    """
    rows = _bucketed(usable.select(key, *ORDER_KEY), bucket_seconds)
    w = Window.partitionBy(key, "_bucket").orderBy(*ORDER_KEY)
    legs = rows.withColumn("_leg", haversine_km(F.lag("lat").over(w), F.lag("lon").over(w), "lat", "lon"))
    per_bucket = legs.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum("_leg"), F.lit(0.0)).alias("_km"),
        F.min(_record([])).alias("_first"),
        F.max(_record([])).alias("_last"),
    )
    wb = Window.partitionBy(key).orderBy("_bucket")
    stitched = per_bucket.withColumn(
        "_join",
        haversine_km(
            F.lag(F.col("_last.lat")).over(wb), F.lag(F.col("_last.lon")).over(wb), F.col("_first.lat"), F.col("_first.lon")
        ),
    )
    return stitched.groupBy(key).agg(
        F.sum("_n").alias("n_checkins"),
        (F.sum("_km") + F.coalesce(F.sum("_join"), F.lit(0.0))).alias("distance_km"),
    )


def with_previous(
    usable: DataFrame,
    key: str = "session_id",
    carry: list[str] | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Each usable row with its 1-based ``seq`` in path order and ``prev``.

    ``prev`` is a struct of the preceding usable row's ``utc_s, checkin_id,
    lat, lon`` and the ``carry`` columns, NULL for the first row of a key.
    The row's own columns are kept.

    A bucket's summary is its last row, taken after the rows were shuffled and
    numbered. As long as the caller uses no columns besides the key, the order
    key and ``carry``, rows and summaries come from one shuffle of one scan.
    """
    carry = list(carry or [])
    # The join below drops null keys. Said here, it filters rows and summaries alike, so that they share a shuffle.
    rows = _bucketed(usable, bucket_seconds).where(F.col(key).isNotNull() & F.col("_bucket").isNotNull())
    w = Window.partitionBy(key, "_bucket").orderBy(*ORDER_KEY)
    rows = rows.withColumn("_pos", F.row_number().over(w)).withColumn("_lag", F.lag(_record(carry)).over(w))
    last = rows.withColumn("_next_s", F.lead("utc_s").over(w)).where(F.col("_next_s").isNull())
    per_bucket = last.select(key, "_bucket", F.col("_pos").alias("_n"), _record(carry).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    per_bucket = per_bucket.select(
        key,
        "_bucket",
        F.lag("_last").over(wb).alias("_bprev"),
        F.coalesce(F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    joined = rows.join(per_bucket, [key, "_bucket"])
    return joined.select(
        *[c for c in usable.columns],
        (F.col("_offset") + F.col("_pos")).cast("bigint").alias("seq"),
        F.when(F.col("_pos") == 1, F.col("_bprev")).otherwise(F.col("_lag")).alias("prev"),
    )


def session_legs(usable: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``session_id, seq, checkin_id, utc_ts, lat, lon, leg_km`` per usable row."""
    rows = with_previous(usable.select("session_id", *ORDER_KEY), bucket_seconds=bucket_seconds)
    return rows.select(
        "session_id",
        "seq",
        "checkin_id",
        timestamp_of("utc_s").alias("utc_ts"),
        "lat",
        "lon",
        haversine_km(F.col("prev.lat"), F.col("prev.lon"), "lat", "lon").alias("leg_km"),
    )


def trajectories(usable: DataFrame, key: str = "session_id") -> DataFrame:
    """One ordered array of points per key.

    The array is the requested result, so a key's points necessarily end up
    in one row; the gathering itself is a partial aggregate, merged once per
    key after the shuffle.
    """
    rec = F.struct("utc_s", "checkin_id", "lat", "lon", "utc_ts")
    pts = F.transform(
        F.array_sort(F.collect_list(rec)),
        lambda p: F.struct(
            p["checkin_id"].alias("checkin_id"), p["utc_ts"].alias("utc_ts"), p["lat"].alias("lat"), p["lon"].alias("lon")
        ),
    )
    return (
        usable.groupBy(key)
        .agg(pts.alias("points"))
        .select(key, F.size("points").cast("bigint").alias("n_points"), "points")
    )
