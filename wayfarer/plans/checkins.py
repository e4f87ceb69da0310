"""Check-in jobs over whole tables: local time, profiles, counts and quality.

Every job takes a SparkSession and the folder holding the Parquet tables and
returns a DataFrame; nothing is collected. Distinct counts are plain
``count_distinct`` aggregates, which Spark plans as partial aggregates on
(group, value) before the shuffle, so a very busy user, session or label
never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.times import format_wall_time, shift_minutes, weekday_name
from wayfarer.operators.paths import with_utc_time
from wayfarer.sources.sinks import write_table
from wayfarer.sources.tables import CHECKIN_COLUMNS, load_checkins, load_cities

PROFILE_COLUMNS = ["n_users", "n_checkins", "n_sessions", "n_countries", "n_cities"]


def local_times(checkins: DataFrame) -> DataFrame:
    """Add ``local_time`` (UTC time plus own offset, wall time) and ``local_text``."""
    df = with_utc_time(checkins)
    local = shift_minutes("utc_ts", "tz_offset_min")
    return df.withColumn("local_time", local).withColumn("local_text", format_wall_time("local_time"))


def checkin_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local wall-clock time of every check-in row, repeats included."""
    df = local_times(load_checkins(spark, data_dir))
    return df.select("checkin_id", "utc_time", "tz_offset_min", "local_time", "local_text")


def checkin_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of :func:`checkin_local_time`, in no particular order."""
    return checkin_local_time(spark, data_dir).limit(n)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of five exact distinct counts over check-ins and cities.

    Each table is aggregated to one row; the two rows are stacked and folded
    into one with ``max``, so no join is needed.
    """
    c = load_checkins(spark, data_dir).agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("checkin_id").alias("n_checkins"),
        F.count_distinct("session_id").alias("n_sessions"),
    )
    t = load_cities(spark, data_dir).agg(
        F.count_distinct("country").alias("n_countries"),
        F.count_distinct(F.struct("city", "country")).alias("n_cities"),
    )
    both = c.unionByName(t, allowMissingColumns=True)
    return both.agg(*[F.max(n).alias(n) for n in PROFILE_COLUMNS])


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sessions for each session row count."""
    lengths = load_checkins(spark, data_dir).groupBy("session_id").agg(F.count(F.lit(1)).alias("session_length"))
    return lengths.groupBy("session_length").agg(F.count(F.lit(1)).alias("n_sessions"))


def user_checkin_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users for each count of distinct check-in ids."""
    per_user = load_checkins(spark, data_dir).groupBy("user_id").agg(F.count_distinct("checkin_id").alias("n_checkins"))
    return per_user.groupBy("n_checkins").agg(F.count(F.lit(1)).alias("n_users"))


def shared_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose rows carry two or more distinct users."""
    g = load_checkins(spark, data_dir).groupBy("session_id").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("user_id").alias("min_user_id"),
        F.max("user_id").alias("max_user_id"),
    )
    return g.where(F.col("n_users") >= 2)


def _versions(checkins: DataFrame) -> DataFrame:
    full_row = F.struct(*[F.col(c) for c in CHECKIN_COLUMNS])
    return checkins.groupBy("checkin_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(full_row).alias("n_versions"),
        F.max(F.struct("src_file", "src_row", full_row.alias("row"))).alias("_last"),
    )


def duplicate_checkin_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered more than once, with the number of distinct versions."""
    g = load_checkins(spark, data_dir).groupBy("checkin_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in CHECKIN_COLUMNS])).alias("n_versions"),
    )
    return g.where(F.col("n_rows") >= 2).withColumn("conflicting", F.col("n_versions") > 1)


def dedup_checkins(checkins: DataFrame) -> DataFrame:
    """One current row per id: the last delivered version, with repeat counts."""
    g = _versions(checkins)
    return g.select(
        "checkin_id",
        *[F.col(f"_last.row.{c}").alias(c) for c in CHECKIN_COLUMNS if c != "checkin_id"],
        "n_rows",
        "n_versions",
    )


def checkin_dedup(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The deduplicated check-in table (see :func:`dedup_checkins`).

    With ``output_path`` the table is also written there as Parquet (failing
    if the path exists) and the returned DataFrame reads it back, so later
    steps start from the written table rather than recomputing it.
    """
    deduped = dedup_checkins(load_checkins(spark, data_dir, table_order=True))
    if output_path is None:
        return deduped
    write_table(deduped, output_path)
    return spark.read.parquet(output_path)


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, ids, sessions, active UTC days and first/last valid time per user."""
    df = with_utc_time(load_checkins(spark, data_dir))
    return df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("checkin_id").alias("n_checkins"),
        F.count_distinct("session_id").alias("n_sessions"),
        F.min("utc_ts").alias("first_utc"),
        F.max("utc_ts").alias("last_utc"),
        F.count_distinct(F.to_date("utc_ts")).alias("n_days"),
    )


def _valid_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_utc_time(load_checkins(spark, data_dir)).where(F.col("utc_ts").isNotNull())


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and ids per UTC day of a valid time."""
    df = _valid_times(spark, data_dir).withColumn("day", F.to_date("utc_ts"))
    return df.groupBy("day").agg(
        F.count_distinct("user_id").alias("n_users"), F.count_distinct("checkin_id").alias("n_checkins")
    )


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and ids per UTC calendar month, named by its first day."""
    df = _valid_times(spark, data_dir).withColumn("month", F.trunc(F.to_date("utc_ts"), "month"))
    return df.groupBy("month").agg(
        F.count_distinct("user_id").alias("n_users"), F.count_distinct("checkin_id").alias("n_checkins")
    )


def category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids and users per stored (category, subcategory) label pair."""
    return load_checkins(spark, data_dir).groupBy("category", "subcategory").agg(
        F.count_distinct("checkin_id").alias("n_checkins"), F.count_distinct("user_id").alias("n_users")
    )


def local_weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids and users per local weekday and local hour over all places."""
    df = local_times(load_checkins(spark, data_dir)).where(F.col("local_time").isNotNull())
    df = df.withColumn("weekday", weekday_name(F.to_date("local_time"))).withColumn(
        "local_hour", F.hour("local_time")
    )
    return df.groupBy("weekday", "local_hour").agg(
        F.count_distinct("checkin_id").alias("n_checkins"), F.count_distinct("user_id").alias("n_users")
    )


# Log2 of the registers of a distinct-count sketch. The standard error is 0.4%
# for large groups, and small groups are counted almost exactly.
SKETCH_BITS = 16


def approx_distinct(values: str | Column, bits: int = SKETCH_BITS) -> Column:
    """Estimated number of distinct non-null values, from a HyperLogLog sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(values, bits))


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five profile counts as HyperLogLog estimates.

    Each estimate is a fixed-size sketch merged across tasks, so memory and
    shuffle volume do not grow with the number of distinct values.
    """
    c = load_checkins(spark, data_dir).agg(
        approx_distinct("user_id").alias("n_users"),
        approx_distinct("checkin_id").alias("n_checkins"),
        approx_distinct("session_id").alias("n_sessions"),
    )
    t = load_cities(spark, data_dir).agg(
        approx_distinct("country").alias("n_countries"),
        approx_distinct(F.xxhash64("city", "country")).alias("n_cities"),
    )
    both = c.unionByName(t, allowMissingColumns=True)
    return both.agg(*[F.max(n).alias(n) for n in PROFILE_COLUMNS])


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day of a valid time."""
    df = _valid_times(spark, data_dir).withColumn("day", F.to_date("utc_ts"))
    return df.groupBy("day").agg(approx_distinct("user_id").alias("n_users"))
