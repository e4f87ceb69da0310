"""Data-quality jobs: validation splits and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.operators.paths import with_utc_time
from wayfarer.operators.validation import (
    clean_checkins,
    quarantined,
    validate_checkins,
    validate_tweets,
)
from wayfarer.sources.sinks import write_table
from wayfarer.sources.tables import CHECKIN_COLUMNS, TWEET_COLUMNS, load_checkins, load_tweets

CHECKIN_QUARANTINE_COLUMNS = ["checkin_id", "utc_time", "tz_offset_min", "lat", "lon"]
TWEET_QUARANTINE_COLUMNS = ["created_ms", "screen_name", "lat", "lon"]

# Rows per slice of table order when computing running maxima (see late_arrivals).
ORDER_CHUNK_ROWS = 1 << 20
LATE_AFTER_SECONDS = 3600


def checkin_validation(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantined check-ins with the first failed rule.

    With ``output_dir`` the clean rows (typed) and the quarantined rows are
    written as ``<output_dir>/clean`` and ``<output_dir>/quarantine``.
    """
    validated = validate_checkins(load_checkins(spark, data_dir))
    if output_dir is not None:
        write_table(clean_checkins(validated), f"{output_dir}/clean")
        write_table(quarantined(validated, CHECKIN_COLUMNS), f"{output_dir}/quarantine")
    return quarantined(validated, CHECKIN_QUARANTINE_COLUMNS)


def tweet_validation(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantined tweets with the first failed rule; optionally writes both tables."""
    validated = validate_tweets(load_tweets(spark, data_dir))
    if output_dir is not None:
        write_table(validated.where(F.col("reason").isNull()).select(*TWEET_COLUMNS), f"{output_dir}/clean")
        write_table(quarantined(validated, TWEET_COLUMNS), f"{output_dir}/quarantine")
    return quarantined(validated, TWEET_QUARANTINE_COLUMNS)


def late_arrivals(checkins: DataFrame, late_after_s: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Rows whose valid time is more than ``late_after_s`` behind the high-water mark.

    The high-water mark of a row is the greatest valid time among all rows
    before it in table order (files by name, then row position). A running
    maximum over the whole table would be a single-task window, so table
    order is cut into slices of ``ORDER_CHUNK_ROWS`` rows: each slice is
    windowed on its own, and the maximum of all earlier slices comes from a
    running maximum over the per-slice maxima (one row per slice).
    """
    df = with_utc_time(checkins).withColumn("_chunk", F.floor(F.col("src_row") / ORDER_CHUNK_ROWS))
    slices = df.groupBy("src_file", "_chunk").agg(F.max("utc_ts").alias("_slice_max"))
    before = Window.orderBy("src_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("src_file", "_chunk", F.max("_slice_max").over(before).alias("_earlier"))
    w = Window.partitionBy("src_file", "_chunk").orderBy("src_row").rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("_within", F.max("utc_ts").over(w))
    rows = rows.where(F.col("utc_ts").isNotNull()).join(slices, ["src_file", "_chunk"])
    high = F.greatest("_earlier", "_within")
    lateness = F.timestamp_diff("SECOND", F.col("utc_ts"), high)
    out = rows.select("checkin_id", "utc_time", high.alias("high_water"), lateness.alias("lateness_s"))
    return out.where(F.col("lateness_s") > late_after_s)


def late_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins that arrive more than an hour behind the latest time already delivered."""
    return late_arrivals(load_checkins(spark, data_dir, table_order=True))
