"""Descriptive jobs over the tweet table: profile counts and filter coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.sources.tables import TWEET_COLUMNS, load_tweets


def tweet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of exact counts and the time range over every tweet row.

    All counts are one aggregate over one scan; distinct counts are planned
    by Spark as partial aggregates per value, so no value's rows gather in a
    single task.
    """
    t = load_tweets(spark, data_dir)
    return t.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in TWEET_COLUMNS])).alias("n_distinct_rows"),
        F.count_distinct("screen_name").alias("n_posters"),
        F.count_distinct(F.struct("country_code", "place_type", "place_name")).alias("n_places"),
        F.count_distinct("lang").alias("n_langs"),
        F.min("created_ms").alias("first_ms"),
        F.max("created_ms").alias("last_ms"),
    )


def tweet_counts_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct posters per stored (country_code, place_type, lang)."""
    return load_tweets(spark, data_dir).groupBy("country_code", "place_type", "lang").agg(
        F.count(F.lit(1)).alias("n_tweets"), F.count_distinct("screen_name").alias("n_posters")
    )
