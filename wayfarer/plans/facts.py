"""Clean base tables for further analysis: one row per fact, typed, placed and stored by time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.times import parse_utc_time, shift_minutes, wall_time_of_ms
from wayfarer.operators.lexicon import tweet_sentiment
from wayfarer.operators.nearest import assign_nearest_city
from wayfarer.operators.validation import checkin_reason, tweet_reason
from wayfarer.plans.sentiment import lexicon
from wayfarer.sources.sinks import shared_work_dir, write_table
from wayfarer.sources.tables import ORDER_COLUMNS, TWEET_COLUMNS, load_checkins, load_cities, load_tweets, read_tweets

PLACE_COLUMNS = ["city", "country", "distance_km"]


def stored_by(facts: DataFrame, name: str, value: Column, path: str) -> DataFrame:
    """Write ``facts`` to ``path`` in a folder for each ``value``, and read them back.

    Rows of one folder come from few tasks, so that it holds few files, but
    those of a crowded one from several. Readers that filter on the partition
    column ``name`` skip the other folders. Fails if ``path`` exists.
    """
    write_table(facts.withColumn(name, value).hint("rebalance", name), path, partition_by=[name])
    return facts.sparkSession.read.parquet(path).select(*facts.columns)


def last_clean_checkins(checkins: DataFrame) -> DataFrame:
    """For each check-in id, the last of its clean rows in table order.

    A clean row has a valid time, point and offset. Broken rows go first, so a
    broken correction never replaces a clean row delivered before it.
    """
    clean = checkins.where(checkin_reason().isNull())
    latest = Window.partitionBy("checkin_id").orderBy(*[F.desc(c) for c in ORDER_COLUMNS])
    return clean.withColumn("_n", F.row_number().over(latest)).where("_n = 1").drop("_n", *ORDER_COLUMNS)


def checkin_fact_table(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """One clean row per check-in id with UTC and local time and the nearest city, stored by UTC month.

    The table is written to ``output_path``, or to the session's shared
    storage, with the partition column ``month`` (the month's first day).
    """
    rows = last_clean_checkins(load_checkins(spark, data_dir, table_order=True)).withColumn("utc_ts", parse_utc_time("utc_time"))
    placed = assign_nearest_city(spark, rows.withColumn("local_ts", shift_minutes("utc_ts", "tz_offset_min")), load_cities(spark, data_dir))
    own = ["checkin_id", "user_id", "session_id", "utc_ts", "local_ts", "lat", "lon", "category", "subcategory"]
    month = F.trunc(F.to_date("utc_ts"), "month")
    return stored_by(placed.select(*own, *PLACE_COLUMNS), "month", month, output_path or shared_work_dir(spark, "checkin-facts"))


def tweet_fact_table(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every distinct clean post with its UTC time, word-list sentiment and nearest city, stored by UTC day.

    Posts have no id, so repeats are rows equal in all columns. The distinct
    rows are saved first: their places in that table tell them apart when
    their tokens are scored. City fields are null where a post has no point.
    The table is written to ``output_path``, or to the session's shared
    storage, with the partition column ``day``.
    """
    path = shared_work_dir(spark, "distinct-tweets")
    write_table(load_tweets(spark, data_dir).where(tweet_reason().isNull()).distinct(), path)
    rows = read_tweets(spark, path, table_order=True)
    scored = rows.join(tweet_sentiment(rows, lexicon(spark, data_dir), []), ORDER_COLUMNS)
    # The post's own country code makes way for that of the nearest city.
    scored = scored.withColumnRenamed("country_code", "_code").withColumn("posted_utc", wall_time_of_ms("created_ms"))
    placed = assign_nearest_city(spark, scored, load_cities(spark, data_dir), keep_invalid=True)
    facts = placed.select(
        "created_ms",
        "posted_utc",
        *[F.col("_code").alias(c) if c == "country_code" else F.col(c) for c in TWEET_COLUMNS[1:]],
        "score",
        "n_hits",
        *PLACE_COLUMNS,
    )
    return stored_by(facts, "day", F.to_date("posted_utc"), output_path or shared_work_dir(spark, "tweet-facts"))
