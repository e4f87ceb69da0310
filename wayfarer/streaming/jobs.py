"""Structured Streaming versions of the running check-in and tweet jobs.

Each job has three parts:

* ``start_<job>(spark, source_dir, sink_dir, checkpoint_dir, ...)`` reads the
  matching Parquet files of ``source_dir`` as a stream, processes everything
  available in micro-batches and stops; run it again with the same folders
  to take up newly arrived files from the saved offsets.
* ``read_<job>(spark, sink_dir)`` returns the job's current result.
* ``stream_<job>(spark, data_dir)`` runs the job once over a data folder into
  a fresh sink under the shared checkpoint directory and returns the result.

No watermark is set anywhere: the results must take every row, however
late, so state is kept for all keys (a bounded number of cities, days,
tokens and hours, or per-batch key tables for distinct counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.geo import valid_point
from wayfarer.functions.text import space_tokens
from wayfarer.functions.times import epoch_seconds, parse_utc_time
from wayfarer.operators.lexicon import build_lexicon, checked_lexicon, us_city_tweets, with_tweet_calendar
from wayfarer.operators.nearest import assign_nearest_city
from wayfarer.operators.paths import path_stats
from wayfarer.operators.validation import clean_checkins, quarantined, validate_checkins
from wayfarer.plans.quality import CHECKIN_QUARANTINE_COLUMNS
from wayfarer.sources.tables import CHECKIN_COLUMNS, CHECKIN_SCHEMA, TWEET_SCHEMA, load_cities, load_word_lists
from wayfarer.streaming.incremental import (
    fresh_sink,
    latest_per_key,
    read_sink,
    run_until_caught_up,
    stream_table,
    update_distinct_counts,
    write_batch,
)

CHECKIN_FILES = "checkins*.parquet"
TWEET_FILES = "tweets*.parquet"
MIN_CHECKINS = 4


# ---------------------------------------------------------------- token counts

TOKEN_COUNT_SCHEMA = T.StructType([T.StructField("token", T.StringType()), T.StructField("n", T.LongType())])


def start_tweet_word_counts(spark, source_dir, sink_dir, checkpoint_dir, max_files_per_trigger=None):
    """Running count of every exact space-separated token of the tweet stream.

    A streaming aggregation keeps one count per token in the state store;
    each batch writes the counts it changed.
    """
    tweets = stream_table(spark, source_dir, TWEET_FILES, TWEET_SCHEMA, max_files_per_trigger)
    counts = tweets.select(F.explode(space_tokens("text")).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n")
    )
    return run_until_caught_up(
        counts, lambda df, bid: write_batch(df, sink_dir, "counts", bid), checkpoint_dir, "tweet_word_counts", "update"
    )


def read_tweet_word_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_per_key(read_sink(spark, sink_dir, "counts", TOKEN_COUNT_SCHEMA), ["token"])


def stream_tweet_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ck = fresh_sink(spark, "tweet-word-counts")
    start_tweet_word_counts(spark, data_dir, sink, ck)
    return read_tweet_word_counts(spark, sink)


# ------------------------------------------------------ city weekday sentiment

SENTIMENT_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("weekday", T.StringType()), T.StructField("score", T.LongType())]
)


def start_city_weekday_sentiment(spark, source_dir, sink_dir, checkpoint_dir, max_files_per_trigger=None):
    """Running word-list score per US city and UTC weekday; the word lists are read once.

    Tokens are looked up with a stream-static left join against the broadcast
    lexicon, and a streaming aggregation keeps one running sum per group, so
    a group whose tweets match nothing is kept at 0.
    """
    pos, neg = load_word_lists(spark, source_dir)
    lexicon = checked_lexicon(build_lexicon(pos, neg))
    tweets = with_tweet_calendar(
        us_city_tweets(stream_table(spark, source_dir, TWEET_FILES, TWEET_SCHEMA, max_files_per_trigger))
    )
    tokens = tweets.select("city", "weekday", F.explode_outer(space_tokens("text")).alias("token"))
    scored = tokens.join(lexicon, tokens["token"] == lexicon["word"], "left")
    sums = scored.groupBy("city", "weekday").agg(F.coalesce(F.sum("polarity"), F.lit(0)).cast("bigint").alias("score"))
    return run_until_caught_up(
        sums, lambda df, bid: write_batch(df, sink_dir, "scores", bid), checkpoint_dir, "city_weekday_sentiment", "update"
    )


def read_city_weekday_sentiment(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_per_key(read_sink(spark, sink_dir, "scores", SENTIMENT_SCHEMA), ["city", "weekday"])


def stream_city_weekday_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ck = fresh_sink(spark, "city-weekday-sentiment")
    start_city_weekday_sentiment(spark, data_dir, sink, ck)
    return read_city_weekday_sentiment(spark, sink)


# ----------------------------------------------------------- daily active users

DAY_COUNT_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("n_users", T.LongType()), T.StructField("n_checkins", T.LongType())]
)


def start_daily_active_users(spark, source_dir, sink_dir, checkpoint_dir, max_files_per_trigger=None):
    """Exact distinct users and check-in ids per UTC day, recounted for the days each batch touches."""
    rows = stream_table(spark, source_dir, CHECKIN_FILES, CHECKIN_SCHEMA, max_files_per_trigger)
    dated = rows.select(F.to_date(parse_utc_time("utc_time")).alias("day"), "user_id", "checkin_id").where(
        F.col("day").isNotNull()
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_distinct_counts(batch, sink_dir, batch_id, ["day"], {"n_users": "user_id", "n_checkins": "checkin_id"})

    return run_until_caught_up(dated, handle, checkpoint_dir, "daily_active_users")


def read_daily_active_users(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_per_key(read_sink(spark, sink_dir, "counts", DAY_COUNT_SCHEMA), ["day"])


def stream_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ck = fresh_sink(spark, "daily-active-users")
    start_daily_active_users(spark, data_dir, sink, ck)
    return read_daily_active_users(spark, sink)


# ------------------------------------------------------ hourly city check-ins

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("n_checkins", T.LongType()),
    ]
)


def start_hourly_city_checkins(spark, source_dir, sink_dir, checkpoint_dir, max_files_per_trigger=None):
    """Distinct check-in ids per nearest city and UTC hour, revised when late rows arrive.

    Each batch places its rows with the broadcast city index (built once
    from the fixed city list and cached), stores its distinct keys and
    recounts the (city, hour) windows it touched.
    """
    cities = load_cities(spark, source_dir)
    rows = stream_table(spark, source_dir, CHECKIN_FILES, CHECKIN_SCHEMA, max_files_per_trigger)
    timed = rows.select("checkin_id", "lat", "lon", parse_utc_time("utc_time").alias("utc_ts")).where(
        F.col("utc_ts").isNotNull() & valid_point("lat", "lon")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        placed = assign_nearest_city(spark, batch, cities)
        start = F.timestamp_add("SECOND", -F.pmod(epoch_seconds("utc_ts"), F.lit(3600)), F.col("utc_ts"))
        keyed = placed.select("city", "country", start.alias("window_start"), "checkin_id")
        update_distinct_counts(keyed, sink_dir, batch_id, ["city", "country", "window_start"], {"n_checkins": "checkin_id"})

    return run_until_caught_up(timed, handle, checkpoint_dir, "hourly_city_checkins")


def read_hourly_city_checkins(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_per_key(read_sink(spark, sink_dir, "counts", HOURLY_SCHEMA), ["city", "country", "window_start"])


def stream_hourly_city_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ck = fresh_sink(spark, "hourly-city-checkins")
    start_hourly_city_checkins(spark, data_dir, sink, ck)
    return read_hourly_city_checkins(spark, sink)


# ------------------------------------------------------------- validation

QUARANTINE_SCHEMA = T.StructType(
    [f for f in CHECKIN_SCHEMA.fields] + [T.StructField("reason", T.StringType())]
)


def start_checkin_validation(spark, source_dir, sink_dir, checkpoint_dir, max_files_per_trigger=None):
    """Append each batch's passing rows (typed) to ``clean`` and failing rows to ``quarantine``."""
    rows = stream_table(spark, source_dir, CHECKIN_FILES, CHECKIN_SCHEMA, max_files_per_trigger)
    validated = validate_checkins(rows)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(clean_checkins(batch), sink_dir, "clean", batch_id)
        write_batch(quarantined(batch, CHECKIN_COLUMNS), sink_dir, "quarantine", batch_id)
        batch.unpersist()

    return run_until_caught_up(validated, handle, checkpoint_dir, "checkin_validation")


def read_checkin_quarantine(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_sink(spark, sink_dir, "quarantine", QUARANTINE_SCHEMA).select(*CHECKIN_QUARANTINE_COLUMNS, "reason")


def read_clean_checkins(spark: SparkSession, sink_dir: str) -> DataFrame:
    schema = T.StructType(
        [T.StructField("utc_time", T.TimestampNTZType()) if f.name == "utc_time" else f for f in CHECKIN_SCHEMA.fields]
    )
    return read_sink(spark, sink_dir, "clean", schema).drop("batch_id")


def stream_checkin_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ck = fresh_sink(spark, "checkin-validation")
    start_checkin_validation(spark, data_dir, sink, ck)
    return read_checkin_quarantine(spark, sink)


# ------------------------------------------------------------ session distance

ROW_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("utc_s", T.LongType()),
        T.StructField("checkin_id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)
STATS_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("n_checkins", T.LongType()),
        T.StructField("distance_km", T.DoubleType()),
    ]
)


def start_session_distance(spark, source_dir, sink_dir, checkpoint_dir, max_files_per_trigger=None):
    """Session path lengths kept current; a late row is slotted into its session's time order.

    Each batch stores its usable rows, then recomputes the path of every
    session it touched from all of that session's stored rows, so the
    answer never depends on arrival order.
    """
    rows = stream_table(spark, source_dir, CHECKIN_FILES, CHECKIN_SCHEMA, max_files_per_trigger)
    usable = rows.select(
        "session_id", epoch_seconds(parse_utc_time("utc_time")).alias("utc_s"), "checkin_id", "lat", "lon"
    ).where(F.col("utc_s").isNotNull() & valid_point("lat", "lon"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink_dir, "rows", batch_id)
        touched = batch.select("session_id").distinct()
        every = read_sink(spark, sink_dir, "rows", ROW_SCHEMA).drop("batch_id")
        stats = path_stats(every.join(touched, "session_id", "left_semi"))
        write_batch(stats.select("session_id", "n_checkins", "distance_km"), sink_dir, "stats", batch_id)

    return run_until_caught_up(usable, handle, checkpoint_dir, "session_distance")


def read_session_distance(spark: SparkSession, sink_dir: str, min_checkins: int = MIN_CHECKINS) -> DataFrame:
    stats = latest_per_key(read_sink(spark, sink_dir, "stats", STATS_SCHEMA), ["session_id"])
    return stats.where(F.col("n_checkins") >= min_checkins)


def stream_session_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ck = fresh_sink(spark, "session-distance")
    start_session_distance(spark, data_dir, sink, ck)
    return read_session_distance(spark, sink)
