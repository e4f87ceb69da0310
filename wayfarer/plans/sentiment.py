"""Word-list sentiment jobs over geotagged tweets.

A token scores +1 when it equals a line of the positive list, -1 when it
equals a line of the negative list (the negative list wins), else 0.
Grouped scores are sums of token scores computed with partial aggregation
(see :mod:`wayfarer.operators.lexicon`); texts are never concatenated to
be scored, because the score of joined texts equals the sum of their scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.geo import valid_point
from wayfarer.functions.text import space_tokens
from wayfarer.functions.times import wall_time_of_ms, weekday_name
from wayfarer.operators.lexicon import (
    build_lexicon,
    checked_lexicon,
    group_sentiment,
    scored_tokens,
    tweet_sentiment,
    us_city_tweets,
    with_tweet_calendar,
)
from wayfarer.operators.nearest import assign_nearest_city
from wayfarer.operators.paths import usable_checkins
from wayfarer.operators.proximity import labels_near
from wayfarer.sources.sinks import write_delimited_text
from wayfarer.sources.tables import load_checkins, load_cities, load_tweets, load_word_lists

OUTPUT_SEPARATOR = "  "


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    pos, neg = load_word_lists(spark, data_dir)
    return build_lexicon(pos, neg)


def sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged word list, one polarity per distinct line."""
    return lexicon(spark, data_dir)


def lexicon_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words on both lists with their line counts on each."""
    pos, neg = load_word_lists(spark, data_dir)
    p = pos.groupBy("word").agg(F.count(F.lit(1)).alias("n_positive"))
    n = neg.groupBy("word").agg(F.count(F.lit(1)).alias("n_negative"))
    return p.join(n, "word")


def _city_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_tweet_calendar(us_city_tweets(load_tweets(spark, data_dir)))


def city_weekday_sentiment(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Score per US city and UTC weekday, pooled over all weeks.

    With ``output_path`` the rows are also written as a folder of text part
    files, ``city``, ``weekday`` and ``score`` joined by two spaces.
    """
    g = group_sentiment(_city_tweets(spark, data_dir), lexicon(spark, data_dir), ["city", "weekday"])
    out = g.select("city", "weekday", "score")
    if output_path is not None:
        write_delimited_text(out, output_path, OUTPUT_SEPARATOR)
    return out


def city_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets and score per US city over all days."""
    g = group_sentiment(_city_tweets(spark, data_dir), lexicon(spark, data_dir), ["city"])
    return g.select("city", "n_tweets", "score")


def weekday_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets and score per UTC weekday over all US cities."""
    g = group_sentiment(_city_tweets(spark, data_dir), lexicon(spark, data_dir), ["weekday"])
    return g.select("weekday", "n_tweets", "score")


def hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets and score per UTC hour of day over all US cities."""
    g = group_sentiment(_city_tweets(spark, data_dir), lexicon(spark, data_dir), ["hour"])
    return g.select("hour", "n_tweets", "score")


def weekly_mood(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Tweets and score per weekday and hour over all US cities, on the clock of the time zone ``tz``."""
    tweets = us_city_tweets(load_tweets(spark, data_dir))
    local = tweets.withColumn("local_time", wall_time_of_ms("created_ms", tz))
    local = local.withColumn("weekday", weekday_name("local_time")).withColumn("hour", F.hour("local_time"))
    g = group_sentiment(local, lexicon(spark, data_dir), ["weekday", "hour"])
    return g.select("weekday", "hour", "n_tweets", "score")


def weekly_mood_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly rhythm of sentiment in US cities as a clock in New York shows it."""
    return weekly_mood(spark, data_dir, tz="America/New_York")


def city_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tweets and score per US city."""
    g = group_sentiment(_city_tweets(spark, data_dir), lexicon(spark, data_dir), ["city", "day"])
    return g.select("city", "day", "n_tweets", "score")


def country_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets and score per stored country code over English tweets of any place type."""
    tweets = load_tweets(spark, data_dir).where(F.col("lang") == "en")
    g = group_sentiment(tweets, lexicon(spark, data_dir), ["country_code"])
    return g.select("country_code", "n_tweets", "score")


def user_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets and score per poster over the poster's English tweets."""
    tweets = load_tweets(spark, data_dir).where(F.col("lang") == "en")
    g = group_sentiment(tweets, lexicon(spark, data_dir), ["screen_name"])
    return g.select("screen_name", "n_tweets", "score")


def tweet_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and hit count of every tweet row, unfiltered."""
    carry = ["created_ms", "screen_name", "place_name", "lang"]
    s = tweet_sentiment(load_tweets(spark, data_dir, table_order=True), lexicon(spark, data_dir), carry)
    return s.select(*carry, "score", "n_hits")


def city_mean_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per tweet and counts of positive and negative tweets per US city."""
    per_tweet = tweet_sentiment(us_city_tweets(load_tweets(spark, data_dir, table_order=True)), lexicon(spark, data_dir), ["city"])
    g = per_tweet.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_tweets"),
        F.sum("score").cast("bigint").alias("score"),
        F.count(F.when(F.col("score") > 0, 1)).alias("n_positive"),
        F.count(F.when(F.col("score") < 0, 1)).alias("n_negative"),
    )
    return g.select(
        "city", "n_tweets", "score", (F.col("score") / F.col("n_tweets")).alias("mean_score"), "n_positive", "n_negative"
    )


def top_lexicon_words_by_city(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent listed words per US city; ties by word."""
    toks = scored_tokens(us_city_tweets(load_tweets(spark, data_dir)), lexicon(spark, data_dir), ["city"])
    counts = toks.where(F.col("polarity").isNotNull()).groupBy("city", "token", "polarity").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("city").orderBy(F.desc("n"), F.asc("token"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("city", "rank", F.col("token").alias("word"), "polarity", "n")


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of tweets per language with at least one non-empty listed token."""
    lex = lexicon(spark, data_dir).where(F.col("word") != "")
    per_tweet = tweet_sentiment(load_tweets(spark, data_dir, table_order=True), lex, ["lang"])
    g = per_tweet.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_tweets"), F.count(F.when(F.col("n_hits") > 0, 1)).alias("n_hit")
    )
    return g.withColumn("hit_share", F.col("n_hit") / F.col("n_tweets"))


def tweet_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each exact space-separated token over all tweets."""
    toks = load_tweets(spark, data_dir).select(F.explode(space_tokens("text")).alias("token"))
    return toks.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def unmatched_frequent_tokens(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty tokens of US city tweets that no word list covers."""
    toks = us_city_tweets(load_tweets(spark, data_dir)).select(F.explode(space_tokens("text")).alias("token"))
    toks = toks.where(F.col("token") != "")
    lex = checked_lexicon(lexicon(spark, data_dir))
    uncovered = toks.join(lex, toks["token"] == lex["word"], "left_anti")
    counts = uncovered.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc("token")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "token", "n")


def city_weekday_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All counted texts of each US city and weekday joined by one space.

    The joined text is the requested result, so each group's texts end up in
    one row; they are gathered with a partial ``collect_list`` and put in
    order (time, then text) once per group.
    """
    df = _city_tweets(spark, data_dir)
    texts = F.array_sort(F.collect_list(F.struct("created_ms", "text")))
    g = df.groupBy("city", "weekday").agg(texts.alias("_t"))
    return g.select(
        "city",
        "weekday",
        F.size("_t").cast("bigint").alias("n_tweets"),
        F.array_join(F.transform("_t", lambda x: x["text"]), " ").alias("text"),
    )


def city_activity_vs_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in ids near each US listed city next to that city name's tweet sentiment."""
    checkins = load_checkins(spark, data_dir).select("checkin_id", "lat", "lon")
    placed = assign_nearest_city(spark, checkins, load_cities(spark, data_dir))
    activity = placed.where(F.col("country_code") == "US").groupBy("city").agg(
        F.count_distinct("checkin_id").alias("n_checkins")
    )
    return activity.join(city_sentiment(spark, data_dir), "city").select("city", "n_checkins", "n_tweets", "score")


def city_sentiment_vs_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily check-in ids near each US listed city next to that city name's daily tweet sentiment.

    One row per city and UTC day with a record on either side, for names found on both.
    """
    checkins = usable_checkins(load_checkins(spark, data_dir)).select("checkin_id", "lat", "lon", F.to_date("utc_ts").alias("day"))
    placed = assign_nearest_city(spark, checkins, load_cities(spark, data_dir))
    activity = placed.where(F.col("country_code") == "US").groupBy("city", "day").agg(
        F.count_distinct("checkin_id").alias("n_checkins")
    )
    both = activity.join(city_daily_sentiment(spark, data_dir), ["city", "day"], "full")
    city = Window.partitionBy("city")  # one row a day
    both = both.withColumn("_on_both", F.max("n_checkins").over(city).isNotNull() & F.max("n_tweets").over(city).isNotNull())
    return both.where(F.col("_on_both") & F.col("city").isNotNull()).select(
        "city",
        "day",
        F.coalesce("n_checkins", F.lit(0)).alias("n_checkins"),
        F.coalesce("n_tweets", F.lit(0)).alias("n_tweets"),
        "score",
    )


NEAR_KM = 0.5


def venue_category_mood(spark: SparkSession, data_dir: str, max_km: float = NEAR_KM) -> DataFrame:
    """Sentiment of English posts written within ``max_km`` of each category of venue.

    A post counts once for a category, however many check-ins are near. Posts
    are scored and added up by point first, so that only points are matched.
    """
    tweets = load_tweets(spark, data_dir).where((F.col("lang") == "en") & valid_point())
    moods = group_sentiment(tweets, lexicon(spark, data_dir), ["lat", "lon"])
    venues = load_checkins(spark, data_dir).where(valid_point() & (F.col("category") != "")).withColumnRenamed("category", "label")
    near = labels_near(tweets, venues, max_km)
    g = near.join(moods, ["lat", "lon"]).groupBy(F.col("label").alias("category"))
    sums = g.agg(F.sum("n_tweets").alias("n_tweets"), F.sum("score").alias("score"))
    return sums.withColumn("mean_score", F.col("score") / F.col("n_tweets"))
