"""Word-list sentiment: lexicon building and token scoring.

Scores are sums of per-token polarities, so every grouped score is computed
by exploding tokens, looking each one up in the (small, fixed) lexicon with
a broadcast hash join, and summing with partial aggregation. No text is ever
concatenated or shipped whole: only one partial sum per group and map task
crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.text import space_tokens
from wayfarer.sources.tables import with_table_order
from wayfarer.functions.times import utc_date_of_ms, utc_hour_of_ms, weekday_name

# Largest lexicon that is shipped to every task; a bigger one is joined with a shuffle.
MAX_BROADCAST_WORDS = 2_000_000


def build_lexicon(positive: DataFrame, negative: DataFrame) -> DataFrame:
    """``word, polarity``: one row per distinct line, -1 if on the negative list else +1."""
    both = positive.select("word", F.lit(1).alias("polarity")).unionByName(
        negative.select("word", F.lit(-1).alias("polarity"))
    )
    return both.groupBy("word").agg(F.min("polarity").cast("int").alias("polarity"))


def checked_lexicon(lexicon: DataFrame) -> DataFrame:
    """The lexicon with a broadcast hint when its row count is within bounds."""
    n = lexicon.count()
    return F.broadcast(lexicon) if n <= MAX_BROADCAST_WORDS else lexicon


def us_city_tweets(tweets: DataFrame, lang: str = "en", country: str = "US", place_type: str = "city") -> DataFrame:
    """Tweets counted by the city sentiment jobs, with the place name as ``city``.

    The three filters are exact, case-sensitive equalities and reach the
    Parquet scan as pushed filters.
    """
    return tweets.where(
        (F.col("lang") == lang) & (F.col("country_code") == country) & (F.col("place_type") == place_type)
    ).withColumn("city", F.col("place_name"))


def with_tweet_calendar(tweets: DataFrame) -> DataFrame:
    """Add UTC ``day``, ``weekday`` and ``hour`` of ``created_ms``."""
    day = utc_date_of_ms("created_ms")
    return tweets.withColumn("day", day).withColumn("weekday", weekday_name(day)).withColumn(
        "hour", utc_hour_of_ms("created_ms")
    )


def scored_tokens(tweets: DataFrame, lexicon: DataFrame, keys: list[str]) -> DataFrame:
    """One row per token (``pos``, ``token``, ``polarity``) carrying ``keys``.

    A NULL text yields a single row with NULL ``pos`` and token, so that the
    tweet is still counted. ``polarity`` is NULL for a token that matches no word.
    """
    toks = tweets.select(*keys, F.posexplode_outer(space_tokens("text")).alias("pos", "token"))
    lex = checked_lexicon(lexicon)
    return toks.join(lex, toks["token"] == lex["word"], "left").select(*keys, "pos", "token", "polarity")


def group_sentiment(tweets: DataFrame, lexicon: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, n_tweets, score, n_hits`` with groups that match nothing kept at score 0."""
    toks = scored_tokens(tweets, lexicon, keys)
    first_token = F.col("pos").isNull() | (F.col("pos") == 0)
    return toks.groupBy(*keys).agg(
        F.count(F.when(first_token, 1)).alias("n_tweets"),
        F.coalesce(F.sum("polarity"), F.lit(0)).cast("bigint").alias("score"),
        F.count("polarity").alias("n_hits"),
    )


def tweet_sentiment(tweets: DataFrame, lexicon: DataFrame, carry: list[str]) -> DataFrame:
    """Per-tweet ``score`` and ``n_hits``, one row per input row (repeats included).

    Rows are told apart by their table position (``src_file``, ``src_row``);
    the tokens of one tweet are produced in one task, so partial aggregation
    collapses them to one row per tweet before the shuffle.
    """
    keys = ["src_file", "src_row"]
    toks = scored_tokens(with_table_order(tweets), lexicon, keys + carry)
    # Carried columns are keys too: with numbers alone to aggregate, Spark hashes instead of sorting the tokens.
    return toks.groupBy(*keys, *carry).agg(
        F.coalesce(F.sum("polarity"), F.lit(0)).cast("bigint").alias("score"),
        F.count("polarity").alias("n_hits"),
    )
