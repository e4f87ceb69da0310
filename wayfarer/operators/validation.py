"""Row validation with the first failed rule as the reason.

Validation is a single projection: each row gets a ``reason`` (NULL when it
passes), so clean and quarantined rows come out of one scan and, when
written with :func:`wayfarer.sources.sinks.split_write`, one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.geo import valid_point
from wayfarer.functions.times import parse_utc_time
from wayfarer.sources.tables import CHECKIN_COLUMNS, TWEET_COLUMNS

# Accepted range of a check-in's offset from UTC, in minutes.
MIN_OFFSET_MIN = -720
MAX_OFFSET_MIN = 840


def checkin_reason() -> Column:
    """``bad_time``, ``bad_point``, ``bad_offset`` (first failing rule) or NULL."""
    off = F.col("tz_offset_min")
    return (
        F.when(parse_utc_time("utc_time").isNull(), F.lit("bad_time"))
        .when(~valid_point("lat", "lon"), F.lit("bad_point"))
        .when(off.isNull() | ~off.between(MIN_OFFSET_MIN, MAX_OFFSET_MIN), F.lit("bad_offset"))
    )


def tweet_reason() -> Column:
    """``bad_time``, ``no_text``, ``bad_point`` (first failing rule) or NULL.

    A tweet with neither coordinate has no point, which is allowed.
    """
    ms, lat, lon = F.col("created_ms"), F.col("lat"), F.col("lon")
    no_point = lat.isNull() & lon.isNull()
    return (
        F.when(ms.isNull() | (ms <= 0), F.lit("bad_time"))
        .when(F.col("text").isNull(), F.lit("no_text"))
        .when(~no_point & ~valid_point(lat, lon), F.lit("bad_point"))
    )


def validate_checkins(checkins: DataFrame) -> DataFrame:
    """All check-in fields plus typed ``utc_ts`` and ``reason``."""
    return checkins.select(
        *[F.col(c) for c in CHECKIN_COLUMNS], parse_utc_time("utc_time").alias("utc_ts"), checkin_reason().alias("reason")
    )


def validate_tweets(tweets: DataFrame) -> DataFrame:
    """All tweet fields plus ``reason``."""
    return tweets.select(*[F.col(c) for c in TWEET_COLUMNS], tweet_reason().alias("reason"))


def clean_checkins(validated: DataFrame) -> DataFrame:
    """Passing rows with ``utc_time`` typed as ``timestamp_ntz``."""
    cols = [F.col("utc_ts").alias("utc_time") if c == "utc_time" else F.col(c) for c in CHECKIN_COLUMNS]
    return validated.where(F.col("reason").isNull()).select(*cols)


def quarantined(validated: DataFrame, columns: list[str]) -> DataFrame:
    """Failing rows: the given raw fields and ``reason``."""
    return validated.where(F.col("reason").isNotNull()).select(*columns, "reason")
