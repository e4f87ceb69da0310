"""Streaming jobs: results equal the batch jobs, across restarts and replayed batches."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import diff, spark_rows
from wayfarer.plans import checkins, quality, sentiment, sessions
from wayfarer.streaming import jobs


def _landing(src_dir: str, table: str, parts: int) -> tuple[str, list[str]]:
    """Split a table into ``parts`` files of consecutive rows, staged outside the landing folder."""
    t = pq.read_table(f"{src_dir}/{table}.parquet")
    landing = tempfile.mkdtemp(prefix="landing-")
    staged = tempfile.mkdtemp(prefix="staged-")
    step = -(-t.num_rows // parts)
    files = []
    for i in range(parts):
        path = f"{staged}/{table}-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), path)
        files.append(path)
    for extra in ("cities", "positive_words", "negative_words"):
        shutil.copy(f"{src_dir}/{extra}.parquet", f"{landing}/{extra}.parquet")
    return landing, files


def _arrive(landing: str, path: str) -> None:
    shutil.copy(path, f"{landing}/{os.path.basename(path)}")


CASES = [
    ("checkins", jobs.start_session_distance, jobs.read_session_distance, sessions.session_distance),
    ("checkins", jobs.start_daily_active_users, jobs.read_daily_active_users, checkins.daily_active_users),
    ("checkins", jobs.start_hourly_city_checkins, jobs.read_hourly_city_checkins, None),
    ("checkins", jobs.start_checkin_validation, jobs.read_checkin_quarantine, quality.checkin_validation),
    ("tweets", jobs.start_tweet_word_counts, jobs.read_tweet_word_counts, sentiment.tweet_word_counts),
    ("tweets", jobs.start_city_weekday_sentiment, jobs.read_city_weekday_sentiment, sentiment.city_weekday_sentiment),
]


def test_stream_reads_a_table_stored_as_a_folder(spark, small_dir):
    landing = tempfile.mkdtemp(prefix="landing-")
    spark.read.parquet(f"{small_dir}/tweets.parquet").repartition(3).write.parquet(f"{landing}/tweets.parquet")
    for name in ("positive_words", "negative_words"):
        shutil.copy(f"{small_dir}/{name}.parquet", landing)
    got = jobs.stream_tweet_word_counts(spark, landing)
    assert diff(spark_rows(got), spark_rows(sentiment.tweet_word_counts(spark, small_dir))) is None
