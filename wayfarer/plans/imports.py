"""Import of text files into the Parquet tables that all other jobs read."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wayfarer.sources.sinks import write_table
from wayfarer.sources.tables import table_path
from wayfarer.sources.text_files import read_checkin_files, read_city_files, read_lines, read_tweet_files

READERS = {
    "checkins": read_checkin_files,
    "cities": read_city_files,
    "tweets": read_tweet_files,
    "positive_words": lambda spark, path: read_lines(spark, path).withColumnRenamed("line", "word"),
    "negative_words": lambda spark, path: read_lines(spark, path).withColumnRenamed("line", "word"),
}


def import_text_files(spark: SparkSession, files: dict[str, str | list[str]], data_dir: str) -> None:
    """Load text files into typed Parquet tables of ``data_dir``.

    ``files`` names the file or folder of each table to load: ``checkins``,
    ``cities``, ``tweets``, ``positive_words``, ``negative_words``. A line that
    does not fit its table stops the import, and a table that is already there
    is never replaced. Afterwards every job runs on ``data_dir``.
    """
    unknown = set(files) - set(READERS)
    if unknown:
        raise ValueError(f"no such table: {', '.join(sorted(unknown))}")
    for name, path in files.items():
        write_table(READERS[name](spark, path), table_path(data_dir, name))
