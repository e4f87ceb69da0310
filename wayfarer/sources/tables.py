"""Readers for the five input tables, with declared schemas and table order.

Every reader applies an explicit schema (no inference). With
``table_order=True`` it adds two columns that record *table order*:
``src_file`` (the file path) and ``src_row`` (the row position inside that
file, from Parquet's ``_metadata.row_index``). Sorting by
``(src_file, src_row)`` gives "files by name, then row position in the
file". They are asked for only by jobs that need them, because generating
row positions slows the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECKIN_SCHEMA = T.StructType(
    [
        T.StructField("checkin_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("utc_time", T.StringType()),
        T.StructField("tz_offset_min", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
    ]
)

CITY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city_type", T.StringType()),
    ]
)

TWEET_SCHEMA = T.StructType(
    [
        T.StructField("created_ms", T.LongType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("place_type", T.StringType()),
        T.StructField("place_name", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("tz_offset_s", T.IntegerType()),
        T.StructField("n_friends", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

CHECKIN_COLUMNS = [f.name for f in CHECKIN_SCHEMA.fields]
TWEET_COLUMNS = [f.name for f in TWEET_SCHEMA.fields]
ORDER_COLUMNS = ["src_file", "src_row"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read_parquet(spark: SparkSession, path: str, schema: T.StructType, table_order: bool = False) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    if not table_order:
        return df.select(*[F.col(f.name) for f in schema.fields])
    return df.select(
        *[F.col(f.name) for f in schema.fields],
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.row_index").alias("src_row"),
    )


def with_table_order(df: DataFrame) -> DataFrame:
    """Add ``src_file``/``src_row`` to a DataFrame that did not come from a reader.

    Rows are numbered in their current partition order, which is the input
    order for a DataFrame built from a local list or a single file.
    """
    if "src_row" in df.columns:
        return df
    return df.withColumn("src_file", F.lit("")).withColumn("src_row", F.monotonically_increasing_id())


def read_checkins(spark: SparkSession, path: str, table_order: bool = False) -> DataFrame:
    """Check-ins with their declared schema, plus table-order columns on request."""
    return _read_parquet(spark, path, CHECKIN_SCHEMA, table_order)


def read_cities(spark: SparkSession, path: str, table_order: bool = False) -> DataFrame:
    """The city list; every row is data (there is no header row)."""
    return _read_parquet(spark, path, CITY_SCHEMA, table_order)


def read_tweets(spark: SparkSession, path: str, table_order: bool = False) -> DataFrame:
    """Geotagged tweets with their declared schema, plus table-order columns on request."""
    return _read_parquet(spark, path, TWEET_SCHEMA, table_order)


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """One ``word`` per line of a word list, exactly as stored.

    Parquet tables are read through their ``word`` column; plain text files
    are read line by line with ``spark.read.text``. Nothing is trimmed, case
    folded or skipped, so comment lines and the empty line are words too.
    """
    if path.endswith(".parquet"):
        return spark.read.schema(WORD_SCHEMA).parquet(path).select("word")
    return spark.read.text(path).select(F.col("value").alias("word"))


def load_checkins(spark: SparkSession, data_dir: str, table_order: bool = False) -> DataFrame:
    return read_checkins(spark, table_path(data_dir, "checkins"), table_order)


def load_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cities(spark, table_path(data_dir, "cities"))


def load_tweets(spark: SparkSession, data_dir: str, table_order: bool = False) -> DataFrame:
    return read_tweets(spark, table_path(data_dir, "tweets"), table_order)


def load_word_lists(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The positive and the negative word list of a data folder."""
    return (
        read_word_list(spark, table_path(data_dir, "positive_words")),
        read_word_list(spark, table_path(data_dir, "negative_words")),
    )
