"""Readers for tables kept as delimited text files.

The format is plain: UTF-8, one row per line, fields in column order parted by
tabs. There is no quoting, trimming or unescaping, so quote marks, backslashes
and outer spaces are part of a field. Numbers are read strictly: an empty field
is null, and anything else that is not a number of the column's type stops the
load. So does a line with too few or too many fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.sources.tables import CHECKIN_COLUMNS, CHECKIN_SCHEMA, CITY_SCHEMA, TWEET_SCHEMA

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
REAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?|NaN|Infinity)$"


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line of text files or folders of them, as the column ``line``.

    Only a line feed ends a line. A carriage return before it stays.
    """
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def drop_header(lines: DataFrame, header: str) -> DataFrame:
    """Lines without those equal to ``header``, wherever they stand.

    Each file of a table may begin with the header, and a file may have been
    put together from several, so no position tells a header line.
    """
    return lines.where(F.col("line") != header)


def parse_number(text: str | Column, kind: T.DataType) -> Column:
    """A number field as a value of type ``kind``: null where it is empty or no such number.

    Spark's own cast also takes surrounding spaces and suffixes such as ``1d``; this doesn't.
    """
    text = F.col(text) if isinstance(text, str) else text
    pattern = WHOLE_NUMBER if isinstance(kind, T.IntegralType) else REAL_NUMBER
    return F.when(text.rlike(pattern), text.try_cast(kind))


def parse_lines(lines: DataFrame, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Split lines into the columns of ``schema``, whose types are text and numbers.

    A wrong line raises an error in every action on the result, even in one
    that reads none of its columns, such as a count.
    """
    parts = F.split("line", f"\\Q{sep}\\E", -1)
    fields = list(enumerate(schema.fields))
    checks = F.when(F.size("parts") != len(fields), _stop(F.lit(f"not {len(fields)} fields"), F.col("line")))
    for i, field in fields:
        if not isinstance(field.dataType, T.StringType):
            text = F.col("parts")[i]
            wrong = (text != "") & parse_number(text, field.dataType).isNull()
            checks = checks.when(wrong, _stop(F.lit(f"not a {field.dataType.simpleString()} in {field.name}"), text))
    typed = [
        F.col("parts")[i] if isinstance(field.dataType, T.StringType) else parse_number(F.col("parts")[i], field.dataType)
        for i, field in fields
    ]
    checked = lines.select("line", parts.alias("parts")).where(checks.otherwise(True))
    return checked.select(*[value.alias(field.name) for value, field in zip(typed, schema.fields)])


def _stop(problem: Column, text: Column) -> Column:
    return F.raise_error(F.concat(problem, F.lit(": "), F.substring(text, 1, 200))).cast("boolean")


def read_delimited(
    spark: SparkSession, path: str | list[str], schema: T.StructType, header: str | None = None, sep: str = "\t"
) -> DataFrame:
    """A table from text files, without the lines equal to ``header`` if there is one."""
    lines = read_lines(spark, path)
    return parse_lines(lines if header is None else drop_header(lines, header), schema, sep)


def read_checkin_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Check-ins from tab-separated files that begin with a line of the column names."""
    return read_delimited(spark, path, CHECKIN_SCHEMA, header="\t".join(CHECKIN_COLUMNS))


def read_city_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The city list from tab-separated files without a header."""
    return read_delimited(spark, path, CITY_SCHEMA)


def read_tweet_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Geotagged posts from tab-separated files without a header."""
    return read_delimited(spark, path, TWEET_SCHEMA)
