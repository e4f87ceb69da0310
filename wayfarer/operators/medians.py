"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BANDS_PER_E_FOLD = 16


def grouped_medians(values: DataFrame, key: str, value: str, count: str) -> DataFrame:
    """``key, median`` from non-negative values with the number of times each occurs.

    With an even number of values the median is the mean of the middle two.
    Null values are ignored, and keys without other values are left out.

    A group is cut into bands of similar values. The counts of the bands tell
    which of them hold the middle, and only their values are put in order, so
    no group is sorted in one task.
    """
    known = values.where(F.col(value).isNotNull()).select(
        key, F.col(value).alias("_v"), F.col(count).alias("_n"), F.floor(F.log1p(value) * BANDS_PER_E_FOLD).alias("_band")
    )
    whole = Window.partitionBy(key)
    bands = (
        known.groupBy(key, "_band")
        .agg(F.sum("_n").alias("_in"))
        .withColumn("_before", F.sum("_in").over(whole.orderBy("_band")) - F.col("_in"))
        .withColumn("_total", F.sum("_in").over(whole))
        .withColumn("_low", F.floor((F.col("_total") + 1) / 2))
        .withColumn("_high", F.floor(F.col("_total") / 2) + 1)
        .where((F.col("_before") < F.col("_high")) & (F.col("_before") + F.col("_in") >= F.col("_low")))
        .select(key, "_band", "_before", "_low", "_high")
    )
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(key, "_band").orderBy("_v"))
    middle = known.join(bands, [key, "_band"]).withColumn("_upto", upto)
    at = lambda rank: F.max(F.when((F.col(rank) <= F.col("_upto")) & (F.col(rank) > F.col("_upto") - F.col("_n")), F.col("_v")))
    return middle.groupBy(key).agg(((at("_low") + at("_high")) / 2).alias("median"))
