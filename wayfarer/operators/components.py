"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.sources.sinks import shared_work_dir


def _saved(df: DataFrame) -> DataFrame:
    path = shared_work_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: columns ``node`` and ``component``.

    ``edges`` has the long columns ``a`` and ``b``; direction, repeats and
    self-loops don't matter, and edges with a null end are ignored. Nodes that
    appear in no other edge than a self-loop are left out.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node near it, so chains shorten by a factor instead of a step
    and the number of rounds grows with the logarithm of their length. A
    round's edges are written to shared storage, which keeps the plan short.
    """
    links = _saved(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    mark = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        far = both.filter("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = far.groupBy("a").agg(F.min("b").alias("m"))
        near = far.join(lowest, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        links = _saved(near.select("e.a", F.col("e.m").alias("b")).filter("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
