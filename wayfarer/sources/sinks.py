"""Writers: delimited text exports and Parquet tables.

All writers refuse to replace an existing path unless told otherwise, so a
re-run never silently clobbers an earlier export.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.text import delimited_line


def write_delimited_text(df: DataFrame, path: str, sep: str, columns: list[str] | None = None) -> None:
    """Write a folder of text part files, one line per row, no header.

    Fields are the string form of ``columns`` (default: all) in that order,
    joined by ``sep``; NULL becomes an empty field. Fails if ``path`` exists.
    """
    cols = columns or df.columns
    df.select(delimited_line(cols, sep).alias("value")).write.mode("errorifexists").text(path)


def write_single_text_file(
    df: DataFrame, path: str, sep: str, order_by: list, columns: list[str] | None = None
) -> None:
    """Write exactly one part file, lines sorted by ``order_by``.

    The rows are moved to one partition with ``repartition(1)`` (a shuffle),
    not ``coalesce(1)``, so the upstream work keeps its parallelism and only
    the final sort and write run in a single task.
    """
    cols = columns or [c for c in df.columns]
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .select(delimited_line(cols, sep).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, optionally partitioned into sub-folders."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables, under the session's shared storage.

    The location is the checkpoint directory the cluster names
    (``spark.checkpoint.dir``, or one set with ``setCheckpointDir``), else the
    session's streaming checkpoint location, else its warehouse directory:
    all three are shared locations on a cluster, so tables written here
    survive the loss of any executor. The name is unique per call; nothing
    is ever deleted.
    """
    base = (
        spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    )
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_wayfarer_work"
    return f"{base.rstrip('/')}/wayfarer-{name}-{uuid.uuid4().hex[:12]}"


def saved_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in shared storage and read it back, for results that several steps use."""
    path = shared_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_write(df: DataFrame, flag: str, path: str, yes: str, no: str) -> tuple[str, str]:
    """Write ``df`` once, split by a boolean column into two sub-tables.

    A single job produces both ``<path>/outcome=<yes>`` and
    ``<path>/outcome=<no>``, so the input is read only once. Returns the two
    folder paths.
    """
    out = df.withColumn("outcome", F.when(F.col(flag), F.lit(yes)).otherwise(F.lit(no))).drop(flag)
    out.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return f"{path}/outcome={yes}", f"{path}/outcome={no}"
