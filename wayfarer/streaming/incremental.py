"""Building blocks for exactly-once incremental sink tables.

Every streaming job here uses ``foreachBatch`` and writes what a micro-batch
produces to ``<sink>/<table>/batch_id=<n>`` with overwrite semantics. Spark
records each batch's input offsets in the checkpoint before running it and
replays an unfinished batch with the same id and the same input after a
restart, so a replayed batch replaces its own earlier output: no row is lost
or counted twice. Readers combine the per-batch folders: deltas are summed,
and for tables of running values the row of the latest batch wins per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wayfarer.sources.sinks import shared_work_dir


def stream_table(
    spark: SparkSession,
    source_dir: str,
    file_glob: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming read of the Parquet tables in ``source_dir`` matching ``file_glob``, be they files or folders.

    Files are taken oldest first; with ``max_files_per_trigger`` each
    micro-batch takes at most that many new files. ``src_file`` and
    ``src_row`` give each row's table position, as in the batch readers.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}")
    return df.select(
        *[F.col(f.name) for f in schema.fields],
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.row_index").alias("src_row"),
    )


def table_path(sink_dir: str, table: str) -> str:
    return f"{sink_dir.rstrip('/')}/{table}"


def write_batch(df: DataFrame, sink_dir: str, table: str, batch_id: int) -> None:
    """Replace the output of ``batch_id`` in ``table`` (idempotent on replay)."""
    df.write.mode("overwrite").parquet(f"{table_path(sink_dir, table)}/batch_id={batch_id}")


def read_sink(spark: SparkSession, sink_dir: str, table: str, schema: T.StructType) -> DataFrame:
    """All per-batch rows of ``table`` with their ``batch_id``; empty before the first batch."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    path = table_path(sink_dir, table)
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        # The table folder does not exist until a batch writes to it.
        return spark.createDataFrame([], full)


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row written by the latest batch."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n", "batch_id")


def run_until_caught_up(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    name: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop.

    Re-running with the same ``checkpoint_dir`` resumes from the saved
    offsets and processes only input that arrived since.
    """
    query = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def fresh_sink(spark: SparkSession, name: str) -> tuple[str, str]:
    """A new sink folder and checkpoint folder under the shared checkpoint directory."""
    base = shared_work_dir(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def update_distinct_counts(
    batch: DataFrame,
    sink_dir: str,
    batch_id: int,
    group_cols: list[str],
    counted: dict[str, str],
) -> None:
    """Keep exact distinct counts per group current across micro-batches.

    ``counted`` maps an output column to the column whose distinct values it
    counts. Each batch stores its distinct (group, value) keys, then
    recounts only the groups it touched, over the keys of every batch so
    far, and stores those counts as its own rows of ``counts``. Late rows,
    however late, simply touch their group again.
    """
    spark = batch.sparkSession
    touched = batch.select(*group_cols).distinct()
    counts = None
    for out_col, value_col in counted.items():
        keys = batch.select(*group_cols, value_col).distinct()
        write_batch(keys, sink_dir, f"keys_{out_col}", batch_id)
        every = read_sink(spark, sink_dir, f"keys_{out_col}", keys.schema).drop("batch_id")
        recount = every.join(touched, group_cols, "left_semi").groupBy(*group_cols).agg(
            F.count_distinct(value_col).alias(out_col)
        )
        counts = recount if counts is None else counts.join(recount, group_cols, "full")
    write_batch(counts, sink_dir, "counts", batch_id)
