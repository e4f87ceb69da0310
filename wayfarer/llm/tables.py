"""Reading the corpus tables and preparing their columns for the operators."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.sources.sinks import shared_work_dir
from wayfarer.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table (``documents``, ``pages``, ``embeddings``, ``labels``) of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator works on, as ``doc_id`` and ``text``; a null text counts as empty."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as the struct ``row``, so that their names can't clash with others."""
    return F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns]).alias("row")


def with_row_ids(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``row_id``, a number that no two rows share, and ``row`` with all columns of ``docs``, whatever their names.

    The id itself serves where it is unique. If ids repeat or are missing, the rows are numbered in a saved copy.
    """
    ids = docs.select(F.col(id_col).cast("long").alias("id"))
    if ids.groupBy("id").count().filter("count > 1 or id is null").isEmpty():
        return docs.select(F.col(id_col).cast("long").alias("row_id"), whole_row(docs))
    return saved(docs.select(F.monotonically_increasing_id().alias("row_id"), whole_row(docs)), "numbered")


def returning_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run``, a function for ``mapInArrow``, giving the memory of finished batches back to the system.

    The C library keeps much of what was freed. Python workers live on between
    tasks, so each would hold the most that any step before it took.
    """

    def each(batches):
        for batch in batches:
            yield batch
            del batch
            _trim_heap()

    def whole(batches):
        yield from run(each(batches))
        _trim_heap()

    return whole


def _trim_heap() -> None:
    with suppress(AttributeError, OSError, TypeError):  # only glibc has this call
        ctypes.CDLL(None).malloc_trim(0)


FILTER_BITS = 1 << 25


def mostly_in(rows: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows whose id is in ``ids``, and a few others, without a shuffle of ``rows``.

    Ids are marked in a bitmap of fixed size that goes to every task. Before a
    join with ``ids`` it keeps most rows that will not match out of the shuffle.
    """
    return _by_mark(rows, ids, id_col, 1)


def surely_not_in(rows: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows that :func:`mostly_in` leaves out: none of their ids is in ``ids``."""
    return _by_mark(rows, ids, id_col, 0)


def _by_mark(rows: DataFrame, ids: DataFrame, id_col: str, mark: int) -> DataFrame:
    place = F.pmod(F.xxhash64(id_col), F.lit(FILTER_BITS))
    marks = (
        ids.select((place / 64).cast("int").alias("at"), F.expr("1L").alias("one"), (place % 64).cast("int").alias("bit"))
        .groupBy("at")
        .agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    sent = rows.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches):
        for batch in batches:
            at = batch.column(batch.num_columns - 1).to_numpy()
            hit = (sent.value[at // 64] >> (at % 64)) & 1
            yield batch.select(batch.schema.names[:-1]).filter(pa.array(hit == mark))

    return rows.withColumn("_place", F.coalesce(place, F.lit(0))).mapInArrow(returning_memory(run), rows.schema)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared work folder and read it back.

    Cuts the lineage at a table that outlives any executor, so that several
    later steps can read a result that was costly to compute. The shuffle files
    behind it are dropped.
    """
    path = shared_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    drop_used_shuffles(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_used_shuffles(spark: SparkSession) -> None:
    """Free the disk of finished jobs: Spark drops their shuffle files when the driver collects garbage."""
    spark.sparkContext._jvm.System.gc()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
