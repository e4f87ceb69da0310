"""Exact deduplication of texts that stays even when one text fills a third of the corpus."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.tables import id_and_text, returning_memory

SALTS = 32


def _fold_and_digest(batches):
    """Lower-case A-Z only, and add the SHA-256 of the result."""
    for batch in batches:
        text = pc.ascii_lower(batch.column("text"))
        digests = [hashlib.sha256(t.as_py().encode()).digest() for t in text]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), text, pa.array(digests, pa.binary())], ["doc_id", "text", "digest"]
        )


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z; the largest id of a group stays.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text).
    Null texts count as empty. A null id never stays before another; a group
    of null ids only keeps all its rows (``keep_id`` null). Rows that repeat an
    id and its text are reported alike. Other columns are ignored.

    Three steps combine a text's copies, each comparing the full text: within
    a task, among the tasks that share a salt, and among the winners of the
    salts. A text with any number of copies thus meets itself at most ``salts``
    times in the last step.
    """
    folded = id_and_text(docs, id_col, text_col).mapInArrow(returning_memory(_fold_and_digest), "doc_id long, text string, digest binary")
    winners = (
        folded.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "text", "salt")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    )
    groups = (
        winners.groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .filter("group_size > 1")
        .select("digest", "keep_id", "group_size")
    )
    marked = folded.select("doc_id", "digest").join(groups, "digest", "left")
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return marked.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
