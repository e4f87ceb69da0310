"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept, as a Parquet
table, and returns documents with the same columns; the last one returns their
places in training sequences. ``run`` applies all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import exact_dedup, near_dedup, packing, repeated_text, toxicity
from wayfarer.llm.tables import read_table, saved, tokenizer_file, with_row_ids


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones takes for toxic."""
    return toxicity.drop_toxic(docs, toxicity.train_on_labels(docs, read_table(spark, sf_dir, "labels")))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, that with the largest id (the last row, where ids repeat or are missing)."""
    return kept_rows(docs, exact_dedup.mark_copies)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 percent of its five-word shingles."""
    return kept_rows(docs, lambda rows: near_dedup.near_duplicates(rows, shingle_words=5))


def kept_rows(docs: DataFrame, mark: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``mark`` reports as ``kept``, given their ``doc_id`` and ``text``."""
    rows = with_row_ids(docs)
    marked = mark(rows.select(F.col("row_id").alias("doc_id"), "row.text"))
    kept = marked.filter("kept").select(F.col("doc_id").alias("row_id"))
    return rows.join(kept, "row_id", "left_semi").select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut 200-byte strings that occur more than once; ``n_chars`` counts what is left.

    A character that a cut would split is dropped with it.
    """
    rows = with_row_ids(docs).select("row_id", "row", "row.text")
    cut = repeated_text.remove_repeats(rows, id_col="row_id", others=("row",), whole_characters=True)
    text = F.col("rest").cast("string")
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return cut.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
