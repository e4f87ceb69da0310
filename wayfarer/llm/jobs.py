"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import (
    byte_bpe,
    exact_dedup,
    license_scan,
    near_dedup,
    packing,
    repeated_text,
    secret_scan,
    token_shards,
    toxicity,
    vector_search,
    warc,
)
from wayfarer.llm.tables import read_table, tokenizer_file
from wayfarer.sources.sinks import shared_work_dir


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return byte_bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, each payload once, and list the records read back from them."""
    path = shared_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path, date="2024-01-01T00:00:00Z")
    return warc.resolved_records(warc.read_archives(spark, path))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors by inner product for every hundredth vector id."""
    vectors = vector_search.integer_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return vector_search.top_k(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    cut = repeated_text.remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their four-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_scan.find_licenses(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of every document, from models trained on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.train_on_labels(docs, read_table(spark, data_dir, "labels")))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to binary shards in training order; list each sequence as read back, with its documents."""
    path = shared_work_dir(spark, "shards")
    written = token_shards.write_shards(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return written.join(token_shards.checksums(token_shards.read_shards(spark, path)), "slot")


def credential_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with the weak ones that belong to a credential."""
    return secret_scan.span_digests(secret_scan.find_secrets(read_table(spark, data_dir, "documents")))
