"""Token sequences written in training order to binary shards with a fixed stride."""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.byte_bpe import codec
from wayfarer.llm.tables import drop_used_shuffles, id_and_text, saved

SEQUENCES_PER_SHARD = 4_096
PASSES = 3  # in which shards are written; each shuffles its share of the sequences, so that little of them is on disk twice
END = "\n"  # the text writer puts one byte after each row, which belongs to the stride


def training_order(numbers: np.ndarray, total: int, key: int, rounds: int = 6) -> np.ndarray:
    """The slot of each sequence number in 0..total-1 under a keyed permutation.

    A Feistel network permutes the smallest square power of two that holds
    ``total``; a result outside the range goes through it again until it is inside.
    """
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    low, half = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.random.default_rng(key).integers(0, 1 << 63, rounds, dtype=np.uint64)
    out = np.array(numbers, np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for k in keys:
            h = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((h ^ (h >> np.uint64(32))) & low)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def _sequences(path: str, length: int, end_id: int):
    """Documents one after the other with an end token each, cut into sequences; the last one is filled up."""

    def run(batches):
        part, own, width = TaskContext.get().partitionId(), codec(path), 2 * length
        end, held, docs, made = end_id.to_bytes(2, "little"), bytearray(), [], 0

        def rows(final: bool):
            nonlocal made, docs
            out, at = [], 0
            while len(held) - at >= width or (final and len(held) > at):
                ids = bytes(held[at : at + width])
                inside = [d for d, start in docs if start < at + width]
                out.append((part, made, inside, ids + end * ((width - len(ids)) // 2)))
                made, at = made + 1, at + width
                # Only a document that goes on stays in the list.
                later = [(d, s) for d, s in docs if s >= at]
                docs = ([(inside[-1], at)] if len(held) > at and (not later or later[0][1] > at) else []) + later
            del held[:at]
            docs = [(d, s - at) for d, s in docs]
            columns = zip(*out) if out else [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], ["part", "number", "doc_ids", "ids"])

        for batch in batches:
            for doc, blocks in zip(batch.column("doc_id").to_pylist(), own.encode_column(batch.column("text"))):
                docs.append((doc, len(held)))
                for block in blocks:
                    held += np.frombuffer(block, "<u4").astype("<u2").tobytes()
                held += end
                if len(held) > 512 * width:
                    yield rows(False)
        yield rows(True)

    return run


def write_shards(
    docs: DataFrame,
    tokenizer_path: str,
    path: str,
    length: int = 2048,
    key: int = 1,
    end_id: int = 50256,
    per_shard: int = SEQUENCES_PER_SHARD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write all documents as token sequences in a shuffled order that depends only on ``key``.

    Slot s is record ``s % per_shard`` of the folder ``shard=<s // per_shard>``
    under ``path``, which holds one file. A record is ``length`` little-endian
    unsigned 16-bit ids and a line feed, so a reader can start at any slot and
    go on in order. Documents follow each other in a sequence with ``end_id``
    after each; only the last sequence of an input partition is filled up with
    it. Null and empty texts are one end token. Ids may be null or repeat;
    other columns are ignored. A vocabulary with ids over 65,535 is refused.

    Returns one row per sequence: ``slot``, ``shard`` and ``doc_ids`` (documents
    with tokens in it).
    """
    if max(codec(tokenizer_path).token_bytes) >= 1 << 16:
        raise ValueError("token ids of this vocabulary don't fit into 16 bits")
    made = saved(
        id_and_text(docs, id_col, text_col).mapInArrow(
            _sequences(tokenizer_path, length, end_id), "part long, number long, doc_ids array<long>, ids binary"
        ),
        "sequences",
    )
    counts = sorted((r.part, r.n) for r in made.groupBy("part").agg(F.count("*").alias("n")).collect())  # one per task
    total = sum(n for _, n in counts)
    first = dict(zip([p for p, _ in counts], np.cumsum([0, *(n for _, n in counts)]).tolist()))

    shards = -(-total // per_shard)

    def ordered(column: str, start: int = 0, end: int = shards) -> DataFrame:
        """Slot, shard and one column of the sequences in shards from ``start`` to before ``end``."""

        def place(batches):
            for batch in batches:
                numbers = np.array([first[p] for p in batch.column("part").to_pylist()], np.int64) + batch.column("number").to_numpy()
                slots = training_order(numbers, total, key)
                placed = pa.RecordBatch.from_arrays(
                    [pa.array(slots), pa.array(slots // per_shard), batch.column(column)], ["slot", "shard", column]
                )
                yield placed.filter(pa.array((slots >= start * per_shard) & (slots < end * per_shard)))

        kind = made.schema[column].dataType.simpleString()
        return made.select("part", "number", column).mapInArrow(place, f"slot long, shard long, {column} {kind}")

    steps = sorted({shards * i // PASSES for i in range(PASSES + 1)})
    for start, end in zip(steps, steps[1:] or steps):  # without sequences, one empty pass makes the folder
        (
            ordered("ids", start, end)
            .repartitionById(max(1, end - start), (F.col("shard") - start).cast("int"))
            .sortWithinPartitions("shard", "slot")
            .select("shard", F.col("ids").cast("string").alias("value"))
            .write.mode("append" if start else "errorifexists")
            .partitionBy("shard")
            .option("lineSep", END)
            .text(path)
        )
        drop_used_shuffles(docs.sparkSession)
    return ordered("doc_ids")


def read_shards(
    spark: SparkSession, path: str, length: int = 2048, per_shard: int = SEQUENCES_PER_SHARD, start: int = 0
) -> DataFrame:
    """``slot`` and ``ids`` (packed 16-bit ids) of every record under ``path`` from slot ``start`` on.

    To resume a training run, ``start`` is the number of sequences it has seen.
    Earlier shards are not read.
    """
    stride = 2 * length + len(END)

    def run(batches):
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
                data = memoryview(content.as_buffer())
                for at in range(max(0, start - shard * per_shard) * stride, len(data), 512 * stride):
                    ids = [bytes(data[i : i + 2 * length]) for i in range(at, min(len(data), at + 512 * stride), stride)]
                    slots = np.arange(len(ids)) + shard * per_shard + at // stride
                    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(ids, pa.binary())], ["slot", "ids"])

    files = spark.read.format("binaryFile").load(path).filter(F.col("shard") >= start // per_shard)
    return files.select(F.col("shard").cast("long").alias("shard"), "content").mapInArrow(run, "slot long, ids binary")


def checksums(records: DataFrame) -> DataFrame:
    """``slot`` and ``ids_crc32`` of records from ``read_shards``."""
    return records.select("slot", F.crc32("ids").alias("ids_crc32"))
