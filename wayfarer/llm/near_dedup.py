"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.tables import id_and_text, mostly_in, returning_memory, saved
from wayfarer.llm.words import hashes as word_hashes
from wayfarer.operators.components import connected_components

COORDINATES = 256  # of a signature
FINE_COORDINATES = 2048  # for documents that the first comparisons leave open
BANDS, ROWS = 32, 5  # a pair at similarity 0.8 shares no band with probability 3e-6
UNIVERSE_BITS = 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def _scramble(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words; a shorter text is one run.

    Words are what ASCII white space separates, with A-Z lower-cased.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = word_hashes(words)
    size = min(size, len(words))
    run = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        run = _scramble(run * MIX + h[i : len(h) - size + 1 + i])
    return np.unique(run)


@lru_cache(maxsize=2)
def _permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and the second as one window of shifted values, one for each coordinate, for each element."""
    rng = np.random.default_rng(20_240_501)
    first = rng.permutation(1 << UNIVERSE_BITS).astype(np.uint32)
    second = rng.permutation(1 << UNIVERSE_BITS).astype(np.uint32)
    return first, np.lib.stride_tricks.sliding_window_view(np.concatenate([second, second[: coordinates - 1]]), coordinates)


def signature(hashes: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """All coordinates of the MinHash signature of a set of shingles.

    The first permutation places a shingle in the universe. Coordinate k is
    the minimum of the second permutation shifted by k, so a shingle's values
    for all coordinates lie side by side.
    """
    first, shifted = _permutations(coordinates)
    places = first[(hashes >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)]
    least = np.full(coordinates, 1 << UNIVERSE_BITS, np.uint32)
    for i in range(0, len(places), 2048):
        np.minimum(least, shifted[places[i : i + 2048]].min(axis=0), out=least)
    return least


def _sketch(least: np.ndarray) -> np.ndarray:
    """The lowest bit of each coordinate, packed."""
    return np.packbits((least & 1).astype(bool)).view(np.int64)


def _features(size: int):
    band_seed = np.arange(1, BANDS + 1, dtype=np.uint64)

    def run(batches):
        for batch in batches:
            counts, keys, sketches, bands = [], [], [], []
            for text in batch.column("text"):
                own = shingles(text.as_py(), size)
                counts.append(len(own))
                if not len(own):
                    keys.append(None), sketches.append(None), bands.append(None)
                    continue
                least = signature(own)
                rows = least[: BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64)
                h = band_seed
                for i in range(ROWS):
                    h = _scramble(h * MIX + rows[:, i])
                keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                sketches.append(_sketch(least))
                bands.append(h.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "sketch", "bands"],
            )

    return run


def _alike(threshold_pct: int, coordinates: int = COORDINATES):
    """Bits in which the sketches of a and b differ, and whether these and the shared shingles leave the similarity possible.

    The sketches may be five standard deviations off. Two documents have no
    more shingles in common than either shares with documents of other components.
    """
    agree = (1 + threshold_pct / 100) / 2
    least = agree - 5 * (agree * (1 - agree) / coordinates) ** 0.5
    differing = sum(
        (F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(coordinates // 64)), F.lit(0)
    )
    common = F.least("a_shared", "b_shared")
    possible = 100 * common >= threshold_pct * (F.col("a_n") + F.col("b_n") - common)
    return differing, possible & (differing <= int(coordinates * (1 - least)))


def _unsettled(seats: DataFrame, links: DataFrame) -> DataFrame:
    """Seats with the components that ``links`` make, in buckets that hold more than one component."""
    labels = connected_components(links).withColumnRenamed("node", "doc_id")
    seats = seats.drop("component").join(labels, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = seats.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x <> y")
    return saved(seats.join(mixed.select("bucket"), "bucket", "left_semi"), "unsettled")


def _with_shared(seats: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Count for each document its shingles that also occur in another component, as ``n_shared``."""

    def run(batches):
        for batch in batches:
            for doc, component, text in zip(*(batch.column(c) for c in ("doc_id", "component", "text"))):
                own = shingles(text.as_py(), size).view(np.int64)
                same = [pa.array(np.full(len(own), x.as_py())) for x in (doc, component)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(own)], ["doc_id", "component", "shingle"])

    docs = seats.select("doc_id", "component").distinct()
    rows = saved(
        texts.join(docs, "doc_id")
        .select("doc_id", "component", "text")
        .mapInArrow(returning_memory(run), "doc_id long, component long, shingle long"),
        "shingles",
    )
    common = rows.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x <> y")
    counts = rows.join(common.select("shingle"), "shingle", "left_semi").groupBy("doc_id").agg(F.count("*").alias("n_shared"))
    return seats.drop("n_shared").join(counts, "doc_id")


def _finely_sketched(seats: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Seats with longer sketches and all ``buckets`` of their document."""

    def run(batches):
        for batch in batches:
            sketches = [_sketch(signature(shingles(text.as_py(), size), FINE_COORDINATES)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sketches, pa.list_(pa.int64()))], ["doc_id", "sketch"])

    docs = seats.groupBy("doc_id").agg(F.collect_list("bucket").alias("buckets"))  # one for each band at most
    sketches = texts.join(docs, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(returning_memory(run), "doc_id long, sketch array<long>")
    return seats.drop("sketch").join(docs.join(sketches, "doc_id"), "doc_id")


def _side(seats: DataFrame, name: str, *others: str) -> DataFrame:
    """Seats as one side of a pair."""
    return seats.select(
        "bucket",
        F.col("doc_id").alias(name),
        F.col("sketch").alias(f"{name}_sketch"),
        F.col("n_shingles").alias(f"{name}_n"),
        F.col("n_shared").alias(f"{name}_shared"),
        F.col("component").alias(f"{name}_component"),
        *(F.col(c).alias(f"{name}_{c}") for c in others),
    )


def _confirm(pairs: DataFrame, texts: DataFrame, size: int, threshold_pct: int) -> DataFrame:
    """Keep the pairs (a, b) whose full shingle sets are similar enough."""
    with_texts = (
        pairs.select("a", "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b")
    )

    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("a_text"), batch.column("b_text")):
                x, y = shingles(x.as_py(), size), shingles(y.as_py(), size)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= threshold_pct * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return with_texts.select("a", "b", "a_text", "b_text").mapInArrow(returning_memory(run), "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold_pct: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Link documents whose sets of word shingles have a Jaccard similarity of at least ``threshold_pct`` percent.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (true
    for the document with that id). Texts without words are linked with
    nothing; null texts count as empty. Rows that share an id are one document.
    Rows without an id are kept and linked with nothing. Other columns are ignored.

    Documents with equal shingle sets first become one. The others meet in
    buckets, one for each band of their signature. In each of two turns every
    bucket has a host, and each document is compared with the likeliest host
    of another component. In buckets that still hold documents of different
    components after that, pairs across components are compared, but for those
    whose shingles are too rare in other components to make them similar
    enough. No link is lost by this, and the pairs inside a large group are
    never listed.
    """
    own = id_and_text(docs, id_col, text_col)
    features = saved(
        own.mapInArrow(
            returning_memory(_features(shingle_words)),
            "doc_id long, n_shingles long, set_key binary, sketch array<long>, bands array<long>",
        ),
        "signatures",
    )
    classes = (
        features.filter("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    )
    leaders = features.join(
        classes.select("set_key", F.col("first_id").alias("doc_id")), ["set_key", "doc_id"], "left_semi"
    ).dropDuplicates(["doc_id"])
    members = leaders.select("doc_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    seats = saved(members.join(shared, "bucket", "left_semi"), "buckets")
    candidates = seats.select("doc_id").distinct()
    sketches = leaders.select("doc_id", "sketch", "n_shingles").join(candidates, "doc_id", "left_semi")
    seats = saved(seats.join(sketches, "doc_id"), "seats")
    texts = saved(mostly_in(own, candidates).join(candidates, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidates")

    differ, alike = _alike(threshold_pct)
    apart = F.col("a_component") != F.col("b_component")
    seats = seats.withColumns({"component": F.col("doc_id"), "n_shared": F.col("n_shingles")})
    links = None
    # A bucket's host is its first document, then the one with the largest part of its shingles in other components.
    for order in (F.struct("a"), F.struct(-F.col("a_shared") / F.col("a_n"), "a")):
        guests = _side(seats, "a")
        hosts = guests.groupBy("bucket").agg(F.min_by(F.struct(*guests.columns[1:]), order).alias("b"))
        hosts = hosts.select("bucket", *(F.col(f"b.{c}").alias("b" + c[1:]) for c in guests.columns[1:]))
        nearest = guests.join(hosts, "bucket").filter(apart & alike).groupBy("a").agg(F.min_by("b", F.struct(differ, "b")).alias("b"))
        found = saved(_confirm(nearest, texts, shingle_words, threshold_pct), "links")
        links = links.unionAll(found) if links else found
        seats = saved(_with_shared(_unsettled(seats, links), texts, shingle_words), "seats")

    # No document is more similar to another one than the part of its shingles that others share.
    able = seats.filter(100 * F.col("n_shared") >= threshold_pct * F.col("n_shingles"))
    able = saved(_finely_sketched(able, texts, shingle_words), "able")
    _, alike = _alike(threshold_pct, FINE_COORDINATES)
    once = F.col("bucket") == F.array_min(F.array_intersect("a_buckets", "b_buckets"))
    pairs = _side(able, "a", "buckets").join(_side(able, "b", "buckets"), "bucket").filter((F.col("a") > F.col("b")) & apart & alike & once)
    links = links.unionAll(saved(_confirm(pairs.select("a", "b"), texts, shingle_words, threshold_pct), "links"))
    labels = connected_components(links)

    linked = (
        classes.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left")
        .filter("n > 1 or component is not null")
        .select("set_key", F.coalesce("component", "first_id").alias("component"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        features.select("doc_id", "n_shingles", "set_key")
        .join(linked, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
    )
