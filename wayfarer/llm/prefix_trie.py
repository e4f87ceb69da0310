"""The trie of all conversation prefixes, from fingerprints that are combined instead of texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.tables import mostly_in, saved

PRIME = (1 << 127) - 1
NODE = ["depth", "key_a", "key_b"]
TURN_COLUMNS = "conv_id long, part int, at long, words long, total long, turn_a long, turn_b long, key_a long, key_b long"
MEMBER_COLUMNS = "conv_id long, depth long, words long, total long, turn_a long, turn_b long, key_a long, key_b long, parent_a long, parent_b long"
IDS_AT_ONCE = 100_000


def _multiplier(seed: int) -> int:
    return random.Random(seed).randrange(PRIME // 2, PRIME)


def _numbers(batch: pa.RecordBatch, name: str) -> list[int]:
    """128-bit numbers from the two columns that hold their halves."""
    data = np.column_stack([batch.column(f"{name}_{half}").to_numpy() for half in "ab"]).tobytes()
    return [int.from_bytes(data[i : i + 16], "little") for i in range(0, len(data), 16)]


def _halves(values: list[int]) -> list[pa.Array]:
    data = np.frombuffer(b"".join(v.to_bytes(16, "little") for v in values), np.int64).reshape(-1, 2)
    return [pa.array(data[:, 0]), pa.array(data[:, 1])]


def _products(base: int):
    """Number the sorted turns of each conversation, and multiply them up.

    A sequence of n turns has the product t1 * base^(n-1) + ... + tn modulo a
    prime, so that of two sequences in a row follows from theirs alone:
    first * base^(length of the second) + second.
    """

    def run(batches):
        conv, at, key, total = None, 0, 0, 0
        for batch in batches:
            ats, totals, keys = [], [], []
            for own, words, turn in zip(batch.column("conv_id").to_pylist(), batch.column("words").to_pylist(), _numbers(batch, "turn")):
                if own != conv:
                    conv, at, key, total = own, 0, 0, 0
                key, total = (key * base + turn) % PRIME, total + words
                ats.append(at)
                totals.append(total)
                keys.append(key)
                at += 1
            same = {name: batch.column(name) for name in batch.schema.names}
            same |= {"at": pa.array(ats, pa.int64()), "total": pa.array(totals, pa.int64())} | dict(zip(("key_a", "key_b"), _halves(keys)))
            names = [c.split()[0] for c in TURN_COLUMNS.split(", ")]
            yield pa.RecordBatch.from_arrays([same[name] for name in names], names)

    return run


def _ordered_turns(turns: DataFrame, base: int) -> DataFrame:
    """Each turn with its place in its conversation, and the product and word count of the turns up to it.

    Conversations are cut wherever the sorted table is, so that a very long one
    is spread over tasks; what came before a cut is added afterwards.
    """
    order = ["conv_id", "turn", "role", "text"]
    local = saved(
        turns.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("conv_id", F.spark_partition_id().alias("part"), "words", "turn_a", "turn_b")
        .mapInArrow(_products(base), TURN_COLUMNS),
        "turns",
    )
    pieces = local.groupBy("conv_id", "part").agg(F.max(F.struct("at", "total", "key_a", "key_b")).alias("last"))
    cut = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "last"))).alias("pieces")).filter("size(pieces) > 1")
    before = {}
    for row in cut.collect():  # at most one conversation for each cut between two tasks
        n, total, key = 0, 0, 0
        for part, last in row.pieces:
            before[row.conv_id, part] = n, total, key
            own = int.from_bytes(np.array([last.key_a, last.key_b]).tobytes(), "little")
            n, total, key = n + last.at + 1, total + last.total, (key * pow(base, last.at + 1, PRIME) + own) % PRIME

    def add(batches):
        for batch in batches:
            at, total, keys = batch.column("at").to_pylist(), batch.column("total").to_pylist(), None
            for i, place in enumerate(zip(batch.column("conv_id").to_pylist(), batch.column("part").to_pylist())):
                if place in before:
                    keys = keys or _numbers(batch, "key")
                    n, words, key = before[place]
                    keys[i] = (key * pow(base, at[i] + 1, PRIME) + keys[i]) % PRIME
                    at[i], total[i] = at[i] + n, total[i] + words
            if keys:
                columns = dict(zip(batch.schema.names, batch.columns))
                columns |= {"at": pa.array(at, pa.int64()), "total": pa.array(total, pa.int64())} | dict(zip(("key_a", "key_b"), _halves(keys)))
                batch = pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
            yield batch

    return local.mapInArrow(add, local.schema) if before else local


def _combined(base: int):
    """The fingerprint of each prefix and of the one before it, with the head exchanged in the product alone."""
    inverse = pow(base, -1, PRIME)

    def run(batches):
        for batch in batches:
            keys, parents = [], []
            parts = (_numbers(batch, name) for name in ("key", "turn", "head", "cut"))
            for key, turn, head, cut, n in zip(*parts, batch.column("n_after").to_pylist()):
                if head != cut:
                    key = (key + (head - cut) * pow(base, n, PRIME)) % PRIME
                keys.append(key)
                parents.append((key - turn) * inverse % PRIME)
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(6)] + _halves(keys) + _halves(parents), [c.split()[0] for c in MEMBER_COLUMNS.split(", ")]
            )

    return run


def _members(turns: DataFrame, heads: DataFrame, base: int) -> DataFrame:
    """One row for each conversation and each of its prefixes, the empty one included."""
    point = ["at", "total", "key_a", "key_b"]
    # The turns before the place where a conversation's own ones set in: those of the other conversation and its own.
    wanted = heads.select("conv_id", F.col("base_id").alias("source"), "n_turns", F.lit(True).alias("head")).unionByName(
        heads.select("conv_id", F.col("conv_id").alias("source"), "n_turns", F.lit(False).alias("head"))
    )
    found = turns.withColumnRenamed("conv_id", "source").join(wanted, "source").filter("at < n_turns")
    last = lambda of: F.max(F.when(of, F.struct(*point)))
    points = found.groupBy("conv_id").agg(last(F.col("head")).alias("head"), last(~F.col("head")).alias("cut"))
    points = heads.select("conv_id", "n_turns").join(points, "conv_id", "left")

    long = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    same = ["words", "turn_a", "turn_b", "key_a", "key_b"]
    nothing = [F.lit(0).cast("long").alias(c) for c in ("head_a", "head_b", "cut_a", "cut_b", "n_after")]
    taken = found.filter("head").select("conv_id", (F.col("at") + 1).alias("depth"), "total", *same, *nothing)
    own = turns.join(points, "conv_id", "left").filter("at >= coalesce(n_turns, 0)")
    n_after = F.col("at") + 1 - long(F.col("n_turns"))
    own = own.select(
        "conv_id",
        (n_after + F.coalesce(F.col("head.at") + 1, F.lit(0))).alias("depth"),
        (F.col("total") + long(F.col("head.total")) - long(F.col("cut.total"))).alias("total"),
        *same,
        *[long(F.col(f"{side}.key_{half}")).alias(f"{side}_{half}") for side in ("head", "cut") for half in "ab"],
        n_after.alias("n_after"),
    )
    columns = [c.split()[0] for c in MEMBER_COLUMNS.split(", ")]
    rows = taken.unionByName(own)
    rows = rows.select(*columns[:6], *[c for c in rows.columns if c not in columns[:6]]).mapInArrow(_combined(base), MEMBER_COLUMNS)
    roots = turns.select("conv_id").union(heads.select("conv_id")).distinct()
    return rows.unionByName(roots.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in columns[1:]]))


def _id_texts(batches):
    """Sorted conversation ids of each node as comma-joined texts of bounded length."""
    node, first, ids = None, None, []

    def row():
        return pa.RecordBatch.from_pylist([dict(zip([*NODE, "first", "ids"], [*node, first, ",".join(ids)]))])

    for batch in batches:
        for *own, conv in zip(*(batch.column(c).to_pylist() for c in [*NODE, "conv_id"])):
            if own != node or len(ids) == IDS_AT_ONCE:
                if ids:
                    yield row()
                node, first, ids = own, conv, []
            ids.append(str(conv))
    if ids:
        yield row()


def _digests(batches):
    """SHA-256 of each node's texts, joined by commas, read one after the other."""
    node, digest, done = None, None, []
    for batch in batches:
        for *own, ids in zip(*(batch.column(c).to_pylist() for c in [*NODE, "ids"])):
            if own == node:
                digest.update(b",")
            else:
                if node:
                    done.append([*node, digest.hexdigest()])
                node, digest = own, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], x)) for x in done])
            done = []
    if node:
        yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], [*node, digest.hexdigest()]))])


def _end_digests(ends: DataFrame) -> DataFrame:
    """The digest of the ids of all conversations that end at a node; the ids of one node may come from many tasks."""
    ids = [*NODE, "conv_id"]
    kinds = ", ".join(f"{c} long" for c in NODE)
    texts = ends.select(*ids).repartitionByRange(*ids).sortWithinPartitions(*ids).mapInArrow(_id_texts, f"{kinds}, first long, ids string")
    return texts.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(_digests, f"{kinds}, ends_sha256 string")


def _differ(columns: list[str]) -> Column:
    """True in a group whose rows differ in a column."""
    found = F.lit(False)
    for c in columns:
        found = found | (F.min(c) != F.max(c))
    return found


def prefix_trie(turns: DataFrame, heads: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns``, from the empty one on, as a node of a tree.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are
    ordered by ``turn`` (null first), then role and text. Null roles and texts
    count as empty, rows without ``conv_id`` are left out, repeated rows are
    turns of their own, and other columns are ignored. ``heads`` may name
    conversations that branched off another one: ``conv_id`` (once at most)
    begins with the first ``n_turns`` turns of ``base_id``, or all it has, in
    place of its own first ``n_turns``.

    Returns per node: ``conv_id`` (the smallest that begins so), ``depth`` in
    turns, ``parent_conv_id`` (``conv_id`` of the node one turn up, null at
    depth 0), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children
    in its subtree), ``saved_tokens`` (words of the subtree's turns that a cache
    of shared prefixes would not process again) and ``ends_sha256`` (of the ids
    of the conversations that end here, in order, joined by commas).

    Prefixes are grouped by fingerprint. All of a group must share the stored
    turn and the prefix before it, and stored turns with one fingerprint must
    have the same text; else everything is done again with other numbers.
    """
    base = _multiplier(seed)
    turns = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    )
    turns = turns.select(
        "*",
        F.regexp_count("text", F.lit(r"[^ \t-\r]+")).cast("long").alias("words"),
        F.xxhash64(F.lit(2 * seed), "role", "text").alias("turn_a"),
        F.xxhash64(F.lit(2 * seed + 1), "role", "text").alias("turn_b"),
    )
    if heads is None:
        heads = turns.sparkSession.createDataFrame([], "conv_id long, base_id long, n_turns long")
    ordered = _ordered_turns(turns, base)
    members = saved(_members(ordered, heads, base), "prefixes")
    shared = ["turn_a", "turn_b", "parent_a", "parent_b"]
    nodes = saved(
        members.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("words").alias("words"),
            F.max("total").alias("total"),
            *[F.max(c).alias(c) for c in shared],
            _differ(shared).alias("mixed"),
        ),
        "nodes",
    )
    repeated = ordered.groupBy("turn_a", "turn_b").agg(F.count("*").alias("n")).filter("n > 1")
    alike = mostly_in(turns.select("turn_a", "turn_b", "role", "text"), repeated, "turn_a").groupBy("turn_a", "turn_b")
    if not (nodes.filter("mixed").isEmpty() and alike.agg(_differ(["role", "text"]).alias("mixed")).filter("mixed").isEmpty()):
        return prefix_trie(turns, heads, seed + 1)
    return _described(members, nodes)


def _described(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nodes with what their subtrees hold, without walking the tree.

    A turn counts as processed for the smallest conversation that has its
    node. Down a conversation's own path this is the same one from some depth
    on, so its words before that depth are those that it saves.
    """
    up = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b")]
    children = nodes.filter("depth > 0").select(*up).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").fillna(0, ["n_children"])
    firsts = nodes.groupBy("conv_id").agg(
        F.min(F.col("total") - F.col("words")).alias("before"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf")
    )
    convs = members.groupBy("conv_id").agg(F.max("depth").alias("last"), F.max("total").alias("all_words")).join(firsts, "conv_id", "left")
    paths = members.join(convs, "conv_id")
    saving = F.coalesce("before", "all_words") - F.col("total") + F.col("words")
    below = paths.groupBy(*NODE).agg(
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"), F.sum(F.greatest(saving, F.lit(0))).alias("saved_tokens")
    )
    ends = _end_digests(paths.filter("depth = last"))
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id")
    )
    return (
        nodes.join(below, NODE)
        .join(ends, NODE, "left")
        .join(parents, ["depth", "parent_a", "parent_b"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
