"""The prefix trie against one built from whole conversations; all turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from wayfarer.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def whole_trie(rows: list[tuple], heads: dict[int, tuple[int, int]]) -> set[tuple]:
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in own.items()}
    convs = {}
    for conv in {*own, *heads}:
        base, n = heads.get(conv, (conv, 0))
        convs[conv] = (*own.get(base, [])[:n], *own.get(conv, [])[n:])
    nodes = defaultdict(list)
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            nodes[convs[conv][:depth]].append(conv)
    found = set()
    for prefix, members in nodes.items():
        below = [p for p in nodes if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in nodes if q)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in members if convs[c] == prefix)
        up = nodes[prefix[:-1]][0] if prefix else None
        found.add((members[0], len(prefix), up, len(members), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def some_rows(seed: int, convs: int = 25) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for conv in range(convs):
        for turn in range(rng.randint(1, 5)):
            rows.append((conv, turn, rng.choice(["user", "assistant", None]), rng.choice(["a", "a b", "", None]), "clash"))
    return rows + [(3, None, "user", "b", ""), (3, None, "user", "a", ""), (None, 1, "user", "a", ""), rows[0]]


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_that_of_whole_texts(spark, seed):
    rows, rng = some_rows(seed), random.Random(seed)
    heads = {conv: (rng.choice([0, 1, 7, 99]), rng.randint(0, 4)) for conv in (1, 2, 3, 7, 9, 11, 50)}
    frame = spark.createDataFrame([(c, *x) for c, x in heads.items()], "conv_id long, base_id long, n_turns long")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), frame).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == whole_trie(rows, heads)


def test_a_conversation_over_many_tasks(spark):
    rows = [(5, i, "user", f"turn {i % 7}", "") for i in range(300)] + [(6, i, "user", f"turn {i % 7}", "") for i in range(200)]
    turns = spark.createDataFrame(rows, TURNS)
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns).collect()} == whole_trie(rows, {})


def test_colliding_fingerprints_are_noticed(spark, monkeypatch):
    """With 1 as multiplier, the order of turns does not matter to a fingerprint."""
    usual, tried = prefix_trie._multiplier, []
    monkeypatch.setattr(prefix_trie, "_multiplier", lambda seed: tried.append(seed) or (usual(seed) if seed else 1))
    rows = [(1, 0, "user", "a", ""), (1, 1, "user", "b", ""), (2, 0, "user", "b", ""), (2, 1, "user", "a", "")]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert {tuple(r) for r in got} == whole_trie(rows, {}) and len(got) == 5
    assert tried == [0, 1]


def test_ids_of_one_node_are_joined_over_tasks(spark, monkeypatch):
    rows = [(i, 0, "user", "hello", "") for i in range(500)]
    assert {tuple(r) for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()} == whole_trie(rows, {})
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 2)
    batch = pa.RecordBatch.from_pydict({"depth": [1] * 4, "key_a": [7] * 4, "key_b": [0, 0, 0, 5], "conv_id": [1, 4, 12, 13]})
    assert [r.to_pylist()[0]["ids"] for r in prefix_trie._id_texts([batch])] == ["1,4", "12", "13"]


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
