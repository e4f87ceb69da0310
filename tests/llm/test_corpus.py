"""Corpus operators against brute-force versions and exact round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

import corpus_pipeline
from wayfarer.llm import (
    byte_bpe,
    exact_dedup,
    license_scan,
    near_dedup,
    packing,
    repeated_text,
    tables,
    token_shards,
    toxicity,
    vector_search,
    warc,
)
from wayfarer.llm.tables import returning_memory, tokenizer_file

ODD = "doc_id long, text string, keep_id int, rest string"
random.seed(11)
WORDS = ["".join(random.choice("abcdefghij") for _ in range(random.randint(2, 8))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: empty, null, long, repeated, nearly equal, sharing a passage, with odd characters."""
    base, passage = prose(120, 1), prose(60, 2)
    near = [base.replace(base.split()[i], "changed", 1) for i in (3, 50, 90)]
    odd = ["", None, " ", "a", "Ünï\u0000  x\n\n  y <|endoftext|>\t", "aaaa" * 300, "don't  'S 12½ 日本語🙂" * 5]
    return [base, base, base.upper(), *near, *odd, passage + prose(40, 3), prose(30, 4) + " " + passage, prose(20_000, 5)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], ODD)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], ODD)


@pytest.fixture(scope="module")
def loose(spark):
    """Rows without ids, with repeated ids, and repeated as a whole."""
    long = prose(80, 6)
    return spark.createDataFrame([(None, long, 1, ""), (5, long, 1, ""), (5, long, 1, ""), (5, None, None, None), (None, None, None, None)], ODD)


def test_tokens_equal_the_tokenizer_and_decode_back(docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    own = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in byte_bpe.round_trip(docs, path).collect()}
    for i, text in enumerate(texts):
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    back = byte_bpe.decode_texts(byte_bpe.encode_texts(docs, path), path).collect()
    assert {r.doc_id: r.text for r in back} == {i: t or "" for i, t in enumerate(texts)}


def test_a_word_in_blocks_has_the_tokens_of_the_whole_word():
    codec = byte_bpe.codec(tokenizer_file("byte_bpe_50k.json"))
    rng = random.Random(2)
    for alphabet in ("ab", "the", "aeinorst", "a"):
        word = "".join(rng.choice(alphabet) for _ in range(6_000)).encode()
        blocks = (word[i : i + 97] for i in range(0, len(word), 97))
        assert list(codec.stream(blocks)) == codec.merge(word)


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[(t or "").encode().lower()].append(i)
    want = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {tuple(r)[:4] for r in exact_dedup.mark_copies(docs).collect()} == want


def test_near_copies(docs, texts):
    sets = {}
    for i, t in enumerate(texts):
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_dedup.near_duplicates(docs, shingle_words=4).collect()
    assert {tuple(r) for r in got} == {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}


def _without_repeats(texts: list[str], length: int) -> dict[int, bytes]:
    data = [t.encode() for t in texts]
    seen = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    out = {}
    for n, b in enumerate(data):
        covered = {j for i in range(len(b) - length + 1) if seen[b[i : i + length]] > 1 for j in range(i, i + length)}
        out[n] = bytes(x for j, x in enumerate(b) if j not in covered)
    return out


def test_repeated_passages(docs, texts, monkeypatch):
    short = [t or "" for t in texts[:-1]]
    want = _without_repeats(short, 200)
    got = repeated_text.remove_repeats(docs.filter(F.col("doc_id") < len(short))).collect()
    assert {r.doc_id: bytes(r.rest) for r in got} == want


def test_cuts_drop_split_characters_and_no_others(spark):
    """Made-up texts: the passage repeats with the last byte of the letter before it; one text has a replacement character."""
    passage = prose(80, 8)
    rows = [(0, "one \ufffd é" + passage + " end", 0), (1, "two ĩ" + passage, 0), (2, "three \ufffd", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = corpus_pipeline.without_repeated_passages(spark, docs, "").collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in got} == {0: ("one \ufffd  end", 10), 1: ("two ", 4), 2: ("three \ufffd", 7)}


def test_stages_keep_columns_of_any_name(spark):
    """Made-up documents whose other columns are named like those the stages use themselves."""
    names = ["_row_id", "row_id", "row", "rest", "spans", "n_bytes", "n_removed", "_text", "named", "kept", "keep_id", "bucket", "a.b", "to`p"]
    passage = prose(80, 9)
    texts = [prose(60, 1), prose(60, 1), passage + prose(30, 2), prose(30, 3) + " " + passage, None, prose(60, 4)]
    near = " ".join(prose(200, 5).split()[:-1] + ["changed"])
    rows = [(i, t, *[f"{name} {i}" for name in names]) for i, t in enumerate([*texts, prose(200, 5), near])]
    schema = T.StructType([T.StructField("doc_id", T.LongType()), *[T.StructField(c, T.StringType()) for c in ["text", *names]]])
    docs, chain = spark.createDataFrame(rows, schema), toxicity.fit_chain([], {"toxic": np.empty(0)})
    for stage, ids in (
        (lambda d: toxicity.drop_toxic(d, chain), {0, 1, 2, 3, 4, 5, 6, 7}),
        (lambda d: corpus_pipeline.without_exact_copies(spark, d, ""), {1, 2, 3, 4, 5, 6, 7}),
        (lambda d: corpus_pipeline.without_near_copies(spark, d, ""), {0, 2, 3, 4, 5, 6}),
        (lambda d: corpus_pipeline.without_repeated_passages(spark, d, ""), {0, 1, 2, 3, 4, 5, 6, 7}),
    ):
        left = stage(docs)
        assert left.columns == docs.columns
        assert {(r[0], *r[2:]) for r in left.collect()} == {(r[0], *r[2:]) for r in rows if r[0] in ids}
    assert packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).count() == 8


def test_repeats_in_anchors_that_need_several_shards(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "SHARD_REGIONS", 3)
    passage = prose(12, 7)[:60]
    # Each text has its own surroundings for one common passage; some surroundings repeat.
    texts = [prose(30, 100 + i % 17) + passage + prose(30, 200 + i % 13) for i in range(40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeated_text.remove_repeats(frame, length=100).collect()
    assert {r.doc_id: bytes(r.rest) for r in got} == _without_repeats(texts, 100)


def test_packing_fills_every_sequence_without_gaps(docs, texts):
    rows = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), tokens=256).collect()
    own = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    lengths = {i: len(own.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    total, places = Counter(), defaultdict(list)
    for r in rows:
        total[r.doc_id] += r.length
        places[r.sequence_id].append((r.offset, r.length))
    assert total == lengths
    for p in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(p)]).tolist()]
        assert [o for o, _ in sorted(p)] == ends[:-1] and ends[-1] <= 256


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_all_capacities(rule):
    bins, rng, used = packing.BestFit((100, 4, 5_000), rule=rule), random.Random(1), defaultdict(list)
    for _ in range(2_000):
        n = rng.randint(1, 70)
        used[bins.place(n)[0]].append(n)
    assert all(sum(x) <= 100 and len(x) <= 4 and sum(n * n for n in x) <= 5_000 for x in used.values())


@pytest.mark.parametrize("first", [900, 1_100])
def test_packing_does_not_depend_on_the_order_of_lengths(spark, first):
    """One long and one short piece fill a sequence, however far apart they stand in the table."""
    length = F.when(F.col("id") < 12_000, first).otherwise(2_000 - first).cast("long")
    pieces = spark.range(0, 24_000, 1, 1).select(length.alias("length"))
    made = pieces.mapInArrow(packing._pack((2_048, 2_048, 2_048**2), "norm"), "length long, sequence_id long, offset long")
    assert made.select("sequence_id").distinct().count() == 12_000


def test_licenses_are_found_wherever_they_stand(spark):
    mit = license_scan.NOTICES["MIT-text"]
    damaged = " ".join(w for i, w in enumerate(mit.split()) if i % 12)
    rows = [(0, prose(50, 1) + "\n" + mit + "\n" + prose(50, 2)), (1, damaged), (2, "All rights reserved. " * 2), (3, prose(99, 3)), (4, None)]
    got = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.license) for r in got) == {(0, "MIT-text"): 1, (1, "MIT-text"): 1, (2, "all-rights-reserved"): 2}
    assert next(r.coverage for r in got if r.doc_id == 0) == 1


@pytest.mark.parametrize(
    ("notice", "name"),
    [
        ("Released under the BSD License.", "BSD"),
        ("Released under the MIT-0 License.", "MIT-0"),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        ("Licensed under the Apache License, Version 1.0.", "Apache-1.0"),
        ("Licensed under the Example License, Version 2.0.", None),
    ],
)
def test_a_notice_has_the_name_and_version_it_states(notice, name):
    """The surrounding words are made up."""
    search = license_scan.Templates(license_scan.NOTICES, 0.8)
    assert [x[0] for x in search.find(f"{prose(20, 1)} {notice} {prose(20, 2)}")] == ([name] if name else [])


BSD = """Copyright (c) 2020, A. Example
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY A. EXAMPLE "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
THIRD = """Neither the name of Example Ltd. nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
GNU = """This file is part of Example. It is free software; you can redistribute it and/or modify it under the terms of the
GNU {} License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later
version."""


@pytest.mark.parametrize(
    ("text", "name"),
    [
        (BSD.format(""), "BSD-2-Clause-text"),
        (BSD.format("3. " + THIRD), "BSD-3-Clause-text"),
        (BSD.format("* " + THIRD), "BSD-3-Clause-text"),
        (GNU.format("General Public", 2), "GPL-2.0-header"),
        (GNU.format("General Public", 3), "GPL-3.0-header"),
        (GNU.format("Lesser General Public", 2.1), "LGPL-2.1-header"),
        (GNU.format("Affero General Public", 3), "AGPL-3.0-header"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
         "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", "MPL-2.0-header"),
        ("To the extent possible under law, A. Example has waived all copyright and related or neighboring rights to this "
         "work.", "CC0-1.0-header"),
        ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish, "
         "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
         "purpose, commercial or non-commercial, and by any means.", "Unlicense-text"),
        *((f"This work is licensed under a Creative Commons Attribution{x} 4.0 International License.", f"CC-BY{y}-4.0")
          for x, y in (("", ""), ("-ShareAlike", "-SA"), ("-NoDerivatives", "-ND"), ("-NonCommercial", "-NC"),
                       ("-NonCommercial-ShareAlike", "-NC-SA"), ("-NonCommercial-NoDerivatives", "-NC-ND"))),
    ],
)
def test_each_common_license_has_its_own_name(text, name):
    """Holders and surrounding words are made up."""
    found = {x[0] for x in license_scan.Templates(license_scan.NOTICES, 0.8).find(f"{prose(20, 1)}\n{text}\n{prose(20, 2)}")}
    assert name in found
    assert {x.removesuffix("-text").removesuffix("-header") for x in found} == {name.removesuffix("-text").removesuffix("-header")}


def test_archives_store_a_payload_once(spark):
    big = "<p>" + "é" * 600 + "\r\n\r\nWARC/1.1\r\n"
    rows = [(1, "u", big, 0), (2, None, big, 0), (3, "a\r\nb", "small", 0), (4, "u", "small", 0), (5, "u", None, 0), (None, None, "", 0)]
    path = tempfile.mkdtemp() + "/archive"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest int"), path, "2024-01-01T00:00:00Z")
    records = warc.read_archives(spark, path)
    assert {r.page_id: r.payload and r.payload.decode() for r in records.collect()}[2] == big
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.resolved_records(records).collect()}
    size = len(big.encode())
    assert got == {1: (size, "revisit", 2), 2: (size, "response", None), 3: (5, "response", None), 4: (5, "response", None),
                   5: (0, "response", None), None: (0, "response", None)}


@pytest.mark.parametrize("bits", [64, 1 << 25])
def test_archives_of_many_pages(spark, monkeypatch, bits):
    """Also with a bitmap so small that most pages are taken for revisits at first."""
    monkeypatch.setattr(tables, "FILTER_BITS", bits)
    html = {i: ("copy " * 300 if i % 3 == 0 else f"{i % 50} " * 400 if i % 3 == 1 else f"short {i % 7}") for i in range(300)}
    pages = spark.createDataFrame([(i, "u", t) for i, t in html.items()], "page_id long, url string, html string")
    path = tempfile.mkdtemp() + "/archive"
    warc.write_archives(pages, path, "2024-01-01T00:00:00Z")
    got = sorted(map(tuple, warc.resolved_records(warc.read_archives(spark, path)).collect()), key=lambda r: r[0])
    want = []
    for i, t in html.items():
        keeper = max(j for j, other in html.items() if other == t) if len(t) >= 1000 else i
        kind = ("response", None) if keeper == i else ("revisit", keeper)
        want.append((i, len(t), hashlib.sha1(t.encode()).hexdigest(), *kind))
    assert got == want
    warc.write_archives(pages.limit(0), path + "-empty", "2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, path + "-empty").count() == 0


def test_vector_search_is_exact(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(300)]
    rows += [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, rows[0][1]), (304, [])]
    vectors = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v")
    got = vector_search.top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=7).collect()
    own = {i: np.floor(np.array(v) * 1024) for i, v in rows[:300] + [rows[303]]}
    want = set()
    for q in range(0, 300, 50):
        best = sorted((-int(own[q] @ v), i) for i, v in own.items() if i != q)[:7]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want


def test_vector_search_with_ties_repeats_and_lengths(spark):
    """More equal vectors than are asked for, repeated ids, large components, two lengths and empty tables."""
    rng = np.random.default_rng(4)
    rows = [(i, [7, -7, 100_000]) for i in range(40)] + [(i % 60, rng.integers(-(10**6), 10**6, 3).tolist()) for i in range(40, 200)]
    rows += [(5, [7, -7, 100_000])] * 9 + [(i, [i, 1]) for i in range(300, 304)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    queries = spark.createDataFrame([r for r in rows if r[0] in (0, 5, 41, 300)], table.schema)
    got = Counter(map(tuple, vector_search.top_k(table, queries, k=4).collect()))
    want = Counter()
    for q, v in [r for r in rows if r[0] in (0, 5, 41, 300)]:
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q and len(v) == len(w))
        want.update((q, rank, i, -score) for rank, (score, i) in enumerate(scores[:4], 1))
    assert got == want
    assert vector_search.top_k(table, queries.limit(0)).count() == vector_search.top_k(table.limit(0), queries).count() == 0


def test_toxicity_chain_on_held_out_rows():
    rng = random.Random(4)
    # Made-up categories: "mean" needs one of two words; "cruel" goes with "mean" and a third word.
    rows = [[w for w in rng.choices(WORDS, k=40)] + rng.choice([[], [], ["zork"], ["blarg"], ["zork", "vex"]]) for _ in range(1_500)]
    mean = np.array([bool({"zork", "blarg"} & set(r)) for r in rows])
    cruel = np.array(["vex" in r for r in rows])
    features = [toxicity.features(" ".join(r)) for r in rows]
    chain = toxicity.fit_chain(features[:1000], {"mean": mean[:1000], "cruel": cruel[:1000]})
    found = np.array([chain.predict(f) for f in features[1000:]]) >= 0.5
    assert (found[:, 0] == mean[1000:]).mean() > 0.97 and (found[:, 1] == cruel[1000:]).mean() > 0.97


def test_degrees_of_toxicity_in_two_languages(spark):
    """Made-up abuse: each language has three such words, and a toxic text holds one to three of them."""
    rng = random.Random(6)
    abuse = [["zork", "blarg", "vexo"], ["ñumb", "krätz", "ölpf"]]
    rows = []
    for i in range(3_000):
        n = rng.choice([0, 0, 0, 0, 1, 2, 3])
        own = [w + "aé"[i % 2] for w in rng.choices(WORDS, k=30)]
        rows.append((i, " ".join(own + rng.sample(abuse[i % 2], n)), int(n > 0), n))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, held int")
    chain = toxicity.train_on_labels(docs, docs.filter("doc_id < 2000"))
    assert chain.categories == ["strong", "toxic", "severe"]
    later = toxicity.score_toxicity(docs.filter("doc_id >= 2000"), chain).join(docs.select("doc_id", "toxic", "held"), "doc_id").collect()
    for language in (0, 1):
        own = [r for r in later if r.doc_id % 2 == language]
        assert np.mean([r.rejected == (r.toxic == 1) for r in own]) > 0.97
        assert np.mean([(r.strong_probability >= 0.5) == (r.held > 1) for r in own]) > 0.95
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, chain).collect()}
    assert {r.doc_id for r in later if not r.rejected} == {i for i in kept if i >= 2000}


def test_training_shards_hold_every_token_once(spark, docs, texts):
    for n in (1, 2, 5, 1_000, 4_097):
        assert sorted(token_shards.training_order(np.arange(n), n, key=9)) == list(range(n))
    path, file = tempfile.mkdtemp() + "/shards", tokenizer_file("byte_bpe_50k.json")
    made = token_shards.write_shards(docs, file, path, length=64, per_shard=50)
    slots = {r.slot: r.doc_ids for r in made.collect()}
    records = {r.slot: np.frombuffer(r.ids, "<u2") for r in token_shards.read_shards(spark, path, length=64, per_shard=50).collect()}
    assert sorted(slots) == sorted(records) == list(range(len(slots)))
    for start in (1, 50, 99, len(slots)):
        later = token_shards.read_shards(spark, path, length=64, per_shard=50, start=start)
        assert sorted(r.slot for r in later.select("slot").collect()) == list(range(start, len(slots)))
    assert set().union(*slots.values()) == set(range(len(texts)))
    own = Tokenizer.from_file(file)
    want = Counter(i for t in texts for i in own.encode(t or "", add_special_tokens=False).ids)
    got = Counter(np.concatenate(list(records.values())).tolist())
    del want[50256], got[50256]
    assert got == want


def test_shards_are_exchanged_part_by_part(spark, docs, monkeypatch):
    """No exchange holds all sequences at once, and what one pass exchanged is dropped before the next."""
    written, drop = [], token_shards.drop_used_shuffles
    path = tempfile.mkdtemp() + "/shards"

    def dropped(session):
        written.append(len([f for f in os.listdir(path) if f.startswith("shard=")]))
        drop(session)

    monkeypatch.setattr(token_shards, "drop_used_shuffles", dropped)
    n = token_shards.write_shards(docs, tokenizer_file("byte_bpe_50k.json"), path, length=64, per_shard=50).count()
    shards = -(-n // 50)
    assert shards >= token_shards.PASSES > 1
    assert written == [shards * i // token_shards.PASSES for i in range(1, token_shards.PASSES + 1)]
    sizes = [sum(os.path.getsize(f"{path}/shard={s}/{f}") for f in os.listdir(f"{path}/shard={s}") if f.startswith("part")) for s in range(shards)]
    assert sizes == [50 * 129] * (shards - 1) + [(n - 50 * (shards - 1)) * 129]


def test_a_column_of_texts_has_the_tokens_of_each_text(monkeypatch):
    """Random texts of words, white space and special tokens, made up for the test."""
    monkeypatch.setattr(byte_bpe, "COLUMN_BYTES", 5_000)
    rng, path = random.Random(4), tokenizer_file("byte_bpe_50k.json")
    pool = ["a", "the", "\n", "  ", "\t", "<|endoftext|>", "<", "don't", "é", "日本", "x" * 50, "foo,", "\xa0", "\x1c", "12", *" " * 5]
    texts = ["", "\n", " ", "a \n", "the a " * 20_000, *("".join(rng.choices(pool, k=rng.randint(1, 12))) for _ in range(3_000))]
    column = byte_bpe.pa.array(["cut off", *texts]).slice(1)
    got = [b"".join(blocks) for blocks in byte_bpe.codec(path).encode_column(column)]
    assert got == [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert list(byte_bpe.codec(path).encode_column(column.slice(0, 0))) == []


def test_words_start_where_the_split_pattern_begins_one():
    """Random lines of letters, numbers, marks and apostrophes, made up for the test."""
    rng, pattern = random.Random(3), byte_bpe.regex.compile(byte_bpe.WORDS)
    pool = [*"ab1'''strevmdl,.", "½", "日", "🙂", "é", "\x1c", "'re", "'ll", "\u0301", "ª"]
    lines = "".join(rng.choice([" ", ""]) + "".join(rng.choices(pool, k=rng.randint(1, 9))) + "\n" for _ in range(20_000))
    starts = np.flatnonzero(byte_bpe.word_starts(lines)).tolist()
    assert [lines[a:b] for a, b in zip(starts, [*starts[1:], len(lines)])] == pattern.findall(lines)


def test_empty_tables_and_loose_rows(spark, nothing, loose):
    words, chars = tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_50k.json")
    chain = toxicity.fit_chain([], {"toxic": np.empty(0)})
    operators = [
        lambda d: byte_bpe.round_trip(d, chars),
        exact_dedup.mark_copies,
        near_dedup.near_duplicates,
        repeated_text.remove_repeats,
        lambda d: packing.pack_documents(d, words),
        lambda d: toxicity.score_toxicity(d, chain),
        lambda d: toxicity.drop_toxic(d, chain),
    ]
    for run in operators:
        assert run(nothing).count() == 0
        assert len(run(loose).collect()) == 5
    assert license_scan.find_licenses(nothing).count() == license_scan.find_licenses(loose).count() == 0
    assert token_shards.write_shards(nothing, chars, tempfile.mkdtemp() + "/none").count() == 0
    assert os.path.isfile(words)


def test_words_merged_together_equal_the_tokenizer():
    """Overlapping pairs, contractions, special tokens, control characters and other scripts, all in one batch."""
    texts = ["", "aaa aaaa AAAAA", "!!!'s??? it's IT'S ''s 12 345 don't'd'll", "a<|endoftext|>b <|endoftext|>", "É ΑΣ naïve", "x" * 500, "a\0b  \n c"]
    for name, encode in (
        ("word_bpe_49k.json", lambda own: own.encode(texts)),
        ("byte_bpe_50k.json", lambda own: (b"".join(own.encode(*t)) for t in own.prepared(texts))),
    ):
        path = tokenizer_file(name)
        own = packing.WordTokenizer(path) if name.startswith("word") else byte_bpe.BytePairCodec(path)
        library = Tokenizer.from_file(path)
        for text, ids in zip(texts, encode(own), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_a_worker_keeps_no_memory_of_finished_batches():
    def held() -> int:
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    last = []

    def run(batches):
        for batch in batches:
            pieces = [bytes(1_000) for _ in range(100_000)]
            last.append(pieces[-1])  # stays in use behind the others
            del pieces
            yield batch

    before = held()
    batches = (pa.RecordBatch.from_arrays([pa.array([i])], ["doc_id"]) for i in range(3))
    assert [b["doc_id"][0].as_py() for b in returning_memory(run)(batches)] == [0, 1, 2]
    assert held() - before < 30_000_000
