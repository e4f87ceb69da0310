"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.llm import word_runs


def every_run(words: list, times: int, least: int) -> set[tuple[int, int, int]]:
    n, found = len(words), set()
    for period in range(1, n // times + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            smaller = any(stretch[q:] == stretch[: length - q] for q in range(1, period))
            if end > start and length >= max(least, times * period) and not smaller:
                found.add((start, length, period))
            start = max(end, start) + 1
    return found


@pytest.mark.parametrize(("times", "least"), [(4, 6), (3, 3), (3, 10)])
def test_all_runs_of_several_texts_are_found(times, least):
    for seed in range(400):
        rng, texts = random.Random(seed), []
        for _ in range(3):
            texts.append([])
            for _ in range(rng.randint(0, 4)):
                root = rng.choices([b"a", b"b", b"c"], k=rng.randint(1, 7))
                texts[-1] += root * rng.randint(1, 7) + root[: rng.randint(0, len(root))]
        want, offset = set(), 0
        for words in texts:
            want |= {(start + offset, *rest) for start, *rest in every_run(words, times, least)}
            offset += len(words)
        got = word_runs.find_runs(word_runs.number_words(texts), max(map(len, texts)), times, least).tolist()
        assert got == sorted(map(list, want), key=lambda r: (r[0], r[2]))


def test_one_word_over_and_over():
    assert word_runs.find_runs(np.zeros(300_000, np.int64), 300_000).tolist() == [[0, 300_000, 1]]


def test_texts_are_searched_in_bounded_groups(monkeypatch):
    monkeypatch.setattr(word_runs, "WORDS_AT_ONCE", 5)
    texts = [[b"w"] * n for n in (2, 3, 1, 9, 0, 1)]
    assert [[len(words) for words in group] for group in word_runs._parts(texts)] == [[2, 3], [1], [9], [0, 1]]


def test_one_period_of_a_run_stays(spark):
    rows = [
        (1, "so  " + "on and " * 5 + "on\tthen"),
        (1, "so  " + "on and " * 5 + "on\tthen"),
        (2, "a b " * 6 + "c " * 7),
        (3, "a " * 5),
        (None, None),
        (4, "\n"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash"))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in word_runs.collapse_runs(docs).collect()]
    looped = (1, 13, [(1, 11, 2)], "so on and then")
    assert got == [looped, looped, (2, 13, [(0, 6, 1), (6, 7, 1)], "a b c"), (3, 5, [], "a a a a a"), (None, 0, [], ""), (4, 0, [], "")]
    digests = {r.doc_id: tuple(r)[1:6] for r in word_runs.run_digests(word_runs.collapse_runs(docs)).collect()}
    assert digests[1] == (1, 1, 11, 2, 5500) and digests[2] == (2, 6, 7, 1, 7000) and digests[3] == (0, None, None, None, None)
    assert word_runs.run_digests(word_runs.collapse_runs(docs.limit(0))).count() == 0
