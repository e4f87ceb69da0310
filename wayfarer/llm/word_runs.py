"""Periodic runs of words in texts, found with a dictionary of basic factors, and texts without the repeats."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.tables import id_and_text

WORDS_AT_ONCE = 500_000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def number_words(texts: list[list[bytes]]) -> np.ndarray:
    """The words of several texts, one text after the other, as numbers: equal for equal words of one text only."""
    numbers: list[int] = []
    used = 0
    for words in texts:
        own: dict[bytes, int] = {}
        numbers += [own.setdefault(w, used + len(own)) for w in words]
        used += len(own)
    return np.array(numbers, np.int64)


def find_runs(words: np.ndarray, longest: int, times: int = 4, least: int = 6) -> np.ndarray:
    """Start, length and period of every run in ``words``, ordered by start and period.

    A run keeps its smallest period for ``times`` periods and ``least`` words or
    more and can't be made longer. No run may be longer than ``longest``.

    The dictionary names the factors (stretches) of 1, 2, 4, ... words, equal
    ones alike; each is named by the names of its halves. Where successive
    places have their next equal factor at one same distance, at most twice the
    factor's length, that distance is a run's period. A factor that spans a
    period meets itself one period on and not sooner, so no run of three
    periods is missed; ``times`` can't be less.
    Only places whose factor occurs again are looked at in the next step.
    """
    if times < 3:
        raise ValueError("times must be 3 or more")
    n, length, found = len(words), 1, [np.empty((0, 3), np.int64)]
    names, places, keys = np.full(n, -1), np.arange(n), words
    while len(places) and length < max(2, 2 * longest / times):
        order = np.argsort(keys, kind="stable")
        at, same = places[order], np.diff(keys[order]) == 0
        number = np.concatenate([[0], np.cumsum(~same)])
        again = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        names.fill(-1)
        names[at[again]] = number[again]

        near = same & (np.diff(at) <= 2 * length)
        first, distance = at[:-1][near], np.diff(at)[near]
        order = np.argsort(first)
        found.append(_progressions(words, first[order], distance[order], length, times))

        # The names of both halves make the key of a factor twice as long.
        places = np.sort(at[again])
        places = places[places < n - 2 * length + 1]
        places = places[names[places + length] >= 0]
        keys = names[places] * n + names[places + length]
        length *= 2
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[runs[:, 1] >= np.maximum(least, times * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _progressions(words: np.ndarray, first: np.ndarray, distance: np.ndarray, length: int, times: int) -> np.ndarray:
    """Runs proposed by successive places that share one distance to the next equal factor."""
    breaks = np.flatnonzero((np.diff(first) != 1) | (np.diff(distance) != 0)) + 1
    starts, ends = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(first)]])
    if not len(first):
        return np.empty((0, 3), np.int64)
    start, period = first[starts], distance[starts]
    end = first[ends - 1] + length + period
    long = end - start >= times * period
    return np.array([_extend(words, *x) for x in zip(start[long].tolist(), end[long].tolist(), period[long].tolist())], np.int64).reshape(-1, 3)


def _extend(words: np.ndarray, start: int, end: int, period: int) -> tuple[int, int, int]:
    """The whole stretch around ``start`` to ``end`` in which words one period apart are equal."""
    while start and words[start - 1] == words[start - 1 + period]:
        start -= 1
    while end < len(words) and words[end] == words[end - period]:
        end += 1
    return start, end - start, period


def _parts(texts: list[list[bytes]]):
    """Texts in groups of about ``WORDS_AT_ONCE`` words."""
    group, size = [], 0
    for words in texts:
        if group and size + len(words) > WORDS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def collapse_runs(docs: DataFrame, times: int = 4, least: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every periodic run of words, and keep one period of each.

    Words are parted by spaces and the characters tab to carriage return. A run
    is a stretch of at least ``least`` words and ``times`` periods in which
    words one period apart are equal, as long as possible, with its smallest
    period.

    Returns one row per document: ``doc_id``, ``n_words``, ``runs`` (structs of
    ``start``, counted in words from 0, ``length`` and ``period``, ordered by
    start and period) and ``text``: the words that no run holds after its first
    period, joined by single spaces. Null and empty texts have no runs; ids may
    be null or repeat; other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            ids, done = batch.column("doc_id"), 0
            for part in _parts([text.as_py().encode().split() for text in batch.column("text")]):
                lengths = np.array([len(words) for words in part])
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                runs = find_runs(number_words(part), int(lengths.max()), times, least)
                owner = np.searchsorted(offsets, runs[:, 0], "right") - 1
                own = [[] for _ in part]
                for i, (start, length, period) in zip(owner.tolist(), runs.tolist()):
                    own[i].append({"start": start - int(offsets[i]), "length": length, "period": period})
                rest = [b" ".join(_kept(words, x) if x else words).decode() for words, x in zip(part, own)]
                yield pa.RecordBatch.from_arrays(
                    [ids[done : done + len(part)], pa.array(lengths), pa.array(own, pa.list_(RUN)), pa.array(rest, pa.string())],
                    ["doc_id", "n_words", "runs", "text"],
                )
                done += len(part)

    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    )


def _kept(words: list[bytes], runs: list[dict]) -> list[bytes]:
    covered = np.zeros(len(words) + 1, np.int64)
    for r in runs:
        covered[r["start"] + r["period"]] += 1
        covered[r["start"] + r["length"]] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0).tolist()]


def run_digests(collapsed: DataFrame) -> DataFrame:
    """The run with most periods of each document (the first, then the shortest period, on ties) and digests of all runs and of the rest."""
    # Fractions length / period are compared by their products, which is exact.
    more = lambda a, b: a["period"].isNull() | (b["length"] * a["period"] > a["length"] * b["period"])
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    best = F.reduce("runs", none, lambda a, b: F.when(more(a, b), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
