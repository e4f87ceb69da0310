"""Finding licence texts in documents by patience alignment."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayfarer.llm.license_notices import NOTICES
from wayfarer.llm.tables import id_and_text
from wayfarer.llm.words import plain_words

OTHER = -1  # any word that no template has


def longest_increasing(values: list[int]) -> list[int]:
    """Places of a longest rising subsequence, by patience sorting."""
    tops: list[int] = []
    top_places: list[int] = []
    before = [-1] * len(values)
    for i, v in enumerate(values):
        pile = bisect_left(tops, v)
        before[i] = top_places[pile - 1] if pile else -1
        tops[pile : pile + 1] = [v]
        top_places[pile : pile + 1] = [i]
    out, i = [], top_places[-1] if top_places else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Pairs of places (in the text, in the template) with the same word, rising in both.

    Words at either end that agree are paired first. Words that occur once on
    each side are anchors; the longest run of them in the same order stays, and
    each gap between two anchors is aligned in the same way.
    """
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        places = {w: c + i for i, w in enumerate(template[c:d]) if there[w] == 1 and here[w] == 1}
        anchors = [(i, places[text[i]]) for i in range(a, b) if text[i] in places]
        kept = [anchors[i] for i in longest_increasing([j for _, j in anchors])]
        if not kept:
            continue
        pairs += kept
        for (i, j), (k, m) in zip([(a - 1, c - 1), *kept], [*kept, (b, d)]):
            gaps.append((i + 1, k, j + 1, m))
    return sorted(pairs)


def marked_words(text: str) -> tuple[list[bytes], list[int]]:
    """Words of a template, and the places of those between ``**``."""
    words, marks = [], []
    for i, part in enumerate(text.split("**")):
        found = plain_words(part)
        if i % 2:
            marks += range(len(words), len(words) + len(found))
        words += found
    return words, marks


class Templates:
    """Templates as numbers of words.

    Those with marked words are looked for at these words. For the others,
    counts of words rule out most documents.
    """

    def __init__(self, texts: dict[str, str | list[str]], coverage: float):
        self.coverage = coverage
        split = [(n, *marked_words(t)) for n, ts in texts.items() for t in ([ts] if isinstance(ts, str) else ts)]
        # Digits tell versions apart, also those that no template has.
        telling = {words[i] for _, words, marks in split for i in marks} | {b"%d" % i for i in range(10)}
        self.numbers = {w: i for i, w in enumerate(dict.fromkeys([*sorted(telling), *(w for _, ws, _ in split for w in ws)]))}
        self.n_telling = len(telling)
        self.names, self.templates = [], []
        self.marked: dict[int, list[tuple[str, list[int], list[int], list[int]]]] = defaultdict(list)
        for name, words, marks in split:
            template = [self.numbers[w] for w in words]
            if marks:
                places = [i for i in range(marks[0], marks[-1] + 1) if template[i] < self.n_telling]
                key = [template[i] for i in places]
                self.marked[key[0]].append((name, template, places, key))
            else:
                self.names.append(name)
                self.templates.append(template)
        self.counts = np.array([np.bincount(t, minlength=len(self.numbers)) for t in self.templates], np.int64)
        self.counts = self.counts.reshape(-1, len(self.numbers))
        self.least = np.ceil(coverage * self.counts.sum(axis=1) - 1e-9)

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """Name, coverage, and first and last word of each template found in the text."""
        own = np.array([self.numbers.get(w, OTHER) for w in plain_words(text)], np.int64)
        have = np.bincount(own[own >= 0], minlength=len(self.numbers))
        # A template can't be covered by words that the text doesn't have.
        possible = np.flatnonzero(np.minimum(self.counts, have).sum(axis=1) >= self.least)
        return [x for t in possible for x in self._occurrences(own, t)] + self._marked_occurrences(own)

    def _marked_occurrences(self, own: np.ndarray) -> list[tuple[str, float, int, int]]:
        """Places that have all marked words of a template, with no other template's marked word between them.

        Where names share a word, as "MIT" and "MIT-0" do, the longest one counts.
        """
        at = np.flatnonzero((own >= 0) & (own < self.n_telling)).tolist()
        telling = own[at].tolist()
        best: dict[tuple[str, int], tuple[int, int, tuple[str, float, int, int]]] = {}
        longest: dict[int, int] = defaultdict(int)
        for i, word in enumerate(telling):
            for name, template, places, key in self.marked.get(word, ()):
                if telling[i : i + len(key)] != key:
                    continue
                pairs = self._around(own, at[i : i + len(key)], template, places)
                if pairs and len(pairs) > best.get((name, i), (0,))[0]:
                    found = (name, len(pairs) / len(template), min(pairs)[0], max(pairs)[0])
                    best[name, i] = len(pairs), len(key), found
                    for j in range(i, i + len(key)):
                        longest[j] = max(longest[j], len(key))
        return [x for (_, i), (_, n, x) in best.items() if max(longest[j] for j in range(i, i + n)) == n]

    def _around(self, own: np.ndarray, at: list[int], template: list[int], places: list[int]) -> list[tuple[int, int]]:
        """Pairs of equal words around the marked ones, or none if too few of the other words are there."""
        if at[-1] - at[0] >= 2 * len(template):
            return []
        pairs, first, last = list(zip(at, places)), places[0], places[-1]
        # Read backwards, the words nearest to the marked ones are paired first.
        before = own[max(0, at[0] - 2 * first) : at[0]][::-1].tolist()
        pairs += [(at[0] - 1 - i, first - 1 - j) for i, j in align(before, template[:first][::-1])]
        ends = [*at[1:], at[-1] + 1 + 2 * (len(template) - 1 - last)], [*places[1:], len(template)]
        for a, c, b, d in zip(at, places, *ends):
            pairs += [(a + 1 + i, c + 1 + j) for i, j in align(own[a + 1 : b].tolist(), template[c + 1 : d])]
        enough = len(pairs) - len(at) >= self.coverage * (len(template) - len(at)) - 1e-9
        return pairs if enough and max(pairs)[0] - min(pairs)[0] < 2 * len(template) else []

    def _occurrences(self, own: np.ndarray, t: int) -> list[tuple[str, float, int, int]]:
        template, width = self.templates[t], 2 * len(self.templates[t])
        places = np.flatnonzero(self.counts[t][own] * (own >= 0))
        enough = np.searchsorted(places, places + width) - np.arange(len(places)) >= self.least[t]
        found, next_free = [], 0
        for start in places[enough].tolist():
            if start < next_free:
                continue
            pairs = align(own[start : start + width].tolist(), template)
            if len(pairs) >= self.least[t] and pairs[0][0] == 0:
                last = start + pairs[-1][0]
                found.append((self.names[t], len(pairs) / len(template), start, last))
                next_free = last + 1
        return found


def find_licenses(
    docs: DataFrame,
    templates: dict[str, str | list[str]] | None = None,
    coverage: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every place where a document holds at least ``coverage`` of a template's words in order.

    Returns one row per place: ``doc_id``, ``license`` (the template's name),
    ``coverage``, ``first_word`` and ``last_word`` (counted from 0). A place is
    at most twice as long as its template. Case and punctuation don't count.
    Template words between ``**`` tell licences apart: all of them must be there,
    with no such word of another template between them, and ``coverage`` holds
    for the remaining words. A licence may have several templates.
    Null and empty texts have no places; ids may be null or repeat; other
    columns are ignored.
    """
    search = Templates(NOTICES if templates is None else templates, coverage)

    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            rows = [(doc, *x) for doc, text in zip(ids, batch.column("text")) for x in search.find(text.as_py())]
            columns = zip(*rows) if rows else [()] * 5
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            names = ["doc_id", "license", "coverage", "first_word", "last_word"]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], names)

    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, license string, coverage double, first_word long, last_word long"
    )
