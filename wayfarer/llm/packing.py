"""Packing of tokenised documents into training sequences by vector best-fit."""

from __future__ import annotations

import json
import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfarer.llm.byte_bpe import byte_letters
from wayfarer.llm.merges import WordMerger, packed_by_line
from wayfarer.llm.tables import id_and_text, returning_memory, saved

PIECES_PER_TASK = 200_000
CACHED_WORDS = 400_000
BLOCK_BYTES = 1 << 20  # of text whose new words are merged together
# Words of visible ASCII characters without "<", which special tokens begin with, and their parts in lower case.
PLAIN_WORD = re.compile(rb"^[!-;=-~]{1,200}$", re.MULTILINE)
WORD_PARTS = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+|\n")


class WordTokenizer:
    """Token ids of texts from a lower-casing vocabulary whose words never span white space.

    Plain ASCII words are merged here, many at once. All others go to the
    tokenizers library, which also normalises them.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        letters = [c for c, _ in sorted(byte_letters().items(), key=lambda x: x[1])]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merge = WordMerger(
            [vocab[c] for c in letters],
            [vocab[c + end] for c in letters],
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]),
        )
        self.cache: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        """Remember the packed little-endian 32-bit ids of words not seen before."""
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        fresh = words.difference(self.cache)
        plain = PLAIN_WORD.findall(b"\n".join(fresh))
        if plain:
            parts = WORD_PARTS.findall(b"\n".join(plain).lower() + b"\n")
            self.cache.update(zip(plain, packed_by_line(self.merge, parts)))
        others = list(fresh.difference(plain))
        found = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        self.cache.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(others, found))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of each text. Texts are taken together until they hold BLOCK_BYTES."""
        held, size = [], 0
        for text in texts:
            held.append(text.encode().split())
            size += len(text)
            if size > BLOCK_BYTES:
                yield from self._joined(held)
                held, size = [], 0
        yield from self._joined(held)

    def _joined(self, texts: list[list[bytes]]) -> Iterator[bytes]:
        self.learn(set().union(*texts))
        for words in texts:
            yield b"".join(map(self.cache.__getitem__, words))


@lru_cache(maxsize=4)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, read once in each Python worker."""
    return WordTokenizer(path)


def _pieces(path: str, end_id: int, size: int):
    def run(batches):
        own, end = word_tokenizer(path), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            texts = (text.as_py() for text in batch.column("text"))
            for doc, ids in zip(batch.column("doc_id").to_pylist(), own.encode(texts)):
                ids += end
                for i, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((doc, i, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [()] * 5
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], names)

    return run


class BestFit:
    """Open sequences with what is left of their capacities: tokens, documents and attention cost.

    A piece uses its length in tokens, one document, and the square of its
    length in attention. Among the sequences that can take it under every
    capacity it goes to the one where the rule scores best: ``norm``, the
    smallest weighted norm of what would be left, or ``dot``, the largest
    weighted dot product of what is left and what the piece uses.

    Every sequence stays open until one of its capacities is used up. Those
    with the same left are one group, scored once. Groups that can only take
    pieces shorter than any so far wait outside the search, so it stays short
    if pieces come by falling length.
    """

    def __init__(self, capacity: tuple[int, int, int], weights=(1.0, 1e-6, 1e-3), rule: str = "norm"):
        self.capacity = tuple(map(int, capacity))
        self.weights = np.array(weights, np.float64)
        self.rule = rule
        self.made = 0
        self.shortest = self.capacity[0] + 1
        self.waiting: dict[int, list[tuple[tuple[int, int, int], int]]] = defaultdict(list)
        # Groups in the search: what is left, the same as shares of the capacities, the longest piece, the sequences.
        self.groups: dict[tuple[int, int, int], int] = {}
        self.left: list[tuple[int, int, int]] = []
        self.shares = np.empty((3, 1024))
        self.longest = np.empty(1024, np.int64)
        self.names: list[list[int]] = []

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset of a piece."""
        need = (length, 1, length**2)
        if any(n > c for n, c in zip(need, self.capacity)):
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of an empty sequence")
        while self.shortest > length:
            self.shortest -= 1
            for left, name in self.waiting.pop(self.shortest, ()):
                self._open(left, name)
        fits = np.flatnonzero(self.longest[: len(self.left)] >= length)
        if len(fits):
            part = np.array([n / c for n, c in zip(need, self.capacity)])[:, None]
            rest = self.shares[:, fits]
            score = -self.weights @ (rest - part) ** 2 if self.rule == "norm" else self.weights @ (rest * part)
            left, name = self._take(int(fits[np.argmax(score)]))
        else:
            left, name = self.capacity, self.made
            self.made += 1
        rest = tuple(a - n for a, n in zip(left, need))
        longest = self._longest(rest)
        if longest >= self.shortest:
            self._open(rest, name)
        elif longest:
            self.waiting[longest].append((rest, name))
        return name, self.capacity[0] - left[0]

    @staticmethod
    def _longest(left: tuple[int, int, int]) -> int:
        """Length of the longest piece that still fits."""
        return min(left[0], math.isqrt(left[2])) if left[1] else 0

    def _open(self, left: tuple[int, int, int], name: int) -> None:
        at = self.groups.setdefault(left, len(self.left))
        if at == len(self.left):
            if at == len(self.longest):
                self.shares = np.concatenate([self.shares, self.shares], axis=1)
                self.longest = np.concatenate([self.longest, self.longest])
            self.left.append(left)
            self.names.append([])
            self.shares[:, at] = [a / c for a, c in zip(left, self.capacity)]
            self.longest[at] = self._longest(left)
        self.names[at].append(name)

    def _take(self, at: int) -> tuple[tuple[int, int, int], int]:
        """One sequence of a group. The last group takes the place of an empty one."""
        left, name = self.left[at], self.names[at].pop()
        if not self.names[at]:
            del self.groups[left]
            last_left, last_names, last = self.left.pop(), self.names.pop(), len(self.left)
            if at != last:
                self.left[at], self.names[at], self.groups[last_left] = last_left, last_names, at
                self.shares[:, at], self.longest[at] = self.shares[:, last], self.longest[last]
        return left, name


def _pack(capacity: tuple[int, int, int], rule: str):
    def run(batches):
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 40
        held = list(batches)
        if not held:
            return
        pieces, bins = pa.Table.from_batches(held), BestFit(capacity, rule=rule)
        lengths = pieces.column("length").to_numpy()
        names, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for i in np.argsort(-lengths, kind="stable").tolist():
            names[i], offsets[i] = bins.place(int(lengths[i]))
        placed = pieces.append_column("sequence_id", pa.array(names + first)).append_column("offset", pa.array(offsets))
        yield from placed.to_batches()

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    tokens: int = 2048,
    max_documents: int | None = None,
    max_attention: int | None = None,
    rule: str = "norm",
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents into few sequences of at most ``tokens`` tokens.

    A document is its token ids and ``end_id``. Only documents longer than a
    sequence are cut, into full pieces and a last one. Returns one row per
    piece: ``doc_id``, ``piece``, ``start`` (in its document), ``length``,
    ``ids_crc32`` (of its little-endian 32-bit ids), ``sequence_id`` and
    ``offset`` (in its sequence, without gaps). A sequence may also be limited
    in documents and in attention cost, the sum of squared lengths. Null and
    empty texts are one end token. Ids may be null or repeat; other columns
    are ignored.

    Tokens are counted once and saved; only lengths take part in packing, with
    up to PIECES_PER_TASK pieces to a task, which places the longest first.
    """
    capacity = (tokens, max_documents or tokens, max_attention or tokens**2)
    pieces = saved(
        id_and_text(docs, id_col, text_col).mapInArrow(
            returning_memory(_pieces(tokenizer_path, end_id, tokens)),
            "doc_id long, piece int, start long, length long, ids_crc32 long",
        ),
        "pieces",
    )
    tasks = max(1, math.ceil(pieces.count() / PIECES_PER_TASK))
    return pieces.repartition(tasks).mapInArrow(
        returning_memory(_pack(capacity, rule)),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
