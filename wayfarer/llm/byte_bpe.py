"""Byte-pair encoding as a streaming transducer with bounded lookahead, and incremental decoding.

A byte-pair encoder looks at a whole word before it can name the first token.
For a given merge list, though, bytes further than a fixed distance to the
right can never change a token: ``sufficient_lookahead`` computes such a
distance. A long word is therefore encoded through a small buffer, and each
token is emitted as soon as that many bytes follow it. Words that fit into the
buffer are merged whole, many at once, which gives the same tokens.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from wayfarer.llm.merges import WordMerger, cut_by_line
from wayfarer.llm.tables import id_and_text

# Unicode white space, as the split pattern's \s sees it.
SPACES = "".join(
    map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
# A stretch of text that can be split on its own: visible characters with the space before them, or white space.
STRETCH = rf" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
# The split pattern of byte-level vocabularies.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_UNITS = 400_000
SHORT = 40  # characters of a unit that is remembered
BLOCK = 1 << 16  # characters of a text that are encoded at once
BLOCK_CHARS = 1 << 20  # of text whose new units are merged together
COLUMN_BYTES = 1 << 21  # of a column of texts whose units are looked up together
VISIBLE = re.compile(rf"\n?[^{SPACES}]+").fullmatch


def byte_letters() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after which following text can no longer change a token.

    Unknown text can reach left only through a chain of merges of rising rank:
    each takes in the last token that was still certain (its left part), and
    its right part starts with the left part of the merge before it. The
    longest such chain, in bytes of left parts, is the answer.
    """
    reach: dict[bytes, int] = {}
    most = 0
    for left, right in merges:
        before = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        here = len(left) + before
        if here > reach.get(left, 0):
            reach[left] = here
        most = max(most, here)
    return most


LETTER, NUMBER, OTHER, SPACE, LINE_END = range(5)


@lru_cache
def character_kinds() -> np.ndarray:
    """What the split pattern takes each character for, by code point."""
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    kinds = np.full(len(every), OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            kinds[slice(*run.span())] = kind
    kinds[ord(" ")], kinds[ord("\n")] = SPACE, LINE_END
    return kinds


def word_starts(lines: str) -> np.ndarray:
    """For each character, whether the split pattern begins a word there.

    Each line ends with a line feed, which counts as a word, and has no white
    space but one space that it may begin with.
    """
    chars = np.frombuffer(lines.encode("utf-32-le"), "<u4")
    kinds = character_kinds()[chars]
    before = np.concatenate([[np.uint8(LINE_END)], kinds[:-1]])
    starts = ((kinds != before) & (before != SPACE)) | (before == LINE_END)
    # A contraction is a word of its own, unless its apostrophe belongs to the word before.
    at = np.flatnonzero((chars == ord("'")) & (before != SPACE) & (before != OTHER))
    one, two = chars[at + 1], chars[np.minimum(at + 2, len(chars) - 1)]
    short = at[np.isin(one, [ord(c) for c in "stmd"])]
    long = at[(np.isin(one, [ord("r"), ord("v")]) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))]
    starts[short + 1] = starts[long + 1] = False
    starts[short + 2] = starts[long + 3] = True
    return starts


class BytePairCodec:
    """Encoder and decoder of one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocab = spec["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.token_bytes = {i: as_bytes(t) for t, i in vocab.items()}
        self.byte_ids = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.lookahead = sufficient_lookahead([(as_bytes(a), as_bytes(b)) for a, b in pairs])
        self.longest = max(map(len, self.token_bytes.values()))
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.split_special = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special
            else None
        )
        self.merge_all = WordMerger(
            self.byte_ids, self.byte_ids, np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        )
        self.words = regex.compile(WORDS)
        self.stretches = re.compile(STRETCH)
        self.spaces = frozenset(SPACES)
        self.cache: dict[str, bytes] = {}  # ids of units, with the space before them
        self.line_feed = self.byte_ids[10].to_bytes(4, "little")

    def merge(self, word: bytes) -> list[int]:
        """Token ids of a complete word: join the pair of lowest rank until none is left."""
        ids = [self.byte_ids[b] for b in word]
        merges = self.merges
        while len(ids) > 1:
            found = [merges[p] for p in zip(ids, ids[1:]) if p in merges]
            if not found:
                break
            _, new = best = min(found)
            out, i, last = [], 0, len(ids) - 1
            while i <= last:
                if i < last and merges.get((ids[i], ids[i + 1])) == best:
                    out.append(new)
                    i += 2
                else:
                    out.append(ids[i])
                    i += 1
            ids = out
        return ids

    def stream(self, blocks: Iterable[bytes]) -> Iterator[int]:
        """Token ids of one word that arrives in blocks of bytes.

        The buffer holds the lookahead, one token and one block at most. After
        a certain token the rest of the word is encoded as if it began there.
        """
        rest = b""
        for block in blocks:
            rest += block
            if len(rest) < self.lookahead + self.longest:
                continue
            done = 0
            for token in self.merge(rest):
                size = len(self.token_bytes[token])
                if done + size + self.lookahead > len(rest):
                    break
                yield token
                done += size
            rest = rest[done:]
        yield from self.merge(rest)

    def word_ids(self, word: str) -> Iterable[int]:
        data = word.encode()
        step = 2 * (self.lookahead + self.longest)
        if len(data) <= step:
            return self.merge(data)
        return self.stream(data[i : i + step] for i in range(0, len(data), step))

    def stretch_ids(self, text: str) -> bytes:
        """Packed ids of a text without special tokens, stretch by stretch."""
        words = (word for stretch in self.stretches.findall(text) for word in self.words.findall(stretch))
        return b"".join(np.array(list(self.word_ids(word)), "<u4").tobytes() for word in words)

    @staticmethod
    def _units(text: str) -> list[str]:
        """The text between single spaces; a line feed begins a unit of its own and takes no space before it."""
        return text.replace("\n", " \n").split(" ")

    def learn(self, units: set[str]) -> None:
        """Remember the ids of short units not seen before; all their words are merged together."""
        if len(self.cache) >= CACHED_UNITS:
            self.cache = {u: self.cache[u] for u in units & self.cache.keys()}  # what is met again is likely to come back
        # Units with other white space in them are left to the slower way.
        fresh = [u for u in filter(VISIBLE, units.difference(self.cache)) if len(u) <= SHORT]
        after_space, after_feed = [u for u in fresh if u[0] != "\n"], [u for u in fresh if u[0] == "\n"]
        # Without its line feed at the start a unit holds none, so one after each tells where its words end.
        if after_space:
            self.cache.update(zip(after_space, self._ids_by_line(" " + "\n ".join(after_space) + "\n")))
        if after_feed:
            ids = self._ids_by_line("".join(after_feed)[1:] + "\n")
            self.cache.update(zip(after_feed, [self.line_feed + x for x in ids]))

    def _ids_by_line(self, lines: str) -> list[bytes]:
        """Packed ids of each line, under the conditions of ``word_starts``."""
        data = np.frombuffer(lines.encode(), np.uint8)
        starts = np.flatnonzero((data & 0xC0) != 0x80)[word_starts(lines)]  # continuation bytes begin no character
        ends, sizes = data[starts] == ord("\n"), np.diff(starts, append=len(data))
        counts = np.zeros(len(starts), np.int64)
        counts[~ends], ids = self.merge_all.joined(data[data != ord("\n")], sizes[~ends])
        return cut_by_line(ids, counts, ends)

    def prepared(self, texts: Iterable[str]) -> Iterator[tuple[str, list[str] | None]]:
        """Each text with its units, after learning those of the next BLOCK_CHARS or more together.

        A text of more than one block comes without units, so that they are never held at once.
        """
        held, size = [], 0
        for text in texts:
            held.append((text, self._units(text) if len(text) <= BLOCK else None))
            size += len(text)
            if size > BLOCK_CHARS:
                yield from self._learned(held)
                held, size = [], 0
        yield from self._learned(held)

    def _learned(self, held: list[tuple[str, list[str] | None]]) -> list[tuple[str, list[str] | None]]:
        self.learn(set().union(*(units for _, units in held if units)))
        return held

    def encode(self, text: str, units: list[str] | None = None) -> Iterator[bytes]:
        """Ids of a text, as little-endian 32-bit integers, in blocks of bounded size."""
        parts = self.split_special.split(text) if self.split_special and "<" in text else [text]
        if units and len(parts) == 1:
            yield self._block_ids(text, units)
            return
        for part in parts:
            if part in self.special:
                yield self.special[part].to_bytes(4, "little")
                continue
            for block in self._blocks(part):
                units = self._units(block)
                self.learn(set(units))
                yield self._block_ids(block, units)

    def encode_column(self, texts: pa.Array) -> Iterator[Iterable[bytes]]:
        """What ``encode`` gives for each text of a column without nulls; the units of many texts are looked up together."""
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        group = (np.cumsum(sizes) - sizes) // COLUMN_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield from self._looked_up(texts.slice(start, end - start), sizes[start:end] <= BLOCK)

    def _looked_up(self, texts: pa.Array, plain: np.ndarray) -> Iterator[Iterable[bytes]]:
        """Ids of texts; those that aren't ``plain`` or hold unusual units are encoded one by one."""
        for special in self.special:
            plain = plain & ~pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        lines = pc.replace_substring(pc.if_else(pa.array(plain), texts, ""), "\n", " \n")
        split = pc.split_pattern(lines, " ")
        units, ends = split.flatten().dictionary_encode(), np.cumsum(pc.list_value_length(split).to_numpy())
        names = units.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(set(names))
        ids = pa.array(list(map(self.cache.get, names)), pa.binary()).take(units.indices)
        # Ids of all units one after the other, and where those of each begin.
        _, to, packed = ids.buffers()
        to, packed = np.frombuffer(to, np.int32), memoryview(packed or b"")
        unknown = np.concatenate([[0], np.cumsum(ids.is_null().to_numpy(zero_copy_only=False))])
        firsts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        plain = plain & (unknown[ends] == unknown[firsts + 1])
        rows = zip(plain.tolist(), units.indices.to_numpy()[firsts].tolist(), to[firsts + 1].tolist(), to[ends].tolist())
        for i, (known, first, a, b) in enumerate(rows):
            # No space precedes the first unit, so its ids are others than in the middle of a text.
            if known and names[first][-1:] not in self.spaces:
                yield self.stretch_ids(names[first]), packed[a:b]
            else:
                yield self.encode(texts[i].as_py())

    def _block_ids(self, block: str, units: list[str]) -> bytes:
        """Ids of a text from those of its units, or as a whole where white space of several characters belongs together."""
        first, rest = units[0], units[1:]
        if first and rest and first[-1] in SPACES:
            return self.stretch_ids(block)
        ids = list(map(self.cache.get, rest))
        if None in ids:
            for i, unit in enumerate(rest):
                if ids[i] is None:
                    inside = unit.removeprefix("\n")
                    if not inside or inside[0] in SPACES or inside[-1] in SPACES:
                        return self.stretch_ids(block)
                    ids[i] = self.stretch_ids(unit if unit[0] == "\n" else " " + unit)
        return self.stretch_ids(first) + b"".join(ids)

    @staticmethod
    def _blocks(text: str, size: int = BLOCK) -> Iterator[str]:
        """Cut a long text before single spaces between visible characters, where no stretch is cut."""
        start = 0
        while len(text) - start > size:
            cut = start + size
            while cut < len(text) and not (text[cut] == " " and not text[cut - 1].isspace() and not text[cut + 1 : cut + 2].isspace() and cut + 1 < len(text)):
                cut += 1
            yield text[start:cut]
            start = cut
        yield text[start:]

    def decode(self, blocks: Iterable[bytes]) -> Iterator[str]:
        """Text of packed ids, block by block.

        Tokens may end inside a character; an incremental decoder keeps the
        open bytes until the next token completes them. Bytes that are no
        UTF-8 become replacement characters.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for block in blocks:
            yield state.decode(b"".join(map(self.token_bytes.__getitem__, np.frombuffer(block, "<u4").tolist())))
        yield state.decode(b"", True)


@lru_cache(maxsize=4)
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, built once in each Python worker."""
    return BytePairCodec(path)


def round_trip(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return a digest of both.

    One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids
    as little-endian unsigned 32-bit integers) and ``decoded_sha256`` (UTF-8 of
    the decoded text). Null and empty texts have no tokens. Ids may be null or
    repeat; other columns are ignored. Texts stream through in blocks, so the
    ids of a long text are never held at once.
    """

    def run(batches):
        own = codec(tokenizer_path)
        for batch in batches:
            rows = []
            for text, units in own.prepared(t.as_py() for t in batch.column("text")):
                ids, plain, n = hashlib.sha256(), hashlib.sha256(), 0

                def blocks():
                    nonlocal n
                    for block in own.encode(text, units):
                        ids.update(block)
                        n += len(block) // 4
                        yield block

                for piece in own.decode(blocks()):
                    plain.update(piece.encode())
                rows.append((n, ids.hexdigest(), plain.hexdigest()))
            n, a, b = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``: the packed little-endian 32-bit token ids of each text (empty for null)."""

    def run(batches):
        own = codec(tokenizer_path)
        for batch in batches:
            ids = [b"".join(own.encode(*t)) for t in own.prepared(t.as_py() for t in batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The inverse of ``encode_texts``: ``doc_id`` and ``text``. Null ids give an empty text."""

    def run(batches):
        own = codec(tokenizer_path)
        for batch in batches:
            texts = ["".join(own.decode([i.as_py() or b""])) for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
