"""Byte-pair merges of many words at once."""

from __future__ import annotations

import numpy as np

NONE = np.int32(2**31 - 1)  # rank of a pair that does not merge
FREE = np.uint64(2**64 - 1)  # key of an unused place
TABLE_BITS = 19
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class PairRanks:
    """Rank of each pair of tokens that merges, in hash tables.

    A pair whose place in the first table is taken lies in the next one.
    """

    def __init__(self, pairs: np.ndarray):
        keys = self._keys(pairs[:, 0], pairs[:, 1])
        ranks = np.arange(len(pairs), dtype=np.int32)
        self.tables = []
        while len(keys):
            places = self._places(keys, len(self.tables))
            first = np.unique(places, return_index=True)[1]
            held, rank = np.full(1 << TABLE_BITS, FREE), np.full(1 << TABLE_BITS, NONE)
            held[places[first]], rank[places[first]] = keys[first], ranks[first]
            self.tables.append((held, rank))
            keys, ranks = np.delete(keys, first), np.delete(ranks, first)

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    @staticmethod
    def _places(keys: np.ndarray, table: int) -> np.ndarray:
        h = (keys ^ (keys >> np.uint64(17 + table))) * _SPREAD
        return (h >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, out, asked = self._keys(left, right), np.full(len(left), NONE), slice(None)
        for i, (held, rank) in enumerate(self.tables):
            places = self._places(keys, i)
            there = held[places]
            found = there == keys
            out[asked] = np.where(found, rank[places], NONE)
            # Only a pair whose place is taken by another one can lie in the next table.
            further = np.flatnonzero(~found & (there != FREE))
            if not len(further):
                break
            keys, asked = keys[further], further if i == 0 else asked[further]
        return out


class WordMerger:
    """Token ids of whole words under one merge list.

    ``byte_ids`` are the tokens of single bytes, ``last_ids`` those of a word's
    last byte, and ``merges`` the rows (left, right, merged) in order of rank.
    """

    def __init__(self, byte_ids: list[int], last_ids: list[int], merges: np.ndarray):
        self.byte_ids, self.last_ids = np.array(byte_ids, np.int32), np.array(last_ids, np.int32)
        self.rank = PairRanks(merges[:, :2])
        self.merged = merges[:, 2].astype(np.int32)
        # Ranks of two bytes; the second has one token inside a word and one at its end.
        seconds = np.concatenate([self.byte_ids, self.last_ids])
        self.byte_ranks = self.rank(np.repeat(self.byte_ids, 512), np.tile(seconds, 256))

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each word, and the ids of all words in their order; no word may be empty."""
        return self.joined(np.frombuffer(b"".join(words), np.uint8), np.fromiter(map(len, words), np.int64, len(words)))

    def joined(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for words given as their bytes, one word after the other, and their sizes.

        In every step each word joins its pair of lowest rank; words without
        one are finished and leave.
        """
        ids, last = self.byte_ids[data], np.zeros(len(data), bool)
        ends, n_words = np.cumsum(sizes) - 1, len(sizes)
        ids[ends], last[ends] = self.last_ids[data[ends]], True
        ranks = np.full(len(ids), NONE)
        ranks[:-1] = self.byte_ranks[(data[:-1].astype(np.int32) << 9) + (last[1:].astype(np.int32) << 8) + data[1:]]
        ranks[last] = NONE
        names, done = np.arange(len(sizes)), []
        while len(names):
            best = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
            going = best < NONE
            if not going.all():
                stay = np.repeat(going, sizes)
                done.append((names[~going], sizes[~going], ids[~stay]))
                ids, last, ranks = ids[stay], last[stay], ranks[stay]
                names, sizes, best = names[going], sizes[going], best[going]
                if not len(names):
                    break
            at = np.flatnonzero(ranks == np.repeat(best, sizes))
            touching = np.diff(at, prepend=-2) == 1
            if touching.any():  # of overlapping pairs, as in "aaa", every second one counts
                run = np.maximum.accumulate(np.where(touching, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            ids[at] = self.merged[ranks[at]]
            last[at] = last[at + 1]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            sizes = np.add.reduceat(keep, np.cumsum(sizes) - sizes, dtype=np.int64)
            ids, last, ranks = ids[keep], last[keep], ranks[keep]
            at -= np.arange(len(at))
            ranks[at] = NONE
            before = at[at > 0] - 1
            changed = np.concatenate([at, before])
            changed = changed[~last[changed]]
            ranks[changed] = self.rank(ids[changed], ids[changed + 1])
        counts = np.zeros(n_words, np.int64)
        for found, lengths, _ in done:
            counts[found] = lengths
        starts = np.cumsum(counts) - counts
        out = np.empty(counts.sum(), "<u4")
        for found, lengths, tokens in done:
            out[np.repeat(starts[found] - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(tokens))] = tokens
        return counts, out


def packed_by_line(merge: WordMerger, parts: list[bytes]) -> list[bytes]:
    """Packed little-endian 32-bit ids of lines, given as the words of each and a line feed after it."""
    ends = np.fromiter((p == b"\n" for p in parts), bool, len(parts))
    counts = np.zeros(len(parts), np.int64)
    counts[~ends], ids = merge([p for p in parts if p != b"\n"])
    return cut_by_line(ids, counts, ends)


def cut_by_line(ids: np.ndarray, counts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Packed ids of each line; ``counts`` are the tokens of each part, and ``ends`` marks the parts that end a line."""
    to = (ids.itemsize * np.cumsum(counts)[ends]).tolist()
    packed = ids.tobytes()
    return [packed[a:b] for a, b in zip([0, *to], to)]
