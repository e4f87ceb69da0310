"""Words of a text as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

REMEMBERED = 100_000
# A-Z in lower case, and every other ASCII character that is no letter or digit as a space.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


_hashes = _Hashes()


def hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word. Hashes are remembered up to a fixed number of words."""
    if len(_hashes) > REMEMBERED:
        _hashes.clear()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def plain_words(text: str) -> list[bytes]:
    """Words without ASCII punctuation, with A-Z in lower case."""
    return text.encode().translate(LETTERS).split()
