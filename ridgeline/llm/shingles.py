"""Word shingles as 64-bit hashes.

Words are runs without ASCII white space, ASCII letters in lower case.  Each word is
hashed once per worker; a shingle's hash combines those of its words.
"""

from __future__ import annotations

import numpy as np
import xxhash

WIDTH = 5
MAX_WORDS = 150_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < MAX_WORDS:
            self[word] = value
        return value


_HASHES = _WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that each input bit affects all output bits; one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def shingles(hashes: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The hash of every run of ``width`` words; of the whole sequence when it is shorter."""
    width = min(width, len(hashes))
    count = len(hashes) - width + 1 if width else 0
    found = np.zeros(count, np.uint64)
    for i in range(width):
        found = found * _STEP + hashes[i:i + count]
    return mix(found + np.uint64(width))


def shingle_set(text: bytes) -> np.ndarray:
    """The sorted distinct shingles of a UTF-8 text."""
    return np.unique(shingles(word_hashes(text.lower().split())))
