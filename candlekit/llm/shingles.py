"""Hashes of words and of runs of neighbouring words."""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = 0x9E3779B97F4A7C15


class WordHashes(dict):
    """64-bit hashes of words, kept for the next text that uses them."""

    LIMIT = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the words of ``text``, which ASCII white space separates."""
        words = (text or "").encode("utf-8", "surrogatepass").split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values whose every bit depends on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash of every ``length`` neighbouring words; none when there are fewer words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    # Doubling: hashes of 1, 2, 4, ... words, joined by the binary digits of the length.
    part, size, done, out = scrambled(words + np.uint64(seed)), 1, 0, np.zeros(n, np.uint64)
    while True:
        if length & size:
            out = scrambled(out * np.uint64(MULTIPLIER) + part[done : done + n])
            done += size
        if done == length:
            return out
        part = scrambled(part[:-size] * np.uint64(MULTIPLIER) + part[size:])
        size *= 2
