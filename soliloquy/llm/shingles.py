"""Word-shingle sets and MinHash signatures of whole texts, as NumPy helpers for Arrow tasks.

Words are maximal runs of characters other than ASCII white space, with A-Z lower-cased.
A text's set holds its distinct ``width``-word shingles as 64-bit hashes; a shorter text
has its whole word sequence as its one shingle, and a text without words the empty set.
"""

from __future__ import annotations

import numpy as np
import xxhash

_BLOCK = 2048


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one text (``uint64``)."""
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    # The first term tells a short whole sequence from a shingle of the full width.
    take = min(width, len(words))
    value = np.full(len(words) - take + 1, take, np.uint64)
    for i in range(take):
        value = (value ^ (value >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        value += hashes[i : len(words) - take + 1 + i]
    return np.unique(value)


class MinHash:
    """``bands * rows`` universal hash functions x -> a*x + b (mod 2^64), a odd."""

    def __init__(self, bands: int, rows: int, seed: int):
        draw = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self._a = draw.integers(0, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
        self._b = draw.integers(0, 1 << 63, bands * rows, np.uint64)
        self._mix = draw.integers(0, 1 << 63, rows, np.uint64) * np.uint64(2) + np.uint64(1)
        self._salt = draw.integers(0, 1 << 63, bands, np.uint64)

    def signature(self, values: np.ndarray) -> np.ndarray:
        """The minimum of every hash function over a non-empty set (upper 32 bits)."""
        low = np.full(len(self._a), np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(values), _BLOCK):
            part = values[at : at + _BLOCK]
            for k in range(0, len(self._a), 32):  # blocks that stay in the CPU cache
                hashed = self._a[k : k + 32, None] * part + self._b[k : k + 32, None]
                np.minimum(low[k : k + 32], hashed.min(axis=1), out=low[k : k + 32])
        return (low >> np.uint64(32)).astype(np.uint32)

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        """One 64-bit key per band; equal minima in a band give equal keys."""
        rows = signature.reshape(self.bands, self.rows).astype(np.uint64)
        keys = (rows * self._mix).sum(axis=1, dtype=np.uint64) + self._salt
        return ((keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64)
