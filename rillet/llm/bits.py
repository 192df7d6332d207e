"""Bitmaps with a rank directory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ONE = np.uint64(1)


@dataclass
class Bits:
    """64-bit words of a bitmap and, per word, the number of ones before it."""

    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, flags: np.ndarray) -> Bits:
        words = np.packbits(np.pad(flags, (0, -len(flags) % 64)), bitorder="little").view("<u8")
        counts = np.bitwise_count(words)
        return cls(words, (np.cumsum(counts, dtype=np.int64) - counts).astype("<u4"))

    def test(self, places: np.ndarray) -> np.ndarray:
        return (self.words[places >> 6] >> (places & 63).astype(np.uint64) & _ONE).astype(bool)

    def rank(self, places: np.ndarray) -> np.ndarray:
        """The number of ones before each place; a place may lie just behind the last bit."""
        word = np.minimum(places >> 6, len(self.words) - 1)
        below = np.where(places >> 6 > word, ~np.uint64(0), (_ONE << (places & 63).astype(np.uint64)) - _ONE)
        return self.ranks[word].astype(np.int64) + np.bitwise_count(self.words[word] & below)
