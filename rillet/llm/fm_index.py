"""FM-index over sequences of words: finds every occurrence of a phrase without scanning the text.

The text's suffixes are sorted; the column of symbols before each suffix (the
Burrows-Wheeler transform) is kept as a wavelet matrix, whose ranks narrow a
phrase's range of suffixes word by word from its end. Positions are stored for
every SAMPLE-th place and found for the others by stepping back through the
text (Ferragina and Manzini, "Opportunistic Data Structures with Applications",
2000). All phrases are searched at once with numpy.
"""

from __future__ import annotations

import numpy as np

from rillet.llm.bits import Bits

SAMPLE = 8


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Start places of the suffixes in order, by doubling the sorted length among those still tied."""
    n, width = len(text), int(text.max() + 1).bit_length()
    length = max(1, 62 // width)
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(length, np.int64)])
    key = np.zeros(n, np.int64)
    for k in range(length):
        key = (key << width) + padded[k : k + n]
    order = np.argsort(key)
    rank, active = np.empty(n, np.int64), order
    found, key, base, first = order.copy(), key[order], np.zeros(n, np.int64), np.arange(n)
    while True:
        # ``active`` is sorted by (group, key); a new group starts wherever either changes.
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(starts, len(active)))
        rank[active] = np.repeat(first[starts], sizes)
        tied = np.repeat(sizes > 1, sizes)
        active = active[tied]
        if not len(active):
            return found
        follow = active + length
        key = rank[active] * (n + 1) + np.where(follow < n, rank[np.minimum(follow, n - 1)] + 1, 0)
        places = first[tied]
        order = np.argsort(key)
        active, key, first = active[order], key[order], places
        found[places] = active
        length *= 2


class FMIndex:
    """Index of documents given as arrays of word numbers from 0 up."""

    def __init__(self, documents: list[np.ndarray]):
        self.ends = np.cumsum([len(d) + 1 for d in documents])
        n_docs, n = len(documents), int(self.ends[-1])
        text = np.empty(n, np.int64)
        stops = self.ends - 1
        is_word = np.ones(n, bool)
        is_word[stops] = False
        # Every document ends with a stop symbol of its own, so copies differ at their end.
        text[stops] = np.arange(n_docs)
        text[is_word] = np.concatenate(documents) + n_docs
        suffixes = sort_suffixes(text)
        # In the transform all stops are symbol 0: no phrase holds one and no step crosses one.
        symbols = np.where(is_word, text - n_docs + 1, 0)
        before = symbols[suffixes - 1]
        self.size, self.n_symbols = n, int(symbols.max()) + 1
        counts = np.bincount(symbols, minlength=self.n_symbols)
        self.first = np.cumsum(counts) - counts
        self.levels: list[tuple[int, int, Bits]] = []
        for shift in reversed(range(self.n_symbols.bit_length())):
            flags = (before >> shift & 1).astype(bool)
            self.levels.append((shift, int(len(flags) - flags.sum()), Bits.of(flags)))
            before = np.concatenate([before[~flags], before[flags]])
        starts = np.concatenate([[0], self.ends[:-1]])
        sampled = suffixes % SAMPLE == 0
        sampled |= np.isin(suffixes, starts)
        self.marks, self.samples = Bits.of(sampled), suffixes[sampled]

    def _descend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for shift, zeros, bits in self.levels:
            ones = bits.rank(rows)
            rows = np.where(symbols >> shift & 1, zeros + ones, rows - ones)
        return rows

    def _rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before its row."""
        return self._descend(symbols, rows) - self._descend(symbols, np.zeros_like(rows))

    def _step_back(self, rows: np.ndarray) -> np.ndarray:
        """The row of the suffix one place earlier in the text."""
        symbols, at = np.zeros_like(rows), rows
        for shift, zeros, bits in self.levels:
            on, ones = bits.test(at), bits.rank(at)
            symbols |= on.astype(np.int64) << shift
            at = np.where(on, zeros + ones, at - ones)
        return self.first[symbols] + at - self._descend(symbols, np.zeros_like(rows))

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with each phrase.

        ``phrases`` has a row of word numbers per phrase, padded with -1 in front; -2 is a word the text lacks.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for column in phrases.T[::-1]:
            low[column == -2] = high[column == -2] = 0
            on = np.flatnonzero((column >= 0) & (low < high))
            symbols = column[on] + 1
            low[on] = self.first[symbols] + self._rank(symbols, low[on])
            high[on] = self.first[symbols] + self._rank(symbols, high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text places of the suffixes in the given rows."""
        places, steps, left = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(left):
            known = self.marks.test(rows)
            places[left[known]] = self.samples[self.marks.rank(rows[known])] + steps
            left, rows, steps = left[~known], self._step_back(rows[~known]), steps + 1
        return places
