"""A full-text index over numbered words: finds phrases without scanning the text.

The index holds the Burrows-Wheeler transform of the text in a wavelet matrix.
A phrase is searched backwards, one word a step, and each step is two rank
queries.  All phrases advance together as numpy arrays.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of a symbol before a place in a sequence, in one array lookup per bit of the symbol."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1)
        #: Per level: how many of the first i symbols have a 1 there, and how many have a 0 in all.
        self.ones: list[np.ndarray] = []
        self.zeros: list[int] = []
        for level in self.levels:
            bits = (symbols >> level & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(bits, dtype=np.int32)]))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.heads = self._place(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _place(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level, ones, zeros in zip(self.levels, self.ones, self.zeros):
            before = ones[places]
            places = np.where(symbols >> level & 1, zeros + before, places - before)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each of ``symbols`` occurs before the place of the same index."""
        return self._place(symbols, places) - self.heads[symbols]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start of each suffix of ``text``, in sorted order; every 0 counts as smaller than all later 0s.

    ``text`` ends with 0.  Since no two 0s are equal, suffixes differ at the next 0 at
    the latest.  Ranks by the first k symbols give those by the first 2k, and only
    suffixes that still tie are sorted again.
    """
    gaps = np.flatnonzero(text == 0)
    keys = text.astype(np.int64) + len(gaps)
    keys[gaps] = np.arange(len(gaps))
    order, ranks = np.arange(len(text)), np.zeros(len(text), np.int64)
    opens = np.ones(len(text) + 1, bool)
    # Places in ``order`` whose suffixes tie with others; a suffix ranks by the first place of its tie.
    tied, reach = np.arange(len(text)), 1
    while len(tied):
        sorting = np.argsort(keys, kind="stable")
        keys, order[tied] = keys[sorting], order[tied[sorting]]
        opens[tied[1:]] = keys[1:] != keys[:-1]
        heads = np.maximum.accumulate(np.where(opens[tied], tied, 0))
        ranks[order[tied]] = heads
        tied = tied[~(opens[tied] & opens[tied + 1])]
        suffixes = order[tied]
        keys = ranks[suffixes] * len(text) + ranks[(suffixes + reach) % len(text)]
        reach *= 2
    return order


class FMIndex:
    """Finds runs of symbols in ``text``: numbers from 1 up, with 0 between parts and at the end.

    Positions are kept for every ``sampling``-th symbol of a part; others are
    reached by stepping back to the nearest one kept.
    """

    def __init__(self, text: np.ndarray, n_symbols: int, sampling: int = 8):
        order = suffix_order(text)
        self.last = text[order - 1]
        self.ranks = WaveletMatrix(self.last, n_symbols)
        counts = np.bincount(text, minlength=n_symbols)
        self.smaller = np.cumsum(counts) - counts
        heads = np.concatenate([[0], np.flatnonzero(text == 0) + 1])
        within = np.arange(len(text)) - heads[np.searchsorted(heads, np.arange(len(text)), side="right") - 1]
        self.sampled = within[order] % sampling == 0
        self.samples = order[self.sampled]
        self.n_sampled = np.cumsum(self.sampled) - self.sampled

    def _back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.smaller[symbols] + self.ranks.rank(symbols, rows)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases (rows of symbols) that occur, with the first and last + 1 suffix that starts with each."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbols = phrases[alive, column]
            low, high = self._back(symbols, low), self._back(symbols, high)
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        return alive, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes of the given ranks start."""
        places = np.zeros(len(rows), np.int64)
        walking, steps = np.arange(len(rows)), 0
        while len(walking):
            done = self.sampled[rows]
            places[walking[done]] = self.samples[self.n_sampled[rows[done]]] + steps
            walking, rows = walking[~done], rows[~done]
            rows = self._back(self.last[rows], rows)
            steps += 1
        return places
