"""An FM-index over a sequence of small integers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

#: Every so many positions of the sequence one suffix position is kept.
STEP = 8


def sort_suffixes(runs: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in order, by prefix doubling.

    ``ends`` marks the last symbol of each run. Run ends differ from each other and sort
    first, so comparisons stop there and the passes grow with the longest repeat, not the text.
    """
    n = len(runs)
    rank = np.where(ends, np.cumsum(ends) - 1, runs.astype(np.int64) + int(ends.sum()))
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - width] = rank[width:] + 1
        key = rank * (max(int(rank.max(initial=0)), n) + 2) + after
        order = np.argsort(key)
        ordered = key[order]
        fresh = np.concatenate(([False], ordered[1:] != ordered[:-1])).cumsum()
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        if not n or fresh[-1] == n - 1:
            return order
        width *= 2


class FMIndex:
    """Burrows-Wheeler transform of ``symbols`` in a wavelet matrix, with sampled suffix positions.

    Symbol 0 ends a run and is never part of a pattern; the last symbol must be 0.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        ends = symbols == 0
        suffixes = sort_suffixes(symbols, ends)
        last = symbols[suffixes - 1]
        self.size = len(symbols)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=2))))
        self.depth = max(1, int(symbols.max(initial=0)).bit_length())
        self.ones, self.zeros = [], []
        level = last
        for shift in range(self.depth - 1, -1, -1):
            bit = (level >> shift) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit, dtype=np.int32))))
            self.zeros.append(self.size - int(self.ones[-1][-1]))
            level = np.concatenate((level[bit == 0], level[bit == 1]))
        # A run's first position is always kept: what stands before it belongs to another run.
        kept = (suffixes % STEP == 0) | (last == 0)
        self.kept = kept
        self.kept_before = np.concatenate(([0], np.cumsum(kept, dtype=np.int64)))
        self.positions = suffixes[kept]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands in the first ``row`` rows of the transform."""
        start = np.zeros_like(row)
        for k, ones in enumerate(self.ones):
            bit = (symbol >> (self.depth - 1 - k)) & 1
            row = np.where(bit, self.zeros[k] + ones[row], row - ones[row])
            start = np.where(bit, self.zeros[k] + ones[start], start - ones[start])
        return row - start

    def symbol(self, row: np.ndarray) -> np.ndarray:
        """The symbol of the transform in each row."""
        value = np.zeros_like(row)
        for k, ones in enumerate(self.ones):
            bit = ones[row + 1] - ones[row]
            value = 2 * value + bit
            row = np.where(bit, self.zeros[k] + ones[row], row - ones[row])
        return value

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-last row whose suffix starts with each pattern (one per row of ``patterns``)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size, np.int64)
        known = (patterns < len(self.first) - 1).all(axis=1)
        high[~known] = 0
        for column in range(patterns.shape[1] - 1, -1, -1):
            alive = np.flatnonzero(low < high)
            symbol = patterns[alive, column].astype(np.int64)
            low[alive], high[alive] = self.first[symbol] + self.rank(symbol, low[alive]), self.first[symbol] + self.rank(symbol, high[alive])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position of each row's suffix: step back through the text to a sampled one."""
        rows, found, steps = rows.copy(), np.zeros(len(rows), np.int64), 0
        open_rows = np.arange(len(rows))
        while len(open_rows):
            at = rows[open_rows]
            done = self.kept[at]
            found[open_rows[done]] = self.positions[self.kept_before[at[done]]] + steps
            open_rows = open_rows[~done]
            at = at[~done]
            symbol = self.symbol(at)
            rows[open_rows] = self.first[symbol] + self.rank(symbol, at)
            steps += 1
        return found
