"""An FM-index over word numbers: finds every occurrence of many phrases at once.

The index holds the word before each suffix, in suffix order, as a wavelet tree. Counting a
word in a prefix of that sequence takes one lookup a tree level, and a phrase is found from its
last word back to its first by two counts a word. Where a phrase occurs is read from the
suffix positions kept for every ``SAMPLE``-th word, by stepping back to the nearest of them.
"""

from __future__ import annotations

import numpy as np

#: One suffix position in this many words is kept; the others are found by stepping back.
SAMPLE = 8


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Positions of ``codes`` in the order of the suffixes that start there. Zeros part the
    texts: each differs from all others and they rank by position. The last code must be 0."""
    size = len(codes)
    order = np.argsort(codes, kind="stable")
    ordered = codes[order]
    starts = np.append(True, (ordered[1:] != ordered[:-1]) | (ordered[1:] == 0))
    rank = np.empty(size, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(starts, np.arange(size), 0))
    reach = 1
    while True:  # suffixes that agree in `reach` words are told apart by the next `reach`
        tied = np.flatnonzero(~(starts & np.append(starts[1:], True)))
        if not len(tied):
            return order
        at = order[tied]
        group, follow = rank[at], rank[at + reach]
        by_follow = np.lexsort((follow, group))
        at, group, follow = at[by_follow], group[by_follow], follow[by_follow]
        order[tied] = at
        fresh = np.append(True, (group[1:] != group[:-1]) | (follow[1:] != follow[:-1]))
        starts[tied] = fresh
        rank[at] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
        reach *= 2


class PhraseIndex:
    """Index of ``codes``: word numbers from 1, with a 0 after every text."""

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        order = suffix_order(codes)
        before = codes[order - 1]
        marked = (order % SAMPLE == 0) | (before == 0)  # stepping back ends where a text starts
        self.marks = np.append(0, np.cumsum(marked))
        self.positions = order[marked]
        bits = max(1, int(codes.max()).bit_length())
        self.first = np.append(0, np.cumsum(np.bincount(codes, minlength=1 << bits)))
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (before >> bit & 1).astype(bool)
            self.levels.append((bit, np.append(0, np.cumsum(ones))))
            before = np.concatenate([before[~ones], before[ones]])

    def _down(self, ones_before: np.ndarray, one: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where a position lands on the next level of the wavelet tree."""
        ones = ones_before[at]
        return np.where(one, self.size - ones_before[-1] + ones, at - ones)

    def extend(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Given bounds in the order of suffixes, the bounds once ``words`` stand before them."""
        start = np.zeros_like(at)
        for bit, ones_before in self.levels:
            one = (words >> bit & 1).astype(bool)
            at, start = self._down(ones_before, one, at), self._down(ones_before, one, start)
        return self.first[words] + at - start

    def _step_back(self, rows: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start one word earlier."""
        words, at, start = (np.zeros_like(rows), rows, np.zeros_like(rows))
        for _, ones_before in self.levels:
            one = ones_before[at + 1] > ones_before[at]
            words = 2 * words + one
            at, start = self._down(ones_before, one, at), self._down(ones_before, one, start)
        return self.first[words] + at - start

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        found, pending, steps = np.empty_like(rows), np.arange(len(rows)), 0
        while len(pending):
            marked = self.marks[rows + 1] > self.marks[rows]
            found[pending[marked]] = self.positions[self.marks[rows[marked]]] + steps
            pending, rows, steps = pending[~marked], self._step_back(rows[~marked]), steps + 1
        return found

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position and phrase of every occurrence. A row of ``phrases`` is one phrase, with
        zeros before its first word if it is shorter than the longest."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.size, dtype=np.int64)
        active = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            words = phrases[active, column]
            active, words = active[words > 0], words[words > 0]
            known = words < len(self.first) - 1  # later numbers don't occur here
            high[active[~known]] = low[active[~known]]
            active, words = active[known], words[known]
            low[active] = self.extend(words, low[active])
            high[active] = self.extend(words, high[active])
            active = active[low[active] < high[active]]
        counts = np.where(phrases[:, -1] > 0, np.maximum(high - low, 0), 0)
        phrase = np.repeat(np.arange(len(phrases)), counts)
        inside = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
        return self._locate(low[phrase] + inside), phrase
