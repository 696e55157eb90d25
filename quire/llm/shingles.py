"""Word shingles of whole texts as 64-bit hashes, and their MinHash signatures.

Everything works on the UTF-8 bytes of one text at a time, so memory is bounded by the
longest text of a batch.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

_WORD_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                      0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                      0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(text: bytes | None) -> np.ndarray:
    """64-bit hashes of the words of a text; A-Z count as a-z. Words are the runs without
    space, tab, line feed, vertical tab, form feed and carriage return."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words. A text with fewer words has its
    whole word sequence as the only shingle; a text without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width_here = min(width, len(words))
    total = np.full(len(words) - width_here + 1, width_here, dtype=np.uint64)
    for i in range(width_here):
        part = words[i:len(words) - width_here + 1 + i]
        total = mix(total + part * _WORD_MIX[i % len(_WORD_MIX)])
    return np.unique(total)


class MinHasher:
    """MinHash signatures: per coordinate, the smallest value of one linear hash of the
    shingles, kept as its upper 32 bits."""

    def __init__(self, coordinates: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(1, 2**63, coordinates, dtype=np.uint64) * 2 + 1
        self.offsets = rng.integers(0, 2**63, coordinates, dtype=np.uint64)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.factors), dtype=np.uint32)
        for i, (a, b) in enumerate(zip(self.factors, self.offsets, strict=True)):
            out[i] = (shingles * a + b).min() >> np.uint64(32)
        return out


def least_matches(coordinates: int, similarity: float, miss: float = 1e-7) -> int:
    """The largest number of agreeing coordinates that a pair of the given similarity falls
    short of with a probability of at most ``miss``."""
    tail, matches = 0.0, 0
    while True:
        tail += (math.comb(coordinates, matches) * similarity**matches
                 * (1 - similarity)**(coordinates - matches))
        if tail > miss or matches >= coordinates:
            return max(1, matches)
        matches += 1
