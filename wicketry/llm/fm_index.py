"""A compressed full-text index over numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Ranks of symbols in a sequence, held as one bit vector for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            padded = np.zeros((len(ones) // 64 + 1) * 64, bool)
            padded[:len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]]).astype(np.int32)
            self.levels.append((bit, words, counts, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def place(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the prefix up to ``ends`` stops among the symbol's own places."""
        for bit, words, counts, zeros in self.levels:
            word = ends >> 6
            ones = counts[word] + np.bitwise_count(words[word] & ((np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)))
            ends = np.where(symbols >> bit & 1, zeros + ones, ends - ones)
        return ends


class FMIndex:
    """Backward search for patterns of up to ``depth`` symbols.

    The suffixes are sorted by at least that many symbols, which is all that
    such patterns can tell apart.  Symbols are integers from 0 on.
    """

    def __init__(self, text: np.ndarray, depth: int):
        names, width = text.astype(np.int64), 1
        while True:
            after = np.zeros(len(names), np.int64)
            if width < depth and len(names) > width:
                after[:-width] = names[width:] + 1
            key = names * (int(names.max(initial=0)) + 2) + after
            self.order = np.argsort(key, kind="stable")
            if width >= depth:
                break
            ordered = key[self.order]
            names = np.empty(len(key), np.int64)
            names[self.order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            width *= 2
        symbols = int(text.max(initial=0)) + 1
        self.tree = WaveletMatrix(text[self.order - 1], max(1, (symbols - 1).bit_length()))
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))[:-1]])
        every = np.arange(symbols)
        self.origin = self.tree.place(every, np.zeros(symbols, np.int64))

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with each symbol and go on as those from ``low`` to ``high``."""
        shift = self.starts[symbols] - self.origin[symbols]
        return shift + self.tree.place(symbols, low), shift + self.tree.place(symbols, high)
