"""Token ids of short text units, each given to its tokenizer once per worker.

A tokenizer whose tokens never cross certain boundaries gives a text the
tokens of the units between them, one after the other. Words repeat, so
almost all of a corpus is then a lookup by hash.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

#: Units kept by a worker (about 40 MB); a fuller cache starts anew.
CACHED_UNITS = 1 << 20


def ragged(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``first .. first + length - 1`` of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts - (ends - lengths), lengths)


class UnitCache:
    """Looks up the ids of units; ``encode`` turns a list of unit texts into lists of ids.

    Units are told apart by their 64-bit hash.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = CACHED_UNITS):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.firsts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)
        self.ids = np.empty(1 << 16, np.uint32)
        self.used = 0

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, hashes)
        if not len(self.keys):
            return at, np.zeros(len(hashes), bool)
        return at, self.keys[np.minimum(at, len(self.keys) - 1)] == hashes

    def _add(self, hashes: np.ndarray, texts: list[str]) -> None:
        encoded = self.encode(texts)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(lengths.sum()))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.used:self.used + len(flat)] = flat
        firsts = self.used + np.cumsum(lengths) - lengths
        self.used += len(flat)
        order = np.argsort(hashes)
        at = np.searchsorted(self.keys, hashes[order])
        self.keys = np.insert(self.keys, at, hashes[order])
        self.firsts = np.insert(self.firsts, at, firsts[order])
        self.lengths = np.insert(self.lengths, at, lengths[order])

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each unit has."""
        codes, distinct = pd.factorize(hashes)
        _, known = self._find(distinct)
        if not known.all():
            if len(self.keys) + len(distinct) > self.limit:
                self._clear()
                known[:] = False
            seen_at = np.empty(len(distinct), np.int64)
            seen_at[codes[::-1]] = np.arange(len(codes))[::-1]
            view = memoryview(data)
            self._add(distinct[~known], [str(view[starts[i]:ends[i]], "utf-8", "replace")
                                         for i in seen_at[~known].tolist()])
        at, _ = self._find(distinct)
        lengths = self.lengths[at][codes]
        return self.ids[ragged(self.firsts[at][codes], lengths)], lengths
