"""Texts of an Arrow batch as NumPy byte arrays, with vectorised words, lines and hashes.

Work inside a task runs over blocks of a few megabytes, so memory does not grow with
the batch; only a single text longer than a block makes a larger one.  A null text
counts as an empty one everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Texts:
    """Some consecutive texts: their bytes end to end, text i at offsets[i]:offsets[i + 1]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    _sums: np.ndarray | None = field(default=None, repr=False)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(self.first, LOWER[self.data], self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges; equal bytes give equal hashes anywhere."""
        up, down = powers(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and for each text the index of its first word."""
        return self.pieces(~WHITE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends (without the line feed) of all lines, empty ones included."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([breaks, self.offsets[1:]]), kind="stable")
        counts = 1 + np.diff(np.searchsorted(breaks, self.offsets))
        return starts, ends, np.concatenate([[0], np.cumsum(counts)])

    def pieces(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of runs of flagged bytes, and for each text the index of its first run."""
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        begins[cuts] = inside[cuts]
        stops[cuts - 1] = inside[cuts - 1]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, self.offsets)

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """For each text the number of bytes that are flagged."""
        return span_sums(flags, self.offsets)

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def span_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values[bounds[i]:bounds[i + 1]]; empty spans give zero."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    total = np.zeros(len(values) + 1, kind)
    np.cumsum(values, out=total[1:], dtype=kind)
    return np.diff(total[bounds])


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each item the index of the span that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in blocks of about ``limit`` bytes."""
    column = pc.fill_null(column, "")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


class Counter:
    """Counts of 64-bit keys, merged in place and handed out when they exceed ``limit``."""

    def __init__(self, limit: int = 2_000_000):
        self.limit, self.parts, self.held = limit, [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        """Count keys once each, or different ones as often as ``counts`` says."""
        if not len(keys):
            return
        self.parts.append(np.unique(keys, return_counts=True) if counts is None else (keys, counts))
        self.held += len(self.parts[-1][0])
        if self.held > self.limit:
            self._merge()

    def _merge(self) -> None:
        keys = np.concatenate([k for k, _ in self.parts])
        order = np.argsort(keys)
        keys, counts = keys[order], np.concatenate([n for _, n in self.parts])[order]
        firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        self.parts = [(keys[firsts], np.add.reduceat(counts, firsts))]
        self.held = len(firsts)

    def take(self, all_of_them: bool = False) -> tuple[np.ndarray, np.ndarray] | None:
        """The counts so far, if there are many or if asked for; they start anew then."""
        if not self.parts or not (all_of_them or self.held > self.limit // 2):
            return None
        self._merge()
        if not all_of_them and self.held <= self.limit // 2:
            return None
        (part,), self.parts, self.held = self.parts, [], 0
        return part
