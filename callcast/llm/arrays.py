"""NumPy building blocks for the work inside a task: hashing, and many short arrays held as one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

CHUNK_BYTES = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one, into unsigned ones."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every pair, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def chunk_slices(costs: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut rows into consecutive runs that cost at most ``limit``. A costlier row is a run of its own."""
    bounds, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> RaggedArray:
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return self.bounds[1:] - self.bounds[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows(self, start: int, stop: int) -> RaggedArray:
        bounds = self.bounds[start : stop + 1]
        return RaggedArray(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def take(self, rows: np.ndarray) -> RaggedArray:
        lengths = self.lengths[rows]
        return RaggedArray(
            self.values[concat_ranges(self.bounds[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def heads(self, count: int) -> RaggedArray:
        """The first ``count`` values of each row."""
        lengths = np.minimum(self.lengths, count)
        return RaggedArray(
            self.values[concat_ranges(self.bounds[:-1], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, keep: np.ndarray) -> RaggedArray:
        places = np.flatnonzero(keep)
        return RaggedArray(self.values[places], np.searchsorted(places, self.bounds))

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Each row's distinct values, in rising order, and how often each occurs in it."""
        values = self.values.copy()
        for start, stop in zip(
            self.bounds[:-1].tolist(), self.bounds[1:].tolist(), strict=True
        ):
            values[start:stop].sort()
        first = run_starts(values)
        first[self.bounds[:-1][self.lengths > 0]] = True
        places = np.flatnonzero(first)
        return RaggedArray(
            values[places], np.searchsorted(places, self.bounds)
        ), np.diff(places, append=len(values))

    def distinct(self) -> RaggedArray:
        return self.counted()[0]

    def sums(self) -> np.ndarray:
        """Each row's sum, which for truth values is a count."""
        if self.values.dtype == bool:
            return np.diff(np.searchsorted(np.flatnonzero(self.values), self.bounds))
        filled = self.lengths > 0
        sums = np.zeros(len(self), self.values.dtype)
        sums[filled] = np.add.reduceat(self.values, self.bounds[:-1][filled])
        return sums
