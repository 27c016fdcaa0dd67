"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) and exact Jaccard verification for sets of word shingles.

Sets that meet a Jaccard threshold are similar in size and differ in a bounded number of shingles. Set sizes are
grouped into bands, and two sets are matched in the band of the smaller one. For each band, the shingle space is
hash-partitioned into *parts*, and each part into a few *cells*. A signature hashes a set's shingles in all but one
cell of a part. Changing every signature of a part takes differences in two cells, and there are too many parts for
the allowed differences to change them all.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from callcast.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    run_starts,
)
from callcast.llm.text import shingle_sets

# Parts per allowed difference. 0.5 would suffice; the extra parts let a set drop its sparsest signatures.
PARTS_PER_DIFFERENCE = 0.65
MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class PartEnum:
    """Jaccard similarity over text shingle sets. Every pair at or above ``threshold`` shares a signature."""

    threshold: Fraction = Fraction(4, 5)
    shingle_words: int = 5
    cells: int = 3
    crowd: int = 2
    n_landmarks: int = 16
    stray_share: float = 0.5

    @property
    def least_overlap(self) -> Fraction:
        return self.threshold

    def decode(self, payloads: pa.Array) -> RaggedArray:
        return shingle_sets(payloads, self.shingle_words)

    def landmarks(self, items: RaggedArray, count: int) -> RaggedArray:
        return items.heads(count)

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set index, band upper bound and maximum differences for each set's one or two size bands."""
        numer, denom = self.threshold.as_integer_ratio()
        band_limits = [0]
        while band_limits[-1] < sizes.max(initial=0):
            band_limits.append((band_limits[-1] + 1) * denom // numer)
        min_match_size = -(-sizes * numer // denom)
        band_max = np.array(band_limits)[
            np.searchsorted(
                band_limits, np.stack([min_match_size, sizes], axis=1).ravel()
            )
        ]
        set_idx = np.repeat(np.arange(len(sizes)), 2)
        is_first = run_starts(set_idx, band_max)
        set_idx = set_idx[is_first]
        band_max = band_max[is_first]
        size = sizes[set_idx]
        max_match_size = np.where(size <= band_max, size * denom // numer, band_max)
        return (
            set_idx,
            band_max,
            (size + max_match_size) * (denom - numer) // (denom + numer),
        )

    def signatures(self, items: RaggedArray) -> RaggedArray:
        """Compute the signatures of each set. Sets must be non-empty."""
        numer, denom = self.threshold.as_integer_ratio()
        set_idx, band_max, max_diffs = self._bands(items.lengths)
        n_parts = (PARTS_PER_DIFFERENCE * (band_max * (denom - numer) // numer)).astype(
            np.int64
        ) + 3
        n_cells = n_parts * self.cells
        shingles = items.take(set_idx)
        cell_offsets = lengths_to_offsets(n_cells)
        band_idx = shingles.owners
        cell_idx = cell_offsets[band_idx] + (
            (shingles.values.view(np.int64) & 0xFFFFFFFF) * n_cells[band_idx] >> 32
        )

        hash_sums = np.zeros(cell_offsets[-1], np.uint64)
        np.add.at(hash_sums, cell_idx, shingles.values)
        hash_sums, sizes = self._all_but_one(hash_sums), self._all_but_one(
            np.bincount(cell_idx, minlength=len(hash_sums))
        )
        hashes = mix64(
            hash_sums.ravel() + mix64(concat_ranges(band_max << 32, n_cells))
        )
        is_selective = sizes.ravel() >= np.repeat(
            self._least_size(sizes, n_parts, max_diffs), n_cells
        )
        return RaggedArray(
            hashes, cell_offsets[np.searchsorted(set_idx, np.arange(len(items) + 1))]
        ).where(is_selective)

    def _all_but_one(self, per_cell: np.ndarray) -> np.ndarray:
        per_part = per_cell.reshape(-1, self.cells)
        return per_part.sum(axis=1, keepdims=True) - per_part

    @staticmethod
    def _least_size(
        sizes: np.ndarray, n_parts: np.ndarray, max_diffs: np.ndarray
    ) -> np.ndarray:
        """Return the minimum shingle count for a set's signatures. Sparser signatures would match unrelated sets.

        Preventing a part from matching takes two differences if all its signatures are kept, and one if only some
        are. The minimum is raised as long as doing so for all parts takes more than ``max_diffs`` differences. Of two
        similar sets, the one with the higher minimum therefore shares a signature that satisfies both minimums.
        """
        cutoffs = np.stack([sizes.min(axis=1), sizes.max(axis=1)], axis=1).ravel()
        band_idx = np.repeat(np.arange(len(n_parts)), 2 * n_parts)
        return (
            np.sort(band_idx << 32 | cutoffs)[np.cumsum(2 * n_parts) - 1 - max_diffs]
            & 0xFFFFFFFF
        )

    def linked(self, left: RaggedArray, right: RaggedArray) -> np.ndarray:
        numer, denom = self.threshold.as_integer_ratio()
        overlap = _intersection_sizes(left, right)
        return denom * overlap >= numer * (
            left.lengths[:, None] + right.lengths - overlap
        )

    def centre(self, items: RaggedArray) -> np.ndarray:
        """Return the shingles that occur in more than half of the sets."""
        shingles, counts = np.unique(items.values, return_counts=True)
        return shingles[2 * counts > len(items)]

    def central(self, items: RaggedArray, centre: np.ndarray) -> np.ndarray:
        """Return a mask of sets within half the distance threshold of ``centre``. Jaccard distance is a metric."""
        numer, denom = ((1 + self.threshold) / 2).as_integer_ratio()
        overlap = RaggedArray(np.isin(items.values, centre), items.bounds).sums()
        return denom * overlap >= numer * (items.lengths + len(centre) - overlap)


def _intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute the intersection size of every left and right set by multiplying their incidence matrices in chunks."""
    distinct, inverse = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    on_side = np.zeros((2, len(distinct)), bool)
    on_side[0, inverse[: len(left.values)]] = on_side[
        1, inverse[len(left.values) :]
    ] = True
    on_both = on_side.all(axis=0)
    row_idx = np.concatenate([left.owners, len(left) + right.owners])[on_both[inverse]]
    col_idx = (np.cumsum(on_both) - 1)[inverse[on_both[inverse]]]

    n_rows = len(left) + len(right)
    n_cols = int(on_both.sum())
    sizes = np.zeros((len(left), len(right)), np.int64)
    chunk_width = max(1, MATRIX_CELLS // n_rows)
    for start in range(0, n_cols, chunk_width):
        in_chunk = (col_idx >= start) & (col_idx < start + chunk_width)
        incidence = np.zeros((n_rows, min(chunk_width, n_cols - start)), np.float32)
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes
