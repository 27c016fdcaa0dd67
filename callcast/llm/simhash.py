"""SimHash fingerprints of sliding word windows (Charikar, 2002) and a Hamming distance index over them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from callcast.llm.arrays import lengths_to_offsets, chunk_slices, concat_ranges

# Each of a window's 64 bit counts must fit in one byte.
MAX_WINDOW = 255
BLOCKS, BLOCK_VALUES = 4, 1 << 16
PAIRS_AT_ONCE = 1 << 20


def cumulative_bit_counts(word_hashes: np.ndarray) -> np.ndarray:
    """Return per-bit prefix sums of ``word_hashes`` as 64 one-byte counters packed into eight integers.

    Counters overflow into each other, but the overflow cancels when prefix sums are subtracted to get window counts.
    """
    bit_counts = np.zeros((len(word_hashes) + 1, 8), np.uint64)
    np.cumsum(
        np.unpackbits(word_hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8),
        axis=0,
        out=bit_counts[1:],
    )
    return bit_counts


def fingerprints(bit_counts: np.ndarray, window_size: int) -> np.ndarray:
    """Compute each window's fingerprint from the bits set in a majority of its ``window_size`` word hashes."""
    return np.packbits(bit_counts.view(np.uint8) > window_size // 2).view(np.uint64)


def hamming_radius(retained_fraction: float) -> int:
    """Return the expected Hamming distance, rounded up, when only ``retained_fraction`` of a window's words remain.

    The cosine similarity of the subset and the full window is the square root of that fraction, and each bit flips
    with probability angle / pi.
    """
    return math.ceil(
        64 * math.acos(math.sqrt(min(max(retained_fraction, 0), 1))) / math.pi
    )


def select_covering_fingerprints(
    window_fingerprints: np.ndarray, radius: int
) -> list[int]:
    """Select from consecutive windows' fingerprints so that each is within ``radius`` bits of a selected one."""
    selected, run = [], []
    for fingerprint in dict.fromkeys(window_fingerprints.tolist()):
        if run and all((fingerprint ^ other).bit_count() <= radius for other in run):
            selected[-1] = fingerprint
        elif not run or (fingerprint ^ selected[-1]).bit_count() > radius:
            selected.append(fingerprint)
            run = []
        run.append(fingerprint)
    return selected


class HammingIndex:
    """Finds every stored fingerprint within ``radius`` bits of a query (Norouzi, Punjani and Fleet, 2012).

    Fingerprints are split into four blocks. Two fingerprints within the radius differ by at most ``radius // 4`` bits
    in at least one block, so each is indexed under all values within that distance of each of its blocks.
    """

    def __init__(self, stored: np.ndarray, radius: int):
        self.stored = stored
        self.radius = radius
        self.tables = []
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(BLOCK_VALUES)) <= radius // BLOCKS
        ).astype(np.uint16)
        for block in stored.view(np.uint16).reshape(-1, BLOCKS).T:
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=BLOCK_VALUES)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self.tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), entries)
            )

    def near(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, stored fingerprint) index pairs within the radius. Pairs may repeat."""
        blocks = queries.view(np.uint16).reshape(-1, BLOCKS).T
        for block, (occupied, offsets, entries) in zip(
            blocks, self.tables, strict=True
        ):
            hits = np.flatnonzero(occupied.take(block))
            keys = block[hits].astype(np.intp)
            starts = offsets[keys]
            counts = offsets[keys + 1] - starts
            for chunk in chunk_slices(counts, PAIRS_AT_ONCE):
                query_idx = np.repeat(hits[chunk], counts[chunk])
                entry_idx = entries[concat_ranges(starts[chunk], counts[chunk])]
                within_radius = (
                    np.bitwise_count(queries[query_idx] ^ self.stored[entry_idx])
                    <= self.radius
                )
                if within_radius.any():
                    yield query_idx[within_radius], entry_idx[within_radius]
