"""Benchmark decontamination: detect benchmark items that have leaked into documents.

Each text is scanned word by word with sliding windows of a few sizes. When a window's SimHash is within a Hamming
radius of an item's fingerprint, the surrounding passages are verified exactly against the item's weighted shingles.

There are no false negatives. An item's windows are no longer than the run of words that any leak must leave intact,
and its fingerprints are chosen so that each of its windows is within the radius of at least one.

The corpus is never shuffled: the benchmark index is shipped to the tasks instead. A benchmark too large for one index
is sharded by size, and each shard requires one scan of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from callcast.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    chunk_slices,
    mix64,
    concat_ranges,
    run_starts,
)
from callcast.llm.rows import KEY, key_schema, to_keyed_rows, unpack_rows
from callcast.llm.simhash import (
    MAX_WINDOW,
    PAIRS_AT_ONCE,
    HammingIndex,
    select_covering_fingerprints,
    fingerprints,
    hamming_radius,
    cumulative_bit_counts,
)
from callcast.llm.text import (
    ROW_BYTES,
    Words,
    alphanumeric,
    map_texts,
    sanitise_text,
    shingle_hashes,
)
from callcast.operators.joins import broadcast_if_small, null_safe_join
from callcast.runtime import checkpoint

WORDS_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class LeakSearchConfig:
    """Matching criteria and index settings for leak detection.

    Similarity is weighted containment: the fraction of an item's distinct shingles that a passage contains, each
    weighted by the byte length of its words, since long words are more informative. A passage has at most as many
    words as the item. Every item with a passage that reaches ``threshold`` is found, whether verbatim, truncated or
    edited.

    A window is a candidate if its 64-bit SimHash is within Hamming distance ``radius`` of a fingerprint. By default
    the radius is derived from the threshold, e.g. 10 for 0.8.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    index_bytes: int = 4 << 20
    radius: int | None = None


def _min_intact_words(
    words: np.ndarray, weights: np.ndarray, search: LeakSearchConfig
) -> int:
    """Return how many consecutive ``words`` of an item any leak must contain, given its distinct shingles' weights.

    A leak needs a minimum number of matching shingles, which leaves limited slack for others. Each break between two
    matching runs uses some of that slack, though less if the item has repeated words on which the runs can overlap.
    """
    width = search.shingle_words
    min_shingles = 1 + np.count_nonzero(
        np.sort(weights)[:0:-1].cumsum() / weights.sum() < search.threshold
    )
    slack = len(words) - width + 1 - min_shingles
    for size in range(1, width):
        ngrams = shingle_hashes(words, size)[: len(words) - size + 1]
        if len(np.unique(ngrams)) == len(ngrams):
            return math.ceil(min_shingles / (slack // (width - size) + 1)) + width - 1
    return width


def _window_size(n_words: int, least: int) -> int:
    """Round ``n_words`` down to one of a few sizes, starting at ``least``, to limit the sliding window passes."""
    size = least
    while (next_size := math.ceil(1.2 * size) | 1) <= min(n_words, MAX_WINDOW):
        size = next_size
    return size


class ItemIndex:
    """An index of the fingerprints and weighted shingles of a set of benchmark items."""

    def __init__(self, texts: pa.Array, search: LeakSearchConfig):
        words = Words.of(texts, alphanumeric)
        width = search.shingle_words
        self.search = search
        self.lengths = words.hashes.lengths
        starts = words.hashes.bounds[:-1]

        counts = np.maximum(self.lengths - width + 1, 0)
        item_idx = np.repeat(np.arange(len(texts)), counts)
        positions = concat_ranges(starts, counts)
        shingles = shingle_hashes(words.hashes.values, width)
        first_idx = np.sort(
            np.unique(shingles[positions] ^ mix64(item_idx), return_index=True)[1]
        )
        # Each entry is a distinct (item, shingle) pair. An item's entries are contiguous.
        self.items = item_idx[first_idx]
        positions = positions[first_idx]
        byte_offsets = lengths_to_offsets(words.sizes)
        self.shingles = shingles[positions]
        self.weights = byte_offsets[positions + width] - byte_offsets[positions]
        self.item_weights = self._by_item(self.weights)

        self.windows = list(self._index_windows(words.hashes))

    def _index_windows(
        self, words: RaggedArray
    ) -> Iterator[tuple[int, HammingIndex, np.ndarray]]:
        """Yield each window size in use, with its fingerprint index and the item for each fingerprint."""
        radius = (
            hamming_radius(self.search.threshold)
            if self.search.radius is None
            else self.search.radius
        )
        weights = RaggedArray(
            self.weights, np.searchsorted(self.items, np.arange(len(words) + 1))
        )
        by_size = {}
        for item_idx in np.flatnonzero(weights.lengths).tolist():
            item_words, shingle_weights = (
                values.rows(item_idx, item_idx + 1).values
                for values in (words, weights)
            )
            size = _window_size(
                _min_intact_words(item_words, shingle_weights, self.search),
                self.search.shingle_words,
            )
            bit_counts = cumulative_bit_counts(item_words)
            selected = select_covering_fingerprints(
                fingerprints(bit_counts[size:] - bit_counts[:-size], size), radius
            )
            simhashes, items = by_size.setdefault(size, ([], []))
            simhashes += selected
            items += [item_idx] * len(selected)
        for size, (simhashes, items) in by_size.items():
            yield size, HammingIndex(np.array(simhashes, np.uint64), radius), np.array(
                items
            )

    def _by_item(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.items, values, len(self.lengths)).astype(np.int64)

    def _near_windows(
        self, words: RaggedArray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (window size, start positions, items) batches for windows within the radius of a fingerprint."""
        for start in range(0, len(words.values), WORDS_AT_ONCE):
            bit_counts = cumulative_bit_counts(
                words.values[start : start + WORDS_AT_ONCE + MAX_WINDOW]
            )
            for size, index, items in self.windows:
                for positions, entry_idx in index.near(
                    fingerprints(bit_counts[size:] - bit_counts[:-size], size)[
                        :WORDS_AT_ONCE
                    ]
                ):
                    yield size, start + positions, items[entry_idx]

    def _candidates(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle start positions in passages around candidate windows, and a mask of candidate items."""
        width = self.search.shingle_words
        all_positions = np.arange(len(words.values))
        stops = np.zeros_like(all_positions)
        is_candidate = np.zeros(len(self.lengths), bool)
        for size, positions, item_idx in self._near_windows(words):
            text_idx = np.searchsorted(words.bounds, positions, "right") - 1
            start = np.maximum(
                positions + size - self.lengths[item_idx], words.bounds[text_idx]
            )
            np.maximum.at(
                stops,
                start,
                np.minimum(
                    positions + self.lengths[item_idx], words.bounds[text_idx + 1]
                ),
            )
            is_candidate[item_idx] = True
        return (
            np.flatnonzero(all_positions + width <= np.maximum.accumulate(stops)),
            is_candidate,
        )

    def _matches(self, words: RaggedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted (entry indices, word positions) of shingle matches, in bounded batches of whole items."""
        positions, is_candidate = self._candidates(words)
        shingles = shingle_hashes(words.values, self.search.shingle_words)
        positions = positions[np.argsort(shingles[positions], kind="stable")]
        starts, stops = (
            np.searchsorted(shingles[positions], self.shingles, side)
            for side in ("left", "right")
        )
        # Prune by the weight matched across all texts, an upper bound for any passage, to keep shared phrases cheap.
        matched_weight = self._by_item(self.weights * (stops > starts)) * is_candidate
        counts = (stops - starts) * (
            matched_weight[self.items] / self.item_weights[self.items]
            >= self.search.threshold
        )
        for item_slice in chunk_slices(self._by_item(counts), PAIRS_AT_ONCE):
            entry_idx = np.arange(
                *np.searchsorted(self.items, [item_slice.start, item_slice.stop])
            )
            yield np.repeat(entry_idx, counts[entry_idx]), positions[
                concat_ranges(starts[entry_idx], counts[entry_idx])
            ]

    def _passages(
        self, words: RaggedArray, entry_idx: np.ndarray, at: np.ndarray
    ) -> np.ndarray:
        """Score the passage ending at each match. Return five rows: text, item, negated matched weight, start, stop."""
        width = self.search.shingle_words
        item_idx = self.items[entry_idx]
        text_idx = np.searchsorted(words.bounds, at, "right") - 1
        # A match expires when the passage slides past it, its text ends, or the same entry matches again.
        expires_at = np.minimum(
            at + self.lengths[item_idx] - width + 1, words.bounds[text_idx + 1]
        )
        repeat_idx = np.flatnonzero(~run_starts(entry_idx))
        expires_at[repeat_idx - 1] = np.minimum(
            expires_at[repeat_idx - 1], at[repeat_idx]
        )

        def cumulative_weight(positions: np.ndarray) -> np.ndarray:
            keys = item_idx << 32 | positions
            order = np.argsort(keys)
            return lengths_to_offsets(self.weights[entry_idx[order]])[
                np.searchsorted(keys[order], item_idx << 32 | at, "right")
            ]

        start = np.maximum(at + width - self.lengths[item_idx], words.bounds[text_idx])
        return np.stack(
            [
                text_idx,
                item_idx,
                cumulative_weight(expires_at) - cumulative_weight(at),
                start,
                at + width,
            ]
        )

    def leaks(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the most similar passage for each matching (text, item) pair. Ties go to the earliest passage."""
        words = Words.of(texts, alphanumeric).hashes
        best = np.empty((5, 0), np.int64)
        for entry_idx, positions in self._matches(words):
            passages = self._passages(words, entry_idx, positions)
            meets_threshold = (
                -passages[2] / self.item_weights[passages[1]] >= self.search.threshold
            )
            best = np.hstack([best, passages[:, meets_threshold]])
            best = best[:, np.lexsort(best[::-1])]
            best = best[:, run_starts(best[0], best[1])]
        text_idx, item_idx, neg_matched_weight, start, stop = best
        return {
            "text": text_idx,
            "item": item_idx,
            "first_word": start - words.bounds[text_idx],
            "last_word": stop - 1 - words.bounds[text_idx],
            "similarity": -neg_matched_weight / self.item_weights[item_idx],
        }


def _scan(docs: DataFrame, items: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Scan ``docs`` for leaks of ``items``, which must be small enough to collect to the driver."""
    table = items.toArrow()
    item_ids = table["item_id"].combine_chunks()
    index = ItemIndex(table["text"].combine_chunks(), search)

    def find_batch_leaks(batch: pa.RecordBatch) -> dict:
        leaks = index.leaks(batch["text"])
        text_idx = leaks.pop("text")
        item_idx = leaks.pop("item")
        return {
            **{name: batch[name].take(text_idx) for name in KEY},
            "item_id": item_ids.take(item_idx),
            **leaks,
        }

    item_id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"{key_schema(docs)}, item_id {item_id_type}, first_word long, last_word long, similarity double"
    return checkpoint(map_texts(docs.select(*KEY, "text"), find_batch_leaks, schema))


def _scan_shards(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    items = checkpoint(
        benchmark.select("item_id", sanitise_text("text").alias("text")).distinct()
    )
    total_bytes = items.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    n_shards = math.ceil(total_bytes / search.index_bytes)
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    return reduce(
        DataFrame.union,
        [_scan(docs, items.where(shard_id == i), search) for i in range(n_shards)],
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return each row's ID and ``leaks``, an array of the ``benchmark`` (item_id, text) items found in its text.

    Each leak has the ``similarity``, the ``item_id``, and the zero-based ``first_word`` and ``last_word`` of the best
    passage. Leaks are sorted by similarity, then item ID, both descending. Words are runs of letters and digits with
    A-Z lower-cased, so matching ignores punctuation and formatting. Items shorter than one shingle, null or empty
    texts, and an empty benchmark produce no matches. Duplicate items count once.
    """
    keyed_docs = to_keyed_rows(docs, id_col, text_col)
    leak = struct("similarity", "item_id", "first_word", "last_word")
    doc_leaks = (
        _scan_shards(keyed_docs, benchmark, search)
        .groupBy(*KEY)
        .agg(sort_array(collect_set(leak), False).alias("leaks"))
    )
    joined = null_safe_join(keyed_docs.select(*KEY), doc_leaks, KEY, "left")
    return joined.select(
        col("id").alias(id_col), coalesce("leaks", array()).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop rows flagged by ``find_leaks``. Clean rows, including null, empty and duplicate ones, are kept unchanged."""
    keyed_docs = to_keyed_rows(docs, id_col, text_col)
    contaminated_keys = broadcast_if_small(
        _scan_shards(keyed_docs, benchmark, search).select(*KEY).distinct()
    )
    return unpack_rows(
        null_safe_join(keyed_docs.drop("text"), contaminated_keys, KEY, "left_anti")
    )
