"""Texts inside a task: cut into bounded chunks, split into words and hashed, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from callcast.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN,
    RaggedArray,
    lengths_to_offsets,
    chunk_slices,
    mix64,
    concat_ranges,
)

# A row costs this much besides its text, which keeps a chunk of tiny texts to a few thousand rows.
ROW_BYTES = 256

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sanitise_text(text: Column | str) -> Column:
    """A text as valid UTF-8, and empty if it is null."""
    return make_valid_utf8(coalesce(text, lit("")))


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    return chunk_slices(pc.binary_length(texts).to_numpy() + ROW_BYTES, limit)


def _release_memory() -> None:
    """A worker lives on after its task, and would otherwise hold as much as its largest batch ever took."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_column(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    kind: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """A column of type ``kind``, which ``function`` computes from a bounded chunk of texts at a time."""

    def over_chunks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [function(texts[rows]) for rows in text_chunks(texts, chunk_bytes)]
        )
        _release_memory()
        return results

    return arrow_udf(over_chunks, kind)(sanitise_text(text))


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Turn each bounded chunk of ``rows``, which have a ``text``, into the columns that ``function`` returns."""

    def over_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"], chunk_bytes):
                yield pa.record_batch(function(batch[chunk]))
        _release_memory()

    return rows.withColumn("text", sanitise_text("text")).mapInArrow(
        over_chunks, schema
    )


def to_byte_rows(values: pa.Array, ending: bytes = b"") -> RaggedArray:
    """The bytes of each text or binary value, followed by ``ending``."""
    nothing, ending = (pa.scalar(value, pa.large_binary()) for value in (b"", ending))
    joined = pc.binary_join_element_wise(
        values.cast(pa.large_binary()), nothing, ending
    )
    bounds = lengths_to_offsets(pc.binary_length(joined).to_numpy())
    return RaggedArray(
        np.frombuffer(joined.buffers()[2] or b"", np.uint8, bounds[-1]), bounds
    )


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def not_space(data: np.ndarray) -> np.ndarray:
    """Every byte but ASCII white space."""
    return (data != ord(" ")) & ~between(data, "\t", "\r")


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Small letters, digits and everything outside ASCII."""
    return between(data, "a", "z") | between(data, "0", "9") | (data > 127)


@dataclass(frozen=True)
class Words:
    """The words of some texts: a row of 64-bit hashes per text, and each word's size and first eight bytes."""

    hashes: RaggedArray
    sizes: np.ndarray
    heads: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, in_word: Callable[[np.ndarray], np.ndarray] = not_space
    ) -> Words:
        """Lower-case A-Z, and take the longest runs of bytes that are ``in_word``."""
        return cls.of_bytes(to_byte_rows(pc.ascii_lower(texts), b" "), in_word)

    @classmethod
    def of_bytes(
        cls, texts: RaggedArray, in_word: Callable[[np.ndarray], np.ndarray]
    ) -> Words:
        """The words of texts that each end in a space."""
        edges = np.flatnonzero(np.diff(in_word(texts.values), prepend=False))
        starts = edges[::2].copy()
        sizes = edges[1::2] - edges[::2]
        eight_from = np.ndarray(
            len(texts.values), "<u8", np.pad(texts.values, (0, 8)), strides=(1,)
        )
        heads = eight_from[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(heads + sizes.view(np.uint64) * GOLDEN)

        long = np.flatnonzero(sizes > 8)
        further = (sizes[long] - 1) >> 3
        word = np.repeat(long, further)
        offset = 8 * concat_ranges(1, further)
        pieces = (
            eight_from[starts[word] + offset]
            & LOW_BYTE_MASKS[np.minimum(sizes[word] - offset, 8)]
        )
        tails = RaggedArray(
            mix64(mix64(pieces) + offset.view(np.uint64) * GOLDEN),
            lengths_to_offsets(further),
        )
        hashes[long] = mix64(hashes[long] + tails.sums())
        return cls(
            RaggedArray(hashes, np.searchsorted(starts, texts.bounds)), sizes, heads
        )


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """For each word, a hash of the ``width`` words from there on. Zeros stand for words past the end."""
    hashes = words.copy()
    for offset in range(1, width):
        hashes *= GOLDEN
        hashes[:-offset] += words[offset:]
    return mix64(hashes)


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Each text's distinct word shingles, as sorted hashes. A shorter text is one shingle, unless it has no word."""
    words = Words.of(texts).hashes
    starts = lengths_to_offsets(words.lengths + width - 1)
    apart = np.zeros(starts[-1], np.uint64)
    apart[concat_ranges(starts[:-1], words.lengths)] = words.values
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return RaggedArray(
        shingle_hashes(apart, width)[concat_ranges(starts[:-1], counts)],
        lengths_to_offsets(counts),
    ).distinct()
