"""Train a causal self-attention language model on a corpus and use it to score every token of every text.

The corpus is tokenized once and persisted to the shared directory. Training runs one epoch, split into a few rounds of
parameter averaging: each task trains a replica of the network on its partition of the round's documents, and Spark
averages the replicas. A full-vocabulary softmax would cost far more than the attention, so the network predicts token
classes instead. Class assignments and within-class token probabilities come from counts over the training documents.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from callcast.llm.arrays import (
    CHUNK_BYTES,
    RaggedArray,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
)
from callcast.llm.attention import Architecture, Network
from callcast.llm.rows import uniform
from callcast.llm.text import ROW_BYTES, to_byte_rows, text_column
from callcast.llm.token_classes import context_classes, frequency_classes
from callcast.runtime import stored

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# BPE merges never cross word boundaries. Very long words are split because merging takes superlinear time.
_PRETOKENIZE_PATTERN = r" ?[^ ]{1,100}"

WINDOWS_PER_BATCH = 64
# (cumulative fraction of training documents, initial learning rate) for each round.
TRAINING_ROUNDS = ((0.1, 0.06), (0.4, 0.04), (1.0, 0.025))


class BpeTokenizer:
    """A BPE tokenizer loaded from a file of base64 tokens and their ranks, by default in ``TOKENIZER_DIR``."""

    def __init__(self, path: str | None = None):
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
            .read_bytes()
            .splitlines()
        )
        self.ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.end = max(self.ranks.values()) + 1
        self.id_type = np.min_scalar_type(self.end)

    def encode(self, text: Column | str) -> Column:
        """Encode text as packed token ids ending in EOS. Each word is ASCII-lowercased and prefixed with a space."""
        encoding = tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        id_type = self.id_type
        eos_bytes = np.array(self.end, self.id_type).tobytes()
        is_word_start = np.isin(
            np.arange(self.end),
            [rank for token, rank in self.ranks.items() if token[:1] == b" "],
        )

        def encode_chunk(texts: pa.Array) -> pa.Array:
            # Encode each distinct word once per chunk. Leading and trailing whitespace produce empty words.
            words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
            dict_array = words.flatten().dictionary_encode()
            dict_text = pc.binary_join(
                pa.ListArray.from_arrays(
                    [0, len(dict_array.dictionary)], dict_array.dictionary
                ),
                " ",
            )
            ids = encoding.encode_to_numpy(
                f" {dict_text[0].as_py()}", disallowed_special=()
            ).astype(id_type)
            starts = (
                np.append(np.flatnonzero(is_word_start[ids]), len(ids))
                * id_type.itemsize
            )
            offsets = starts[
                lengths_to_offsets(
                    pc.binary_length(dict_array.dictionary).to_numpy() > 0
                )
            ].astype(np.int32)
            packed = pa.Array.from_buffers(
                pa.binary(),
                len(offsets) - 1,
                [None, *map(pa.py_buffer, (offsets, ids))],
            )
            joined = pc.binary_join(
                pa.ListArray.from_arrays(
                    words.offsets, packed.take(dict_array.indices)
                ),
                b"",
            )
            return pc.binary_join_element_wise(joined, eos_bytes, b"")

        return text_column(encode_chunk, text, "binary", 16 * CHUNK_BYTES)


def store_encoded(
    docs: DataFrame, tokenizer: BpeTokenizer, text_col: str = "text"
) -> DataFrame:
    """Replace the text column with packed token ids in ``subwords`` and persist the result for later passes."""
    return stored(
        docs.withColumn("subwords", tokenizer.encode(text_col)).drop(text_col)
    )


def _unpack_token_ids(packed: pa.Array, id_type: np.dtype) -> Iterator[RaggedArray]:
    """Yield the token ids of packed texts in chunks of bounded size."""
    for chunk in chunk_slices(pc.binary_length(packed).to_numpy() + ROW_BYTES):
        byte_rows = to_byte_rows(packed[chunk])
        yield RaggedArray(
            byte_rows.values.view(id_type), byte_rows.bounds // id_type.itemsize
        )


def overlapping_windows(
    texts: RaggedArray, architecture: Architecture, end: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return sliding windows of ids, each with one extra target id, and their scored token counts, grouped by text.

    Windows advance by the stride, so every token is scored once, with at least ``overlap + 1`` tokens of context.
    Each text is padded on both sides with the EOS token ``end``, so no window spans two texts.
    """
    stride = architecture.stride
    left_pad = architecture.overlap + 1
    n_windows = -(-texts.lengths // stride)
    starts = lengths_to_offsets(left_pad + stride * n_windows)
    padded = np.full(starts[-1], end, texts.values.dtype)
    padded[concat_ranges(starts[:-1] + left_pad, texts.lengths)] = texts.values
    offsets = stride * concat_ranges(0, n_windows)
    windows = np.lib.stride_tricks.sliding_window_view(padded, architecture.window + 1)
    n_targets = np.minimum(np.repeat(texts.lengths, n_windows) - offsets, stride)
    return windows[np.repeat(starts[:-1], n_windows) + offsets], RaggedArray(
        n_targets, lengths_to_offsets(n_windows)
    )


@dataclass(frozen=True)
class LanguageModel:
    """Network parameters plus each token id's embedding row, class and within-class log probability."""

    architecture: Architecture
    parameters: np.ndarray
    id_type: np.dtype
    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    def _batches(
        self, windows: np.ndarray, n_targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield mini-batches of network inputs, target ids and a mask that excludes padding."""
        positions = np.arange(self.architecture.stride)
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch = windows[start : start + WINDOWS_PER_BATCH].astype(np.intp)
            mask = positions < n_targets[start : start + WINDOWS_PER_BATCH, None]
            yield self.rows.take(batch[:, :-1]), batch[
                :, -len(positions) :
            ].copy(), mask

    def _windows(self, packed: pa.Array) -> Iterator[tuple[np.ndarray, RaggedArray]]:
        for texts in _unpack_token_ids(packed, self.id_type):
            yield overlapping_windows(texts, self.architecture, len(self.rows) - 1)

    def score(self, subwords: Column | str) -> Column:
        """Return the log10 probability of each encoded text. A null or empty text is scored as a single EOS token."""

        def score_batch(packed: pa.Array) -> pa.Array:
            network = Network(self.architecture, self.parameters)
            text_scores = []
            for windows, n_targets in self._windows(packed):
                window_scores = []
                for inputs, ids, mask in self._batches(windows, n_targets.values):
                    log_probs = network.log_probabilities(
                        inputs, self.classes.take(ids)
                    ) + self.log_shares.take(ids)
                    window_scores.append((log_probs * mask).sum(axis=1))
                text_scores.append(
                    RaggedArray(np.concatenate(window_scores), n_targets.bounds).sums()
                )
            return pa.array(np.concatenate(text_scores) / math.log(10))

        return arrow_udf(score_batch, "double")(subwords)

    def trained_on(self, encoded_df: DataFrame, learning_rate: float) -> LanguageModel:
        """Train one replica per partition for a single pass and return their average, weighted by token count."""

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            network = Network(self.architecture, self.parameters)
            rng = np.random.default_rng(0)
            n_tokens = 0
            for batch in batches:
                for windows, n_targets in self._windows(batch["subwords"]):
                    order = rng.permutation(len(windows))
                    n_tokens = n_tokens + n_targets.values.sum()
                    for inputs, ids, mask in self._batches(
                        windows[order], n_targets.values[order]
                    ):
                        network.backward(inputs, self.classes.take(ids), mask)
                        network.step(learning_rate)
            if n_tokens:
                idx = np.arange(len(self.parameters))
                yield pa.record_batch(
                    {
                        "at": idx,
                        "value": network.parameters,
                        "tokens": np.full_like(idx, n_tokens),
                    }
                )

        replicas_df = encoded_df.select("subwords").mapInArrow(
            train_partition, "at long, value float, tokens long"
        )
        weighted_mean = F.sum(col("value").cast("double") * col("tokens")) / F.sum(
            "tokens"
        )
        mean_params = (
            replicas_df.groupBy("at")
            .agg(weighted_mean.cast("float").alias("value"))
            .toArrow()
            .sort_by("at")
        )
        return (
            replace(self, parameters=mean_params["value"].to_numpy())
            if len(mean_params)
            else self
        )


def _count_events(
    encoded_df: DataFrame,
    id_type: np.dtype,
    event_fn: Callable[[RaggedArray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Count how often ``event_fn`` returns each event id in ``[0, size)`` across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for texts in _unpack_token_ids(batch["subwords"], id_type):
                counts += np.bincount(event_fn(texts), minlength=size)
        yield pa.record_batch(
            {"event": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = encoded_df.select("subwords").mapInArrow(
        count_partition, "event long, count long"
    )
    totals = partial_counts_df.groupBy("event").sum("count").toArrow()
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), size)


def _count_bigrams(
    encoded_df: DataFrame, id_type: np.dtype, embedding_rows: np.ndarray, size: int
) -> np.ndarray:
    """Return a ``size`` x ``size`` matrix of bigram counts, indexed by (current, previous) embedding row."""

    def encode_bigrams(texts: RaggedArray) -> np.ndarray:
        # Every text ends with EOS, so rolling correctly makes EOS the predecessor of each text's first token.
        token_rows = embedding_rows.take(texts.values)
        return token_rows * size + np.roll(token_rows, 1)

    return _count_events(encoded_df, id_type, encode_bigrams, size * size).reshape(
        size, size
    )


def fit_language_model(
    encoded_df: DataFrame,
    tokenizer: BpeTokenizer,
    architecture: Architecture = Architecture(),
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on every token of ``encoded_df``, the output of ``store_encoded``. Rows are not deduplicated.

    Smoothing gives every token id a nonzero probability, and empty input yields a uniform model. The parameters
    depend on the seed and the input partitioning, but are unaffected by task retries.
    """
    counts = (
        _count_events(
            encoded_df, tokenizer.id_type, lambda texts: texts.values, tokenizer.end + 1
        )
        + 0.01
    )
    by_frequency = np.argsort(-counts, kind="stable")
    # Frequent tokens get their own embedding row, while rare tokens share rows.
    embedding_rows = frequency_classes(counts[by_frequency], architecture.inputs)[
        np.argsort(by_frequency)
    ]
    bigram_counts = _count_bigrams(
        encoded_df, tokenizer.id_type, embedding_rows, architecture.inputs
    )
    row_counts = np.bincount(embedding_rows, counts, architecture.inputs)
    classes = context_classes(
        bigram_counts, frequency_classes(row_counts, architecture.classes)
    )[embedding_rows]
    class_counts = np.bincount(classes, counts)
    model = LanguageModel(
        architecture,
        architecture.initial(class_counts / counts.sum(), seed),
        tokenizer.id_type,
        embedding_rows,
        classes,
        np.log(counts / class_counts[classes]),
    )
    split_key, start = uniform(seed, "subwords"), 0.0
    for stop, learning_rate in TRAINING_ROUNDS:
        model = model.trained_on(
            encoded_df.where((split_key >= start) & (split_key < stop)), learning_rate
        )
        start = stop
    return model
