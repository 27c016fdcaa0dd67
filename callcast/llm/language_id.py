"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Spark computes document frequencies over all labelled texts. The weights are then fitted on a bounded, balanced
sample with follow-the-regularised-leader (FTRL; McMahan et al., 2013), whose L1 penalty leaves most of them at zero.
A fifth of the sample is held out to calibrate the probabilities by temperature scaling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays, struct

from callcast.llm.arrays import RaggedArray, lengths_to_offsets, run_starts
from callcast.llm.rows import uniform
from callcast.llm.text import between, to_byte_rows, map_texts, text_column
from callcast.runtime import checkpoint

UNDETERMINED = "und"
FEATURE_BITS, LONGEST_GRAM = 18, 3
NUM_FEATURES = 1 << FEATURE_BITS
# 32-bit Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: learning rate ``alpha``, smoothing term ``beta``, elastic-net penalties and epochs."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3


def count_ngrams(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct hashed n-grams and their counts.

    Texts are lowercased, and each run of ASCII digits, punctuation and whitespace is collapsed to a single space.
    """
    lowercased = pc.utf8_lower(texts)
    code_points = np.frombuffer(
        to_byte_rows(lowercased, b" ").values.tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    is_letter = between(code_points, "a", "z") | (code_points > 127)
    chars = RaggedArray(
        code_points * is_letter + 1,
        lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1),
    )
    chars = chars.where(is_letter | np.roll(is_letter, 1))

    ngrams = np.empty((len(chars.values), LONGEST_GRAM), np.uint32)
    hashes = np.zeros_like(chars.values)
    for offset in range(LONGEST_GRAM):
        hashes = (
            (hashes ^ (hashes >> 15)) + np.roll(chars.values, -offset)
        ) * _HASH_MULTIPLIER
        ngrams[:, offset] = hashes >> (32 - FEATURE_BITS)
    for offset in range(1, LONGEST_GRAM):
        ngrams[chars.bounds[1:][chars.lengths >= offset] - offset, offset:] = (
            NUM_FEATURES
        )
    keys = np.repeat(
        np.arange(len(chars), dtype=np.uint32) * 2 * NUM_FEATURES,
        LONGEST_GRAM * chars.lengths,
    )
    keys += ngrams.ravel()
    keys.sort()
    starts = np.flatnonzero(run_starts(keys))
    (text_indices, ngram_ids), counts = np.divmod(
        keys[starts], 2 * NUM_FEATURES
    ), np.diff(starts, append=len(keys))
    is_valid = ngram_ids < NUM_FEATURES
    bounds = np.searchsorted(text_indices[is_valid], np.arange(len(chars) + 1))
    return RaggedArray(ngram_ids[is_valid].astype(np.int32), bounds), counts[is_valid]


def tf_idf(texts: pa.Array, idf: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's n-grams and their L2-normalised TF-IDF weights, using sublinear term frequency."""
    ngrams, counts = count_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf[ngrams.values]
    return ngrams, values / np.repeat(
        np.sqrt(RaggedArray(values**2, ngrams.bounds).sums()), ngrams.lengths
    )


def _logits(ngrams: RaggedArray, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            RaggedArray(lang_weights[ngrams.values] * values, ngrams.bounds).sums()
            for lang_weights in weights
        ]
    ).astype(float)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier.

    ``weights`` has one row per language. ``columns`` maps each n-gram to its column, or to 0 if it has no weight.
    """

    languages: Sequence[str]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float

    def _predictions(self, texts: pa.Array) -> pa.Array:
        ngrams, values = tf_idf(texts, self.idf)
        logits = _logits(
            RaggedArray(self.columns[ngrams.values], ngrams.bounds),
            values,
            self.weights,
        )
        has_letter = _has_letter(texts)
        language = np.where(
            has_letter,
            np.array(self.languages, object)[logits.argmax(axis=1)],
            UNDETERMINED,
        )
        score = has_letter * np.exp(_log_softmax(logits / self.temperature).max(axis=1))
        return pa.StructArray.from_arrays(
            [pa.array(language, pa.string()), pa.array(score)], ["language", "score"]
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the most likely ``language`` of the full text and its probability ``score``.

        Ties are broken by language name. Returns ``UNDETERMINED`` with a score of 0 if the text is null or has no
        letters, or if the model has no languages.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
        return text_column(
            self._predictions, text, "struct<language: string, score: double>"
        )


def _compute_idf(examples: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_frequencies(batch: pa.RecordBatch) -> dict:
        counts = np.bincount(count_ngrams(batch["text"])[0].values)
        return {"gram": np.flatnonzero(counts), "texts": counts[counts > 0]}

    partial_counts = map_texts(
        examples.select("text"), count_doc_frequencies, "gram long, texts long"
    )
    total_counts = partial_counts.groupBy("gram").sum("texts").toArrow()
    doc_frequencies = np.bincount(
        total_counts[0].to_numpy(), total_counts[1].to_numpy(), NUM_FEATURES
    )
    return (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)


def _fit_ftrl(
    ngrams: RaggedArray,
    values: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    ftrl: FtrlConfig,
) -> np.ndarray:
    """Fit a weight matrix of ``shape`` (n-grams, languages) with online FTRL, one example at a time."""
    linear_accum = np.zeros(shape, np.float32)
    grad_sq_sum = np.zeros(shape, np.float32)

    def compute_weights(rows: np.ndarray | slice) -> np.ndarray:
        soft_thresholded = (
            np.clip(linear_accum[rows], -ftrl.l1, ftrl.l1) - linear_accum[rows]
        )
        return soft_thresholded / (
            (ftrl.beta + np.sqrt(grad_sq_sum[rows])) / ftrl.alpha + ftrl.l2
        )

    for i in (
        np.random.default_rng(0)
        .permuted(np.tile(np.arange(len(labels)), (ftrl.epochs, 1)), axis=1)
        .flat
    ):
        feature_slice = slice(ngrams.bounds[i], ngrams.bounds[i + 1])
        rows = ngrams.values[feature_slice]
        weights = compute_weights(rows)
        old_sq_sum = grad_sq_sum[rows]
        errors = np.exp(_log_softmax(values[feature_slice] @ weights))
        errors[labels[i]] -= 1
        gradient = np.outer(values[feature_slice], errors)
        grad_sq_sum[rows] = new_sq_sum = old_sq_sum + gradient**2
        linear_accum[rows] += (
            gradient
            - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / ftrl.alpha * weights
        )
    return compute_weights(slice(None))


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises cross-entropy. Label smoothing by one pseudo-count keeps it above 0."""
    if not len(labels):
        return 1.0
    targets = (len(labels) * np.eye(logits.shape[1])[labels] + 1 / logits.shape[1]) / (
        len(labels) + 1
    )
    return float(
        min(
            np.geomspace(0.05, 20, 121),
            key=lambda temperature: -(
                targets * _log_softmax(logits / temperature)
            ).sum(),
        )
    )


def fit_language_identifier(
    examples: DataFrame,
    language_col: str = "lang",
    text_col: str = "text",
    max_examples: int = 5_000,
    ftrl: FtrlConfig = FtrlConfig(),
) -> LanguageIdentifier:
    """Fit a language identifier on ``examples``, skipping rows with a null language or no letters.

    The weights are fitted on at most ``max_examples`` distinct texts, sampled by hash and balanced across
    languages. Allow a few hundred examples per language.
    """
    examples = examples.select(
        col(language_col).cast("string").alias("language"), col(text_col).alias("text")
    )
    examples = examples.dropna().where(col("text").rlike(r"\p{L}"))
    lang_counts = dict(examples.groupBy("language").count().collect())
    idf = _compute_idf(examples, sum(lang_counts.values()))

    def extract_features(batch: pa.RecordBatch) -> dict:
        ngrams, values = tf_idf(batch["text"], idf)
        list_arrays = [
            pa.ListArray.from_arrays(ngrams.bounds, column)
            for column in (ngrams.values, values)
        ]
        return {
            "turn": batch["turn"],
            "language": batch["language"],
            "grams": list_arrays[0],
            "values": list_arrays[1],
        }

    # ``turn`` approximates a text's rank in a random ordering of the texts in its language.
    count_map = map_from_arrays(
        lit([*lang_counts]).cast("array<string>"),
        lit([*lang_counts.values()]).cast("array<long>"),
    )
    ranked = examples.withColumn(
        "turn", uniform(0, "text") * count_map[col("language")]
    )
    candidates = ranked.where(col("turn") * len(lang_counts) < max_examples).distinct()
    candidates = map_texts(
        candidates,
        extract_features,
        "turn double, language string, grams array<int>, values array<float>",
    )
    candidates = checkpoint(candidates)
    cutoff_row = candidates.select("turn").orderBy("turn").offset(max_examples).first()
    sample = (
        candidates.where(col("turn") < cutoff_row.turn) if cutoff_row else candidates
    ).toArrow()
    sample = sample.sort_by([("language", "ascending"), ("turn", "ascending")])

    languages, labels = np.unique(sample["language"].to_pylist(), return_inverse=True)
    held_out = (np.arange(len(labels)) - np.searchsorted(labels, labels)) % 5 == 4

    def get_features(mask: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        ngrams, values = (
            RaggedArray.from_arrow(sample[name].filter(mask).combine_chunks())
            for name in ("grams", "values")
        )
        return ngrams, values.values

    weights = _fit_ftrl(
        *get_features(~held_out),
        labels[~held_out],
        (NUM_FEATURES, len(languages)),
        ftrl,
    ).T
    temperature = (
        _fit_temperature(_logits(*get_features(held_out), weights), labels[held_out])
        if len(labels)
        else 1.0
    )
    nonzero_mask = weights.any(axis=0)
    weights = np.pad(weights[:, nonzero_mask], ((0, 0), (1, 0)))
    return LanguageIdentifier(
        languages.tolist(),
        idf,
        (np.cumsum(nonzero_mask) * nonzero_mask).astype(np.int32),
        weights,
        temperature,
    )
