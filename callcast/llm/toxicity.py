"""Toxicity scoring with gradient-boosted trees over dense features.

No word list covers every language, so Spark first learns a lexicon by counting each term in toxic and non-toxic
examples. Training features are computed with out-of-fold lexicons to prevent target leakage, which would make the
trees rely too heavily on the lexicon. For the same reason, isotonic regression calibrates probabilities on
out-of-fold predictions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    lit,
    pmod,
    when,
    zeroifnull,
)

from callcast.llm.arrays import RaggedArray, mix64
from callcast.llm.boosting import BoostedTrees, fit_boosted_trees, fit_isotonic, sigmoid
from callcast.llm.text import map_texts, shingle_sets, text_column
from callcast.llm.toxicity_features import STRENGTHS, Lexicon, features, terms
from callcast.runtime import checkpoint

MAX_EXAMPLES = 20_000
MAX_TERMS = 100_000
FOLDS = 5
THRESHOLD = 0.7
# Cap each term's count per example and smooth it with a non-toxic pseudocount, so that a term must appear in
# several examples to reach a high strength.
MAX_USES, DOUBT = 8, 6


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    ensembles: Sequence[BoostedTrees]
    calibration: tuple[np.ndarray, np.ndarray]

    def _scores(self, texts: pa.Array) -> pa.Array:
        feature_columns = features(texts, self.lexicon)
        feature_matrix = np.column_stack(list(feature_columns.values()))
        margins = np.mean(
            [ensemble.margins(feature_matrix) for ensemble in self.ensembles], axis=0
        )
        # Blend in a small fraction of the uncalibrated score to break ties where the calibration curve is flat.
        scores = 0.999 * np.interp(margins, *self.calibration) + 0.001 * sigmoid(
            margins
        )
        return pa.array(np.where(feature_columns["n_words"] > 0, scores, 0.0))

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability, or 0 if the text is null, it has no words, or no trees were fitted."""
        return text_column(self._scores, text, "double") if self.ensembles else lit(0.0)


def _near_duplicate_hashes(texts: pa.Array) -> pa.Array:
    """Return a hash per text that is equal for exact duplicates and for most near-duplicates."""
    return pa.array(mix64(shingle_sets(texts, 2).heads(2).sums()).view(np.int64))


def _fit_fold_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon fitted on all examples."""

    def extract_terms(chunk: pa.RecordBatch) -> dict:
        hashes, counts = terms(chunk["text"])
        metadata = chunk.select(["fold", "label"]).take(hashes.owners)
        capped_counts = np.minimum(counts, MAX_USES)
        return {
            "term": hashes.values.view(np.int64),
            "uses": capped_counts,
            "fold": metadata["fold"],
            "label": metadata["label"],
        }

    base_rate = examples.agg(zeroifnull(F.sum("label")) / (count("*") + DOUBT)).first()[
        0
    ]

    def compute_strength(held_out_fold: int) -> Column:
        term_count = when(col("fold") != held_out_fold, col("uses")).otherwise(0)
        toxic_rate = F.sum(term_count * col("label")) / (F.sum(term_count) + DOUBT)
        return (toxic_rate - base_rate) / (1 - base_rate)

    term_stats = map_texts(
        examples, extract_terms, "term long, uses long, fold int, label int"
    ).groupBy("term")
    term_stats = term_stats.agg(
        F.sum("label").alias("toxic"),
        array(*map(compute_strength, range(FOLDS + 1))).alias("strengths"),
    )
    max_strength = array_max("strengths")
    toxic_terms = term_stats.where(
        (col("toxic") > 1) & (max_strength >= STRENGTHS[0])
    ).orderBy(max_strength.desc(), "term")
    table = toxic_terms.limit(MAX_TERMS).toArrow()
    strengths = RaggedArray.from_arrow(
        table["strengths"].combine_chunks()
    ).values.reshape(-1, FOLDS + 1)
    index = pd.Index(table["term"].to_numpy())
    return [Lexicon(index, column.astype(np.float32)) for column in strengths.T]


def fit_toxicity(
    examples: DataFrame,
    label_col: str = "label",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a toxicity model on texts labelled 0 or 1. Rows with any other label or a null text are ignored.

    Exact and near-duplicates are deduplicated per label; otherwise a frequently repeated text would add all its
    words to the lexicon. At most ``max_examples`` of the remaining examples are sampled by text hash, which bounds
    the size of the feature matrix collected to the driver to fit the trees.
    """
    examples = examples.select(
        col(text_col).alias("text"), col(label_col).try_cast("int").alias("label")
    )
    examples = examples.where("text IS NOT NULL AND label IN (0, 1)")
    examples = examples.withColumn(
        "family", text_column(_near_duplicate_hashes, "text", "long")
    )
    examples = checkpoint(
        examples.groupBy("family", "label").agg(F.min("text").alias("text"))
    )
    first_excluded = (
        examples.select("family").orderBy("family").offset(max_examples).first()
    )
    if first_excluded:
        examples = examples.where(col("family") < first_excluded.family)
    examples = examples.withColumn("fold", pmod("family", lit(FOLDS)).cast("int"))
    *fold_lexicons, lexicon = _fit_fold_lexicons(examples)

    def extract_features(chunk: pa.RecordBatch) -> dict:
        chunk = chunk.sort_by("fold")
        folds = chunk["fold"].to_numpy()
        fold_features = [
            features(chunk["text"].filter(folds == fold), fold_lexicons[fold])
            for fold in np.unique(folds)
        ]
        vectors = list(
            np.vstack(
                [np.column_stack(list(columns.values())) for columns in fold_features]
            )
        )
        return {
            "family": chunk["family"],
            "label": chunk["label"],
            "fold": chunk["fold"],
            "features": vectors,
        }

    train_table = map_texts(
        examples,
        extract_features,
        "family long, label int, fold int, features array<double>",
    ).toArrow()
    train_table = train_table.sort_by([("family", "ascending"), ("label", "ascending")])
    labels = train_table["label"].to_numpy()
    folds = train_table["fold"].to_numpy()
    ensembles, margins = [], np.zeros(len(labels))
    if len(np.unique(folds)) > 1:
        feature_matrix = RaggedArray.from_arrow(
            train_table["features"].combine_chunks()
        ).values.reshape(len(labels), -1)
        for fold in np.unique(folds):
            ensembles.append(
                fit_boosted_trees(
                    feature_matrix[folds != fold], labels[folds != fold], seed=fold
                )
            )
            margins[folds == fold] = ensembles[-1].margins(
                feature_matrix[folds == fold]
            )
    return ToxicityModel(lexicon, ensembles, fit_isotonic(margins, labels))
