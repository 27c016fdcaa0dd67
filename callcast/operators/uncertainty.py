"""ROC AUC uncertainty estimates: a paired test between models and bootstrap confidence intervals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    lit,
    percentile,
    sqrt,
    stack,
    try_divide,
    var_samp,
    when,
)

from callcast.functions.numbers import varies, integer_divide
from callcast.operators.joins import lookup_join
from callcast.operators.ordering import running_totals
from callcast.operators.roc import (
    grouping_columns,
    has_both_classes,
    labelled_scores,
    threshold_sweep,
)
from callcast.operators.sampling import DEFAULT_SEED, random_draw
from callcast.runtime import checkpoint

_CASES_PER_BLOCK = 8_192
_MODEL_PAIR_COLUMNS = ("model_a", "model_b")


def _shared_cases(
    df: DataFrame, key: str, model: str, score: str, label: str
) -> DataFrame:
    """Return the cases shared by each model pair, one row per model: ``side`` is 1 for model A and -1 for model B."""
    scores_a = df.select(
        key, label, col(model).alias("model_a"), col(score).alias("score_a")
    )
    scores_b = df.select(key, col(model).alias("model_b"), col(score).alias("score_b"))
    paired_scores = checkpoint(
        scores_a.join(scores_b, key).where(col("model_a") < col("model_b"))
    )
    stacked_scores = stack(lit(2), lit(1), "score_a", lit(-1), "score_b").alias(
        "side", "score"
    )
    return paired_scores.select(*_MODEL_PAIR_COLUMNS, key, label, stacked_scores)


def _variance(value: Column) -> Column:
    return when(varies(value), var_samp(value)).otherwise(0.0)


def auc_difference_test(
    df: DataFrame, key: str, model: str, score: str, label: str
) -> DataFrame:
    """Run DeLong's test on the AUCs of each model pair, using the cases scored by both models.

    ``df`` must have one score per key and model. A pair is compared only if it shares at least two cases of each
    class. A case's placement value (the fraction of the opposite class it is correctly ranked against) is
    derived from running totals, which avoids pairwise comparisons between cases.
    """
    cases = _shared_cases(
        checkpoint(df.select(key, model, score, label)), key, model, score, label
    )
    # Placement counts are doubled to keep them integers, so identical rankings give a variance of exactly zero.
    placements = threshold_sweep(
        labelled_scores(cases, "score", label, [*_MODEL_PAIR_COLUMNS, "side"])
    ).select(
        *_MODEL_PAIR_COLUMNS,
        "side",
        col("cutoff").alias("score"),
        (2 * (col("negatives") - col("fp")) + col("neg")).alias("of_positive"),
        (2 * col("tp") - col("pos")).alias("of_negative"),
    )
    is_positive = col(label) == 1
    placement = (
        when(is_positive, col("of_positive"))
        .otherwise(col("of_negative"))
        .cast("double")
    )
    grouped = lookup_join(
        cases, placements, [*_MODEL_PAIR_COLUMNS, "side", "score"], "inner"
    ).groupBy(*_MODEL_PAIR_COLUMNS, key, label)
    case_placements = grouped.agg(
        F.sum(when(col("side") == 1, placement)).alias("first"),
        F.sum(col("side") * placement).alias("lead"),
    )
    summary = case_placements.groupBy(*_MODEL_PAIR_COLUMNS).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
        avg(when(is_positive, col("first"))).alias("first"),
        avg(when(is_positive, col("first") - col("lead"))).alias("second"),
        _variance(when(is_positive, col("lead"))).alias("positive_spread"),
        _variance(when(~is_positive, col("lead"))).alias("negative_spread"),
    )

    positives = col("positives")
    negatives = col("negatives")
    auc_a = col("first") / (2 * negatives)
    auc_b = col("second") / (2 * negatives)
    std_error = sqrt(
        col("positive_spread") / (2 * negatives) ** 2 / positives
        + col("negative_spread") / (2 * positives) ** 2 / negatives
    )
    return summary.where((positives >= 2) & (negatives >= 2)).select(
        *_MODEL_PAIR_COLUMNS,
        (positives + negatives).alias("n"),
        auc_a.alias("auc_a"),
        auc_b.alias("auc_b"),
        std_error.alias("std_error"),
        try_divide(auc_a - auc_b, std_error).alias("z"),
    )


def _resampled_blocks(scores: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Compute class counts and discordant pair counts per resample and block of adjacent scores.

    Resample 0 is the original data. Blocks are assigned by rank, so sampling is independent of partitioning.
    """
    keys = [*grouping_columns(scores), "block"]

    def resample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("cutoff", "descending")])
        rng = np.random.default_rng(abs(block["seed"][0].as_py()))
        observed_counts = block["pos"].to_numpy(), block["neg"].to_numpy()
        pos, neg = (
            np.vstack([n, rng.poisson(n, (resamples, len(n)))]) for n in observed_counts
        )
        discordant = (pos * (neg.cumsum(axis=1) - neg / 2)).sum(axis=1)
        results = {
            "resample": np.arange(resamples + 1),
            "pos": pos.sum(axis=1),
            "neg": neg.sum(axis=1),
            "lost": discordant,
        }
        return pa.table(
            {
                **{name: pa.repeat(block[name][0], resamples + 1) for name in keys},
                **results,
            }
        )

    threshold_counts = threshold_sweep(scores).where(has_both_classes())
    blocks = threshold_counts.withColumn(
        "block", integer_divide(col("tp") + col("fp"), _CASES_PER_BLOCK)
    )
    seeded_blocks = blocks.select(
        *keys, "cutoff", "pos", "neg", random_draw(keys, seed).alias("seed")
    )
    schema = f"{seeded_blocks.select(keys).schema.toDDL()}, resample long, pos long, neg long, lost double"
    return checkpoint(seeded_blocks.groupBy(*keys).applyInArrow(resample_block, schema))


def bootstrap_auc_interval(
    scores: DataFrame,
    resamples: int = 200,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the AUC of labelled scores with a percentile bootstrap interval. Groups must contain both classes.

    Each resample gives every case a Poisson(1) weight. The score order is the same in all
    resamples, so they share one sort and no rows are duplicated.
    """
    group_cols = grouping_columns(scores)
    blocks = running_totals(
        _resampled_blocks(scores, resamples, seed),
        [*group_cols, "resample"],
        ["block"],
        ["pos"],
    )
    concordant = F.sum(col("neg").cast("double") * col("pos_through") - col("lost"))
    aucs = blocks.groupBy(*group_cols, "resample").agg(
        F.sum(col("pos") + col("neg")).alias("n"),
        try_divide(concordant, F.sum("pos").cast("double") * F.sum("neg")).alias("auc"),
    )

    def get_observed_value(name: str) -> Column:
        return F.max(when(col("resample") == 0, col(name))).alias(name)

    resampled_auc = when(col("resample") > 0, col("auc"))
    tail_probability = (1 - confidence) / 2
    return aucs.groupBy(*group_cols).agg(
        get_observed_value("n"),
        get_observed_value("auc"),
        percentile(resampled_auc, tail_probability).alias("lower_auc"),
        percentile(resampled_auc, 1 - tail_probability).alias("upper_auc"),
    )
