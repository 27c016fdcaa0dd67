"""Model performance metrics by score band and over time. See ``roc`` for the labelled scores schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    greatest,
    least,
    lit,
    log,
    sequence,
    try_divide,
)

from callcast.functions.numbers import step_index, integer_divide
from callcast.operators.ordering import descending_key, running_totals
from callcast.operators.roc import (
    auc_aggregate,
    class_sums,
    grouping_columns,
    threshold_sweep,
)

MIN_PROBABILITY = 1e-15


def _log_loss(score_col: str, pos_col: str, neg_col: str) -> Column:
    """Build the log loss aggregate: the mean negative log probability of the true class."""

    def negative_log(probability: Column) -> Column:
        return -log(greatest(probability, lit(MIN_PROBABILITY)))

    total_loss = F.sum(
        col(pos_col) * negative_log(col(score_col))
        + col(neg_col) * negative_log(1 - col(score_col))
    )
    return try_divide(total_loss, F.sum(col(pos_col) + col(neg_col)))


def gains_by_decile(scores: DataFrame) -> DataFrame:
    """Compute cumulative gains and lift per decile, highest scores first. Tied scores go to the earlier decile."""
    n = col("pos") + col("neg")
    group_size = col("positives") + col("negatives")
    decile = 1 + integer_divide(10 * (col("tp") + col("fp") - n), group_size)
    overall_rate = F.max("positives") / F.max(group_size)
    return (
        threshold_sweep(scores)
        .groupBy(*grouping_columns(scores), decile.cast("int").alias("decile"))
        .agg(
            F.sum(n).alias("n"),
            F.sum("pos").alias("positives"),
            F.min("cutoff").alias("min_score"),
            try_divide(F.max("tp"), F.max("positives")).alias("captured_share"),
            try_divide(F.sum("pos") / F.sum(n), overall_rate).alias("lift"),
        )
    )


def calibration_table(scores: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compute the mean score, observed positive ``rate`` and Brier score per equal-width score band."""
    score = col("score")
    n = col("pos") + col("neg")
    band = least(step_index(score, num_bands), lit(num_bands - 1))
    squared_error = col("pos") * (1 - score) ** 2 + col("neg") * score**2
    return scores.groupBy(*grouping_columns(scores), band.alias("band")).agg(
        F.sum(n).alias("n"),
        (F.sum(n * score) / F.sum(n)).alias("mean_score"),
        (F.sum("pos") / F.sum(n)).alias("rate"),
        (F.sum(squared_error) / F.sum(n)).alias("brier"),
    )


def weekly_performance(
    scores: DataFrame, week_col: str, pooled_weeks: int = 4
) -> DataFrame:
    """Compute AUC and log loss per date in ``week_col``, plus ``pooled_auc`` over the trailing ``pooled_weeks``."""
    group_cols = grouping_columns(scores)
    score_counts = scores.groupBy(*group_cols, "score").agg(*class_sums())
    exploded = score_counts.withColumn(
        "later", explode(sequence(lit(0), lit(pooled_weeks - 1)))
    )
    is_current_week = (col("later") == 0).cast("int")
    pooled = (
        exploded.withColumn(week_col, date_add(week_col, 7 * col("later")))
        .groupBy(*group_cols, "score")
        .agg(
            *class_sums(),
            F.sum(is_current_week * col("pos")).alias("own_pos"),
            F.sum(is_current_week * col("neg")).alias("own_neg"),
        )
    )
    by_week = running_totals(
        pooled, group_cols, [descending_key("score")], ["pos", "own_pos"]
    ).groupBy(*group_cols)
    return by_week.agg(
        F.sum(col("own_pos") + col("own_neg")).alias("n"),
        auc_aggregate("own_pos", "own_neg", "own_pos_through").alias("auc"),
        auc_aggregate("pos", "neg", "pos_through").alias("pooled_auc"),
        _log_loss("score", "own_pos", "own_neg").alias("log_loss"),
    ).where(col("n") > 0)
