"""ROC curves, precision-recall curves and AUC.

All evaluation operators take *labelled scores*: a DataFrame with ``score``, ``pos`` and ``neg`` columns,
where ``pos`` and ``neg`` count the positive (class 1) and negative (class 0) cases that a row represents.
Any other columns are grouping columns, and each group is evaluated separately. Scores at or above a
cutoff are predicted positive, and the +Infinity cutoff predicts no positives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    isnan,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from callcast.functions.flags import class_indicator, is_binary
from callcast.functions.numbers import step_index
from callcast.operators.ordering import (
    descending_key,
    reverse_running_max,
    running_totals,
)


def labelled_scores(
    df: DataFrame,
    score_col: str,
    label_col: str,
    group_cols: Sequence[str | Column] = (),
) -> DataFrame:
    """Convert rows to labelled scores, dropping those that lack a numeric score or a 0/1 label."""
    is_valid = (
        col(score_col).isNotNull() & ~isnan(score_col) & is_binary(col(label_col))
    )
    labelled_score = struct(
        col(score_col).cast("double").alias("score"),
        class_indicator(col(label_col), 1).alias("pos"),
        class_indicator(col(label_col), 0).alias("neg"),
    )
    # Avoid a filter: predicate pushdown would inline a computed score and evaluate the whole model three times.
    return df.select(*group_cols, inline(when(is_valid, array(labelled_score))))


def grouping_columns(scores: DataFrame, *exclude: str) -> list[str]:
    """Return the grouping columns of labelled scores, except those in ``exclude``."""
    return [
        name for name in scores.columns if name not in ("score", "pos", "neg", *exclude)
    ]


def class_sums() -> list[Column]:
    """Return aggregate expressions that sum ``pos`` and ``neg``."""
    return [F.sum("pos").alias("pos"), F.sum("neg").alias("neg")]


def threshold_sweep(scores: DataFrame) -> DataFrame:
    """Return one row of class counts per distinct score, with that score as ``cutoff``.

    ``pos`` and ``neg`` count the cases at that score, ``tp`` and ``fp`` count those at or above it, and
    ``positives`` and ``negatives`` are the group totals.
    """
    group_cols = grouping_columns(scores)
    score_counts = scores.groupBy(*group_cols, col("score").alias("cutoff")).agg(
        *class_sums()
    )
    renames = {
        "pos_through": "tp",
        "neg_through": "fp",
        "pos_total": "positives",
        "neg_total": "negatives",
    }
    return running_totals(
        score_counts, group_cols, [descending_key("cutoff")], ["pos", "neg"]
    ).withColumnsRenamed(renames)


def with_origin(sweep_df: DataFrame) -> DataFrame:
    """Add each group's ROC origin (cutoff +Infinity) to a ``threshold_sweep`` result."""
    count_cols = ["pos", "neg", "tp", "fp"]
    point = struct("cutoff", *count_cols)
    origin = struct(
        lit(math.inf).alias("cutoff"),
        *(lit(0).cast("long").alias(name) for name in count_cols),
    )
    is_first = (col("tp") == col("pos")) & (col("fp") == col("neg"))
    other_cols = [
        name for name in sweep_df.columns if name not in ("cutoff", *count_cols)
    ]
    return sweep_df.select(
        *other_cols,
        inline(when(is_first, array(origin, point)).otherwise(array(point))),
    )


def has_both_classes() -> Column:
    return (col("positives") > 0) & (col("negatives") > 0)


def rates() -> list[Column]:
    """Return the ``tpr`` and ``fpr`` expressions. Each is null if its class is missing."""
    return [
        try_divide("tp", "positives").alias("tpr"),
        try_divide("fp", "negatives").alias("fpr"),
    ]


def _confusion_columns() -> list[Column]:
    tp, fp = col("tp"), col("fp")
    return [
        tp,
        fp,
        (col("negatives") - fp).alias("tn"),
        (col("positives") - tp).alias("fn"),
    ]


def auc_aggregate(pos: str = "pos", neg: str = "neg", tp: str = "tp") -> Column:
    """Build the ROC AUC aggregate over a threshold sweep. Ties count as half; null if a class is missing."""
    concordant_pairs = F.sum(col(neg) * (col(tp) - col(pos) / 2))
    return try_divide(concordant_pairs, F.sum(pos).cast("double") * F.sum(neg))


def cutoff_counts(scores: DataFrame) -> DataFrame:
    """Compute confusion matrix counts at every distinct score and at +Infinity."""
    return with_origin(threshold_sweep(scores)).select(
        *grouping_columns(scores), "cutoff", *_confusion_columns()
    )


def roc_curve_from_sweep(sweep_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``roc_curve`` from an existing ``threshold_sweep`` result."""
    return with_origin(sweep_df).select(
        *group_cols, "cutoff", *_confusion_columns(), *rates()
    )


def roc_curve(scores: DataFrame) -> DataFrame:
    """Compute the ROC curve: ``cutoff_counts`` plus the true and false positive rates."""
    return roc_curve_from_sweep(threshold_sweep(scores), grouping_columns(scores))


def roc_cutoff_grid(scores: DataFrame, num_steps: int = 10) -> DataFrame:
    """Compute exact operating points at cutoffs 0, 1/num_steps, ..., 1. Scores are counted per step to avoid a sort."""
    group_cols = grouping_columns(scores)
    per_step = scores.groupBy(
        *group_cols, step_index(col("score"), num_steps).alias("reached")
    ).agg(*class_sums())
    predicted_positive = (col("reached") >= col("step")).cast("int")
    grid = per_step.withColumn("step", explode(sequence(lit(0), lit(num_steps))))
    points = grid.groupBy(*group_cols, "step").agg(
        F.sum(predicted_positive * col("pos")).alias("tp"),
        F.sum(predicted_positive * col("neg")).alias("fp"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    return points.select(
        *group_cols,
        "step",
        (col("step") / num_steps).alias("cutoff"),
        *_confusion_columns(),
        *rates(),
    )


def roc_vs_chance_from_sweep(
    sweep_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``roc_vs_chance`` from an existing ``threshold_sweep`` result."""
    max_gap = F.max(try_divide("tp", "positives") - try_divide("fp", "negatives"))
    return sweep_df.groupBy(*group_cols).agg(
        zeroifnull(F.sum("pos")).alias("positives"),
        zeroifnull(F.sum("neg")).alias("negatives"),
        auc_aggregate().alias("auc"),
        (auc_aggregate() - 0.5).alias("auc_over_chance"),
        max_gap.alias("max_gap"),
    )


def roc_vs_chance(scores: DataFrame) -> DataFrame:
    """Compute each group's class counts, AUC, AUC above chance, and maximum tpr - fpr (Youden's J)."""
    return roc_vs_chance_from_sweep(threshold_sweep(scores), grouping_columns(scores))


def roc_area(scores: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each group's ``n``, ``positives``, exact ``auc``, and any ``extra_aggs`` over the threshold sweep."""
    return (
        threshold_sweep(scores)
        .groupBy(*grouping_columns(scores))
        .agg(
            F.sum(col("pos") + col("neg")).alias("n"),
            F.sum("pos").alias("positives"),
            auc_aggregate().alias("auc"),
            *extra_aggs,
        )
    )


def downsample_roc_curve(scores: DataFrame, max_points: int = 500) -> DataFrame:
    """Downsample each ROC curve to at most ``max_points`` exact points, including both endpoints.

    ``tpr + fpr`` increases from 0 to 2 along a curve. That range is split into equal segments and the first
    point of each is kept, so every dropped point is within ``2 / (max_points - 1)`` of a kept point in both
    rates. Groups missing a class are excluded.
    """

    def segment_index(tp: Column, fp: Column) -> Column:
        return floor(
            (try_divide(tp, "positives") + try_divide(fp, "negatives"))
            * ((max_points - 1) / 2)
        )

    current_segment = segment_index(col("tp"), col("fp"))
    previous_segment = segment_index(col("tp") - col("pos"), col("fp") - col("neg"))
    points = with_origin(threshold_sweep(scores).where(has_both_classes()))
    downsampled = points.where(
        (current_segment != previous_segment) | (col("cutoff") == math.inf)
    )
    return downsampled.select(*grouping_columns(scores), "cutoff", *rates())


def precision_recall_curve(scores: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and interpolated precision (the best at or below the cutoff) per distinct score."""
    group_cols = grouping_columns(scores)
    predicted_positives = col("tp") + col("fp")
    points = threshold_sweep(scores).withColumns(
        {"flagged": predicted_positives, "precision": col("tp") / predicted_positives}
    )
    return reverse_running_max(
        points, group_cols, ["cutoff"], "precision", "best_precision"
    ).select(
        *group_cols,
        "cutoff",
        "flagged",
        "tp",
        "precision",
        try_divide("tp", "positives").alias("recall"),
        (2 * col("tp") / (col("flagged") + col("positives"))).alias("f1"),
        "best_precision",
    )
