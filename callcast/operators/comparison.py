"""Class distributions, model comparisons and confusion matrix counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)


def class_counts(
    df: DataFrame, label: str, period: str, overall: str = "all"
) -> DataFrame:
    """Return each class's row count and share by the string column ``period``, plus totals labelled ``overall``."""
    counts = df.groupBy(period, label).agg(count("*").alias("n"))
    with_overall = counts.withColumn(period, explode(array(period, lit(overall))))
    totals = with_overall.groupBy(period, label).agg(F.sum("n").alias("n"))
    return totals.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy(period))
    )


def align_predictions(
    df: DataFrame, keys: Sequence[str], model: str, score: str, models: Sequence[str]
) -> DataFrame:
    """Pivot from one row per key and model to one row per key, with a ``<model>_score`` column for each model."""
    score_cols = (
        F.max(when(col(model) == name, col(score))).alias(f"{name}_score")
        for name in models
    )
    return df.where(col(model).isin(*models)).groupBy(*keys).agg(*score_cols)


def compare_models(
    df: DataFrame, keys: Sequence[str], predictions: Sequence[str]
) -> DataFrame:
    """Count rows (``n``) and the positives in each 0/1 prediction column per group, usually the true class.

    A count is null if any of its predictions is null, since a partial count could be mistaken for a low one.
    """
    positive_counts = (
        when(count(name) == count("*"), F.sum(name)).alias(name) for name in predictions
    )
    return df.groupBy(*keys).agg(count("*").alias("n"), *positive_counts)


def confusion_counts(prediction: str, label: str) -> list[Column]:
    """Return aggregate expressions for tp, fp, tn and fn from 0/1 prediction and label columns."""
    outcomes = {"tp": (1, 1), "fp": (1, 0), "tn": (0, 0), "fn": (0, 1)}
    return [
        count_if((col(prediction) == predicted) & (col(label) == actual)).alias(name)
        for name, (predicted, actual) in outcomes.items()
    ]


def segment_report(
    df: DataFrame,
    keys: Sequence[str],
    breakdowns: Mapping[str, Sequence[str]],
    prediction: str,
    label: str,
) -> DataFrame:
    """Compute confusion matrix counts for several named grouping sets of segment columns.

    ``breakdown`` names the grouping set, which distinguishes a subtotal's null from a null segment value. Rows
    are aggregated once at the finest grain, and the subtotals are rolled up from those counts.
    """
    segments = list(
        dict.fromkeys(name for columns in breakdowns.values() for name in columns)
    )
    base_counts = df.groupBy(*keys, *segments).agg(*confusion_counts(prediction, label))
    count_cols = [
        name for name in base_counts.columns if name not in (*keys, *segments)
    ]
    grouping_sets = (
        struct(
            lit(name).alias("breakdown"),
            *(when(lit(c in columns), col(c)).alias(c) for c in segments),
        )
        for name, columns in breakdowns.items()
    )
    expanded = base_counts.select(*keys, inline(array(*grouping_sets)), *count_cols)
    return expanded.groupBy(*keys, "breakdown", *segments).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
