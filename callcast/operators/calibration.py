"""Isotonic calibration of scores. See ``roc`` for the schema of labelled scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from callcast.operators.joins import lookup_join
from callcast.operators.roc import grouping_columns
from callcast.operators.thresholds import roc_convex_hull

_BANDS = 1_024


def isotonic_steps(scores: DataFrame) -> DataFrame:
    """Fit an isotonic regression of labels on scores, returning the ``probability`` that applies from each ``cutoff``.

    The steps correspond to the edges of the ROC convex hull (Fawcett and Niculescu-Mizil, 2007), so no sequential
    pass over the data is needed. For n observations, the hull has at most about n^(2/3) vertices.
    """
    keys = grouping_columns(scores)
    pos, neg = (
        col(name) - lag(name).over(Window.partitionBy(*keys).orderBy("corner"))
        for name in ("tp", "fp")
    )
    vertices = roc_convex_hull(scores, both_classes=False)
    return vertices.select(
        *keys, "cutoff", (pos / (pos + neg)).alias("probability")
    ).dropna(subset="probability")


def _band(score: Column) -> Column:
    return floor(least(greatest(score, lit(0.0)), lit(1.0)) * _BANDS)


def calibrate(df: DataFrame, steps: DataFrame) -> DataFrame:
    """Add the ``probability`` of the step containing each ``score``, or null if the row's group has no steps.

    The lowest step has no lower bound. Scores from 0 to 1 are bucketed into bands, so each row joins only to the few
    steps that overlap its band. ``df`` should be a scan or a checkpoint.
    """
    keys = [name for name in steps.columns if name not in ("cutoff", "probability")]
    w = Window.partitionBy(*keys).orderBy("cutoff")
    start = when(row_number().over(w) > 1, col("cutoff")).otherwise(float("-inf"))
    ranges = steps.select(
        *keys,
        "probability",
        start.alias("start"),
        lead("cutoff", 1, 1.0).over(w).alias("stop"),
    )
    banded = ranges.withColumn(
        "_band", explode(sequence(_band(col("start")), _band(col("stop"))))
    )
    banded = banded.groupBy(*keys, "_band").agg(
        collect_list(struct("start", "probability")).alias("_steps")
    )
    joined = lookup_join(
        df.withColumn("_band", _band(col("score"))), banded, [*keys, "_band"]
    )
    eligible_steps = F.filter("_steps", lambda step: step["start"] <= col("score"))
    return joined.select(
        *df.columns, array_max(eligible_steps)["probability"].alias("probability")
    )
