"""Approximate cumulative ROC AUC for each day, computed from additive daily histograms.

Treating the scores in a bin as tied changes the AUC by at most half the largest fraction of positives in
any bin. To bound that fraction for all days at once, each positive case is weighted by its share of the
cumulative positives on its own day, since that share can only decrease later, and bin edges are chosen by
weight. The bins therefore adapt to the score distribution, and their number grows only logarithmically
with the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    lead,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from callcast.functions.literals import is_one_of
from callcast.functions.numbers import varies
from callcast.operators.joins import lookup_join, null_safe_join
from callcast.operators.ordering import descending_key, running_totals
from callcast.operators.roc import auc_aggregate, class_sums, grouping_columns
from callcast.runtime import checkpoint

_GRID_STEPS = 2**14

# Weights are summed as fixed-point integers with this many fractional bits, so all tasks compute the same bin edges.
_WEIGHT_BITS = 44


def _cumulative_daily_counts(
    scores: DataFrame, group_cols: list[str], day_col: str
) -> DataFrame:
    """Number each group's days and compute the cumulative class counts."""
    day_window = Window.partitionBy(*group_cols).orderBy(day_col)
    per_day = scores.groupBy(*group_cols, day_col).agg(*class_sums())
    return per_day.select(
        *group_cols,
        day_col,
        row_number().over(day_window).alias("day_number"),
        count("*").over(Window.partitionBy(*group_cols)).cast("int").alias("days"),
        F.sum("pos").over(day_window).alias("positives"),
        F.sum("neg").over(day_window).alias("negatives"),
    )


def _quantize_scores(weighted_scores: DataFrame, group_cols: list[str]) -> DataFrame:
    """Round scores down to a fine grid to shrink the sort, except in steps that exceed one bin's weight limit."""
    with_step = weighted_scores.withColumn("step", floor(col("score") * _GRID_STEPS))
    is_oversized = (F.sum("weight") > 1) & varies(col("score"))
    oversized_steps = (
        with_step.groupBy(*group_cols, "step")
        .agg(is_oversized.alias("crowded"))
        .where("crowded")
        .select("step")
        .distinct()
    )
    keep_exact = is_one_of("step", [row.step for row in oversized_steps.collect()])
    return with_step.withColumn(
        "score", when(keep_exact, col("score")).otherwise(col("step") / _GRID_STEPS)
    )


def _daily_histograms(weighted_scores: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute class counts per day and bin. Bin weights are below 1; a score spanning a bin edge gets its own bin."""
    per_day = weighted_scores.groupBy(*group_cols, "days", "score", "day_number").agg(
        *class_sums(), F.sum("weight").alias("weight")
    )
    per_score = per_day.groupBy(*group_cols, "days", "score").agg(
        ceil(F.sum("weight") * 2**_WEIGHT_BITS).alias("weight"),
        collect_list(struct("day_number", "pos", "neg")).alias("one_per_day"),
    )
    running_weight = col("weight_through")
    score_bin = shiftright(running_weight - col("weight"), _WEIGHT_BITS) + shiftright(
        running_weight, _WEIGHT_BITS
    )
    with_totals = running_totals(
        per_score, group_cols, [descending_key("score")], ["weight"]
    )
    binned = with_totals.select(
        *group_cols, "days", score_bin.alias("bin"), inline("one_per_day")
    )
    return binned.groupBy(*group_cols, "days", "bin", "day_number").agg(*class_sums())


def _cumulative_histograms(histograms: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute each bin's cumulative counts and forward-fill the days on which it has no new cases."""
    bin_window = Window.partitionBy(*group_cols, "bin").orderBy("day_number")
    cumulative = histograms.withColumns(
        {
            "pos": F.sum("pos").over(bin_window),
            "neg": F.sum("neg").over(bin_window),
            "until": coalesce(lead("day_number").over(bin_window) - 1, "days"),
        }
    )
    return cumulative.withColumn("day_number", explode(sequence("day_number", "until")))


def approx_running_auc(
    scores: DataFrame, day_col: str, max_error: float = 0.002
) -> DataFrame:
    """Compute cumulative class counts and AUC (within ``max_error``) per day, for labelled scores in [0, 1]."""
    group_cols = grouping_columns(scores, day_col)
    scores = checkpoint(scores)
    daily_totals = checkpoint(_cumulative_daily_counts(scores, group_cols, day_col))
    weight = zeroifnull(try_divide("pos", "positives")) / (2 * max_error)
    weighted_scores = lookup_join(
        scores, daily_totals, [*group_cols, day_col], "inner"
    ).withColumn("weight", weight)

    cumulative = _cumulative_histograms(
        _daily_histograms(_quantize_scores(weighted_scores, group_cols), group_cols),
        group_cols,
    )
    sweep_df = cumulative.withColumn(
        "tp",
        F.sum("pos").over(Window.partitionBy(*group_cols, "day_number").orderBy("bin")),
    )
    daily_auc = sweep_df.groupBy(*group_cols, "day_number").agg(
        auc_aggregate().alias("auc_estimate")
    )
    joined = null_safe_join(
        daily_totals, daily_auc, [*group_cols, "day_number"], "inner"
    )
    return joined.select(*group_cols, day_col, "positives", "negatives", "auc_estimate")
