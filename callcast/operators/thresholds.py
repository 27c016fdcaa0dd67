"""Classification threshold selection. See ``roc`` for the labelled scores schema."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lead,
    lit,
    struct,
)

from callcast.functions.numbers import integer_divide
from callcast.operators.ordering import SLICE, rank_rows
from callcast.operators.roc import (
    grouping_columns,
    has_both_classes,
    rates,
    threshold_sweep,
    with_origin,
)

_HULLS_PER_MERGE = 128


def _drop_dominated_points(sweep_df: DataFrame) -> DataFrame:
    """Drop cutoffs that add only false positives compared with the next higher cutoff."""
    return with_origin(sweep_df).where((col("pos") > 0) | (col("cutoff") == math.inf))


def select_threshold(scores: DataFrame, max_fpr_percents: Sequence[int]) -> DataFrame:
    """Select the highest cutoff that maximizes true positives within each false positive rate limit."""
    candidates = _drop_dominated_points(threshold_sweep(scores)).withColumn(
        "max_fpr_percent", explode(lit(list(max_fpr_percents)))
    )
    feasible = candidates.where(
        100 * col("fp") <= col("max_fpr_percent") * col("negatives")
    )
    # Each non-dominated cutoff has more true positives than those above it, so the lowest feasible one is optimal.
    keys = [*grouping_columns(scores), "max_fpr_percent"]
    max_counts = (
        F.max(name).alias(name) for name in ("tp", "fp", "positives", "negatives")
    )
    best = feasible.groupBy(*keys).agg(F.min("cutoff").alias("cutoff"), *max_counts)
    return best.select(*keys, "cutoff", "tp", "fp", *rates())


def cost_optimal_threshold(
    scores: DataFrame, costs: Sequence[tuple[int, int]], default_cutoff: float
) -> DataFrame:
    """Select the minimum-cost cutoff for each (fp_cost, fn_cost) pair, breaking ties by highest cutoff.

    ``default_cost`` is the cost of instead predicting positive for scores strictly above ``default_cutoff``.
    """
    group_cols = grouping_columns(scores)
    false_negatives = col("positives") - col("tp")
    above_default = (col("cutoff") > default_cutoff).cast("int")
    default_fp = F.sum(col("neg") * above_default)
    default_fn = F.sum(col("pos") * (1 - above_default))

    def minimize_cost(fp_cost: int, fn_cost: int) -> Column:
        cost = fp_cost * col("fp") + fn_cost * false_negatives
        # Structs compare field by field: by cost, then by descending cutoff. The other fields are only payload.
        best = F.min(
            struct(
                cost.alias("total_cost"),
                -col("cutoff"),
                "cutoff",
                "fp",
                false_negatives.alias("fn"),
            )
        )
        return struct(
            lit(fp_cost).alias("fp_cost"),
            lit(fn_cost).alias("fn_cost"),
            *(best[name].alias(name) for name in ("cutoff", "fp", "fn", "total_cost")),
            (fp_cost * default_fp + fn_cost * default_fn).alias("default_cost"),
        )

    best_cutoffs = (
        with_origin(threshold_sweep(scores))
        .groupBy(*group_cols)
        .agg(array(*(minimize_cost(*pair) for pair in costs)).alias("all"))
    )
    return best_cutoffs.select(*group_cols, inline("all"))


def _upper_hull(points: pa.Table) -> pa.Table:
    """Return the numbered upper hull vertices of points on one curve. Python integers keep the orientation test exact."""
    points = points.sort_by([("cutoff", "descending")])
    x = points["fp"].to_pylist()
    y = points["tp"].to_pylist()
    vertices: list[int] = []
    for i in range(len(x)):
        while len(vertices) > 1:
            first, middle = vertices[-2:]
            if (y[middle] - y[first]) * (x[i] - x[middle]) > (y[i] - y[middle]) * (
                x[middle] - x[first]
            ):
                break
            vertices.pop()
        vertices.append(i)
    vertex_numbers = pa.array(range(1, len(vertices) + 1), pa.int32())
    return (
        points.take(vertices)
        .drop_columns("corner")
        .append_column("corner", vertex_numbers)
    )


def roc_convex_hull(scores: DataFrame, both_classes: bool = True) -> DataFrame:
    """Compute the vertices of each ROC curve's upper convex hull: the only cutoffs that can be cost-optimal.

    A hull vertex of the full curve is also a hull vertex of any segment that contains it. Points where the
    curve does not turn clockwise are therefore dropped first, then each slice is reduced to its local hull,
    and the hulls are merged in two stages. If ``both_classes`` is true, groups missing a class are excluded.
    """
    group_cols = grouping_columns(scores)
    slice_window = Window.partitionBy(SLICE, *group_cols).orderBy(desc("cutoff"))
    dy = col("pos").cast("decimal(18, 0)")
    dx = col("neg").cast("decimal(18, 0)")
    turns_clockwise = coalesce(
        dy * lead(dx).over(slice_window) > lead(dy).over(slice_window) * dx, lit(True)
    )
    points = with_origin(
        threshold_sweep(scores)
        .withColumn("bends", turns_clockwise)
        .where(has_both_classes() | (not both_classes))
    )
    hulls = points.where(col("bends") | (col("cutoff") == math.inf))
    hulls = hulls.select(
        SLICE, *group_cols, "cutoff", "tp", "fp", lit(0).alias("corner")
    )
    for segment_key in (
        col(SLICE),
        integer_divide(col(SLICE), _HULLS_PER_MERGE),
        lit("whole"),
    ):
        hulls = hulls.groupBy(segment_key, *group_cols).applyInArrow(
            _upper_hull, hulls.schema
        )
    return hulls.select(*group_cols, "corner", "cutoff", "tp", "fp")


def take_top_percent(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    percent: int,
) -> DataFrame:
    """Return the first ``percent`` of each group by ``order_cols``, rounded up, with ``rank`` and group ``size``."""
    return rank_rows(df, group_cols, order_cols).where(
        100 * (col("rank") - 1) < percent * col("size")
    )
