"""Point-in-time counts of open intervals, computed without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, stack, when

from callcast.operators.ordering import running_totals


def count_open_intervals(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """For each point in time, count the intervals in its group with ``opens <= at < closes``, as ``open``.

    ``points`` has the grouping ``keys``, ``at`` and ``id_col``, which breaks ties between equal timestamps.
    ``intervals`` has ``keys``, ``opens`` and ``closes``, where null means the interval never opens or never closes.
    The count is null if the point's timestamp or any grouping key is null.

    Intervals become +1 and -1 deltas on the same timeline as the points and the count is their running total, so
    only one sort is needed regardless of group size.
    """
    valid = intervals.dropna(subset=[*keys, "opens"]).where(
        col("closes").isNull() | (col("opens") < col("closes"))
    )
    endpoints = valid.select(
        *keys, stack(lit(2), "opens", lit(1), "closes", lit(-1)).alias("at", "step")
    )
    deltas = (
        endpoints.where(col("at").isNotNull())
        .groupBy(*keys, "at")
        .agg(F.sum("step").alias("step"))
    )
    timeline = deltas.unionByName(
        points.select(*keys, "at", id_col), allowMissingColumns=True
    )
    totals = running_totals(timeline, keys, ["at", isnull("step"), id_col], ["step"])

    open_count = col("step_through")
    for name in (*keys, "at"):
        open_count = when(col(name).isNotNull(), open_count)
    return totals.where(col("step").isNull()).select(
        *keys, "at", id_col, open_count.alias("open")
    )
