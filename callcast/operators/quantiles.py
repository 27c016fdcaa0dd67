"""Exact quantile groups, deterministic bin edges, and approximate percentiles."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    floor,
    inline,
    lit,
    log2,
    percentile_approx,
    signum,
)

from callcast.functions.numbers import integer_divide
from callcast.operators.ordering import running_totals

# Histogram buckets per power of two, for the initial pass and each refinement pass.
_LOG_SCALES = (2**6, 2**16, 2**26, 2**36)


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    variable_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into one row per non-null ``value``, with the source column name in ``variable_col``."""
    return df.unpivot(list(id_cols), list(columns), variable_col, "value").where(
        col("value").isNotNull()
    )


def quantile_groups(
    df: DataFrame, group_cols: Sequence[str], label_col: str, num_quantiles: int = 10
) -> DataFrame:
    """Bin ``value`` into exact quantile groups and return the size, range and mean label of each.

    Tied values all go to the group of their lowest rank, so some groups may be missing.
    """
    value_counts = df.groupBy(*group_cols, "value").agg(
        count("*").alias("n"), F.sum(label_col).alias("label_sum")
    )
    ranked = running_totals(value_counts, group_cols, ["value"], ["n"])
    quantile = 1 + integer_divide(
        num_quantiles * (col("n_through") - col("n")), col("n_total")
    )
    return ranked.groupBy(*group_cols, quantile.cast("int").alias("group")).agg(
        F.sum("n").alias("n"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        (F.sum("label_sum") / F.sum("n")).alias("rate"),
    )


class _Bucket(NamedTuple):
    column: str
    least: float
    greatest: float
    n: int

    def holds(self) -> Column:
        return (col("column") == self.column) & col("value").between(
            self.least, self.greatest
        )


def _log_histogram(df: DataFrame, buckets_per_doubling: int) -> list[_Bucket]:
    value = col("value")
    buckets = df.groupBy(
        "column", signum(value), floor(log2(F.abs(value)) * buckets_per_doubling)
    )
    return [
        _Bucket(row.column, *row[-3:])
        for row in buckets.agg(F.min(value), F.max(value), count("*")).collect()
    ]


def _adaptive_histogram(df: DataFrame, num_bins: int) -> list[_Bucket]:
    """Build a log-scale histogram, repeatedly splitting multi-value buckets that exceed the target bin size."""
    buckets = _log_histogram(df, _LOG_SCALES[0])
    totals = Counter()
    for bucket in buckets:
        totals[bucket.column] += bucket.n
    for scale in _LOG_SCALES[1:]:
        oversized = {
            b
            for b in buckets
            if b.least < b.greatest and b.n * num_bins > totals[b.column]
        }
        if not oversized:
            break
        refined = _log_histogram(
            df.where(reduce(or_, (bucket.holds() for bucket in oversized))), scale
        )
        buckets = [bucket for bucket in buckets if bucket not in oversized] + refined
    return sorted(buckets)


def _edges(buckets: Sequence[_Bucket], num_bins: int) -> list[float]:
    total = sum(bucket.n for bucket in buckets)
    cumulative_count = 0
    upper_edge_by_bin = {}
    for bucket in buckets:
        # Assign buckets by midpoint rank so the rare and common values of an imbalanced flag get separate bins.
        upper_edge_by_bin[
            num_bins * (2 * cumulative_count + bucket.n) // (2 * total)
        ] = bucket.greatest
        cumulative_count += bucket.n
    return list(upper_edge_by_bin.values())[:-1]


def bin_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[str, list[float]]:
    """Return each column's inclusive upper edges for up to ``num_bins`` similar-sized bins, omitting the last edge.

    The edges are computed from histograms, which unlike quantile sketches do not depend on partitioning.
    """
    if not columns:
        return {}
    unpivoted = unpivot_columns(
        df.select(*(col(name).cast("double") for name in columns)), columns, "column"
    )
    buckets = _adaptive_histogram(unpivoted.where(F.abs("value") < math.inf), num_bins)
    return {
        name: _edges([bucket for bucket in buckets if bucket.column == name], num_bins)
        for name in columns
    }


def approx_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 4_000,
) -> DataFrame:
    """Estimate percentiles of ``value`` to within ``n / accuracy`` ranks using a mergeable sketch. ``n`` is exact."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    aggregated = df.groupBy(*group_cols).agg(
        count("value").alias("n"), estimates.alias("value")
    )
    with_percentiles = aggregated.withColumn("percentile", lit(list(percentiles)))
    return with_percentiles.select(
        *group_cols, "n", inline(arrays_zip("percentile", "value"))
    )
