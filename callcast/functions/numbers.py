"""Exact arithmetic, comparisons and binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, greatest, least, lit, rint


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for counts beyond double precision."""
    return call_function("div", dividend, lit(divisor))


def varies(value: Column) -> Column:
    """Return an aggregate that checks whether a column is non-constant.

    Variance is unreliable for this because merging partial aggregates adds floating-point error.
    """
    return F.min(value) < F.max(value)


def count_edges_below(column: str, edges: Sequence[float]) -> Column:
    """Count the ascending bin ``edges`` strictly below the column's value, using binary search."""

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"IF(`{column}` <= DOUBLE('{edges[mid]!r}'), {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

    return expr(f"IF(`{column}` IS NULL, NULL, {build_search_sql(0, len(edges))})")


def step_index(fraction: Column, num_steps: int) -> Column:
    """Return the largest ``i`` up to ``num_steps`` with ``fraction >= i / num_steps`` in double precision."""
    nearest = rint(least(greatest(fraction, lit(0.0)), lit(1.0)) * num_steps)
    return (nearest - (fraction < nearest / num_steps).cast("int")).cast("int")
