"""Operators that add, mask and drop columns. All of them are projections."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when


def derive_columns(df: DataFrame, *projections: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns by applying ``projections`` in order. Each can reference the results of earlier ones."""
    for projection in projections:
        df = df.withColumns(dict(projection))
    return df


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns, raising on unknown names so that a typo cannot leak future data into a modelling table."""
    if unknown := [name for name in names if name not in df.columns]:
        raise ValueError(f"cannot drop unknown columns: {', '.join(unknown)}")
    return df.drop(*names)


def drop_by_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Drop every column whose name ends with ``suffix`` (case-insensitive). This is a no-op if none match."""
    return df.drop(
        *(name for name in df.columns if name.lower().endswith(suffix.lower()))
    )


def mask_future_events(
    df: DataFrame, anchor_col: str, event_cols: Iterable[str]
) -> DataFrame:
    """Set event timestamps later than ``anchor_col`` to null. A null anchor masks all of the row's events."""
    return df.withColumns(
        {name: when(col(name) <= col(anchor_col), col(name)) for name in event_cols}
    )
