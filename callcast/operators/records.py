"""Deduplication by key, row replication, and key validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    sqrt,
    struct,
)

from callcast.runtime import num_shuffle_partitions

_MIN_CHUNK_SIZE = 256


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols``.

    Uses an aggregate rather than a window so that each task reduces a hot key to one row before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_cols)).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest)
        .select(*(c if c in keys else f"_latest.{c}" for c in df.columns))
    )


def repeat_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row ``num_copies`` times (at least 1), with a zero-based copy index in ``index_col``.

    To avoid skew, a large count is first split into about sqrt(count) chunks, which are repartitioned
    across the cluster so that no single task generates all the copies of a row.
    """
    chunk_size = greatest(ceil(sqrt(num_copies)), lit(_MIN_CHUNK_SIZE))
    chunks = df.withColumn(
        "_first", explode(sequence(lit(0), num_copies - 1, chunk_size))
    )
    indices = sequence("_first", least(col("_first") + chunk_size, num_copies) - 1)
    return chunks.repartition(num_shuffle_partitions(df), *chunks.columns).select(
        *df.columns, explode(indices).alias(index_col)
    )


def require_unique_key(df: DataFrame, key: str) -> None:
    """Raise ``ValueError`` if ``key`` contains nulls or duplicates."""
    key_counts = df.groupBy(key).count()
    violations = key_counts.agg(
        count_if(col(key).isNull()), count_if(col(key).isNotNull() & (col("count") > 1))
    )
    num_null_keys, num_duplicate_keys = violations.first()
    if num_null_keys:
        raise ValueError(f"{key} must not be null")
    if num_duplicate_keys:
        raise ValueError(
            f"{key} must be unique, but {num_duplicate_keys} of its values are repeated"
        )


def require_partition(source_df: DataFrame, splits_df: DataFrame, key: str) -> None:
    """Raise ``RuntimeError`` unless ``splits_df`` contains every key of ``source_df`` exactly once, and no others."""
    signed_keys = source_df.select(key, lit(1).alias("sign")).union(
        splits_df.select(key, lit(-1))
    )
    if (
        num_mismatched := signed_keys.groupBy(key)
        .agg(F.sum("sign").alias("balance"))
        .where(col("balance") != 0)
        .count()
    ):
        raise RuntimeError(
            f"{num_mismatched} values of {key} are not in exactly one part"
        )
