"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from callcast.runtime import merge_group_key, create_small_dataframe

MAX_HOT_KEYS = 1_000
MIN_HOT_ROWS = 1_000
MAX_BROADCAST_KEYS = 2_000_000
MAX_RANGES = 32
_RANGE_BUCKETS = 4_096


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from the left side."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def complete(
    summary: DataFrame,
    expected: Iterable[Sequence],
    schema: str,
    counts: Sequence[str] = (),
) -> DataFrame:
    """Return one summary row per ``expected`` row, filling the ``counts`` columns with zero where there was no data.

    The summary must be grouped by the columns it shares with ``schema``. It then has no more rows than
    ``expected``, which bounds the broadcast size.
    """
    expected_df = create_small_dataframe(summary.sparkSession, expected, schema)
    keys = [name for name in expected_df.columns if name in summary.columns]
    return expected_df.join(broadcast(summary), keys, "left").fillna(0, list(counts))


def broadcast_if_small(
    keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Count a narrow table and add a broadcast hint if it has at most ``max_rows``. Larger ones use a shuffle join."""
    return broadcast(keys) if keys.count() <= max_rows else keys


def build_range_filter(keys: DataFrame, key: str) -> Column:
    """Build a predicate covering every value of the integer column ``key`` that lets a Parquet scan skip pages.

    It has at most ``MAX_RANGES`` ranges, chosen to exclude the widest gaps between values.
    """
    low, high = keys.agg(F.min(key), F.max(key)).first()
    if low is None:
        return lit(False)
    bucket = shiftright(
        col(key).cast("long"), ((high - low) // _RANGE_BUCKETS).bit_length()
    )
    lows, highs = zip(
        *sorted(
            row[1:]
            for row in keys.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        )
    )
    splits = sorted(
        sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])[
            : MAX_RANGES - 1
        ]
    )
    ranges = (
        col(key).between(lows[start], highs[stop - 1])
        for start, stop in pairwise([0, *splits, len(lows)])
    )
    return reduce(or_, ranges)


def hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the keys that account for at least 0.1% of the rows and at least ``MIN_HOT_ROWS`` rows.

    Frequencies are estimated in a single pass with fixed-size sketches.
    """
    top_k = call_function(
        "approx_top_k", xxhash64(*keys), lit(MAX_HOT_KEYS), lit(10 * MAX_HOT_KEYS)
    )
    total, counts = 0, Counter()
    for _, row_count, frequent_items in (
        rows.groupBy(merge_group_key()).agg(F.count("*"), top_k).collect()
    ):
        total += row_count
        counts.update(dict(frequent_items))
    threshold = max(MIN_HOT_ROWS, total / MAX_HOT_KEYS)
    return [
        key_hash
        for key_hash, count in counts.most_common(MAX_HOT_KEYS)
        if count >= threshold
    ]


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size with unique keys, using null-safe equality.

    Rows with a hot key avoid the shuffle through a broadcast join against just those keys' lookup rows, of which
    there are at most ``MAX_HOT_KEYS``. The remaining rows use a regular join. ``rows`` is read up to three
    times, so it should be a scan or a checkpoint. ``how`` must be inner, left, left_semi or left_anti.
    """
    hot_hashes = hot_key_hashes(rows, keys)
    if not hot_hashes:
        return null_safe_join(rows, lookup, keys, how)
    is_hot = xxhash64(
        *(col(key).try_cast(rows.schema[key].dataType) for key in keys)
    ).isin(hot_hashes)
    hot_joined = null_safe_join(
        rows.where(is_hot), broadcast(lookup.where(is_hot)), keys, how
    )
    return hot_joined.unionByName(
        null_safe_join(rows.where(~is_hot), lookup, keys, how)
    )


def exclude_keys(
    rows: DataFrame, excluded: DataFrame, key: str, unique: bool = False
) -> DataFrame:
    """Remove rows whose key appears in ``excluded`` using a null-safe anti join. Duplicate rows are preserved.

    Set ``unique`` when ``rows`` has no duplicate keys to skip hot key detection.
    """
    join = null_safe_join if unique else lookup_join
    return join(rows, excluded.select(key).distinct(), [key], "left_anti")


def exclude_keys_multi(
    rows: DataFrame, excluded: Sequence[DataFrame], key: str, unique: bool = False
) -> DataFrame:
    """Remove rows whose key appears in any of the ``excluded`` tables, using a single anti join."""
    if not excluded:
        return rows
    return exclude_keys(
        rows,
        reduce(DataFrame.union, (table.select(key) for table in excluded)),
        key,
        unique,
    )
