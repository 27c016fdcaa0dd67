"""Running totals, ranks and lagged values over groups of any size.

A standard window sends an entire group to one task. These operators instead sample boundaries that range-partition
the sorted rows into similarly sized *slices*, then shuffle once by slice. Windows run within each slice, and groups
that span a boundary are corrected with aggregates from their other slices. Only a slice's first and last groups can
span a boundary, so there are at most two correction rows per slice regardless of data size, and they are broadcast.

A sort order is a list of columns, sorted ascending with nulls first. Use ``descending_key`` to sort a numeric column
in descending order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    from_json,
    get,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from callcast.functions.literals import is_one_of
from callcast.operators.joins import null_safe_join
from callcast.runtime import checkpoint, num_shuffle_partitions

SLICE = "_slice"
_SAMPLES_PER_SLICE = 100


def descending_key(column: str) -> Column:
    return -col(column)


def _packed(columns: Sequence[Column | str]) -> Column:
    """Pack columns into a single struct with the same sort order."""
    return struct(
        *(
            value.alias(name)
            for name, value in _order_columns(columns or [lit(0)]).items()
        )
    )


def _slice_window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    return Window.partitionBy(SLICE, *keys).orderBy(*_order_columns(order))


def _order_columns(order: Sequence[Column | str]) -> dict[str, Column]:
    """Assign column names to the sort keys. Inlining an expression in each window would cost one sort per window."""
    return {
        f"_order_{i}": col(key) if isinstance(key, str) else key
        for i, key in enumerate(order)
    }


def _sample_slice_boundaries(
    df: DataFrame, sort_key: Column, num_slices: int
) -> tuple[Column, list[int]]:
    """Return a constant array of up to ``num_slices - 1`` boundary sort keys, and the hashes of their groups.

    Any boundaries give correct results, even after losing precision in the JSON round trip. Using sample
    quantiles keeps the slices balanced.
    """
    sample = df.sample(
        min(1.0, _SAMPLES_PER_SLICE * num_slices / (df.count() or 1)), seed=0
    )
    sampled_keys = sample.agg(sort_array(collect_list(sort_key)).alias("places"))
    quantiles = transform(
        sequence(lit(1), lit(num_slices - 1)), lambda i: i / num_slices
    )
    boundaries = array_compact(
        transform(quantiles, lambda q: get("places", (q * size("places")).cast("int")))
    )
    array_type = sampled_keys.schema[0].dataType
    hashes = transform(
        from_json(to_json(boundaries), array_type),
        lambda key: xxhash64(key["_order_0"]),
    )
    boundaries_json, group_hashes = sampled_keys.select(
        to_json(boundaries), hashes
    ).first()
    return sort_array(from_json(lit(boundaries_json), array_type)), group_hashes


def _cross_slice_corrections(
    sliced: DataFrame,
    keys: Sequence[str],
    slice_aggs: Sequence[Column],
    corrections: Mapping[str, Column],
) -> DataFrame:
    spans_slices = count("*").over(Window.partitionBy(*keys)) > 1
    summary = (
        sliced.groupBy(SLICE, *keys)
        .agg(*slice_aggs)
        .withColumns({**corrections, "_crossing": spans_slices})
    )
    return broadcast(summary.where("_crossing").select(SLICE, *keys, *corrections))


def _apply_sliced_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    local: Mapping[str, Column],
    slice_aggs: Sequence[Column],
    corrections: Mapping[str, Column],
) -> DataFrame:
    """Add ``SLICE``, the ``local`` windows within each slice, and the ``corrections`` windows over ``slice_aggs``."""
    df = checkpoint(df)
    num_slices = min(df.rdd.getNumPartitions(), num_shuffle_partitions(df))
    sliced = df.withColumn(SLICE, lit(0))
    boundary_df = sliced.limit(0)
    shuffled = sliced.coalesce(1)
    if num_slices > 1:
        group_key = _packed(keys)
        sort_key = _packed([group_key, *order])
        boundaries, boundary_hashes = _sample_slice_boundaries(df, sort_key, num_slices)
        sliced = sliced.withColumn("_place_in_order", sort_key)
        for step in (
            1 << bit for bit in reversed(range((num_slices - 1).bit_length()))
        ):
            past_boundary = col("_place_in_order") > get(
                boundaries, col(SLICE) + step - 1
            )
            sliced = sliced.withColumn(
                SLICE, col(SLICE) + when(past_boundary, step).otherwise(0)
            )
        sliced = sliced.drop("_place_in_order")
        boundary_df = sliced.withColumn("_group", xxhash64(group_key)).where(
            is_one_of("_group", boundary_hashes)
        )
        shuffled = sliced.repartitionById(num_slices, SLICE)
    windowed = (
        shuffled.withColumns(_order_columns(order))
        .withColumns(local)
        .drop(*_order_columns(order))
    )
    return null_safe_join(
        windowed,
        _cross_slice_corrections(boundary_df, keys, slice_aggs, corrections),
        [SLICE, *keys],
        "left",
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """For each of ``columns``, add the inclusive running sum ``<name>_through`` and the group total ``<name>_total``.

    Sums are grouped by ``keys``, and nulls count as 0. ``order`` should be unique within a group, since tied rows
    stay in one slice and are summed in nondeterministic order. The result also includes ``SLICE``.
    """
    group_window = Window.partitionBy(*keys)
    slice_window = _slice_window(keys, order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    local, corrections = {}, {}
    for name in columns:
        local[f"{name}_through"] = F.sum(name).over(running_window)
        local[f"{name}_total"] = F.sum(name).over(full_slice_window)
        corrections[f"_{name}_through"] = F.sum(name).over(
            _preceding_rows(group_window.orderBy(SLICE))
        )
        corrections[f"_{name}_total"] = F.sum(name).over(group_window) - zeroifnull(
            name
        )
    sums = _apply_sliced_windows(
        df,
        keys,
        order,
        local,
        [F.sum(name).alias(name) for name in columns],
        corrections,
    )
    return sums.withColumns(
        {name: zeroifnull(name) + zeroifnull(f"_{name}") for name in local}
    ).drop(*corrections)


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str = "rank",
    size_col: str = "size",
) -> DataFrame:
    """Add each row's 1-based row number within its group, sorted by ``order``, and the group's row count."""
    ranked = running_totals(df.withColumn("_row", lit(1)), keys, order, ["_row"])
    return ranked.withColumnsRenamed(
        {"_row_through": rank_col, "_row_total": size_col}
    ).drop("_row", SLICE)


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """For each of ``columns``, add ``previous_<name>``: the last non-null value in the group's preceding rows."""
    earlier_rows = _preceding_rows(_slice_window(keys, order))
    earlier_slices = _preceding_rows(Window.partitionBy(*keys).orderBy(SLICE))
    local = {
        f"previous_{name}": last(name, True).over(earlier_rows) for name in columns
    }
    corrections = {
        f"_previous_{name}": last(name, True).over(earlier_slices) for name in columns
    }
    last_values = [
        max_by(name, when(isnotnull(name), _packed(order))).alias(name)
        for name in columns
    ]
    windowed = _apply_sliced_windows(df, keys, order, local, last_values, corrections)
    return windowed.withColumns(
        {name: coalesce(name, f"_{name}") for name in local}
    ).drop(SLICE, *corrections)


def reverse_running_max(
    totals: DataFrame,
    keys: Sequence[str],
    reverse_order: Sequence[Column | str],
    column: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the maximum of ``column`` over the current and all following rows of the group.

    ``totals`` must come from ``running_totals``, and ``reverse_order`` must be the reverse of the order used there.
    """
    later_slices = _preceding_rows(Window.partitionBy(*keys).orderBy(desc(SLICE)))
    reverse_window = Window.partitionBy(SLICE, *keys).orderBy(*reverse_order)
    local = totals.withColumn(
        output_col,
        F.max(column).over(reverse_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    corrections = _cross_slice_corrections(
        totals,
        keys,
        [F.max(column).alias(column)],
        {"_later": F.max(column).over(later_slices)},
    )
    joined = null_safe_join(local, corrections, [SLICE, *keys], "left")
    return joined.withColumn(output_col, greatest(output_col, "_later")).drop("_later")
