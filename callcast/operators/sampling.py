"""Exact-size random samples and splits that are deterministic regardless of input order or partitioning.

Each row's random draw is a seeded hash of its key, and each split is a contiguous range of hashes. To
avoid a global sort, a few histogram passes find the boundary hashes, and rows are then assigned to splits
by comparing their hash with those constants.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, isnull, lit, shiftright, struct, xxhash64

from callcast.operators.ordering import rank_rows
from callcast.operators.records import repeat_rows
from callcast.runtime import cached, checkpoint, num_shuffle_partitions

DEFAULT_SEED = 42
SPLITS = ("train", "test", "validate")

# Train takes 60% of the rows and test 75% of the rest, which leaves 10% for validation.
TRAIN_SHARE = 0.6
TEST_SHARE_OF_REST = 0.75

_HISTOGRAM_BITS = 10
_LISTED_DRAWS = 4_096


class _RankSearch(NamedTuple):
    """Radix selection state: the target is the ``rank``-th of the ``size`` draws whose leading bits are ``prefix``."""

    prefix: int
    rank: int
    size: int


def random_draw(keys: Sequence[str | Column], seed: int) -> Column:
    """Return a uniform 64-bit hash that depends only on the keys and the seed."""
    return xxhash64(lit(seed).cast("long"), *keys)


def count_for_share(count: int, share: float) -> int:
    """Compute ``share * count`` in exact arithmetic, rounding half to even."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")
    return round(Fraction(str(share)) * count)


def _histogram(draws: DataFrame, shift: int) -> list[tuple[int, int]]:
    return sorted(draws.groupBy(shiftright("draw", shift)).count().collect())


def _locate(histogram: Sequence[tuple[int, int]], rank: int) -> _RankSearch:
    for prefix, size in histogram:
        if rank <= size:
            return _RankSearch(prefix, rank, size)
        rank -= size
    raise RuntimeError("the input changed while it was being split")


def _find_draws_at_ranks(
    draws: DataFrame, histogram: Sequence[tuple[int, int]], ranks: Sequence[int]
) -> list[int]:
    """Find the draws at the given ranks by radix selection. Each pass narrows all searches by about 1000x."""
    searches = [_locate(histogram, rank) for rank in ranks]
    shift = 64 - _HISTOGRAM_BITS
    while shift and searches:
        can_collect = max(search.size for search in searches) <= _LISTED_DRAWS
        next_shift = 0 if can_collect else max(shift - _HISTOGRAM_BITS, 0)
        candidates = draws.where(
            shiftright("draw", shift).isin([search.prefix for search in searches])
        )
        sub_histograms = defaultdict(list)
        for prefix, size in _histogram(candidates, next_shift):
            sub_histograms[prefix >> (shift - next_shift)].append((prefix, size))
        searches, shift = [
            _locate(sub_histograms[search.prefix], search.rank) for search in searches
        ], next_shift
    if any(search.rank < search.size for search in searches):
        raise ValueError(
            "rows with the same key lie on a cut, so the parts cannot have their exact sizes"
        )
    return [search.prefix for search in searches]


def random_parts(
    df: DataFrame, draw: Column, get_boundary_ranks: Callable[[int], Sequence[int]]
) -> Column:
    """Return an expression for each row's zero-based split index.

    ``get_boundary_ranks`` maps the row count to the ascending ranks at which each split except the last ends.
    """
    with cached(df.select(draw.alias("draw"))) as draws:
        histogram = _histogram(draws, 64 - _HISTOGRAM_BITS)
        ranks = get_boundary_ranks(sum(size for _, size in histogram))
        upper_bounds = _find_draws_at_ranks(
            draws, histogram, [rank for rank in ranks if rank]
        )
    empty_split_bounds = [float("-inf")] * (len(ranks) - len(upper_bounds))
    return sum(
        ((draw > bound).cast("int") for bound in empty_split_bounds + upper_bounds),
        lit(0),
    )


def three_way_split(
    df: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    train_share: float = TRAIN_SHARE,
    test_share_of_rest: float = TEST_SHARE_OF_REST,
) -> DataFrame:
    """Add ``split``: train, test or validate, in exact proportions. ``key`` must be unique."""

    def get_boundary_ranks(count: int) -> list[int]:
        train_size = count_for_share(count, train_share)
        return [
            train_size,
            train_size + count_for_share(count - train_size, test_share_of_rest),
        ]

    return df.withColumn(
        "split",
        lit(list(SPLITS))[
            random_parts(df, random_draw([key], seed), get_boundary_ranks)
        ],
    )


def stratified_split(
    df: DataFrame,
    key: str,
    strata: Sequence[str],
    seed: int = DEFAULT_SEED,
    train_share: float = TRAIN_SHARE,
    test_share_of_rest: float = TEST_SHARE_OF_REST,
) -> DataFrame:
    """Add a ``split`` column with exact proportions within each stratum. Supports any number of strata."""

    def compute_split_size(count: Column, share: float) -> Column:
        return bround(count * lit(str(share)).cast("decimal(16, 15)"))

    ranked = rank_rows(df, strata, [random_draw([key], seed), key], "_rank", "_size")
    train_size = compute_split_size(col("_size"), train_share).cast("long")
    test_size = compute_split_size(col("_size") - train_size, test_share_of_rest)
    split_index = (col("_rank") > train_size).cast("int") + (
        col("_rank") > train_size + test_size
    ).cast("int")
    return ranked.withColumn("split", lit(list(SPLITS))[split_index]).drop(
        "_rank", "_size"
    )


def assign_folds(
    df: DataFrame, key: str, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, from 1 to ``folds``; fold sizes differ by one at most. ``key`` must be unique."""
    if num_folds < 2:
        raise ValueError(f"there must be at least two folds, not {num_folds}")
    fold_index = random_parts(
        df,
        random_draw([key], seed),
        lambda count: [count * k // num_folds for k in range(1, num_folds)],
    )
    return df.withColumn("fold", fold_index + 1)


def number_duplicates(df: DataFrame, index_col: str) -> DataFrame:
    """Number each row's duplicates to give a keyless table a unique key. Duplicates are counted, not shuffled."""
    row_counts = checkpoint(df.groupBy(*df.columns).agg(F.count("*").alias("_copies")))
    return repeat_rows(row_counts, col("_copies"), index_col).drop("_copies")


def sample_fraction(
    df: DataFrame, fraction: float, key: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows, without replacement.

    Pass a unique ``key`` if one exists. Without it, each duplicate of a row is sampled separately.
    """
    if key is None:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        key_cols = [*df.columns, *(isnull(name) for name in df.columns), "_copy"]
        candidates = number_duplicates(df, "_copy")
    else:
        key_cols, candidates = [key], df
    split_index = random_parts(
        candidates,
        random_draw(key_cols, seed),
        lambda count: [count_for_share(count, fraction)],
    )
    return candidates.where(split_index == 0).select(*df.columns)


def permute_columns(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    output_col: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add the struct ``output_col``, containing ``columns`` randomly permuted across all rows.

    The rows are ordered randomly and the values are circularly shifted by one position, so every row's
    values are used exactly once.
    """
    order_cols = [random_draw([lit(output_col), key], seed), key]
    ranked = rank_rows(
        df.withColumn("_ring", lit(0)), ["_ring"], order_cols, "_place", "_size"
    )
    shifted = ranked.select(
        (col("_place") % col("_size") + 1).alias("_place"),
        struct(*columns).alias(output_col),
    )
    return (
        ranked.repartition(num_shuffle_partitions(df), "_place")
        .join(shifted, "_place")
        .select(*df.columns, output_col)
    )
