"""Random forest evaluation: out-of-bag error, predictor importance, partial dependence and hyperparameter tuning."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    try_divide,
    when,
)

from callcast.models.forest import Forest, ForestSettings
from callcast.models.forest_cells import CellBlock, Cells, read_blocks
from callcast.models.forest_training import broadcast_trees, grow_forests
from callcast.models.trees import Tree, trees_from_arrow
from callcast.operators.encoding import Predictor, level_text
from callcast.operators.roc import labelled_scores, roc_area
from callcast.operators.sampling import permute_columns
from callcast.runtime import num_shuffle_partitions, create_small_dataframe

_OOB_COUNT_COLUMNS = ("n", "judged", "fp", "fn")
_NO_PREDICTOR = ""


def _count_block_oob_errors(
    block: CellBlock, trees: Sequence[Tree], seed: int, sizes: Sequence[int]
) -> np.ndarray:
    """Compute a block's ``_OOB_COUNT_COLUMNS`` for each forest size in ``sizes``, which must be ascending."""
    cell_idx = np.arange(len(block.rows))
    labels = np.repeat(block.label == 1, block.rows)
    n_oob_trees, votes = np.zeros((2, len(labels)), np.int32)
    counts = []
    for tree_idx, tree in enumerate(trees):
        is_oob = block.row_draws(seed, tree_idx) == 0
        n_oob_trees += is_oob
        votes += is_oob & np.repeat(
            tree.majority[tree.route(block.bins, cell_idx)], block.rows
        )
        if tree_idx + 1 in sizes:
            is_error = (n_oob_trees > 0) & ((2 * votes > n_oob_trees) != labels)
            counts.append(
                [
                    len(labels),
                    np.count_nonzero(n_oob_trees),
                    (is_error & ~labels).sum(),
                    (is_error & labels).sum(),
                ]
            )
    return np.array(counts)


def out_of_bag_errors(
    df: DataFrame,
    label_col: str,
    predictors: Sequence[Predictor],
    settings: ForestSettings,
    sizes: Sequence[int],
) -> DataFrame:
    """Train a forest and return the out-of-bag error of its first ``k`` trees for each ``k`` in ``sizes``.

    Each row is classified by majority vote of the trees whose bootstrap sample excluded it; ``judged`` counts
    the rows with at least one such tree. Bootstrap weights are regenerated from the seed rather than stored.
    """
    sizes = sorted(set(sizes))
    if not 1 <= sizes[0] <= sizes[-1] <= settings.trees:
        raise ValueError(f"sizes must lie between 1 and {settings.trees}")
    cells = Cells.of(df, label_col, predictors, settings.max_bins, tracked=True)
    trees_broadcast = broadcast_trees(
        df.sparkSession, grow_forests(cells, settings)[0].trees
    )

    def count_partition_errors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = trees_from_arrow(trees_broadcast.value)
        counts = np.zeros((len(sizes), len(_OOB_COUNT_COLUMNS)), np.int64)
        for block in read_blocks(batches):
            counts += _count_block_oob_errors(block, trees, settings.seed, sizes)
        yield pa.record_batch(
            {
                "trees": np.int32(sizes),
                **dict(zip(_OOB_COUNT_COLUMNS, counts.T, strict=True)),
            }
        )

    partition_counts = cells.blocks.mapInArrow(
        count_partition_errors, "trees int, n long, judged long, fp long, fn long"
    )
    totals = partition_counts.groupBy("trees").agg(
        *(F.sum(name).alias(name) for name in _OOB_COUNT_COLUMNS)
    )
    return totals.withColumn("error_rate", try_divide(col("fp") + col("fn"), "judged"))


def predictor_importance(
    forest: Forest, holdout_df: DataFrame, key_col: str, label_col: str
) -> DataFrame:
    """Return each predictor's normalised Gini importance and permutation importance (the drop in ROC AUC)."""
    names = [predictor.name for predictor in forest.predictors]
    permuted_df = permute_columns(
        holdout_df.select(key_col, label_col, *names),
        key_col,
        names,
        "borrowed",
        forest.settings.seed,
    )
    variants = permuted_df.withColumn(
        "shuffled", explode(lit([_NO_PREDICTOR, *names]))
    ).withColumns(
        {
            name: when(col("shuffled") == name, col("borrowed")[name]).otherwise(
                col(name)
            )
            for name in names
        }
    )
    scores = labelled_scores(
        variants.withColumn("votes", forest.votes()), "votes", label_col, ["shuffled"]
    )
    auc = dict(roc_area(scores).select("shuffled", "auc").collect())
    baseline_auc = auc.get(_NO_PREDICTOR)
    results = (
        (
            name,
            share,
            baseline_auc,
            None if baseline_auc is None else baseline_auc - auc[name],
        )
        for name, share in forest.gini_shares().items()
    )
    schema = "predictor string, gini_share double, test_auc double, auc_drop double"
    return create_small_dataframe(holdout_df.sparkSession, results, schema)


def partial_dependence(
    forest: Forest, df: DataFrame, grid: Mapping[str, Sequence]
) -> DataFrame:
    """Compute the mean class 1 vote share with one predictor fixed at each grid value and the others unchanged.

    Categorical predictors are evaluated at every level, and numeric predictors at the values in ``grid``, given in
    the predictor's unit. Rows that differ only in the fixed predictor are aggregated first, so scoring cost scales
    with the number of bin combinations rather than the number of rows.
    """
    bin_cols = [f"bin_{i}" for i in range(len(forest.predictors))]
    grid_points = []
    for i, predictor in enumerate(forest.predictors):
        if predictor.categorical:
            values = forest.levels[predictor.name]
            bins = range(1, len(values) + 1)
        else:
            values = grid[predictor.name]
            bins = np.searchsorted(
                forest.binning.edges[predictor.name],
                np.multiply(values, predictor.unit),
            ).tolist()
        grid_points += [
            (i, predictor.name, level_text(value), bin_idx)
            for value, bin_idx in zip(values, bins, strict=True)
        ]
    grid_points = create_small_dataframe(
        df.sparkSession,
        grid_points,
        "place int, predictor string, value string, bin int",
    )

    cells = (
        df.select(forest.binning.columns()).toDF(*bin_cols).groupBy(bin_cols).count()
    )
    masked = cells.withColumn("place", explode(lit(list(range(len(bin_cols))))))
    masked = masked.withColumns(
        {name: when(col("place") != i, col(name)) for i, name in enumerate(bin_cols)}
    )
    groups = masked.repartition(num_shuffle_partitions(df), "place", *bin_cols).groupBy(
        "place", *bin_cols
    )
    votes = forest.votes([coalesce(name, "bin") for name in bin_cols]).alias("votes")
    scoring_df = groups.agg(F.sum("count").alias("rows")).join(
        broadcast(grid_points), "place"
    )
    vote_share = F.sum(col("rows") * col("votes")) / F.sum("rows") / len(forest.trees)
    by_value = scoring_df.select("predictor", "value", "rows", votes).groupBy(
        "predictor", "value"
    )
    return by_value.agg(F.sum("rows").alias("n"), vote_share.alias("vote_share"))


def tune_forest(
    df: DataFrame,
    label_col: str,
    predictors: Sequence[Predictor],
    settings: ForestSettings,
    predictors_per_split: Sequence[int],
    max_depths: Sequence[int],
) -> tuple[Forest, DataFrame]:
    """Run a grid search and return the best forest and a results table. ``df`` must have a ``split`` column.

    The best forest has the highest test ROC AUC, with ties broken by lower depth, then fewer predictors per split.
    Validation AUC is reported only for that forest. Only the deepest forests are trained, since truncating them
    yields the shallower candidates.
    """
    cells = Cells.of(
        df.where(col("split") == "train"), label_col, predictors, settings.max_bins
    )
    deepest_forests = grow_forests(
        cells,
        replace(settings, max_depth=max(max_depths)),
        sorted(predictors_per_split),
    )
    forests = [
        forest.cut(depth) for depth in sorted(max_depths) for forest in deepest_forests
    ]

    votes = posexplode(array(*(forest.votes() for forest in forests))).alias(
        "forest", "votes"
    )
    auc_df = roc_area(
        labelled_scores(
            df.select("split", label_col, votes),
            "votes",
            label_col,
            ["forest", "split"],
        )
    )
    auc = {(row.forest, row.split): row.auc for row in auc_df.collect()}
    best_idx = max(range(len(forests)), key=lambda i: auc.get((i, "test")) or 0.0)
    results = (
        (
            forest.settings.predictors_per_split,
            forest.settings.max_depth,
            forest.settings.trees,
            auc.get((i, "train")),
            auc.get((i, "test")),
            i == best_idx,
            auc.get((i, "validate")) if i == best_idx else None,
        )
        for i, forest in enumerate(forests)
    )
    schema = (
        "predictors_per_split int, max_depth int, trees int, "
        "train_auc double, test_auc double, is_best boolean, validate_auc double"
    )
    return forests[best_idx], create_small_dataframe(df.sparkSession, results, schema)
