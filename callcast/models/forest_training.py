"""Distributed random forest training on binned data (cells).

Each job adds one level to every tree. Tasks build partial histograms of the candidate predictors at every open node,
Spark aggregates them, and the task that receives a tree's histogram splits its nodes. Only the trees are collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callcast.models.forest import Forest, ForestSettings
from callcast.models.forest_cells import (
    Cells,
    iter_bootstrap_samples,
    make_rng,
    with_bootstrap_draws,
)
from callcast.models.trees import (
    TREE_SCHEMA,
    Frontier,
    Tree,
    trees_from_arrow,
    trees_to_arrow,
)
from callcast.operators.encoding import Predictor
from callcast.runtime import require_collectable, num_shuffle_partitions

_CLASSES = ("class_0", "class_1")


@dataclass(frozen=True)
class _TrainingContext:
    """Task-side configuration for training forests that differ only in the number of candidate predictors per split.

    Tree IDs are consecutive across forests. Trees at the same index in each forest share their random draws.
    """

    settings: ForestSettings
    tries: Sequence[int]
    unordered: np.ndarray
    widths: np.ndarray

    def frontier(self, tree_id: int, tree: Tree, depth: int) -> Frontier:
        (forest_idx, tree_idx), nodes = divmod(
            tree_id, self.settings.trees
        ), tree.open_nodes(depth)
        draws = make_rng(self.settings.seed, tree_idx, depth, 0).random(
            (len(self.widths), len(nodes))
        )
        candidates = draws.argsort(axis=0)[: self.tries[forest_idx]].T
        return Frontier(nodes, candidates, self.widths[candidates])


def broadcast_trees(
    spark: SparkSession, trees: Sequence[Tree], extra_bytes: int = 0
) -> Broadcast:
    """Broadcast trees as an Arrow table, after checking that their size plus ``extra_bytes`` can be collected."""
    require_collectable(
        spark,
        sum(tree.nbytes for tree in trees) + extra_bytes,
        "a forest of this depth",
    )
    return spark.sparkContext.broadcast(trees_to_arrow(trees, range(len(trees))))


def _add_level(
    blocks_df: DataFrame, context: _TrainingContext, trees: Sequence[Tree], depth: int
) -> list[Tree]:
    open_node_counts = np.array([len(tree.open_nodes(depth)) for tree in trees])
    active_ids = np.flatnonzero(open_node_counts).tolist()
    if not active_ids:
        return list(trees)
    bytes_per_split = 2 * Tree.root().nbytes + context.widths.max() // 8 + 1
    trees_bc = broadcast_trees(
        blocks_df.sparkSession, trees, open_node_counts.sum() * bytes_per_split
    )

    def build_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (blocks := list(batches)):
            return
        task_trees = trees_from_arrow(trees_bc.value)
        indices = (i % context.settings.trees for i in active_ids)
        for tree_id, sample in zip(
            active_ids,
            iter_bootstrap_samples(blocks, context.widths, indices),
            strict=True,
        ):
            slots, counts = task_trees[tree_id].histogram(
                context.frontier(tree_id, task_trees[tree_id], depth), sample
            )
            columns = [np.full(len(slots), tree_id, np.int32), slots, *counts.T]
            yield pa.record_batch(columns, ["tree", "slot", *_CLASSES])

    def split_nodes(hist: pa.Table) -> pa.Table:
        tree_id = hist["tree"][0].as_py()
        [tree], counts = trees_from_arrow(trees_bc.value.slice(tree_id, 1)), [
            hist[col].to_numpy() for col in _CLASSES
        ]
        frontier = context.frontier(tree_id, tree, depth)
        updated_tree = tree.split(
            frontier,
            hist["slot"].to_numpy(),
            np.column_stack(counts),
            context.unordered,
        )
        return trees_to_arrow([updated_tree], [tree_id])

    try:
        partial_df = blocks_df.mapInArrow(
            build_histograms, "tree int, slot long, class_0 long, class_1 long"
        )
        by_tree_df = partial_df.repartition(
            min(len(active_ids), num_shuffle_partitions(blocks_df)), "tree"
        )
        histograms_df = by_tree_df.groupBy("tree", "slot").agg(
            *(F.sum(col).alias(col) for col in _CLASSES)
        )
        updated_table = (
            histograms_df.groupBy("tree")
            .applyInArrow(split_nodes, TREE_SCHEMA)
            .toArrow()
        )
    finally:
        trees_bc.destroy()
    updated_trees = dict(
        zip(
            updated_table["tree"].to_pylist(),
            trees_from_arrow(updated_table),
            strict=True,
        )
    )
    return [updated_trees.get(tree_id, tree) for tree_id, tree in enumerate(trees)]


def grow_forests(
    cells: Cells, settings: ForestSettings, predictors_per_split: Sequence[int] = ()
) -> list[Forest]:
    """Train one forest per ``predictors_per_split`` value in shared jobs. Defaults to one forest from ``settings``."""
    binning = cells.binning
    subset_sizes = predictors_per_split or [
        settings.predictors_per_split or math.isqrt(len(binning.predictors))
    ]
    context = _TrainingContext(
        settings,
        subset_sizes,
        np.array([p.categorical for p in binning.predictors]),
        np.array(binning.sizes),
    )
    trees = [Tree.root()] * (settings.trees * len(subset_sizes))
    blocks_df = with_bootstrap_draws(cells.blocks, settings.seed, settings.trees)
    for depth in range(settings.max_depth):
        trees = _add_level(blocks_df, context, trees, depth)
    return [
        Forest(
            binning,
            replace(settings, predictors_per_split=subset_size),
            trees[start : start + settings.trees],
        )
        for subset_size, start in zip(
            subset_sizes, range(0, len(trees), settings.trees), strict=True
        )
    ]


def fit_forest(
    df: DataFrame, label: str, predictors: Sequence[Predictor], settings: ForestSettings
) -> Forest:
    """Train a forest with bootstrap samples, Gini splits and a random subset of predictors at each node."""
    return grow_forests(Cells.of(df, label, predictors, settings.max_bins), settings)[0]
