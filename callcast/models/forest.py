"""A trained random forest: prediction, tabular export and serialisation."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from callcast.functions.numbers import count_edges_below
from callcast.models.trees import (
    LEAF,
    Tree,
    trees_from_arrow,
    trees_to_arrow,
    build_vote_counter,
)
from callcast.operators.encoding import Predictor, find_levels, level_code, level_text
from callcast.operators.quantiles import bin_edges
from callcast.operators.sampling import DEFAULT_SEED
from callcast.runtime import require_collectable

# Default forest size, which jobs can override.
DEFAULT_TREES = 500
DEFAULT_DEPTH = 8

_NODE_SCHEMA = (
    "tree int, node bigint, predictor string, threshold double, left_levels array<string>, "
    "left_child bigint, right_child bigint, leaf_class int"
)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. By default, each split considers ``floor(sqrt(n))`` of the ``n`` predictors."""

    trees: int = DEFAULT_TREES
    max_depth: int = DEFAULT_DEPTH
    seed: int = DEFAULT_SEED
    predictors_per_split: int | None = None
    max_bins: int = 32

    def __post_init__(self) -> None:
        if self.trees < 1 or self.max_depth < 1 or self.max_bins < 2:
            raise ValueError(
                f"a forest needs a tree, a depth of 1 or more, and 2 bins or more: {self}"
            )


@dataclass(frozen=True)
class Binning:
    """Maps predictor values to the bin indices that trees split on, using quantile bins or categorical levels."""

    predictors: tuple[Predictor, ...]
    levels: dict[str, list]
    edges: dict[str, list[float]]

    @classmethod
    def of(
        cls, df: DataFrame, predictors: Sequence[Predictor], max_bins: int
    ) -> Binning:
        numeric_cols = [
            predictor.name for predictor in predictors if not predictor.categorical
        ]
        return cls(
            tuple(predictors),
            find_levels(df, predictors),
            bin_edges(df, numeric_cols, max_bins),
        )

    @property
    def sizes(self) -> list[int]:
        """The number of bins per predictor. Categorical predictors reserve bin 0 for unseen levels."""
        return [
            len((self.levels if p.categorical else self.edges)[p.name]) + 1
            for p in self.predictors
        ]

    def columns(self) -> list[Column]:
        return [
            (
                level_code(p.name, self.levels[p.name])
                if p.categorical
                else count_edges_below(p.name, self.edges[p.name])
            )
            for p in self.predictors
        ]


@dataclass(frozen=True)
class Forest:
    """A random forest classifier with one vote per tree and row. ``cutoff`` is an optional vote-share threshold."""

    binning: Binning
    settings: ForestSettings
    trees: Sequence[Tree]
    cutoff: float | None = None

    @property
    def predictors(self) -> tuple[Predictor, ...]:
        return self.binning.predictors

    @property
    def levels(self) -> dict[str, list]:
        return self.binning.levels

    def cut(self, max_depth: int) -> Forest:
        """Return a copy truncated to a lower ``max_depth``, equivalent to retraining at that depth."""
        trees = [tree.cut(max_depth) for tree in self.trees]
        return replace(
            self, trees=trees, settings=replace(self.settings, max_depth=max_depth)
        )

    def votes(self, bin_cols: Sequence[Column] = ()) -> Column:
        """Return the number of trees that vote for class 1, or null if any predictor is null.

        If given, ``bin_cols`` overrides the bins computed from the predictor columns.
        """
        count_votes = build_vote_counter(self.trees, self.binning.sizes)

        @arrow_udf("int")
        def votes(*columns: pa.Array) -> pa.Array:
            bins = np.stack([column.fill_null(-1).to_numpy() for column in columns])
            return pa.array(
                count_votes(np.maximum(bins, 0)), mask=(bins < 0).any(axis=0)
            )

        return votes(*(bin_cols or self.binning.columns()))

    def probability(self) -> Column:
        """Return the fraction of trees that vote for class 1."""
        return self.votes() / len(self.trees)

    def classify(self, votes: Column, cutoff_percent: int | Column = 50) -> Column:
        """Return 1 if strictly more than ``cutoff_percent`` of the trees vote for class 1, otherwise 0."""
        return (100 * votes > cutoff_percent * len(self.trees)).cast("int")

    def gini_shares(self) -> dict[str, float]:
        """Return each predictor's share of the decrease in Gini impurity, or all zeros if no tree has a split."""
        predictors = self.predictors
        decrease = sum(tree.impurity_decrease(len(predictors)) for tree in self.trees)
        return {
            p.name: float(value / (decrease.sum() or 1))
            for p, value in zip(predictors, decrease, strict=True)
        }

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the forest to a DataFrame with one row per tree, including its size in ``bytes``.

        The first row holds the model metadata as JSON in ``definition``.
        """
        definition = {
            "binning": asdict(self.binning),
            "settings": asdict(self.settings),
            "cutoff": self.cutoff,
        }
        table = trees_to_arrow(self.trees, range(1, len(self.trees) + 1))
        table = table.append_column("bytes", [[tree.nbytes for tree in self.trees]])
        definitions = [json.dumps(definition)] + [None] * (len(self.trees) - 1)
        return spark.createDataFrame(table.append_column("definition", [definitions]))

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> Forest:
        size_bytes, definition = model_df.agg(
            F.sum("bytes"), F.max("definition")
        ).first()
        require_collectable(model_df.sparkSession, size_bytes, "the saved forest")
        trees = trees_from_arrow(model_df.drop("definition").toArrow().sort_by("tree"))
        metadata = json.loads(definition)
        predictors = tuple(
            Predictor.from_dict(predictor)
            for predictor in metadata["binning"].pop("predictors")
        )
        binning = Binning(predictors, **metadata["binning"])
        return cls(
            binning, ForestSettings(**metadata["settings"]), trees, metadata["cutoff"]
        )

    def nodes(self, model_df: DataFrame) -> DataFrame:
        """Expand this forest's ``to_frame`` output to one row per node, decoding bins to predictor values.

        A record goes to the left child if its numeric value is at most ``threshold`` or its categorical level is in
        ``left_levels``. Node 1 is a tree's root. Leaves have a ``leaf_class`` and null split columns.
        """
        names = [predictor.name for predictor in self.predictors]
        edges = self.binning.edges
        levels = {
            name: np.array([None, *map(level_text, values)], object)
            for name, values in self.levels.items()
        }

        def decode_tree(tree_id: int, tree: Tree) -> pa.RecordBatch:
            is_leaf = tree.predictor == LEAF
            string_type = pa.string()
            splits = list(
                zip(
                    np.where(is_leaf, None, np.take(names, tree.predictor)),
                    tree.left_bins(),
                    strict=True,
                )
            )
            columns = [
                pa.array([tree_id] * len(is_leaf), pa.int32()),
                pa.array(range(1, len(is_leaf) + 1)),
                pa.array([name for name, _ in splits], string_type),
                pa.array(
                    [
                        edges[name][bins[-1]] if name in edges else None
                        for name, bins in splits
                    ],
                    pa.float64(),
                ),
                pa.array(
                    [
                        levels[name][bins] if name in levels else None
                        for name, bins in splits
                    ],
                    pa.list_(string_type),
                ),
                *(
                    pa.array(tree.left + child_offset, mask=is_leaf)
                    for child_offset in (1, 2)
                ),
                pa.array(tree.majority.astype(np.int32), mask=~is_leaf),
            ]
            return pa.record_batch(
                columns, names=[field.split()[0] for field in _NODE_SCHEMA.split(", ")]
            )

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(
                    decode_tree,
                    batch["tree"].to_pylist(),
                    trees_from_arrow(pa.table(batch)),
                )

        return model_df.drop("definition").mapInArrow(decode_batches, _NODE_SCHEMA)
