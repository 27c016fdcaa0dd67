"""Reducing a training table to what a forest needs of it.

Rows that agree in every bin and in the label are the same to a tree, so Spark counts them into *cells*.
A bootstrap sample takes each row a Poisson(1) number of times, and so a cell of n rows a Poisson(n)
number of times. From there on the work depends on the number of cells, which the bins bound, and not
on the number of rows.

Cells are packed in blocks by their values, and every draw is seeded by its block and tree. A seed thus
gives the same forest on any cluster, and a task that is run again repeats its draws.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, least, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from callcast.functions.flags import binary_label
from callcast.models.forest import Binning
from callcast.models.trees import JointBins, Sample
from callcast.operators.encoding import Predictor
from callcast.operators.records import repeat_rows
from callcast.runtime import cached, checkpoint

_CELLS_PER_BLOCK = 8_192
_BLOCKS_PER_TASK = 64
_TRACKED_ROWS_PER_CELL = 512
_DRAWS = StructField("draws", ArrayType(BinaryType()))

# Poisson(1) inverse CDF, indexed by a 16-bit integer; a lookup is several times faster than NumPy's sampler.
_POISSON_1_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def make_rng(seed: int, *spawn_key: int) -> np.random.Generator:
    return np.random.default_rng(
        np.random.SeedSequence(seed % 2**64, spawn_key=spawn_key)
    )


class CellBlock(NamedTuple):
    """A block of cells with their bins, labels and row counts. If ``tracked``, rows are sampled individually."""

    number: int
    tracked: bool
    bins: np.ndarray
    label: np.ndarray
    rows: np.ndarray

    def row_draws(self, seed: int, tree_idx: int) -> np.ndarray:
        """Return a tree's bootstrap weight for each row of a tracked block, ordered by cell."""
        return _POISSON_1_LOOKUP.take(
            make_rng(seed, tree_idx, self.number).integers(
                2**16, size=self.rows.sum(), dtype=np.uint16
            )
        )

    def cell_draws(self, seed: int, tree_idx: int) -> np.ndarray:
        """Return a tree's bootstrap weight for each cell."""
        if self.tracked:
            return np.diff(
                self.row_draws(seed, tree_idx)
                .cumsum(dtype=np.int64)
                .take(self.rows.cumsum() - 1),
                prepend=0,
            )
        rng = make_rng(seed, tree_idx, self.number)
        multi_row_idx = np.flatnonzero(self.rows > 1)
        draws = _POISSON_1_LOOKUP.take(
            rng.integers(2**16, size=len(self.rows), dtype=np.uint16)
        ).astype(np.int64)
        draws[multi_row_idx] = rng.poisson(self.rows.take(multi_row_idx))
        return draws


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[CellBlock]:
    for batch in batches:
        for block_id, tracked, *list_fields in zip(
            *batch.select(CellBlock._fields).columns, strict=True
        ):
            bins, labels, row_counts = (
                field.values.to_numpy() for field in list_fields
            )
            yield CellBlock(
                block_id.as_py(),
                tracked.as_py(),
                bins.reshape(-1, len(row_counts)),
                labels,
                row_counts,
            )


def with_bootstrap_draws(blocks: DataFrame, seed: int, n_trees: int) -> DataFrame:
    """Add each tree's bootstrap weights as ``draws`` and checkpoint, to avoid resampling at every tree level.

    Each tree's entry is a one-byte item size followed by the weights, compressed to about three bits each.
    """

    def append_draws(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block in enumerate(read_blocks([batch])):
                draws = [
                    _compress_draws(block.cell_draws(seed, tree_idx))
                    for tree_idx in range(n_trees)
                ]
                yield batch.take([row_idx]).append_column("draws", pa.array([draws]))

    return checkpoint(
        blocks.mapInArrow(append_draws, StructType([*blocks.schema, _DRAWS]))
    )


def _compress_draws(draws: np.ndarray) -> bytes:
    downcast = draws.astype(np.min_scalar_type(draws.max()))
    return bytes([downcast.itemsize]) + pa.compress(downcast, "zstd", asbytes=True)


def iter_bootstrap_samples(
    batches: Sequence[pa.RecordBatch], n_bins: np.ndarray, tree_indices: Iterable[int]
) -> Iterator[Sample]:
    """Yield each requested tree's partial bootstrap sample from batches of ``with_bootstrap_draws`` output.

    The same ``Sample`` is reused, so each iteration overwrites the previous weights.
    """
    blocks = list(read_blocks(batches))
    codec = pa.Codec("zstd")
    bins = np.hstack([block.bins for block in blocks])
    labels = np.hstack([block.label for block in blocks])
    downcast_bins = bins.astype(np.min_scalar_type(n_bins.max()))
    cell_idx = np.arange(len(labels))
    sample = Sample(
        downcast_bins,
        cell_idx,
        labels.astype(np.uint8),
        np.empty(len(cell_idx), np.int64),
        JointBins.of(bins, n_bins),
    )
    weight_views = np.split(
        sample.weight, np.cumsum([len(block.rows) for block in blocks])[:-1]
    )
    draws_by_block = [draws.values for batch in batches for draws in batch["draws"]]
    for tree_idx in tree_indices:
        for weights, draws in zip(weight_views, draws_by_block, strict=True):
            buffer = draws[tree_idx].as_buffer()
            weights[:] = np.frombuffer(
                codec.decompress(buffer[1:], buffer[0] * len(weights)), f"u{buffer[0]}"
            )
        yield sample


@dataclass(frozen=True)
class Cells:
    """Aggregated training cells, stored as checkpointed ``blocks`` with a bounded number of blocks per partition."""

    binning: Binning
    blocks: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        label_col: str,
        predictors: Sequence[Predictor],
        max_bins: int,
        tracked: bool = False,
    ) -> Cells:
        """Bin ``df`` and aggregate it into cells. The input must have a 0/1 label and no nulls."""
        with cached(
            df.select(label_col, *(predictor.name for predictor in predictors))
        ) as train_df:
            n_rows = train_df.count()
            binning = Binning.of(train_df, predictors, max_bins)
            bin_cols = [f"bin_{i}" for i in range(len(predictors))]
            binned = train_df.select(*binning.columns(), binary_label(label_col)).toDF(
                *bin_cols, "label"
            )
            cells = binned.groupBy(binned.columns).agg(count("*").alias("rows"))
            max_cells = min(n_rows, 2 * math.prod(binning.sizes))
            if tracked:
                cells, max_cells = (
                    _split_large_cells(cells),
                    max_cells + n_rows // _TRACKED_ROWS_PER_CELL,
                )
            return cls(
                binning,
                checkpoint(_pack_into_blocks(cells, bin_cols, max_cells, tracked)),
            )


def _split_large_cells(cells: DataFrame) -> DataFrame:
    """Split large cells so that per-row sampling is distributed across many tasks."""
    exploded = repeat_rows(cells, ceil(col("rows") / _TRACKED_ROWS_PER_CELL), "piece")
    remaining = col("rows") - col("piece") * _TRACKED_ROWS_PER_CELL
    return exploded.withColumn("rows", least(remaining, lit(_TRACKED_ROWS_PER_CELL)))


def _pack_into_blocks(
    cells: DataFrame, bin_cols: Sequence[str], max_cells: int, tracked: bool
) -> DataFrame:
    sort_keys = [(name, "ascending") for name in cells.columns]

    def pack_block(block: pa.Table) -> pa.Table:
        if any(column.null_count for column in block.columns):
            raise ValueError("a forest cannot be grown on rows with nulls")
        block = block.sort_by(sort_keys)
        bins = np.concatenate([block[name].to_numpy() for name in bin_cols])
        values = (
            block["number"][0],
            tracked,
            bins,
            block["label"].to_numpy(),
            block["rows"].to_numpy(),
        )
        return pa.table([[value] for value in values], names=CellBlock._fields)

    n_blocks = max(1, math.ceil(max_cells / _CELLS_PER_BLOCK))
    n_partitions = min(
        n_blocks,
        max(
            cells.sparkSession.sparkContext.defaultParallelism,
            n_blocks // _BLOCKS_PER_TASK,
        ),
    )
    bucketed = cells.withColumn(
        "number", pmod(xxhash64(*cells.columns), lit(n_blocks)).cast("int")
    )
    schema = "number int, tracked boolean, bins array<int>, label array<int>, rows array<long>"
    return (
        bucketed.repartitionById(n_partitions, "number")
        .groupBy("number")
        .applyInArrow(pack_block, schema)
    )
