"""Near-duplicate detection for embeddings using p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, high cosine similarity is equivalent to small Euclidean distance. Each hash table projects a vector
onto several Gaussian directions and quantises each projection into bins. Nearby vectors are likely to share all their
bins in at least one table, and these candidate pairs are compared exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    greatest,
    lit,
    size,
    when,
    xxhash64,
)

from callcast.llm.arrays import RaggedArray, mix64
from callcast.llm.linking import count_copies, find_links, label_groups
from callcast.llm.rows import KEY
from callcast.runtime import stored

# The bin width, as a multiple of the maximum distance between linked vectors.
STEP_IN_RADII = 4


def collision_probability(distance: float, bin_width: float) -> float:
    """Return the probability that two points ``distance`` apart fall in the same bin of one random projection."""
    ratio = bin_width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


@dataclass(frozen=True)
class PStableLSH:
    """LSH for cosine similarity, with ``tables`` hash tables of ``projections`` quantised projections each."""

    threshold: float
    step: float
    projections: int
    tables: int
    seed: int = 0
    crowd: int = 8
    n_landmarks: int = 8
    stray_share: float = 0.0
    least_overlap: Fraction = Fraction(0)

    @classmethod
    def tuned(
        cls, threshold: float, recall: float, n_vectors: int, seed: int = 0
    ) -> PStableLSH:
        """Choose enough projections to separate ``n_vectors`` unrelated vectors, and enough tables for ``recall``."""
        radius = max(math.sqrt(2 - 2 * threshold), 1e-3)
        bin_width = STEP_IN_RADII * radius
        p_near = collision_probability(radius, bin_width)
        p_unrelated = collision_probability(math.sqrt(2), bin_width)
        n_projections = math.ceil(
            math.log(4 * max(n_vectors, 1)) / -math.log(min(p_unrelated, 0.5))
        )
        n_tables = math.ceil(math.log1p(-recall) / math.log1p(-(p_near**n_projections)))
        return cls(threshold, bin_width, n_projections, n_tables, seed)

    def decode(self, payloads: pa.Array) -> RaggedArray:
        """Decode to L2-normalised float64 vectors. Dividing by the largest magnitude first avoids overflow."""
        vectors = RaggedArray.from_arrow(payloads)
        values = vectors.values.astype(np.float64)
        row_indices = vectors.owners
        values /= np.maximum.reduceat(np.abs(values), vectors.bounds[:-1])[row_indices]
        return RaggedArray(
            values
            / np.sqrt(RaggedArray(values**2, vectors.bounds).sums())[row_indices],
            vectors.bounds,
        )

    def _buckets(self, items: RaggedArray, n_tables: int) -> RaggedArray:
        buckets = np.empty((len(items), n_tables), np.uint64)
        for dimension in np.unique(items.lengths):
            rng = np.random.default_rng([self.seed, dimension])
            directions = (
                rng.standard_normal((dimension, n_tables * self.projections))
                / self.step
            )
            offsets = rng.random(n_tables * self.projections)
            hash_coeffs = rng.integers(1 << 63, size=(n_tables, self.projections + 1))
            rows = np.flatnonzero(items.lengths == dimension)
            bins = np.floor(
                items.take(rows).values.reshape(len(rows), -1) @ directions + offsets
            ).astype(np.int64)
            buckets[rows] = mix64(
                (bins.reshape(len(rows), n_tables, -1) * hash_coeffs[:, 1:]).sum(axis=2)
                + hash_coeffs[:, 0]
            )
        return RaggedArray(buckets.ravel(), n_tables * np.arange(len(items) + 1))

    def landmarks(self, items: RaggedArray, count: int) -> RaggedArray:
        return self._buckets(items, count)

    def signatures(self, items: RaggedArray) -> RaggedArray:
        return self._buckets(items, self.tables)

    def linked(self, left: RaggedArray, right: RaggedArray) -> np.ndarray:
        return (
            left.values.reshape(len(left), -1) @ right.values.reshape(len(right), -1).T
            >= self.threshold
        )

    def centre(self, items: RaggedArray) -> np.ndarray:
        return items.values.reshape(len(items), -1).mean(axis=0)

    def central(self, items: RaggedArray, centroid: np.ndarray) -> np.ndarray:
        """Return a mask of the vectors within half the threshold angle of ``centroid``.

        Angular distance is a metric, so these vectors all link to each other. A small margin leaves cases that are
        sensitive to rounding to the exact comparison.
        """
        min_cosine = math.cos(math.acos(self.threshold) / 2) + 1e-9
        return items.values.reshape(
            len(items), -1
        ) @ centroid > min_cosine * np.linalg.norm(centroid)


def _is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is finite, non-zero and free of nulls. Spark orders NaN above infinity."""
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    return (
        (max_abs > 0)
        & (max_abs < math.inf)
        & (size(array_compact(vector)) == size(vector))
    )


def group_by_cosine(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    within: str | None = None,
    threshold: float = 0.93,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with a float64 cosine similarity of at least ``threshold``, and label the connected components.

    Pairs below the threshold are never linked. A pair exactly at it is found with probability ``recall`` regardless
    of table size, closer pairs with higher probability, and exact duplicates always. If ``within`` is set, only rows
    with the same value in that column are compared. A row has no links if that column is null, or if its vector is
    null, empty or zero, or contains a null or non-finite value. Vectors of different lengths are never linked.

    Returns one row per input row: its ID, ``n_links`` (the number of other rows linked directly, including its
    duplicates), ``component_id`` (the smallest ID in its component) and ``kept`` (true for the component's first
    vector). Null IDs sort last, and ties on ID are broken by digest.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1], and recall in (0, 1)")
    vector = col(vector_col)
    blocking_key = col(within) if within else lit(0)
    digest = xxhash64(blocking_key, size(vector), vector)
    keyed_vectors = vectors.select(
        col(id_col).alias("id"),
        digest.alias("digest"),
        when(blocking_key.isNotNull() & _is_valid_vector(vector), digest).alias("item"),
        xxhash64(blocking_key, size(vector)).alias("scope"),
        vector.alias("payload"),
    )
    keyed_vectors = stored(keyed_vectors)
    copy_counts = count_copies(keyed_vectors, "scope")
    max_scope_size = (
        copy_counts.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )

    items = (
        keyed_vectors.select("item", "payload")
        .dropna()
        .dropDuplicates(["item"])
        .join(copy_counts.drop("first"), "item")
    )
    items = stored(items.withColumn("bytes", 8 * size("payload")))
    links = find_links(items, PStableLSH.tuned(threshold, recall, max_scope_size, seed))
    groups = label_groups(keyed_vectors.select(*KEY, "item"), copy_counts, links)
    return groups.select(col("id").alias(id_col), "n_links", "component_id", "kept")
