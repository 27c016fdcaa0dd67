"""Task-level decision tree operations: route binned rows, build per-node histograms, and split on the merged counts.

Rows are passed as ``bins``, an integer matrix of shape (predictors, rows).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LEAF = -1
MAX_INDEX_BYTES = 128 << 20
_ROWS_PER_LOOKUP = 128
# Rows are counted one tile at a time, so the working set fits in the CPU cache regardless of the task's row count.
ROWS_PER_TILE = 12_288
_MAX_JOINT_BINS = 4_096
_MAX_LOOKUP_NODES = 192

TREE_SCHEMA = (
    "tree int, predictor array<long>, left array<long>, depth array<long>, width array<long>, "
    "class_weights array<long>, goes_right binary"
)


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Take values at indices known to be in range. Wrap mode is used only because NumPy runs it twice as fast."""
    return values.take(places, mode="wrap")


class JointBins(NamedTuple):
    """Binned rows, with the bins of each group of adjacent predictors combined into a single code in ``codes``."""

    widths: np.ndarray
    groups: list[slice]
    codes: np.ndarray

    @classmethod
    def of(cls, bins: np.ndarray, widths: np.ndarray) -> JointBins:
        starts = [0]
        for i in range(1, len(widths)):
            if math.prod(widths[starts[-1] : i + 1].tolist()) > _MAX_JOINT_BINS:
                starts.append(i)
        groups = [slice(*bounds) for bounds in pairwise([*starts, len(widths)])]
        return cls(
            widths,
            groups,
            np.array(
                [np.ravel_multi_index(bins[group], widths[group]) for group in groups]
            ),
        )

    def finder(self, regions: np.ndarray) -> Callable[[slice], np.ndarray]:
        """Build a function that maps each row of a tile to its region index, or past the last region if none matches.

        ``regions`` has a bin mask for each of a few disjoint regions, with the bins of all predictors concatenated.
        """

        def outer_and(acc: np.ndarray, masks: np.ndarray) -> np.ndarray:
            return (acc[:, :, None] & masks[:, None, :]).reshape(len(acc), -1)

        bits = np.zeros((regions.shape[1], math.ceil(len(regions) / 64) * 64), bool)
        bits[:, : len(regions)] = regions.T
        words = np.packbits(bits, axis=1, bitorder="little").view("<u8").T.copy()
        by_predictor = [
            words[:, start:stop]
            for start, stop in pairwise([0, *self.widths.cumsum().tolist()])
        ]
        tables = [reduce(outer_and, by_predictor[group]) for group in self.groups]

        def find_regions(tile: slice) -> np.ndarray:
            region_index = 0
            for word in reversed(range(len(words))):
                candidate_masks = map(
                    _take_unchecked,
                    (table[word] for table in tables),
                    self.codes[:, tile],
                )
                trailing_zeros = np.bitwise_count(
                    reduce(np.bitwise_and, candidate_masks) - 1
                )
                region_index = trailing_zeros + (trailing_zeros == 64) * np.uint8(
                    region_index
                )
            return region_index.astype(np.intp)

        return find_regions


class Sample(NamedTuple):
    """A tree's training sample: column indices ``rows`` into ``bins``, with labels, weights and optional joint bins."""

    bins: np.ndarray
    rows: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    joint: JointBins | None = None


class Frontier(NamedTuple):
    """The nodes that may still be split, with each node's candidate predictors and their bin counts.

    Each bin of each candidate has a histogram *slot*, numbered consecutively across candidates and nodes.
    """

    nodes: np.ndarray
    tried: np.ndarray
    widths: np.ndarray

    @property
    def first_slots(self) -> np.ndarray:
        return self.widths.cumsum().reshape(self.widths.shape) - self.widths


class Tree(NamedTuple):
    """A tree stored as per-node arrays, ordered by depth. The right child is ``left + 1``; a leaf points to itself.

    ``goes_right`` is a packed bit array in node order, with one bit for each of the ``width`` bins of the node's
    split predictor.
    """

    predictor: np.ndarray
    left: np.ndarray
    depth: np.ndarray
    width: np.ndarray
    class_weights: np.ndarray
    goes_right: np.ndarray

    @classmethod
    def root(cls) -> Tree:
        return cls(
            np.array([LEAF]),
            *np.zeros((3, 1), int),
            np.zeros((1, 2), int),
            np.zeros(0, np.uint8),
        )

    @property
    def nbytes(self) -> int:
        return sum(values.nbytes for values in self)

    @property
    def majority(self) -> np.ndarray:
        """The majority class of each node. Ties go to class 0."""
        return self.class_weights[:, 1] > self.class_weights[:, 0]

    def _sides(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the unpacked ``goes_right`` bits and each node's start offset into them."""
        return (
            np.unpackbits(self.goes_right)[: self.width.sum()].view(bool),
            self.width.cumsum() - self.width,
        )

    def left_bins(self) -> list[np.ndarray]:
        split_bits, starts = self._sides()
        return [
            np.flatnonzero(~node_bits) for node_bits in np.split(split_bits, starts[1:])
        ]

    def open_nodes(self, depth: int) -> np.ndarray:
        """Return the nodes at ``depth`` that may contain both classes."""
        return np.flatnonzero(
            (self.depth == depth) & (self.class_weights.all(axis=1) | (depth == 0))
        )

    def cut(self, depth: int) -> Tree:
        """Return a copy of the tree truncated to ``depth``."""
        goes_right = np.packbits(
            self._sides()[0][: self.width[self.depth < depth].sum()]
        )
        tree = Tree(*(values[self.depth <= depth] for values in self[:-1]), goes_right)
        leaves = np.flatnonzero(tree.depth == depth)
        tree.predictor[leaves], tree.left[leaves], tree.width[leaves] = LEAF, leaves, 0
        return tree

    def impurity_decrease(self, predictors: int) -> np.ndarray:
        """Return the total decrease in weighted Gini impurity from the splits on each predictor."""
        internal = np.flatnonzero(self.predictor != LEAF)
        impurity = _impurity(self.class_weights)
        gains = (
            impurity[internal]
            - impurity[self.left[internal]]
            - impurity[self.left[internal] + 1]
        )
        return np.bincount(self.predictor[internal], gains, minlength=predictors)

    def route(self, bins: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return the leaf reached by each row in ``row_indices``."""
        (split_bits, starts), node = self._sides(), np.zeros(len(row_indices), np.intp)
        # Lookups from a leaf are clipped to a trailing sentinel of 0, so np.maximum keeps the row at that leaf.
        children = np.append(np.repeat(self.left, self.width) + split_bits, 0)
        starts[self.predictor == LEAF] = len(split_bits)
        offsets = np.maximum(self.predictor, 0) * bins.shape[1]
        for _ in range(self.depth[-1]):
            positions = starts.take(node) + bins.take(offsets.take(node) + row_indices)
            np.maximum(node, children.take(positions, mode="clip"), out=node)
        return node

    def _reaches(self, widths: Sequence[int]) -> np.ndarray:
        """Return a mask of the bins that can reach each node, with the bins of all predictors concatenated."""
        (split_bits, starts), first_bins = self._sides(), np.cumsum(widths) - widths
        masks = np.ones((len(self.left), sum(widths)), bool)
        internal = np.flatnonzero(self.predictor != LEAF)
        bins = np.arange(len(split_bits)) + np.repeat(
            first_bins[self.predictor] - starts, self.width
        )
        masks[np.repeat(self.left, self.width) + ~split_bits, bins] = False
        parent = np.zeros_like(self.left)
        parent[self.left[internal]] = parent[self.left[internal] + 1] = internal
        for start, stop in pairwise(
            np.searchsorted(self.depth, np.arange(2, self.depth[-1] + 2)).tolist()
        ):
            masks[start:stop] &= masks[parent[start:stop]]
        return masks

    def _placer(
        self, nodes: np.ndarray, sample: Sample
    ) -> Callable[[slice], np.ndarray]:
        """Build a function that maps each row of a tile to its leaf's index in ``nodes``, or past the end if absent.

        A table lookup costs the same at any depth, so tree traversal is only a fallback for when there are no joint
        bins or the tables would be too large for the sample.
        """
        if sample.joint is not None and len(nodes) <= _MAX_LOOKUP_NODES:
            if (
                0
                < (len(self.left) - 1) * sample.joint.widths.sum()
                <= 8 * len(sample.rows)
            ):
                return sample.joint.finder(self._reaches(sample.joint.widths)[nodes])
        node_positions = np.full(len(self.left), len(nodes))
        node_positions[nodes] = np.arange(len(nodes))
        return lambda tile: _take_unchecked(
            node_positions, self.route(sample.bins, sample.rows[tile])
        )

    def _counters(
        self, frontier: Frontier, sample: Sample, stride: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the rows' slots and weights for each tile and candidate. Class 1 slots are offset by ``stride``."""
        # Rows outside the frontier go to overflow slots after the last real slot.
        shape = frontier.tried.shape[1], len(frontier.nodes) + 64, 2
        first_slots = np.full(shape, frontier.widths.sum())
        offsets = np.zeros(shape, np.intp)
        first_slots[:, : len(frontier.nodes)] = frontier.first_slots.T[:, :, None]
        offsets[:, : len(frontier.nodes)] = (
            frontier.tried.T[:, :, None] * sample.bins.shape[1]
        )
        first_slots[:, :, 1] += stride
        find_nodes = self._placer(frontier.nodes, sample)
        for start in range(0, len(sample.rows), ROWS_PER_TILE):
            tile = slice(start, start + ROWS_PER_TILE)
            keys = 2 * find_nodes(tile) + sample.label[tile]
            weight = sample.weight[tile].astype(np.int64, copy=False)
            for first_slot, offset in zip(first_slots, offsets, strict=True):
                flat_indices = _take_unchecked(offset, keys)
                slots = _take_unchecked(first_slot, keys)
                flat_indices += sample.rows[tile]
                slots += _take_unchecked(sample.bins, flat_indices)
                yield slots, weight

    def histogram(
        self, frontier: Frontier, sample: Sample
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sample's non-empty slots and the total weight of each class in them."""
        num_slots = frontier.widths.sum()
        stride = num_slots + int(sample.bins[0].max()) + 1
        updates = self._counters(frontier, sample, stride)
        if num_slots > 8 * len(sample.rows) * frontier.tried.shape[1]:
            flat_indices, weights = map(np.concatenate, zip(*updates, strict=True))
            slots, inverse = np.unique(flat_indices % stride, return_inverse=True)
            updates = [(flat_indices // stride * len(slots) + inverse, weights)]
        else:
            slots = np.arange(stride)
        counts = np.zeros((2, len(slots)), np.int64)
        for flat_indices, weights in updates:
            np.add.at(counts.ravel(), flat_indices, weights)
        valid_indices = np.flatnonzero(
            (counts[0] + counts[1] > 0) & (slots < num_slots)
        )
        return slots.take(valid_indices), counts.take(valid_indices, axis=1).T

    def split(
        self,
        frontier: Frontier,
        slots: np.ndarray,
        counts: np.ndarray,
        unordered: np.ndarray,
    ) -> Tree:
        """Return the tree grown by one level, applying each frontier node's best split if it reduces impurity."""
        candidate, child_weights, goes_right = _best_splits(
            frontier, slots, counts, unordered
        )
        class_weights = self.class_weights.copy()
        widths = frontier.widths.ravel()[candidate]
        class_weights[frontier.nodes] = child_weights[:, 0] + child_weights[:, 1]
        has_gain = _impurity(child_weights).sum(axis=1) < _impurity(
            class_weights[frontier.nodes]
        ) * (1 - 1e-12)
        parents = frontier.nodes[has_gain]
        children = len(self.left) + np.arange(2 * has_gain.sum())
        tree = Tree(
            np.append(self.predictor, np.full_like(children, LEAF)),
            np.append(self.left, children),
            np.append(self.depth, np.full_like(children, self.depth[-1] + 1)),
            np.append(self.width, np.zeros_like(children)),
            np.vstack([class_weights, child_weights[has_gain].reshape(-1, 2)]),
            np.packbits(
                np.append(self._sides()[0], goes_right[np.repeat(has_gain, widths)])
            ),
        )
        tree.predictor[parents], tree.width[parents] = (
            frontier.tried.ravel()[candidate[has_gain]],
            widths[has_gain],
        )
        tree.left[parents] = children[::2]
        return tree

    def class_1_regions(self, widths: Sequence[int]) -> np.ndarray:
        """Return the bin mask (see ``_reaches``) of each maximal subtree whose leaves all predict class 1."""
        levels = [
            np.flatnonzero((self.depth == d) & (self.predictor != LEAF))
            for d in range(self.depth[-1])
        ]
        all_positive = self.majority
        for internal in reversed(levels):
            all_positive[internal] = (
                all_positive[self.left[internal]]
                & all_positive[self.left[internal] + 1]
            )
        is_maximal = all_positive.copy()
        for internal in levels:
            for child in (self.left[internal], self.left[internal] + 1):
                is_maximal[child] &= ~all_positive[internal]
        return self._reaches(widths)[is_maximal]


def _impurity(class_weights: np.ndarray) -> np.ndarray:
    """Return the Gini impurity multiplied by the total weight."""
    negatives = class_weights[..., 0]
    positives = class_weights[..., 1]
    return 2.0 * negatives * positives / np.maximum(negatives + positives, 1)


def _best_splits(
    frontier: Frontier, slots: np.ndarray, counts: np.ndarray, unordered: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best candidate, its children's class weights, and the concatenated ``goes_right`` masks."""
    first_slots = frontier.first_slots.ravel()
    by_rate = unordered[frontier.tried.ravel()]
    candidates = np.searchsorted(first_slots, slots, "right") - 1
    # With two classes, the optimal subset of levels is a prefix of the levels sorted by class 1 rate.
    order = np.lexsort(
        (
            slots,
            by_rate[candidates] * counts[:, 1] / (counts[:, 0] + counts[:, 1]),
            candidates,
        )
    )
    candidates, bins = candidates[order], (slots - first_slots[candidates])[order]
    nodes = candidates // frontier.tried.shape[1]
    bounds = np.searchsorted(candidates, np.arange(len(first_slots) + 1))
    cumulative = np.vstack([[0, 0], counts.take(order, axis=0).cumsum(axis=0)])
    left = cumulative[1:] - cumulative.take(bounds[candidates], axis=0)
    right = cumulative.take(bounds[candidates + 1], axis=0) - cumulative[1:]
    impurity = _impurity(left) + _impurity(right)
    node_starts = bounds[: -1 : frontier.tried.shape[1]]
    minima = np.flatnonzero(
        impurity == np.minimum.reduceat(impurity, node_starts)[nodes]
    )
    best = minima[np.searchsorted(minima, node_starts)]

    candidate = candidates[best]
    child_weights = np.stack([left[best], right[best]], axis=1)
    # Levels unseen at a node go right, so make the right child the one with the greater weight.
    swapped = by_rate[candidate] & (left[best].sum(axis=1) > right[best].sum(axis=1))
    child_weights[swapped] = child_weights[swapped, ::-1]
    widths = frontier.widths.ravel()[candidate]
    starts = widths.cumsum() - widths
    goes_right = np.arange(widths.sum()) > np.repeat(
        starts + np.where(by_rate[candidate], -1, bins[best]), widths
    )
    seen_left = (candidates == candidate[nodes]) & (
        (np.arange(len(candidates)) <= best[nodes]) != swapped[nodes]
    )
    goes_right[(starts[nodes] + bins)[seen_left]] = False
    return candidate, child_weights, goes_right


def trees_to_arrow(trees: Sequence[Tree], numbers: Sequence[int]) -> pa.Table:
    """Serialize trees to an Arrow table matching ``TREE_SCHEMA``."""
    list_columns = {
        name: [getattr(tree, name).ravel() for tree in trees]
        for name in Tree._fields[:-1]
    }
    bits = [tree.goes_right.tobytes() for tree in trees]
    return pa.table(
        {"tree": pa.array(numbers, pa.int32()), **list_columns, "goes_right": bits}
    )


def trees_from_arrow(table: pa.Table) -> list[Tree]:
    def split_by_tree(name: str) -> list[np.ndarray]:
        list_array = table[name].combine_chunks()
        values = list_array.values.to_numpy()
        return [
            values[start:stop]
            for start, stop in pairwise(list_array.offsets.to_numpy().tolist())
        ]

    class_weights = (values.reshape(-1, 2) for values in split_by_tree("class_weights"))
    goes_right = (
        np.frombuffer(bits, np.uint8) for bits in table["goes_right"].to_pylist()
    )
    return list(
        map(Tree, *map(split_by_tree, Tree._fields[:-2]), class_weights, goes_right)
    )


def _count_votes_by_lookup(
    index: np.ndarray, first_bins: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    votes = np.empty(bins.shape[1], np.int32)
    bins = bins + first_bins[:, None]
    for start in range(0, len(votes), _ROWS_PER_LOOKUP):
        batch = slice(start, start + _ROWS_PER_LOOKUP)
        matching_regions = index[bins[0, batch]]
        for predictor_bins in bins[1:]:
            matching_regions &= index[predictor_bins[batch]]
        votes[batch] = np.bitwise_count(matching_regions).sum(axis=1, dtype=np.int32)
    return votes


def _count_votes_by_traversal(trees: Sequence[Tree], bins: np.ndarray) -> np.ndarray:
    row_indices = np.arange(bins.shape[1])
    return sum(
        tree.majority.astype(np.int32)[tree.route(bins, row_indices)] for tree in trees
    )


def build_vote_counter(
    trees: Sequence[Tree], widths: Sequence[int]
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps ``bins`` to each row's number of class 1 votes.

    A bitmap index maps each bin to the class 1 regions, across all trees, that include it. A row gets one vote per
    region that includes all of its bins. Falls back to tree traversal if the index could exceed ``MAX_INDEX_BYTES``.
    """
    if sum(widths) * sum(len(tree.left) // 16 + 1 for tree in trees) > MAX_INDEX_BYTES:
        return partial(_count_votes_by_traversal, trees)
    packed = np.concatenate(
        [np.packbits(tree.class_1_regions(widths), axis=0) for tree in trees]
    )
    index = np.pad(packed, [(0, 8 - len(packed) % 8), (0, 0)]).T
    return partial(
        _count_votes_by_lookup,
        np.ascontiguousarray(index).view(np.uint64),
        np.cumsum(widths) - widths,
    )
