"""Random forests on binned rows, using one Spark job per level for each batch of trees.

In each pass, every partition computes class counts by tree, node and bin. Spark sums the counts by
tree, and the reduce tasks choose the splits. Each tree's bootstrap sample is regenerated from its
seed on every pass, so no state is stored per row and tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from callrank.functions.sql import array, named_columns, evaluate_once
from callrank.learning.bins import BINS, BinnedRows, Binning
from callrank.learning.blocks import build_design_matrix
from callrank.learning.preparation import Encoding, Preparation
from callrank.learning.training_set import Balance, TrainingSet
from callrank.models.trees import Node, Tree, TreeEnsemble, require_broadcastable
from callrank.session import map_concurrently, check_deadline

# The histogram for a whole tree level is built at once, which takes too much memory in deeper trees.
MAX_TREE_DEPTH = 12
# Budget for the counts a task emits per pass, since model comparisons train many forests at once.
_COUNTS_PER_PASS = 1 << 24
_MIN_SPLIT_GAIN = 1e-9
# Lookup table from 16 random bits to a row's bootstrap sample count, distributed as Poisson(1).
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(10)])
_BOOTSTRAP_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)
_FIRST_IN_BAG_INDEX = int(np.count_nonzero(_BOOTSTRAP_COUNTS == 0))
_BIN_NUMBERS = np.arange(BINS, dtype=np.uint32)


class _Tree(NamedTuple):
    """A tree stored as node arrays in breadth-first order.

    Attributes:
        inputs: The index of the feature each node splits on.
        rights: A bitmask of the bins routed to the right child. Zero for a leaf.
        children: The left child's index; the right child is next. A leaf points to itself.
        classes: Sampled row counts, by class and node.
        tried: Candidate features for the open (still splittable) nodes, which are stored last.
    """

    inputs: np.ndarray
    rights: np.ndarray
    children: np.ndarray
    classes: np.ndarray
    tried: np.ndarray
    depth: int

    def places(self, table: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        """Return each row's leaf index times `BINS`. `row_offsets` locates its bins in `table`."""
        first_open = len(self.inputs) - self.tried.shape[1]
        transitions = self.children[:first_open, None] + (
            self.rights[:first_open, None] >> _BIN_NUMBERS & 1
        )
        transitions = np.multiply(transitions.ravel(), BINS, dtype=np.intp)
        features = self.inputs[:first_open].astype(np.intp).repeat(BINS)
        node_offsets, buffer = np.zeros((2, len(row_offsets)), np.intp)
        for _ in range(self.depth):
            np.add(
                features.take(node_offsets, out=buffer, mode="wrap"),
                row_offsets,
                out=buffer,
            )
            np.add(node_offsets, table.take(buffer, mode="wrap"), out=buffer)
            transitions.take(buffer, out=node_offsets, mode="wrap")
        return node_offsets


def _table(rows: BinnedRows, sizes: np.ndarray) -> np.ndarray:
    """Return feature-local bin indices, by row and feature."""
    return (rows.table() - (sizes.cumsum() - sizes).astype(np.int16)).astype(
        np.uint8, order="C"
    )


def _weighted_conversion_rates(
    classes: np.ndarray, weights: tuple[float, float]
) -> np.ndarray:
    neg, pos = (weight * counts for weight, counts in zip(weights, classes))
    return pos / np.maximum(neg + pos, np.finfo(float).tiny)


@dataclass(frozen=True)
class _TreeGrower:
    """Grows trees. `sizes` holds the bin count per feature; the first `ordered` are ordinal."""

    sizes: np.ndarray
    ordered: int
    offered: int
    max_depth: int
    leaf_rows: int
    weights: tuple[float, float]
    seed: int

    def _tried(self, number: int, depth: int, nodes: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, number, depth])
        draws = rng.random(
            (nodes if depth < max(1, self.max_depth) else 0, len(self.sizes))
        )
        return draws.argsort(axis=1).T[: self.offered].astype(np.uint8, order="C")

    def _has_bin(self, tree: _Tree) -> np.ndarray:
        return _BIN_NUMBERS < self.sizes[tree.tried, None]

    def sample(self, number: int, rows: BinnedRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and counts of the rows in a tree's bootstrap sample."""
        bit_generator = np.random.PCG64([self.seed, number, *rows.key, 1])
        draws = bit_generator.random_raw(len(rows.labels) // 4 + 1).view(np.uint16)[
            : len(rows.labels)
        ]
        in_bag = np.flatnonzero(draws >= _FIRST_IN_BAG_INDEX)
        return in_bag, _BOOTSTRAP_COUNTS.take(
            draws.take(in_bag, mode="wrap"), mode="wrap"
        ).astype(float)

    def count(
        self, parts: Iterator[BinnedRows], trees: Mapping[int, _Tree]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield a partition's class counts per tree, over each open node's candidate bins."""
        tables = [(rows, _table(rows, self.sizes).ravel()) for rows in parts]
        for number, tree in trees.items():
            # Rows in finished leaves are counted in a dummy node placed before the open nodes.
            candidates = np.pad(tree.tried, ((0, 0), (1, 0))).astype(np.intp)
            num_nodes = candidates.shape[1]
            counts = np.zeros((self.offered, 2, num_nodes, BINS))
            for rows, table in tables:
                in_bag, sample_counts = self.sample(number, rows)
                row_offsets = in_bag * len(self.sizes)
                buffer = np.empty_like(in_bag)
                node_offsets = tree.places(table, row_offsets)
                np.maximum(
                    node_offsets - (len(tree.inputs) - num_nodes) * BINS,
                    0,
                    out=node_offsets,
                )
                node_indices = node_offsets // BINS
                node_offsets += rows.labels.take(in_bag, mode="wrap") * (
                    num_nodes * BINS
                )
                for features, histogram in zip(
                    candidates, counts.reshape(self.offered, -1)
                ):
                    np.add(
                        features.take(node_indices, out=buffer, mode="wrap"),
                        row_offsets,
                        out=buffer,
                    )
                    np.add(node_offsets, table.take(buffer, mode="wrap"), out=buffer)
                    histogram += np.bincount(buffer, sample_counts, len(histogram))
            packed_counts = np.array(
                [
                    histogram[self._has_bin(tree)]
                    for histogram in counts[:, :, 1:].swapaxes(0, 1)
                ]
            )
            yield number, packed_counts.astype(
                np.min_scalar_type(int(packed_counts.max()))
            )

    def deepen(self, number: int, tree: _Tree, totals: np.ndarray) -> _Tree:
        """Apply the split that most reduces weighted Gini impurity to each open node."""
        counts = np.zeros((2, *tree.tried.shape, BINS))
        has_bin = self._has_bin(tree)
        counts[0][has_bin], counts[1][has_bin] = totals
        seen = counts.any(axis=0)
        categorical = tree.tried >= self.ordered
        # The best categorical split is a prefix of the categories sorted by conversion rate.
        order = _weighted_conversion_rates(
            counts[:, categorical], self.weights
        ).argsort(kind="stable")
        counts[:, categorical] = np.take_along_axis(
            counts[:, categorical], order[None], 2
        )
        ranks = np.broadcast_to(_BIN_NUMBERS, seen.shape).copy()
        ranks[categorical] = order.argsort()

        left = counts.cumsum(axis=3)
        parent = left[..., -1:]
        right = parent - left
        left_score, right_score, parent_score = (
            side[1] * _weighted_conversion_rates(side, self.weights)
            for side in (left, right, parent)
        )
        is_valid = np.minimum(left.sum(axis=0), right.sum(axis=0)) >= self.leaf_rows
        gains = np.hstack(
            np.where(is_valid, left_score + right_score - parent_score, 0)
        )
        split_nodes = np.flatnonzero(
            (gains.max(axis=1) > _MIN_SPLIT_GAIN) & (self.max_depth > 0)
        )
        best_candidate, best_bin = np.divmod(gains[split_nodes].argmax(axis=1), BINS)
        child_counts = np.stack(
            [
                left[:, best_candidate, split_nodes, best_bin],
                right[:, best_candidate, split_nodes, best_bin],
            ],
            axis=2,
        )
        # Categories unseen at a node go right, so make that the larger child.
        is_categorical_split = categorical[best_candidate, split_nodes]
        swapped = is_categorical_split & np.greater(*child_counts.sum(axis=0).T)
        child_counts[:, swapped] = child_counts[:, swapped, ::-1]
        goes_right = (ranks[best_candidate, split_nodes] > best_bin[:, None]) ^ swapped[
            :, None
        ]
        goes_right |= is_categorical_split[:, None] & ~seen[best_candidate, split_nodes]

        num_nodes = len(tree.inputs)
        num_added = 2 * len(split_nodes)
        first_open = num_nodes - tree.tried.shape[1]
        features, right_masks = (
            np.pad(field, (0, num_added)) for field in (tree.inputs, tree.rights)
        )
        children = np.append(
            tree.children, np.arange(num_nodes, num_nodes + num_added, dtype=np.uint32)
        )
        features[first_open + split_nodes] = tree.tried[best_candidate, split_nodes]
        right_masks[first_open + split_nodes] = goes_right @ (1 << _BIN_NUMBERS)
        children[first_open + split_nodes] = children[num_nodes::2]
        class_counts = [
            tree.classes[:, :first_open],
            parent[:, 0, :, 0],
            child_counts.reshape(2, num_added),
        ]
        candidates = self._tried(number, tree.depth + 1, num_added)
        return _Tree(
            features,
            right_masks,
            children,
            np.hstack(class_counts),
            candidates,
            tree.depth + 1,
        )

    def grow(self, rows: RDD, numbers: range) -> dict[int, _Tree]:
        """Grow the trees with the given IDs. Each is independent of the others in its batch."""
        root = (np.zeros(1, np.uint8), *np.zeros((2, 1), np.uint32), np.zeros((2, 1)))
        trees = {
            number: _Tree(*root, self._tried(number, 0, 1), 0) for number in numbers
        }
        while active_trees := {
            number: tree for number, tree in trees.items() if tree.tried.size
        }:
            check_deadline(rows.context)
            totals = rows.mapPartitions(
                partial(self.count, trees=active_trees)
            ).reduceByKey(
                partial(np.add, dtype=np.int64),
                min(len(active_trees), rows.getNumPartitions()),
            )
            updated_trees = totals.map(
                lambda kv: (kv[0], self.deepen(kv[0], active_trees[kv[0]], kv[1]))
            )
            trees |= updated_trees.collectAsMap()
        return trees


@dataclass(frozen=True)
class BinnedForestFit:
    """A random forest on binned features that averages class-weighted leaf conversion rates."""

    preparation: Preparation
    encoding: Encoding
    binning: Binning
    weights: tuple[float, float]
    trees: Sequence[_Tree]

    def _values(self, tree: _Tree) -> np.ndarray:
        return _weighted_conversion_rates(tree.classes, self.weights) / len(self.trees)

    def score(self, leads: DataFrame) -> DataFrame:
        """Add a `score` column."""

        @arrow_udf("double")
        def forest_score(numbers: pa.Array, flags: pa.Array) -> pa.Array:
            columns = self.binning.columns(
                build_design_matrix(numbers, flags, self.preparation.width)
            )
            table = columns.T.ravel()
            row_offsets = np.arange(0, columns.size, len(columns))
            tree_scores = (
                self._values(t).take(t.places(table, row_offsets) // BINS)
                for t in self.trees
            )
            return pa.array(np.minimum(sum(tree_scores), 1))

        numbers = evaluate_once(array(self.preparation.numbers(self.encoding).values()))
        features_df = leads.select(
            "*",
            *named_columns(
                _numbers=numbers, _flags=evaluate_once(self.preparation.flags())
            ),
        )
        return features_df.select(
            *leads.columns, forest_score("_numbers", "_flags").alias("score")
        )

    def _exported(self, tree: _Tree) -> Tree:
        sizes = self.binning.sizes
        goes_left = (tree.rights[:, None] >> _BIN_NUMBERS & 1) == 0
        node_fields = (
            tree.inputs,
            tree.children,
            self._values(tree),
            tree.classes.sum(axis=0),
        )
        return [
            (
                self.binning.split(
                    self.preparation,
                    feature,
                    goes_left[node_id, : sizes[feature]],
                    left,
                    int(cover),
                )
                if left != node_id
                else Node(leaf_value=value, cover=int(cover))
            )
            for node_id, (feature, left, value, cover) in enumerate(
                zip(*(field.tolist() for field in node_fields))
            )
        ]

    def export(self) -> TreeEnsemble:
        """Export the model for scoring jobs, with splits on named features."""
        require_broadcastable(sum(len(tree.inputs) for tree in self.trees))
        trees = list(map(self._exported, self.trees))
        return TreeEnsemble(self.preparation.features, 0.0, trees, gives_log_odds=False)


def fit_binned_forest(
    training: TrainingSet,
    encoding: Encoding,
    balance: Balance,
    *,
    trees: int,
    max_depth: int,
    leaf_rows: int,
    feature_share: float | str,
) -> BinnedForestFit:
    """Fit a forest on bootstrap samples of all rows. `feature_share` is a fraction or `sqrt`."""
    if min(trees, leaf_rows) < 1 or not 0 <= max_depth <= MAX_TREE_DEPTH:
        raise ValueError(
            f"trees and leaf_rows must be positive, and max_depth 0 to {MAX_TREE_DEPTH}"
        )
    preparation = training.preparation
    weights = (
        tuple(map(preparation.class_weight, (0, 1)))
        if balance is Balance.WEIGHTS
        else (1, 1)
    )
    binning, rows = training.binned(encoding, balance)
    sizes = np.array(binning.sizes)
    subset_size = (
        math.sqrt(len(sizes)) if feature_share == "sqrt" else feature_share * len(sizes)
    )
    num_ordered = len(binning.cuts)
    features_per_node = math.ceil(subset_size)
    grower = _TreeGrower(
        sizes,
        num_ordered,
        features_per_node,
        max_depth,
        leaf_rows,
        weights,
        training.seed,
    )

    # With few partitions, train batches of trees concurrently to keep the cores busy.
    parallelism = max(1, training.cores // rows.getNumPartitions())
    num_rounds = (
        trees
        * 2**max_depth
        * features_per_node
        * sizes.mean()
        / _COUNTS_PER_PASS
        / parallelism
    )
    num_batches = min(trees, parallelism * math.ceil(num_rounds))
    batches = [range(start, trees, num_batches) for start in range(num_batches)]
    fitted_batches = map_concurrently(
        training.rows.sparkSession, partial(grower.grow, rows), batches, parallelism
    )
    fitted_trees = [
        fitted_batches[number % num_batches][number] for number in range(trees)
    ]
    return BinnedForestFit(preparation, encoding, binning, weights, fitted_trees)
