"""Gradient boosting with logistic loss, using one Spark job per tree.

In each pass, every partition builds histograms of its rows, Spark sums them, and splits are chosen
from the totals. Tree construction is pipelined: while one tree gets its last level and leaf values,
the next few get their upper levels. Leaf values therefore always fit the residuals of all earlier
trees. Only the upper splits use stale gradients, lagging by fewer trees than a tree has levels.

A fold whose binned rows fit in one partition would launch the same task for every tree. Instead,
a single task runs all the passes, and Spark runs the folds and candidates in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from callrank.learning import bins
from callrank.learning.fitted import BoostedFit
from callrank.learning.preparation import Encoding, Preparation
from callrank.learning.training_set import Balance, TrainingSet
from callrank.models.network import sigmoid
from callrank.models.trees import Node, Tree, TreeEnsemble
from callrank.session import check_deadline

# L2 regularisation keeps leaf values finite when predicted probabilities are close to 0 or 1.
_RIDGE = 1.0
_MIN_SPLIT_GAIN = 1e-9
# A single tree may not sample any useful features, so improvement is measured over this many trees.
_EARLY_STOPPING_ROUNDS = 10
# Tasks apply pending trees to the persisted margins on the fly, until this many have accumulated.
_TREES_PER_PERSIST = 4
_PERSISTS_PER_CHECKPOINT = 12
_MAX_PARTIAL_SUMS = 64
_LEVELLING_STEPS, _LAST_STEP = 50, 1e-4

# A finished tree in the form sent to tasks: (leaf masks, leaf values).
_Step = tuple[np.ndarray, np.ndarray]


class _LogisticLoss(NamedTuple):
    """Logistic loss with class weights of at most 1, for margins offset by `base`."""

    weights: tuple[float, float]
    base: float

    def derivatives(
        self, margins: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        p = sigmoid(self.base + margins)
        weights = np.array(self.weights, margins.dtype).take(labels)
        return weights * (p - labels), weights * p * (1 - p)

    def total(self, margins: np.ndarray, labels: np.ndarray) -> float:
        margins = self.base + margins
        losses = (
            np.log1p(np.exp(-np.abs(margins)))
            + np.maximum(margins, 0)
            - labels * margins
        )
        return bins.quantise_for_sum((np.take(self.weights, labels) * losses).sum())


class _TreeBuilder:
    """Builds a tree one level at a time. `owners` maps each bin to its feature index."""

    def __init__(self, owners: np.ndarray, unordered: np.ndarray, usable: np.ndarray):
        self.owners = owners
        self.unordered = unordered
        self.usable = usable
        self.admitted = np.ones((1, len(owners)), bool)
        self.leaf_nodes = [0]
        self.splits: dict[int, tuple[int, np.ndarray, int, int]] = {}
        self.totals = np.zeros((3, 1))

    def deepen(self, histogram: np.ndarray, min_leaf_rows: int, ridge: float) -> None:
        """Apply the highest-gain split to each leaf, given the tree's histogram."""
        totals = histogram[:, :, self.owners == 0].sum(axis=2, keepdims=True)
        # The best categorical split is a prefix of the categories sorted by their leaf values.
        sort_keys = self.unordered * histogram[0] / (histogram[1] + ridge)
        order = np.lexsort((sort_keys, np.broadcast_to(self.owners, sort_keys.shape)))
        left = (
            np.take_along_axis(histogram, order[None], 2).cumsum(axis=2)
            - self.owners * totals
        )
        right = totals - left
        left_score, right_score, parent_score = (
            side[0] ** 2 / (side[1] + ridge) for side in (left, right, totals)
        )
        is_valid = self.usable & (np.minimum(left[2], right[2]) >= min_leaf_rows)
        gains = np.where(is_valid, left_score + right_score - parent_score, 0)

        bin_masks, totals = list(self.admitted), list(totals[:, :, 0].T)
        for leaf in np.flatnonzero(gains.max(axis=1) > _MIN_SPLIT_GAIN):
            best_bin = gains[leaf].argmax()
            feature_mask = self.owners == self.owners[best_bin]
            goes_left = np.zeros(len(self.owners), bool)
            goes_left[order[leaf, : best_bin + 1]] = True
            child_stats = [left[:, leaf, best_bin], right[:, leaf, best_bin]]
            if self.unordered[best_bin]:
                # Categories unseen at this leaf go right, so make that the larger child.
                if child_stats[0][2] > child_stats[1][2]:
                    goes_left = ~goes_left
                    child_stats = child_stats[::-1]
                goes_left &= histogram[2, leaf] > 0
            left_child = 2 * len(self.splits) + 1
            split = (
                self.owners[best_bin],
                goes_left[feature_mask],
                left_child,
                int(totals[leaf][2]),
            )
            self.splits[self.leaf_nodes[leaf]] = split
            self.leaf_nodes[leaf], totals[leaf] = left_child, child_stats[0]
            self.leaf_nodes.append(left_child + 1)
            totals.append(child_stats[1])
            bin_masks.append(bin_masks[leaf] & ~(feature_mask & goes_left))
            bin_masks[leaf] = bin_masks[leaf] & (goes_left | ~feature_mask)
        self.admitted, self.totals = np.array(bin_masks), np.array(totals).T

    def export(
        self, leaf_values: np.ndarray, binning: bins.Binning, preparation: Preparation
    ) -> Tree:
        """Export the tree with the given leaf values and with splits on named features."""
        nodes = {
            node_id: binning.split(preparation, *split)
            for node_id, split in self.splits.items()
        }
        for node_id, value, cover in zip(
            self.leaf_nodes, leaf_values.tolist(), self.totals[2]
        ):
            nodes[node_id] = Node(leaf_value=value, cover=int(cover))
        return [nodes[node_id] for node_id in sorted(nodes)]


def _update_margins(
    rows: bins.BinnedRows, margins: np.ndarray, steps: Sequence[list]
) -> np.ndarray:
    margins = margins.copy()
    for ensemble_margins, trees in zip(margins, steps):
        if trees:
            masks, values = zip(*trees)
            for leaves, leaf_values in zip(
                rows.leaves(bins.stack_leaf_masks(masks)), values
            ):
                ensemble_margins += leaf_values.astype(ensemble_margins.dtype).take(
                    leaves, mode="clip"
                )
    return margins


class _DistributedMargins:
    """Binned rows persisted on the executors, with their current margins for each ensemble."""

    def __init__(self, binned: RDD, ensembles: int):
        self.steps: list[list[_Step]] = [[] for _ in range(ensembles)]
        self._stored = None
        self._stores = 0
        self._outdated = []
        self._store(
            binned.map(lambda r: (r, np.zeros((ensembles, len(r.labels)), np.float32)))
        )

    def _store(self, rows: RDD) -> None:
        """Persist `rows` lazily, so the next pass materialises them without an extra job."""
        rows.persist(StorageLevel.MEMORY_AND_DISK)
        if self._stores % _PERSISTS_PER_CHECKPOINT == 0:
            rows.checkpoint()
        if self._stored is not None:
            self._outdated.append(self._stored)
        self._stored, self._stores = rows, self._stores + 1

    def add(self, trees: Sequence[_Step]) -> None:
        """Add one tree to each of the first `len(trees)` ensembles."""
        steps = self.steps = [
            [*pending, tree] for pending, tree in zip(self.steps, trees)
        ]
        if len(steps[0]) == _TREES_PER_PERSIST:
            self._store(
                self._stored.map(lambda pair: (pair[0], _update_margins(*pair, steps)))
            )
            self.steps = [[] for _ in steps]

    def add_up(
        self, kernel: Callable[[bins.BinnedRows, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Apply `kernel` to each batch of rows and its margins, and sum the results."""
        check_deadline(self._stored.context)
        steps = self.steps

        def apply_kernel(pair: tuple[bins.BinnedRows, np.ndarray]) -> np.ndarray:
            return kernel(pair[0], _update_margins(*pair, steps))

        depth = math.ceil(
            math.log(1 + self._stored.getNumPartitions(), _MAX_PARTIAL_SUMS)
        )
        total = self._stored.map(apply_kernel).treeReduce(np.add, depth)
        while self._outdated:
            self._outdated.pop().unpersist()
        return total

    def close(self) -> None:
        """Unpersist the cached RDDs."""
        for rows in (*self._outdated, self._stored):
            rows.unpersist()


class _PartitionMargins:
    """Task-local equivalent of `_DistributedMargins`, for single-partition fits."""

    def __init__(self, binned: Iterable[bins.BinnedRows], ensembles: int):
        self._stored = [
            (r, np.zeros((ensembles, len(r.labels)), np.float32)) for r in binned
        ]

    def add(self, trees: Sequence[_Step]) -> None:
        steps = [[tree] for tree in trees]
        self._stored = [
            (rows, _update_margins(rows, margins, steps))
            for rows, margins in self._stored
        ]

    def add_up(
        self, kernel: Callable[[bins.BinnedRows, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        return sum(kernel(*pair) for pair in self._stored)


_AnyMargins = _DistributedMargins | _PartitionMargins


def _count_classes(rows: bins.BinnedRows, _: np.ndarray) -> np.ndarray:
    """Count rows per class, first including and then excluding the validation rows."""
    return np.array(
        [np.bincount(rows.labels[:end], minlength=2) for end in (None, rows.unwatched)]
    )


def _get_leaf_layout(trees: Sequence[_TreeBuilder]) -> tuple[np.ndarray, list[int]]:
    """Return the combined leaf masks of `trees` and the number of leaves in each tree."""
    bin_masks = [tree.admitted for tree in trees]
    return bins.leaf_masks(np.vstack(bin_masks)), list(map(len, bin_masks))


def _compute_loss_and_histograms(
    rows: bins.BinnedRows,
    margins: np.ndarray,
    *,
    losses: Sequence[_LogisticLoss],
    shapes: Sequence[tuple[np.ndarray, Sequence[int]]],
    seeds: Sequence[tuple[int, int]],
    row_share: float,
) -> np.ndarray:
    """Return the validation loss, then the active trees' histograms by ensemble, tree and leaf.

    The first ensemble trains on all rows. The second, if present, excludes the validation rows.
    """
    num_rows, histograms = len(rows.labels), []
    generators = (np.random.default_rng([*seed, *rows.key, 1]) for seed in seeds)
    sample_masks = [rng.random(num_rows, np.float32) < row_share for rng in generators]
    for loss, (masks, leaf_counts), ensemble_margins, end in zip(
        losses, shapes, margins, (num_rows, rows.unwatched)
    ):
        train_rows = rows._replace(codes=rows.codes[:, :end])
        groupings = [
            (groups * sample_mask[:end], num_leaves)
            for groups, num_leaves, sample_mask in zip(
                train_rows.groups(masks, leaf_counts), leaf_counts, sample_masks
            )
        ]
        gradient_stats = bins.pack_gradient_stats(
            *loss.derivatives(ensemble_margins[:end], rows.labels[:end])
        )
        histograms.append(
            train_rows.histogram(groupings, gradient_stats, masks.shape[1])
        )
    val_loss = losses[-1].total(
        margins[-1, rows.unwatched :], rows.labels[rows.unwatched :]
    )
    return np.append(val_loss, np.hstack(histograms))


@dataclass(frozen=True)
class _Booster:
    """Hyperparameters and training loop for gradient boosting."""

    max_trees: int
    learning_rate: float
    max_depth: int
    row_share: float
    feature_share: float
    leaf_rows: int
    min_improvement: float
    ridge: float
    seed: int

    def __post_init__(self) -> None:
        if not all(
            0 < x <= 1 for x in (self.learning_rate, self.row_share, self.feature_share)
        ):
            raise ValueError(
                "the learning rate and the shares must be above 0 and at most 1"
            )
        if min(self.max_trees, self.leaf_rows) < 1 or self.max_depth < 0:
            raise ValueError(
                "max_trees and leaf_rows must be positive, and max_depth not negative"
            )

    def step(self, tree: _TreeBuilder) -> _Step:
        """Return a tree's leaf masks and values (Newton steps scaled by the learning rate)."""
        gradients, hessians, _ = tree.totals
        values = -self.learning_rate * gradients / (hessians + self.ridge)
        return bins.leaf_masks(tree.admitted), values

    def _has_stalled(self, val_losses: Sequence[float]) -> bool:
        previous_best = min(val_losses[:-_EARLY_STOPPING_ROUNDS], default=math.inf)
        best = min(val_losses)
        return (
            previous_best - best <= _EARLY_STOPPING_ROUNDS * self.min_improvement * best
        )

    def grow(
        self, rows: _AnyMargins, binning: bins.Binning, losses: list[_LogisticLoss]
    ) -> list[_TreeBuilder]:
        """Return the first ensemble's trees, stopping early on the second's validation loss."""
        num_features = len(binning.sizes)
        num_levels = max(1, self.max_depth)
        bin_features = np.repeat(np.arange(num_features), binning.sizes)
        features_per_tree = (
            math.ceil(self.feature_share * num_features) if self.max_depth else 0
        )
        ensembles = [[] for _ in losses]
        val_losses = []
        early_stopping = len(losses) > 1
        num_finished, kernel = 0, partial(
            _compute_loss_and_histograms, losses=losses, row_share=self.row_share
        )
        for iteration in range(self.max_trees + num_levels - 1):
            if iteration < self.max_trees:
                feature_mask = (
                    np.random.default_rng([self.seed, iteration]).permutation(
                        num_features
                    )
                    < features_per_tree
                )
                for trees in ensembles:
                    trees.append(
                        _TreeBuilder(
                            bin_features,
                            bin_features >= len(binning.cuts),
                            feature_mask[bin_features],
                        )
                    )
            active_trees = [trees[num_finished:] for trees in ensembles]
            shapes = list(map(_get_leaf_layout, active_trees))
            seeds = [
                (self.seed, tree_id)
                for tree_id in range(num_finished, len(ensembles[0]))
            ]
            stats = rows.add_up(partial(kernel, shapes=shapes, seeds=seeds))
            if early_stopping and num_finished:
                val_losses.append(stats[0])
                if self._has_stalled(val_losses):
                    best_num_trees = 1 + int(np.argmin(val_losses))
                    for masks, values in map(
                        self.step, ensembles[0][best_num_trees:num_finished]
                    ):
                        rows.add([(masks, -values)])
                    return ensembles[0][:best_num_trees]
            histograms = stats[1:].reshape(3, -1, len(bin_features))
            for tree in (tree for trees in active_trees for tree in trees):
                histogram, histograms = np.split(
                    histograms, [len(tree.admitted)], axis=1
                )
                tree.deepen(histogram, self.leaf_rows, self.ridge)
            if iteration + 1 >= num_levels:
                rows.add([self.step(trees[num_finished]) for trees in ensembles])
                num_finished += 1
        return ensembles[0]


def _sum_loss_derivatives(
    rows: bins.BinnedRows, margins: np.ndarray, loss: _LogisticLoss
) -> np.ndarray:
    return bins.quantise_for_sum(
        np.sum(loss.derivatives(margins[0].astype(float), rows.labels), axis=1)
    )


def _fit_base_margin(rows: _AnyMargins, loss: _LogisticLoss) -> float:
    """Find the base margin at which the first ensemble's mean score equals the conversion rate."""
    for _ in range(_LEVELLING_STEPS):
        gradient, hessian = rows.add_up(
            partial(_sum_loss_derivatives, loss=loss)
        ).tolist()
        step = gradient / max(hessian, abs(gradient)) if gradient else 0.0
        loss = loss._replace(base=loss.base - step)
        if abs(step) < _LAST_STEP:
            break
    return loss.base


def fit_boosted(
    training: TrainingSet,
    encoding: Encoding,
    balance: Balance,
    *,
    stopping_share: float,
    **settings: float,
) -> BoostedFit:
    """Fit gradient-boosted trees on all rows, choosing the number of trees by early stopping.

    A second ensemble, trained in the same passes, holds out `stopping_share` of them to validate.
    """
    if encoding is Encoding.STANDARDISED:
        raise ValueError(
            "boosted trees split the features as they are, not standardised"
        )
    preparation, weights = training.preparation, np.ones(2)
    if balance is Balance.WEIGHTS:
        weights = np.array([preparation.class_weight(label) for label in (0, 1)])
    booster = _Booster(**settings, ridge=_RIDGE / weights.max(), seed=training.seed)
    weights /= weights.max()

    binning, binned = training.binned(encoding, balance, stopping_share)

    def fit_ensemble(rows: _AnyMargins) -> tuple[float, list[list[tuple]]]:
        """Fit the base margin and trees, and return them as plain values a task can serialise."""
        all_counts, train_counts = rows.add_up(_count_classes)
        early_stopping = train_counts.all() and train_counts.sum() < all_counts.sum()
        weighted_counts = [
            weights * counts
            for counts in (all_counts, train_counts)[: 1 + early_stopping]
        ]
        losses = [
            _LogisticLoss(tuple(weights), math.log(pos / neg))
            for neg, pos in weighted_counts
        ]
        builders = booster.grow(rows, binning, losses)
        base_margin = _fit_base_margin(rows, losses[0])
        trees = (
            tree.export(booster.step(tree)[1], binning, preparation)
            for tree in builders
        )
        return base_margin, [list(map(tuple, tree)) for tree in trees]

    if training.side_by_side > 1 and training.has_few_rows:
        fits = binned.mapPartitions(
            lambda partition: [fit_ensemble(_PartitionMargins(partition, ensembles=2))]
        )
        ((base_margin, nodes),) = fits.collect()
    else:
        with closing(_DistributedMargins(binned, ensembles=2)) as rows:
            base_margin, nodes = fit_ensemble(rows)
    trees = [list(map(Node._make, tree)) for tree in nodes]
    return BoostedFit(TreeEnsemble(preparation.features, base_margin, trees))
