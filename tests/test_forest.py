"""Tests for random forests on binned features: split optimality and deterministic training."""

from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from callrank.learning import algorithms, bins, forest, training_set
from callrank.learning.algorithms import Candidate
from callrank.learning.blocks import Block
from callrank.learning.preparation import Encoding
from callrank.learning.training_set import TrainingSet
from callrank.sources.contacts import read_clean_train, read_valid_holdout


@pytest.fixture(scope="module")
def training(spark, odd_dir):
    return TrainingSet.of(read_clean_train(spark, odd_dir))


@pytest.fixture(autouse=True)
def as_if_many_rows(monkeypatch):
    monkeypatch.setattr(algorithms, "_SMALL_FOREST", 0)
    monkeypatch.setattr(algorithms, "RandomForestRegressor", None)


def test_splits_are_optimal_for_bootstrap_sample_across_partitions(spark):
    rng = np.random.default_rng(0)
    n_rows = 900
    class_weights = np.array([0.7, 2.0])
    values = rng.integers(0, [32, 4, 5], (n_rows, 3))
    labels = rng.random(n_rows) < 0.1 + values[:, 0] / 80 + 0.3 * (values[:, 2] % 2)
    features = np.hstack([values[:, :2], np.eye(5)[values[:, 2], 1:]])
    binning = bins.Binning([np.arange(31) + 0.5, np.arange(3) + 0.5], [range(2, 6)])
    blocks = map(
        Block, *(np.split(array, 3) for array in (features, labels, np.ones(n_rows)))
    )
    binned_blocks = [
        next(bins.in_bins(i, iter([block]), binning, 0))
        for i, block in enumerate(blocks)
    ]
    grower = forest._TreeGrower(
        np.array(binning.sizes), 2, 3, 5, 20, tuple(class_weights), 42
    )
    subsets = [
        subset for size in range(1, 5) for subset in combinations(range(5), size)
    ]
    splits = [values[:, i] <= threshold for i in (0, 1) for threshold in range(32)]
    splits += [np.isin(values[:, 2], subset) for subset in subsets]

    def impurity(*branches: np.ndarray) -> float:
        weighted_counts = [
            class_weights * np.bincount(labels, branch) for branch in branches
        ]
        too_small = min(branch.sum() for branch in branches) < 20
        return (
            np.inf
            if too_small
            else sum(counts.prod() / counts.sum() for counts in weighted_counts)
        )

    for tree_id, tree in grower.grow(
        spark.sparkContext.parallelize(binned_blocks, 4), range(2)
    ).items():
        bootstrap_counts = np.hstack(
            [
                np.bincount(*grower.sample(tree_id, block), 300)
                for block in binned_blocks
            ]
        )
        assert (bootstrap_counts.mean(), bootstrap_counts.var()) == pytest.approx(
            (1, 1), abs=0.2
        )
        queue = [(0, 0, bootstrap_counts)]
        for node, depth, weights in queue:
            assert (tree.classes[:, node] == np.bincount(labels, weights)).all()
            min_impurity = min(
                impurity(weights * left, weights * ~left) for left in splits
            )
            if (child := tree.children[node]) == node:
                assert depth == 5 or min_impurity >= impurity(weights) - 1e-6
                continue
            right = tree.rights[node] >> values[:, tree.inputs[node]] & 1
            assert impurity(weights * right, weights * (1 - right)) == pytest.approx(
                min_impurity
            )
            queue += [
                (child, depth + 1, weights * (1 - right)),
                (child + 1, depth + 1, weights * right),
            ]
        assert len(queue) == len(tree.inputs) > 15


def test_forest_is_independent_of_partitioning_and_batching(training, monkeypatch):
    monkeypatch.setattr(training_set, "_SMALLEST_PARTITION", 20)
    candidate = Candidate.usual("forest").with_settings(trees=5, max_depth=2)
    candidate = replace(candidate, encoding=Encoding.ONE_HOT)
    expected = candidate.fit(TrainingSet(training.rows, training.preparation)).export()
    monkeypatch.setattr(forest, "_COUNTS_PER_PASS", 1)
    repartitioned = TrainingSet(
        training.rows.repartition(7), training.preparation, side_by_side=5
    )
    assert candidate.fit(repartitioned).export() == expected
    assert len(set(map(str, expected.trees))) == 5
