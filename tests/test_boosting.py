"""Tests for histogram-based boosting: Spark job counts and agreement with row-level results."""

from dataclasses import replace

import numpy as np
import pytest

from callrank.learning import bins, training_set
from callrank.learning.algorithms import Candidate
from callrank.learning.blocks import Block
from callrank.learning.preparation import Encoding
from callrank.learning.training_set import Balance, TrainingSet
from callrank.models import trees
from callrank.sources.contacts import read_clean_train
from tests.support import job_group


@pytest.fixture(scope="module")
def training(spark, odd_dir):
    return TrainingSet.of(read_clean_train(spark, odd_dir))


def test_runs_about_one_job_per_tree_regardless_of_depth(spark, training):
    params = {"max_trees": 30, "leaf_rows": 2}
    candidate = Candidate.usual("boosted").with_settings(**params, stopping_share=0)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        fitted = candidate.fit(training)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(fitted.export().trees) == 30
    assert 30 <= len(sc.statusTracker().getJobIdsForGroup("boosting")) < 60


@pytest.mark.parametrize(
    ("encoding", "balance"),
    [(Encoding.NATIVE, Balance.NONE), (Encoding.ONE_HOT, Balance.WEIGHTS)],
)
def test_leaf_values_fit_residuals_of_previous_trees(training, encoding, balance):
    candidate = replace(Candidate.usual("boosted"), encoding=encoding, balance=balance)
    params = {"max_trees": 11, "max_depth": 8, "leaf_rows": 1}
    model = (
        candidate.with_settings(**params, row_share=1, stopping_share=0)
        .fit(training)
        .export()
    )
    *features, labels = (
        training.rows.select(*model._inputs(), "label").toArrow().columns
    )
    batch, labels = model._batch(features), labels.to_numpy()
    weights = np.ones(len(labels))
    if balance is Balance.WEIGHTS:
        weights = np.array(
            [training.preparation.class_weight(label) for label in labels]
        )

    margins = np.full(len(labels), np.log(weights @ labels / (weights @ (1 - labels))))
    for tree in model.trees:
        leaf_ids = np.zeros(len(labels))
        p = 1 / (1 + np.exp(-margins))
        indexed_tree = [
            node._replace(leaf_value=node_id) for node_id, node in enumerate(tree)
        ]
        trees._add_leaf_values(indexed_tree, batch, leaf_ids)
        assert len(set(leaf_ids)) == (len(tree) + 1) / 2 > 1
        for node_id in set(leaf_ids):
            masked_weights = weights * (leaf_ids == node_id)
            leaf = tree[int(node_id)]
            newton_step = (
                masked_weights @ (labels - p) / (masked_weights @ (p * (1 - p)) + 1)
            )
            assert leaf.leaf_value == pytest.approx(0.05 * newton_step, abs=1e-5)
            assert leaf.cover == np.count_nonzero(masked_weights)
        trees._add_leaf_values(tree, batch, margins)


def test_histograms_aggregate_all_rows_by_leaf_and_bin():
    rng, size = np.random.default_rng(0), 5000
    features = rng.integers(0, 10, (size, 5))
    grad_stats = rng.random((2, size)) / 4
    binning = bins.Binning([np.arange(9) + 0.5] * 5, [])
    (rows,) = bins.in_bins(
        0, iter([Block(features, np.zeros(size), np.ones(size))]), binning, 0
    )
    allowed_bins = np.ones((100, 50), bool)
    allowed_bins[:, :10] = np.arange(100)[:, None] // 10 == np.arange(10)
    allowed_bins[:, 40:] = np.arange(100)[:, None] % 10 == np.arange(10)
    leaves = rows.leaves(bins.leaf_masks(allowed_bins))
    assert (leaves == 10 * features[:, 0] + features[:, 4]).all()

    expected = np.zeros((3, 100, 50))
    for sums, stat in zip(expected, [*grad_stats, np.ones(size)]):
        np.add.at(
            sums, (leaves[:, None], features + np.arange(0, 50, 10)), stat[:, None]
        )
    actual = rows.histogram(
        [(leaves + 1, 100)], bins.pack_gradient_stats(*grad_stats), 50
    )
    np.testing.assert_allclose(actual, expected, atol=1e-4)


def test_mean_score_matches_conversion_rate_after_early_stopping(training):
    fitted = (
        Candidate.usual("boosted")
        .with_settings(learning_rate=0.5, leaf_rows=2)
        .fit(training)
    )
    (mean_score,) = fitted.score(training.rows).selectExpr("avg(score)").first()
    assert 0 < len(fitted.export().trees) < 50
    assert mean_score == pytest.approx(training.preparation.conversion_rate, abs=1e-6)


def test_batches_leaf_lookups_and_histograms_for_small_trees():
    rng = np.random.default_rng(1)
    size = 5000
    leaf_counts = [1, 2, 4, 8, 16, 32]
    features, grad_stats = rng.integers(0, 32, (size, 6)), rng.random((2, size)) / 4
    binning = bins.Binning([np.arange(31) + 0.5] * 6, [])
    (rows,) = bins.in_bins(
        0, iter([Block(features, np.zeros(size), np.ones(size))]), binning, 0
    )
    allowed_bins = [np.ones((n, 6, 32), bool) for n in leaf_counts]
    for tree_idx, mask in enumerate(allowed_bins):
        mask[:, tree_idx] = np.arange(len(mask))[:, None] == np.arange(32) % len(mask)
    groups = list(
        rows.groups(
            bins.leaf_masks(np.vstack(allowed_bins).reshape(-1, 192)), leaf_counts
        )
    )
    assert (np.transpose(groups) == 1 + features % leaf_counts).all()

    groupings = [
        (ids * (rng.random(size) < 0.8), n) for ids, n in zip(groups, leaf_counts)
    ]
    grad_stats = bins.pack_gradient_stats(*grad_stats)
    per_tree_histograms = [
        rows.histogram([grouping], grad_stats, 192) for grouping in groupings
    ]
    assert (
        rows.histogram(groupings, grad_stats, 192) == np.hstack(per_tree_histograms)
    ).all()
    assert len(list(bins._merge_groupings(groupings))) == 4


def test_fits_reuse_bins_and_scale_partitions_to_concurrency(training, monkeypatch):
    monkeypatch.setattr(training_set, "_SMALLEST_PARTITION", 5)
    standalone, fold = (
        TrainingSet(training.rows, training.preparation, side_by_side=n) for n in (1, 5)
    )
    binned = [
        dataset.binned(Encoding.NATIVE, Balance.NONE) for dataset in (standalone, fold)
    ]
    assert [rdd.getNumPartitions() for _, rdd in binned] == [4, 2]

    monkeypatch.setattr(training_set, "learn_binning", None)
    candidate = (
        Candidate.usual("boosted")
        .with_settings(max_trees=3)
        .balanced_by(Balance.WEIGHTS)
    )
    assert candidate.fit(standalone).export() == candidate.fit(fold).export()


def test_smote_binning_splits_one_hot_features_once_and_keeps_all_rows(training):
    binning, rdd = training.binned(Encoding.ONE_HOT, Balance.SMOTE)
    preparation = training.preparation
    assert {tuple(cuts) for cuts in binning.cuts[-len(preparation.slots) :]} - {()} == {
        (0.5,)
    }
    class_counts = rdd.map(lambda block: np.bincount(block.labels, minlength=2)).sum()
    assert list(class_counts) == [preparation.rows - preparation.conversions] * 2


def test_correlated_features_are_bundled_regardless_of_position():
    base = np.random.default_rng(2).integers(0, 32, (5000, 4))
    features = np.hstack([base, base // 4, base // 16])
    binning = bins.Binning(
        [np.arange(max_value) + 0.5 for max_value in features.max(axis=0)], []
    )
    (rows,) = bins.in_bins(
        0, iter([Block(features, np.zeros(5000), np.ones(5000))]), binning, 0
    )
    assert len(rows.codes) == 2
    assert (rows.table() == features + np.cumsum([0, *binning.sizes[:-1]])).all()


def test_caching_margins_adds_no_jobs_and_leaks_no_rdds(spark, training):
    candidate = Candidate.usual("boosted").with_settings(max_trees=52, stopping_share=0)
    training.binned(candidate.encoding, candidate.balance, 0)
    sc = spark.sparkContext
    persisted_before = set(sc._jsc.getPersistentRDDs())
    with job_group(spark, "margins") as get_job_ids:
        candidate.with_settings(max_depth=1).fit(training)
    # One job per tree, plus a counting pass, two checkpoints and the base margin calibration steps.
    assert len(get_job_ids()) <= 52 + 7
    assert set(sc._jsc.getPersistentRDDs()) <= persisted_before


def test_single_partition_fold_fits_same_trees_in_one_job(spark, training):
    candidate = Candidate.usual("boosted").with_settings(learning_rate=0.5, leaf_rows=2)
    fold = TrainingSet(training.rows, training.preparation, side_by_side=5)
    fold.binned(candidate.encoding, candidate.balance)
    with job_group(spark, "small fold") as get_job_ids:
        fitted = candidate.fit(fold)
    assert len(get_job_ids()) == 1
    assert fitted.export() == candidate.fit(training).export()
