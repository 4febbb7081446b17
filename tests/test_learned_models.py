"""Tests for the training behaviour and export fidelity of models with no exact reference result."""

from dataclasses import replace

import pandas as pd
import pytest
from pyspark import SparkContext

from callrank.learning import training_set
from callrank.learning.algorithms import Candidate
from callrank.learning.preparation import Encoding, Preparation
from callrank.learning.training_set import Balance, TrainingSet
from callrank.models import trees
from callrank.models.scoring import ScoringModel
from callrank.operators.validation import filter_valid_rows
from callrank.sources import model_store
from callrank.sources.contacts import read_clean_train, read_valid_holdout
from callrank.sources.tables import CONTACT_SCHEMA
from tests import made_up
from tests.design import Design

COMPARISONS = {"<=": "le", ">": "gt", "=": "eq", "!=": "ne"}
TINY_MODEL_PARAMS = {
    "forest": {"trees": 3},
    "boosted": {"max_trees": 3},
    "margin": {"iterations": 9},
}


@pytest.fixture(scope="module")
def design(larger_dir):
    return Design.of_clean_rows(larger_dir)


@pytest.fixture(scope="module")
def training(spark, odd_dir):
    return TrainingSet.of(read_clean_train(spark, odd_dir))


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


@pytest.mark.parametrize("balance", [Balance.WEIGHTS, Balance.SMOTE])
def test_balancing_gives_classes_equal_total_weight(training, balance):
    class_a, class_b = (
        training.examples(Encoding.ONE_HOT, balance)
        .groupBy("label")
        .sum("weight")
        .collect()
    )
    assert class_a[1] == pytest.approx(class_b[1])


@pytest.mark.parametrize("algorithm", ["forest", "boosted"])
def test_seeded_fit_is_independent_of_parallelism_and_partitioning(
    training, monkeypatch, algorithm
):
    candidate = Candidate.usual(algorithm, TINY_MODEL_PARAMS).balanced_by(Balance.NONE)
    predictions = []
    monkeypatch.setattr(training_set, "_SMALLEST_PARTITION", 100)
    for parallelism in (2, 7):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        repartitioned = TrainingSet(
            training.rows.repartition(parallelism), training.preparation
        )
        scored_df = (
            candidate.with_settings(max_depth=2).fit(repartitioned).score(training.rows)
        )
        predictions.append(dict(scored_df.select("lead_id", "score").collect()))
    assert predictions[0] == pytest.approx(predictions[1], abs=1e-12)


def test_boosting_reaches_max_trees_on_small_dataset(training):
    stumps = Candidate.usual("boosted").with_settings(
        max_trees=25, max_depth=1, stopping_share=0
    )
    assert (
        training.preparation.rows < 2000
        and len(stumps.fit(training).export().trees) == 25
    )


def test_final_boosted_fit_uses_all_rows_and_matches_base_rate(training):
    model = (
        Candidate.usual("boosted", TINY_MODEL_PARAMS)
        .with_settings(row_share=1.0)
        .fit(training)
    )
    assert {tree[0].cover for tree in model.export().trees} == {
        training.preparation.rows
    }
    (mean_score,) = model.score(training.rows).selectExpr("avg(score)").first()
    assert mean_score == pytest.approx(training.preparation.conversion_rate, abs=1e-6)


def test_call_duration_is_ignored_unless_enabled(training):
    leaky_set = TrainingSet.of(
        training.rows.withColumn("duration", training.rows.label * 999)
    )
    tree = Candidate.usual("tree").balanced_by(Balance.NONE)
    assert tree.fit(leaky_set).export() == tree.fit(training).export()
    assert (
        replace(tree, with_duration=True).fit(leaky_set).export().trees[0][0].feature
        == "duration"
    )


def test_size_limit_applies_only_to_requested_model(
    spark, odd_dir, training, monkeypatch
):
    monkeypatch.setattr(trees, "MAX_NODES", 2)
    monkeypatch.setattr(model_store, "_SURELY_SMALL_BYTES", 0)
    assert list(model_store.load_stored_models(spark, odd_dir, "prior")) == ["prior"]
    with pytest.raises(ValueError, match="too large"):
        model_store.load_stored_models(spark, odd_dir, "final")
    with pytest.raises(ValueError, match="too large"):
        Candidate.usual("tree").fit(training).export()


def test_preparation_serialisation_round_trips(training):
    assert (
        Preparation.from_document(training.preparation.to_document())
        == training.preparation
    )


def test_tree_fits_with_fewer_rows_than_categories(spark):
    outcomes = {"admin.": "no", "retired": "no", "student": "yes"}
    leads = [
        made_up.contact(i, job=job, y=y) for i, (job, y) in enumerate(outcomes.items())
    ]
    train_df = filter_valid_rows(spark.createDataFrame(leads, CONTACT_SCHEMA))
    model = (
        Candidate.usual("tree").with_settings(leaf_rows=1).fit(TrainingSet.of(train_df))
    )
    scored_df = ScoringModel(model.export(), threshold=0.5, base_rate=0.3).score(
        train_df
    )
    assert all(row.probability == row.label for row in scored_df.collect())
    unseen_df = train_df.replace("student", "services")
    export_scores_df = (
        ScoringModel(model.export(), 0.5, 0.3).score(unseen_df).select("probability")
    )
    assert (
        export_scores_df.collect()
        == model.score(unseen_df).select("score").collect()
        == [(0,)] * 3
    )
