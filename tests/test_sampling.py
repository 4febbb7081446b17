"""Tests for cross-validation fold assignment and sampling."""

import pandas as pd
import pytest

from callrank import schema
from callrank.operators import sampling
from callrank.plans.data.queries import holdout_demo_sample
from callrank.plans.features.queries import stratified_folds, stratified_subsample
from callrank.sources.contacts import read_labelled_train
from callrank.sources.workspace import Workspace
from tests import by_hand
from tests.support import as_if_large, records


@pytest.fixture(scope="module")
def candidates(spark, larger_dir):
    return read_labelled_train(spark, larger_dir).select("lead_id", "label")


def test_folds_are_balanced_shuffled_and_deterministic(
    spark, larger_dir, candidates, tmp_path
):
    assigned_df = stratified_folds(spark, larger_dir, str(tmp_path))
    folds = assigned_df.orderBy("lead_id").toPandas()
    sizes = pd.crosstab(folds.fold, folds.label, margins=True).drop("All")
    assert len(folds) == candidates.count() and (sizes.max() - sizes.min()).max() <= 1
    assert 0.15 < (folds.fold == folds.groupby("label").fold.shift()).mean() < 0.25
    with as_if_large(spark):
        assert (
            sampling.assign_stratified_folds(candidates.repartition(5))
            .exceptAll(assigned_df)
            .isEmpty()
        )
    audit_df = Workspace(spark, str(tmp_path)).latest("stratified_folds").read("audit")
    for row in audit_df.collect():
        assert row.n_train == (folds.fold != row.fold).sum()
        assert row.rate_valid == pytest.approx(
            folds.label[folds.fold == row.fold].mean()
        )


def test_stratified_subsample_has_exact_class_counts(spark, larger_dir, candidates):
    population = candidates.toPandas()
    sample = stratified_subsample(spark, larger_dir).toPandas()
    assert sample.lead_id.nunique() == len(sample) == 10_000
    assert sample.label.sum() == int(10_000 * population.label.mean() + 0.5)
    assert 0.47 < (sample.lead_id < population.lead_id.median()).mean() < 0.53
    repartitioned_sample = sampling.stratified_sample(
        candidates.repartition(5), 10_000
    ).toPandas()
    assert set(repartitioned_sample.lead_id) == set(sample.lead_id)


def test_sample_size_is_exact_and_capped_at_row_count(candidates):
    assert sampling.stratified_sample(candidates, 3).groupBy(
        "label"
    ).count().collect() == [(0, 3)]
    assert sampling.stratified_sample(candidates, 10**6).count() == candidates.count()
    assert sampling.random_sample(candidates, 10**6).count() == candidates.count()


def test_demo_sample_writes_unmodified_rows_in_upload_format(
    spark, larger_dir, tmp_path
):
    sample = records(holdout_demo_sample(spark, larger_dir, str(tmp_path)))
    holdout_by_id = {
        row["lead_id"]: row for row in by_hand.read_valid_holdout(larger_dir)
    }
    assert len({row["lead_id"] for row in sample}) == len(sample) == 400
    assert all(row.items() <= holdout_by_id[row["lead_id"]].items() for row in sample)
    median_id = sorted(holdout_by_id)[len(holdout_by_id) // 2]
    assert 160 <= sum(row["lead_id"] < median_id for row in sample) <= 240
    output_dir = (
        Workspace(spark, str(tmp_path)).latest("holdout_demo_sample") / "example_upload"
    )
    upload_df = spark.read.csv(output_dir.path, header=True)
    assert (
        upload_df.columns == ["lead_id", *schema.INPUTS, "y"]
        and upload_df.count() == 400
    )
