"""Approximate statistics and metrics stay within their documented error bounds."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from callrank import schema
from callrank.frames import create_local_table
from callrank.operators import approximate, ranking
from callrank.plans.data.queries import approximate_profile
from callrank.plans.evaluation import score_logs
from tests.support import read_rows

METRIC_TOLERANCES = {
    "n": 0,
    "conversions": 0,
    "roc_auc": 0.002,
    "pr_auc": 0.01,
    "gain_20": 0.01,
}


@pytest.fixture(params=["larger_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values: list, quantile: float) -> None:
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + 0.001) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - 0.001) * len(values) - 1
    )


def test_approximate_profile_is_within_tolerance(spark, data_dir):
    contacts = read_rows(data_dir, "train_contacts")
    profile = approximate_profile(spark, data_dir).collect()
    assert [row.field for row in profile] == list(schema.FIELDS)
    for row in profile:
        values = [
            contact[row.field] for contact in contacts if contact[row.field] is not None
        ]
        assert row.n_values == len(values)
        assert row.approx_distinct == pytest.approx(len(set(values)), rel=0.05)
        for pct in (25, 50, 75, 99):
            if row.field in schema.NUMERIC:
                assert_near_quantile(row[f"p{pct}"], values, pct / 100)
            else:
                assert row[f"p{pct}"] is None


def test_approximate_decile_cuts_are_within_tolerance(spark, data_dir):
    scores = defaultdict(dict)
    for row in read_rows(data_dir, "train_scores"):
        if row["score"] is not None and 0 <= row["score"] <= 1:
            scores[row["model"]][row["lead_id"]] = row["score"]
    cuts = score_logs.approximate_decile_cuts(spark, data_dir).collect()
    assert len(cuts) == 9 * len(scores)
    for row in cuts:
        assert row.n == len(scores[row.model])
        assert_near_quantile(row.cut, list(scores[row.model].values()), row.cut_no / 10)


def test_approximate_ranking_metrics_are_within_tolerance(spark, data_dir):
    exact = (
        score_logs.ranking_metrics(spark, data_dir)
        .filter("dataset = 'train'")
        .collect()
    )
    estimates = score_logs.approximate_ranking_metrics(spark, data_dir).collect()
    actual = {row.model: row for row in estimates}
    assert len(actual) == len(exact)
    for row in exact:
        for name in ("n", "conversions", "roc_auc", "pr_auc"):
            assert actual[row.model][name] == pytest.approx(
                row[name], abs=METRIC_TOLERANCES[name]
            )


def test_sketch_metrics_handle_narrow_score_range(spark):
    rng = random.Random(8)
    draws = [rng.random() for _ in range(30_000)]
    rows = [
        ("crowded", i, 0.5 + 1e-9 * x, int(rng.random() < x**2))
        for i, x in enumerate(draws)
    ]
    scores_df = create_local_table(
        spark, rows, "model string, lead_id bigint, score double, label int"
    )
    exact = ranking.compute_score_metrics(scores_df, ["model"]).first()
    actual = approximate.sketch_metrics(scores_df, ["model"]).first()
    for name, tolerance in METRIC_TOLERANCES.items():
        assert actual[name] == pytest.approx(exact[name], abs=tolerance)
