"""Tests that core operators stay correct and evenly partitioned under data skew."""

import random

import numpy as np
import pytest

from callrank.frames import create_local_table
from callrank.functions.sql import named_columns
from callrank.operators.joins import balanced_join, salt_hot_keys
from callrank.operators.ordering import with_running_totals, with_slices
from callrank.operators.quantiles import compute_inner_quantiles
from tests.support import as_if_large


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which half the rows have the key `hot` and the same score."""
    rng = random.Random(5)
    uniform_rows = [
        (i, rng.choice("abcdefgh"), rng.random(), rng.randint(0, 3))
        for i in range(1000)
    ]
    hot_rows = [(i, "hot", 0.5, 1) for i in range(1000, 2000)]
    schema_ddl = "id bigint, key string, score double, amount int"
    return create_local_table(
        spark, [*uniform_rows, *hot_rows, (2000, "lone", 0.0, 2)], schema_ddl
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_match_window_function(spark, rows, by):
    partition_by = "PARTITION BY key" if by else ""
    expected_df = rows.selectExpr(
        "*",
        f"sum(amount) OVER ({partition_by} ORDER BY -score, id)",
        f"sum(amount) OVER ({partition_by})",
    )
    with as_if_large(spark):
        actual = with_running_totals(
            rows, by, ["-score", "id"], {"amount": "amount"}
        ).collect()
    assert sorted(actual) == sorted(expected_df.collect())


def test_hot_key_with_tied_scores_is_split_across_slices(spark, rows):
    with as_if_large(spark):
        sliced_df, _ = with_slices(rows, ["key", "-score", "id"])
    assert (
        max(row["count"] for row in sliced_df.groupBy("_slice").count().collect()) <= 40
    )


def test_slices_far_from_target_ranks_are_pruned(spark):
    df = spark.range(30_011).selectExpr("id", "id * 7919 % 30011 AS place")
    with as_if_large(spark):
        actual = with_running_totals(df, [], ["place"], {"n": "1"}, parts=100).collect()
    assert all(row.cum_n == row.place + 1 for row in actual)
    target_ranks = {
        pct * 30_011 // 100 + offset for pct in range(101) for offset in range(-99, 100)
    }
    assert (
        target_ranks & set(range(1, 30_012))
        <= {row.cum_n for row in actual}
        < set(range(1, 30_012))
    )


def test_quantiles_are_exact(spark, rows):
    actual = compute_inner_quantiles(rows, ["key"], "score", "id", 100).collect()
    scores = rows.toPandas().groupby("key").score
    assert len(actual) == 99 * scores.ngroups
    for row in actual:
        assert row.quantile == pytest.approx(
            np.quantile(scores.get_group(row.key), row.step / 100)
        )


def test_only_hot_keys_are_salted(spark, rows):
    skewed_df = rows.selectExpr("id", "if(key = 'hot', key, string(id)) AS key")
    lookup_df = skewed_df.select("key").distinct()
    with as_if_large(spark):
        left_df, right_df = salt_hot_keys(skewed_df, lookup_df, "key", "id", "s")
        assert (
            left_df.groupBy("key", "s")
            .count()
            .agg(*named_columns(n="max(count)"))
            .first()
            .n
            <= 40
        )
        assert right_df.groupBy("key").count().where("count > 1").collect() == [
            ("hot", 50)
        ]


@pytest.mark.parametrize(
    ("how", "lookup_id"),
    [
        ("inner", None),
        ("inner", "tag"),
        ("left", None),
        ("left_semi", None),
        ("left_anti", None),
    ],
)
def test_salted_join_matches_unsalted_join(spark, rows, how, lookup_id):
    left_df = rows.selectExpr("id", "nullif(key, 'a') AS key")
    keys = ["hot", "hot", None, "unmatched", *["b"] * 50]
    lookup_df = create_local_table(spark, enumerate(keys), "tag int, key string")
    expected_df = left_df.join(
        lookup_df, left_df.key.eqNullSafe(lookup_df.key), how
    ).drop(lookup_df.key)
    with as_if_large(spark):
        actual = balanced_join(
            left_df, lookup_df, ["key"], "id", how, lookup_id
        ).collect()
    assert sorted(actual, key=str) == sorted(expected_df.collect(), key=str)
