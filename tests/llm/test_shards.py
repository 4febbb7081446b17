"""Tests that shards are distributed evenly across partitions in a single shuffle."""

import pytest

from callrank.llm import shards


@pytest.mark.parametrize("most_tasks", [4, 100])
def test_shards_are_distributed_evenly_across_partitions(
    spark, monkeypatch, most_tasks
):
    monkeypatch.setattr(shards, "_MOST_TASKS", most_tasks)
    df = shards.repartition_by_shard(
        spark.range(120).selectExpr("id % 12 AS shard"), "shard", 12
    )
    assignments = df.selectExpr("shard", "spark_partition_id()").distinct().collect()
    assert sorted(assignments) == [(shard, shard % most_tasks) for shard in range(12)]


def test_cogroup_of_repartitioned_shards_adds_no_shuffle(spark):
    lhs, rhs = (
        shards.repartition_by_shard(spark.range(9), "id", 9).groupBy("task", "id")
        for _ in range(2)
    )
    cogrouped_df = lhs.cogroup(rhs).applyInArrow(
        lambda left, right: left, "id long, task int"
    )
    assert (
        cogrouped_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
