"""Distribute equally sized, numbered shards across tasks."""

from pyspark.sql import DataFrame

# Above this limit, a task processes several shards sequentially.
_MOST_TASKS = 1 << 17


def repartition_by_shard(rows: DataFrame, shard: str, n_shards: int) -> DataFrame:
    """Repartition rows by their zero-based `shard` and add the partition id as `task`.

    Hash partitioning with as many keys as tasks would leave a third of the tasks idle and give
    others three or four shards, so shards are assigned round-robin.
    """
    n_tasks = min(n_shards, _MOST_TASKS)
    return rows.selectExpr("*", f"int({shard} % {n_tasks}) AS task").repartitionById(
        n_tasks, "task"
    )
