"""SparkSession configuration, and helpers for running jobs on any caller-provided session."""

import tempfile
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 10
# Config key for the target rows per task, within a single key or a range of a ranking.
ROWS_PER_TASK_KEY = "spark.callrank.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000
# On a cluster, shuffles start with many partitions, and AQE coalesces them to fit the data.
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MAX_SHUFFLE_PARTITIONS = 1 << 15
# Stored as a Spark local property so that `map_concurrently` threads inherit it.
_DEADLINE_KEY = "callrank.deadline"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs share a lot of generated code, which must be recompiled if evicted from the cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The jobs also work on any other session."""
    builder = SparkSession.builder.appName("callrank").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    has_partition_config = any(
        spark.conf.get(key, None)
        for key in (_SHUFFLE_PARTITIONS_KEY, _INITIAL_PARTITIONS_KEY)
    )
    if not (has_partition_config or spark.sparkContext.master.startswith("local")):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, _MAX_SHUFFLE_PARTITIONS)
    return spark


def get_shared_directory(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch tables, accessible to all executors.

    It is located under `spark.checkpoint.dir`, which is required except in local mode.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="callrank-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_directory(spark)}/scratch-{uuid.uuid4().hex}"


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target rows per task, above which a key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(_DEFAULT_ROWS_PER_TASK)))


class _DeadlineExceeded(Exception):
    """Raised to exit an `abandoned_at` block once its deadline has passed."""


@contextmanager
def abandoned_at(context: SparkContext, deadline: float) -> Iterator[None]:
    """Exit the block at the first `check_deadline` past `deadline`, a `time.perf_counter` value."""
    previous_deadline = context.getLocalProperty(_DEADLINE_KEY)
    context.setLocalProperty(_DEADLINE_KEY, str(deadline))
    try:
        with suppress(_DeadlineExceeded):
            yield
    finally:
        context.setLocalProperty(_DEADLINE_KEY, previous_deadline)


def check_deadline(context: SparkContext) -> None:
    """Raise if the deadline has passed. Use as a cancellation point between Spark jobs."""
    if time.perf_counter() >= float(context.getLocalProperty(_DEADLINE_KEY) or "inf"):
        raise _DeadlineExceeded


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run an independent Spark action per item concurrently, returning results in input order.

    Once a failure is detected, actions that haven't started are cancelled.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run zero-argument callables concurrently; see `map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
