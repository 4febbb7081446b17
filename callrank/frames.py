"""Utilities for DataFrame materialization, size estimation and construction."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callrank.session import parallelism, new_scratch_path, get_shared_directory

Store = Callable[[DataFrame], DataFrame]

# Spark's minimum split size for a file scan task.
_MIN_SPLIT_BYTES = 4 << 20


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_directory(df.sparkSession)
    return df.checkpoint()


def _materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialize `df` like `checkpoint`, but as Parquet for column pruning and size statistics."""
    return _materialize_parquet(df, new_scratch_path(df.sparkSession))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it recursively on exit."""
    scratch_dir = new_scratch_path(spark)
    try:
        yield scratch_dir
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `scratch_table` whose tables are deleted on exit."""
    table_ids = itertools.count()
    with scratch_folder(spark) as scratch_dir:
        yield lambda df: _materialize_parquet(
            df, f"{scratch_dir}/table-{next(table_ids)}"
        )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and triggers no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of `df` is within the auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition `df` across all cores if it is too small to be scanned at full parallelism.

    Useful before expensive row-level transformations. Large inputs are returned unchanged.
    """
    num_partitions = parallelism(df.sparkSession)
    if estimated_bytes(df) >= num_partitions * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(num_partitions, partition_key)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small local relation, which has size statistics and needs no tasks to read."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, tables)


def collect_records(tables: Mapping[str, DataFrame]) -> dict[str, list[dict]]:
    """Collect small result tables to the driver as JSON-serializable records."""
    return {
        name: [row.asDict(True) for row in df.collect()] for name, df in tables.items()
    }
