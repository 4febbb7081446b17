"""Helpers for building tables, running jobs and comparing results."""

import math
import re
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callrank.jobs import find_jobs
from callrank.session import ROWS_PER_TASK_KEY
from callrank.sources.tables import SCHEMAS

JOBS = find_jobs()


def write_parquet_file(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_parquet_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_parquet_file(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def records(df) -> list[dict]:
    """Collect rows as dicts, asserting the plan has no keyless joins or row-wise Python UDFs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    return [row.asDict(recursive=True) for row in df.collect()]


def query_duckdb(data_dir: str, query: str) -> list[dict]:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in SCHEMAS:
            # Load into a table, as a direct scan would rely on Parquet statistics that ignore NaN.
            connection.execute(
                f"CREATE TABLE {path.stem} AS FROM read_parquet('{path}')"
            )
    result = connection.sql(query)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


@contextmanager
def as_if_large(spark):
    """Force large-table code paths: disable auto-broadcast and use a 20-row hot-key threshold."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_TASK_KEY: "20"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def job_group(spark, name: str):
    """Run the block in a Spark job group and yield a function that returns the group's job IDs."""
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", name)
    try:
        yield lambda: sc.statusTracker().getJobIdsForGroup(name)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def run_jobs(spark, data_dir: str, names, **options) -> dict[str, Future]:
    """Run jobs concurrently. Each future returns its job's rows or raises its exception."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda job: records(job(spark, data_dir, **options)), JOBS[name]
            )
            for name in names
        }


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within the tolerance."""
    assert len(actual) == len(expected)
    float_cols = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict) -> tuple:
        exact_values = [
            str(row[name]) for name in sorted(row) if name not in float_cols
        ]
        return exact_values, [round(row[name] or 0, 6) for name in sorted(float_cols)]

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert row.keys() == expected_row.keys()
        mismatched = [
            name
            for name in row
            if not _values_match(row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ: got {row}, expected {expected_row}"
