"""Block-level access to raw file bytes, which Spark's built-in readers don't provide."""

import math
import re

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from callrank.frames import create_local_table
from callrank.session import parallelism
from callrank.sources.workspace import Folder

_BYTES_PER_TASK = 128 << 20


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the files at a path, with columns `file` (URI), `n_bytes` and `modified_at`.

    Unlike Spark's readers, this includes empty files and names that start with an underscore.
    """
    files_df = create_local_table(
        spark, Folder(spark, path).files(), "file string, n_bytes long, ms long"
    )
    return files_df.selectExpr("file", "n_bytes", "timestamp_millis(ms) AS modified_at")


def split_into_blocks(files_df: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per file and zero-based `block`, partitioned evenly despite file size skew."""
    (total_bytes,) = files_df.selectExpr("coalesce(sum(n_bytes), 0)").first()
    num_partitions = max(
        parallelism(files_df.sparkSession), math.ceil(total_bytes / _BYTES_PER_TASK)
    )
    block_sql = f"explode(sequence(0, (n_bytes - 1) div {block_bytes})) AS block"
    return (
        files_df.filter("n_bytes > 0")
        .selectExpr("*", block_sql)
        .repartition(num_partitions, "file", "block")
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access inside a task. The file system must be supported by Arrow."""
    file_system, path = pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return file_system.open_input_file(path)
