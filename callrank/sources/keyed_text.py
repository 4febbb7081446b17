"""Write text output partitioned by a high-cardinality key."""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callrank.functions.sql import literal, named_columns
from callrank.session import get_rows_per_task
from callrank.sources.workspace import Folder

_LINE_END = literal("\n")


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.Buffer]]:
    """Yield the (key, piece) pair and text bytes of each contiguous run in the sorted batches."""
    for batch in filter(len, batches):
        keys = batch["key"].to_numpy()
        part_ids = batch["piece"].to_numpy()
        text = batch["text"].cast(pa.large_binary())
        _, offset_buffer, data_buffer = text.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[text.offset :]
        boundaries = (
            np.flatnonzero((keys[1:] != keys[:-1]) | (part_ids[1:] != part_ids[:-1]))
            + 1
        )
        for start, stop in pairwise([0, *boundaries, len(keys)]):
            yield (int(keys[start]), int(part_ids[start])), data_buffer[
                offsets[start] : offsets[stop]
            ]


def _write_part_files(
    batches: Iterator[pa.RecordBatch], prefix: str
) -> Iterator[pa.RecordBatch]:
    num_files = 0
    for (key, part_id), runs in groupby(_iter_key_runs(batches), itemgetter(0)):
        partition_dir = Path(f"{prefix}{key}")
        partition_dir.mkdir(exist_ok=True)
        # Rename each part file only once it is complete, so that task retries are idempotent.
        temp_path = partition_dir / f"_draft-{uuid.uuid4().hex}"
        with temp_path.open("xb") as file:
            file.writelines(chunk for _, chunk in runs)
        temp_path.replace(partition_dir / f"part-{part_id:09d}.txt")
        num_files += 1
    yield pa.record_batch({"files": [num_files]})


def write_text_by_key(
    lines_df: DataFrame, key_col: str, order_col: str, folder: Folder
) -> None:
    """Write `text` to a new directory, partitioned as `<key_col>=<value>` and sorted by `order_col`.

    Both columns are integers, and `order_col` numbers each key's lines from 0. Large keys are split
    into part files written by multiple tasks; sorting the files by name gives the line order.

    On a mounted file system, tasks write the files directly, because Hadoop may spawn several
    processes per file there and its commit moves the directories sequentially.
    """
    local_path = folder.mounted_path()
    if local_path is None:
        lines_df.orderBy(key_col, order_col).select(key_col, "text").write.partitionBy(
            key_col
        ).text(folder.path)
        return
    Path(local_path).mkdir(parents=True)
    part_id_sql = f"{order_col} div {get_rows_per_task(folder.spark)}"
    line_bytes_sql = f"binary(concat(coalesce(text, ''), {_LINE_END}))"
    sorted_df = (
        lines_df.select(
            *named_columns(
                key=key_col, piece=part_id_sql, number=order_col, text=line_bytes_sql
            )
        )
        .repartition("key", "piece")
        .sortWithinPartitions("key", "number")
        .drop("number")
    )
    file_counts_df = sorted_df.mapInArrow(
        partial(_write_part_files, prefix=f"{local_path}/{key_col}="), "files bigint"
    )
    file_counts_df.write.format("noop").mode("append").save()
