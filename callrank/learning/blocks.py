"""Compressed blocks of training rows, for iterative NumPy training algorithms.

Spark stores each block and passes it to a task as a single value, avoiding per-row overhead.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from callrank.functions.sql import named_columns
from callrank.session import check_deadline

_BLOCK_ROWS = 4096


class Block(NamedTuple):
    """A batch of rows: the design matrix, the labels, and a fixed random fraction per row."""

    inputs: np.ndarray
    labels: np.ndarray
    draws: np.ndarray


def _serialise_block(table: pa.Table) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    options.use_threads = False
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def build_design_matrix(numbers: pa.Array, flags: pa.Array, width: int) -> np.ndarray:
    """Build a matrix of `width` columns: the `numbers` arrays, then the bits of `flags`."""
    values = numbers.flatten().to_numpy().reshape(len(numbers), -1)
    flag_bytes = flags.to_numpy().astype("<i8").view(np.uint8).reshape(len(flags), -1)
    indicators = np.unpackbits(
        flag_bytes, axis=1, count=width - values.shape[1], bitorder="little"
    )
    return np.hstack([values, indicators])


def _deserialise_block(block: pa.Scalar, width: int) -> Block:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(block.as_buffer(), options=options).read_next_batch()
    design_matrix = build_design_matrix(batch["numbers"], batch["flags"], width)
    return Block(design_matrix, batch["label"].to_numpy(), batch["draw"].to_numpy())


def pack_blocks(df: DataFrame) -> DataFrame:
    """Pack rows of `label`, `draw`, `numbers` (array) and `flags` (bitmask) into blocks."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = None
        for batch in map(pa.table, batches):
            buffered = pa.concat_tables([buffered, batch]) if buffered else batch
            while len(buffered) >= _BLOCK_ROWS:
                yield _serialise_block(buffered[:_BLOCK_ROWS])
                buffered = buffered[_BLOCK_ROWS:]
        if buffered:
            yield _serialise_block(buffered)

    return df.mapInArrow(pack_partition, "block binary")


def unpack_blocks(blocks: DataFrame, width: int) -> RDD:
    """Return an RDD of `Block`s with `width` features, to avoid SQL planning on every pass."""
    return blocks.rdd.map(
        lambda row: _deserialise_block(pa.scalar(bytes(row.block)), width)
    )


def sum_over_partitions(
    blocks: DataFrame, width: int, kernel: Callable[[Iterator[Block]], np.ndarray]
) -> np.ndarray:
    """Apply `kernel` to each partition's blocks of `width` features and sum the result vectors."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = kernel(
            _deserialise_block(block, width)
            for batch in batches
            for block in batch["block"]
        )
        yield pa.record_batch({"place": np.arange(len(values)), "value": values})

    check_deadline(blocks.sparkSession.sparkContext)
    partial_sums = blocks.mapInArrow(apply_kernel, "place bigint, value double")
    totals = partial_sums.groupBy("place").agg(*named_columns(value="sum(value)"))
    return totals.toArrow().sort_by("place")["value"].to_numpy()
