"""Helpers for ragged arrays, where segment i is `values[offsets[i]:offsets[i + 1]]`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(values)]])
        if len(values)
        else lengths_to_offsets([])
    )


def iter_batch_ranges(
    offsets: np.ndarray, batch_size: int
) -> Iterator[tuple[int, int]]:
    """Yield segment ranges of up to `batch_size` values. A longer segment gets its own batch."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + batch_size, "right") - 1,
        )
        yield start, stop
        start = stop


def unpack(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (as `dtype`) and offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column with the bytes of one segment per row."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1).view(np.uint8))
    column = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, data]
    )
    return column.cast(pa.binary())
