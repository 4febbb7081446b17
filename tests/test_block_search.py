"""Tests for k-nearest-neighbour search within a single block of points."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from callrank.operators import neighbours


@pytest.mark.parametrize("k", [6, 51])
def test_block_search_is_exact_without_copying_distance_matrix(k):
    rng = np.random.default_rng(0)
    size = neighbours.BLOCK_ROWS
    x = np.append(rng.normal(size=size - 1), 1e6)
    flags = rng.integers(0, 256, size)
    block = pa.table({"x": x, "flags": flags, "reach": np.full(size, np.inf)})
    tracemalloc.start()
    batches = list(neighbours._closest(block[-300:], block, ["x"], k))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    sq_dists = (x[-300:, None] - x) ** 2 + np.bitwise_count(flags[-300:, None] ^ flags)
    indices = np.concatenate([row_idx for _, row_idx, _ in batches]).reshape(-1, k)
    assert (indices == sq_dists.argsort(kind="stable")[:, :k]).all()
    assert peak_bytes < 12e6


def test_skips_kth_distance_bound_when_few_rows_are_within_radius(monkeypatch):
    monkeypatch.setattr(neighbours, "_kth_at_most", None)
    x = np.random.default_rng(0).random(size := neighbours.BLOCK_ROWS) * 10
    block = pa.table(
        {"x": x, "flags": np.arange(size) % 16, "reach": np.full(size, 1e-3)}
    )
    batches = neighbours._closest(block[:300], block, ["x"], 51)
    query_idx, row_idx, sq_dists = map(np.concatenate, zip(*batches))

    expected = (x[:300, None] - x) ** 2 + (
        np.arange(300)[:, None] % 16 != np.arange(size) % 16
    )
    actual_pairs = zip(query_idx[sq_dists <= 1e-3], row_idx[sq_dists <= 1e-3])
    assert sorted(actual_pairs) == list(zip(*np.nonzero(expected <= 1e-3)))


def test_query_is_compared_only_with_cells_within_radius(monkeypatch):
    rng = np.random.default_rng(0)
    size = neighbours.BLOCK_ROWS
    k = 5
    # Integer coordinates produce many ties, including exactly at the search radius.
    x = rng.integers(0, 400, size).astype(float)
    flags = rng.integers(0, 16, size)
    constant_cols = {
        "label": np.zeros(size, np.int32),
        "home": np.zeros(size),
        "reach": np.full(size, 2.0),
    }
    block = pa.table(
        {"lead_id": np.arange(size), "x": x, "flags": flags, **constant_cols}
    )
    original_closest = neighbours._closest
    pair_counts = []

    def closest_spy(queries, rows, *args):
        pair_counts.append(len(queries) * len(rows))
        return original_closest(queries, rows, *args)

    monkeypatch.setattr(neighbours, "_closest", closest_spy)
    actual = neighbours._find_candidates(block, block, numbers=["x"], k=k).to_pylist()
    assert sum(pair_counts) < size**2 / 8 and len(actual) == size
    for row in actual:
        lead_id = row["lead_id"]
        sq_dists = (x[lead_id] - x) ** 2 + np.bitwise_count(flags[lead_id] ^ flags)
        expected = sorted(zip(sq_dists[sq_dists <= 2], np.flatnonzero(sq_dists <= 2)))[
            :k
        ]
        assert (
            sorted(hit for hit in zip(row["squared"], row["ids"]) if hit[0] <= 2)
            == expected
        )


@pytest.mark.parametrize("batch_rows", [1, 2, 4])
def test_candidates_are_merged_per_lead_across_batches(batch_rows):
    candidates = {
        "lead_id": [1, 1, 1, 2],
        "ids": [[7, 8], [9], [5, 6], [7]],
        "squared": [[4.0, 9.0], [1.0], [4.0, 16.0], [0.0]],
        "labels": [[0, 0], [1], [1, 0], [0]],
    }
    merged = neighbours._merged(iter(pa.table(candidates).to_batches(batch_rows)), 2)
    rows = [tuple(row.values()) for batch in merged for row in batch.to_pylist()]
    assert rows == [(1, 1, 9, 1, 1.0), (1, 2, 5, 1, 2.0), (2, 1, 7, 0, 0.0)]


def test_block_without_queries_returns_no_candidates():
    block = pa.table(
        {name: [0] for name in ("lead_id", "label", "home", "flags", "x", "reach")}
    )
    assert len(neighbours._find_candidates(block[:0], block, numbers=["x"], k=3)) == 0
