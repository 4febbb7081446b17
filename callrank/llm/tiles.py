"""Find and verify similar pairs within a tile, which holds the sets of one or two blocks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callrank.llm import ragged
from callrank.llm.chunks import release_memory
from callrank.llm.minhash import LEVELS, prefix_shift

_CELLS_PER_BATCH = 1 << 18


class Links(NamedTuple):
    """Row pairs within a tile, their similarity, and whether they matched in only one tree."""

    one: np.ndarray
    other: np.ndarray
    similarity: np.ndarray
    is_lone: np.ndarray

    def leaders(self, n_rows: int) -> np.ndarray:
        """Return the smallest row index in each row's connected component."""
        parent = np.arange(n_rows)
        while (parent[self.one] != parent[self.other]).any():
            low, high = np.sort([parent[self.one], parent[self.other]], axis=0)
            np.minimum.at(parent, high, low)
            while (parent != parent[parent]).any():
                parent = parent[parent]
        return parent


def _match_prefixes(
    paths: np.ndarray, pair_mask: np.ndarray, min_depth: int
) -> np.ndarray:
    """Return a mask of the pairs that share a prefix, traversing the sorted tries bottom-up.

    Traversal stops early for a row once all its eligible pairs are matched.
    """
    unmatched = pair_mask.copy()
    n_trees = paths.shape[1]
    order = paths.argsort(axis=None)
    tries = paths.ravel()[order]
    row_indices = order // n_trees
    for depth in range(LEVELS, min_depth - 1, -1):
        active = np.flatnonzero(unmatched.any(axis=1))
        prefixes = tries >> prefix_shift(depth)
        query_rows = active.repeat(n_trees)
        queries = paths[active].ravel() >> prefix_shift(depth)
        starts = prefixes.searchsorted(queries)
        sizes = prefixes.searchsorted(queries, "right") - starts
        for start, stop in ragged.iter_batch_ranges(
            ragged.lengths_to_offsets(sizes), _CELLS_PER_BATCH
        ):
            matched_rows = row_indices[
                ragged.concat_ranges(starts[start:stop], sizes[start:stop])
            ]
            unmatched[
                query_rows[start:stop].repeat(sizes[start:stop]), matched_rows
            ] = False
    return pair_mask & ~unmatched


def _to_bitsets(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset, with one bit per shingle that occurs in multiple sets."""
    _, codes, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    shared = np.flatnonzero(is_shared[codes])
    bits = (np.cumsum(is_shared, dtype=np.uint64) - 1)[codes[shared]]
    bitsets = np.zeros((len(offsets) - 1, is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (ragged.owners(offsets)[shared], bits >> 6), 1 << (bits & 63)
    )
    return bitsets


def find_links(tile: pa.Table, min_depth: int, threshold: float) -> Links:
    """Find pairs that share a path prefix of `min_depth` labels and reach the Jaccard threshold.

    Each row has `paths`, `shingles` and `side`. In a single-block tile, `side` is always 0.
    Otherwise it is -1 or 1, and only rows from opposite sides are paired.
    """
    side = tile["side"].to_numpy()
    pair_mask = side[:, None] < side if side.any() else ~np.tri(len(tile), dtype=bool)
    paths = pc.list_flatten(tile["paths"]).to_numpy().reshape(len(tile), -1)
    candidates = np.flatnonzero(_match_prefixes(paths, pair_mask, min_depth)).astype(
        np.int32
    )

    hashes, offsets = ragged.unpack(tile["shingles"].combine_chunks(), np.uint64)
    bitsets = _to_bitsets(hashes, offsets)
    sizes = np.diff(offsets)
    prefixes = paths >> prefix_shift(min_depth)

    def verify(pair_indices: np.ndarray) -> Links:
        left, right = np.divmod(pair_indices, len(tile))
        intersection = np.bitwise_count(bitsets[left] & bitsets[right]).sum(
            axis=1, dtype=np.int64
        )
        similarity = intersection / (sizes[left] + sizes[right] - intersection)
        is_similar = similarity >= threshold
        left, right = left[is_similar], right[is_similar]
        n_matching_trees = (prefixes[left] == prefixes[right]).sum(axis=1)
        return Links(left, right, similarity[is_similar], n_matching_trees == 1)

    n_batches = (
        1 + len(candidates) * (bitsets.shape[1] + prefixes.shape[1]) // _CELLS_PER_BATCH
    )
    links = Links(
        *map(np.concatenate, zip(*map(verify, np.array_split(candidates, n_batches))))
    )
    if n_batches > 1:
        release_memory()
    return links
