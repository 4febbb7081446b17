"""Feature binning and per-task gradient histograms for tree training.

Features are bundled into one code per row, so rows are aggregated per bundle instead of per feature.
A bundle's codes index a 2D grid of two half-bundles, whose totals are the grid's marginal sums.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, compress, islice, pairwise
from operator import iand
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from callrank.learning.blocks import Block
from callrank.learning.preparation import Encoding, Preparation
from callrank.models.trees import Node

BINS = 32
_SKETCH_ROWS = 20_000
_BLOCKS_PER_BATCH = 16
_MASK_BITS = 32
# A vectorised NumPy lookup of this many masks costs little more than a single-mask lookup.
_MASKS_PER_BATCH = 4
# Groupings are aggregated together as long as their joint histogram fits in a CPU core's cache.
_MAX_JOINT_GROUPS = 32
_CODES_PER_HALF = 40
# Multiples of this step sum exactly, so the model does not depend on task completion order.
_QUANTISATION_STEP = 2.0**-21
# Exceeds the Hessian sum of any batch, so one accumulator can hold both that sum and a row count.
_ROW_COUNT_UNIT = 2.0**15


@dataclass(frozen=True)
class Binning:
    """Bin edges (`cuts`) for the leading features and one-hot ranges (`categories`) for the rest."""

    cuts: Sequence[np.ndarray]
    categories: Sequence[range]

    @property
    def sizes(self) -> list[int]:
        """Number of bins per feature. Bin 0 of a categorical feature holds rows with no level."""
        return [len(spec) + 1 for spec in (*self.cuts, *self.categories)]

    def columns(self, inputs: np.ndarray) -> np.ndarray:
        """Convert a design matrix to bin indices with shape (features, rows)."""
        numeric_bins = (
            np.searchsorted(edges, values) for edges, values in zip(self.cuts, inputs.T)
        )
        category_bins = (
            inputs[:, slots] @ np.arange(1.0, len(slots) + 1)
            for slots in self.categories
        )
        return np.array([*numeric_bins, *category_bins]).astype(np.uint8)

    def split(
        self,
        preparation: Preparation,
        feature_idx: int,
        goes_left: np.ndarray,
        left: int,
        cover: int,
    ) -> Node:
        """Convert a bin split to a node on a named feature, with children `left` and `left + 1`."""
        numeric = preparation.features.numeric
        right = left + 1
        if feature_idx < len(numeric):
            threshold = float(self.cuts[feature_idx][np.count_nonzero(goes_left) - 1])
            condition = {
                "feature": numeric[feature_idx],
                "split_at": threshold,
                "null_left": threshold >= -1,
            }
        elif self.categories:
            feature = preparation.features.names[feature_idx]
            levels = list(compress(preparation.levels[feature], goes_left[1:]))
            condition = {"feature": feature, "levels": levels, "null_left": False}
        else:
            feature, level = preparation.slots[feature_idx - len(numeric)]
            condition = {"feature": feature, "levels": [level], "null_left": False}
            left, right = right, left
        return Node(**condition, left_child=left, right_child=right, cover=cover)


def _sketch_quantiles(
    partition: int, blocks: Iterator[Block], stride: int
) -> Iterator[np.ndarray]:
    rng = np.random.default_rng(partition)
    for block in blocks:
        yield np.sort(block.inputs, axis=0)[rng.integers(stride) :: stride].copy()


def _compute_bin_edges(samples: np.ndarray) -> np.ndarray:
    values, counts = np.unique(samples, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= BINS:
        return midpoints
    # Cap the counts so a very frequent value takes only one bin, leaving the rest for other values.
    cum_counts = np.minimum(counts, len(samples) / BINS).cumsum()
    edge_indices = np.searchsorted(
        cum_counts, np.arange(1, BINS) * cum_counts[-1] / BINS
    )
    return np.unique(midpoints.take(edge_indices, mode="clip"))


def learn_binning(blocks: RDD, preparation: Preparation, encoding: Encoding) -> Binning:
    """Fit quantile bin edges, estimated by sampling evenly spaced ranks from each block."""
    sketch = partial(_sketch_quantiles, stride=1 + preparation.rows // _SKETCH_ROWS)
    samples = np.vstack(blocks.mapPartitionsWithIndex(sketch).collect()).T
    if encoding is not Encoding.NATIVE:
        # Synthetic one-hot values can be fractional, but all edges in (0, 1) split real leads alike.
        numeric, one_hot = np.split(samples, [len(preparation.features.numeric)])
        return Binning(
            [_compute_bin_edges(values) for values in (*numeric, *np.rint(one_hot))], []
        )
    offsets = np.cumsum(
        [len(preparation.features.numeric), *map(len, preparation.levels.values())]
    )
    one_hot = [range(start, end) for start, end in pairwise(offsets)]
    return Binning(
        [_compute_bin_edges(values) for values in samples[: offsets[0]]], one_hot
    )


class BinnedRows(NamedTuple):
    """A batch of binned rows: `unwatched` training rows followed by the validation rows.

    Attributes:
        key: Uniquely identifies the batch within a fit.
        codes: Bundle codes with shape (bundles, rows).
        meanings: One codebook per half of each bundle, mapping (feature, half code) to a bin.
            Bundle codes enumerate all pairs of half codes. Bin indices are global across features.
    """

    key: tuple[int, int]
    codes: np.ndarray
    meanings: Sequence[tuple[np.ndarray, np.ndarray]]
    labels: np.ndarray
    unwatched: int

    def table(self) -> np.ndarray:
        """Decode the bundles into global bin indices with shape (rows, features)."""
        decoded, sort_keys = [], []
        for codes, codebooks in zip(self.codes, self.meanings):
            for codebook, half_codes in zip(
                codebooks, np.divmod(codes, codebooks[1].shape[1])
            ):
                decoded.append(codebook.take(half_codes, axis=1))
                sort_keys.extend(codebook[:, 0])
        return np.vstack(decoded)[np.argsort(sort_keys)].T

    def _admitting(self, masks: np.ndarray) -> Iterator[np.ndarray]:
        """For each mask word, yield per-row bitmasks of the leaves matching all the row's bins."""
        for start in range(0, len(masks), _MASKS_PER_BATCH):
            words = masks[start : start + _MASKS_PER_BATCH]
            bin_masks = words.T.take(
                range(1 << (len(words) - 1).bit_length()), axis=1, mode="clip"
            )
            bundle_masks = (
                _masks_by_code(bin_masks, codebooks).take(codes, axis=0, mode="clip")
                for codes, codebooks in zip(self.codes, self.meanings)
            )
            yield from reduce(iand, bundle_masks).T[: len(words)].copy()

    def leaves(self, masks: np.ndarray) -> np.ndarray:
        """Return, for each row, the index of the only leaf that matches all its bins.

        Accepts one tree's `leaf_masks`, or several trees' masks from `stack_leaf_masks`, in which
        case the result has shape (trees, rows).
        """
        *tree_dims, num_words, num_bins = masks.shape
        leaf_ids = np.zeros(
            (*tree_dims, self.codes.shape[1]),
            np.min_scalar_type(_MASK_BITS * num_words),
        )
        for mask_idx, leaf_bit in enumerate(
            self._admitting(masks.reshape(-1, num_bins))
        ):
            tree_idx, word_idx = divmod(mask_idx, num_words)
            tree_leaf_ids = np.atleast_2d(leaf_ids)[tree_idx]
            tree_leaf_ids += np.bitwise_count(leaf_bit - 1) & (_MASK_BITS - 1)
            if word_idx:
                tree_leaf_ids += (leaf_bit != 0) * tree_leaf_ids.dtype.type(
                    _MASK_BITS * word_idx
                )
        return leaf_ids

    def groups(
        self, masks: np.ndarray, leaf_counts: Sequence[int]
    ) -> Iterator[np.ndarray]:
        """Yield each row's 1-based leaf index per tree. Small trees share a mask word and lookup.

        `masks` is the `leaf_masks` output for all trees' leaves concatenated, and `leaf_counts`
        gives the number of leaves per tree.
        """
        words = list(self._admitting(masks))
        for start, end in pairwise(accumulate(leaf_counts, initial=0)):
            group_ids = np.zeros(self.codes.shape[1], np.min_scalar_type(end - start))
            for word_idx in range(start // _MASK_BITS, -(-end // _MASK_BITS)):
                lo = max(start, word_idx * _MASK_BITS)
                hi = min(end, (word_idx + 1) * _MASK_BITS)
                tree_mask = (1 << hi - lo) - 1
                leaf_bit = (words[word_idx] >> lo % _MASK_BITS).astype(
                    np.min_scalar_type(tree_mask)
                ) & tree_mask
                offset = group_ids.dtype.type(lo - start + 1)
                group_ids += (np.bitwise_count(leaf_bit - 1) + offset) * (leaf_bit != 0)
            yield group_ids

    def histogram(
        self,
        groupings: Sequence[tuple[np.ndarray, int]],
        packed_stats: np.ndarray,
        num_bins: int,
    ) -> np.ndarray:
        """Compute gradient sums, Hessian sums and row counts by group and bin.

        Each grouping pairs the rows' 1-based group IDs (0 excludes a row) with the group count.
        The result concatenates the groups of all groupings in order. `packed_stats` comes from
        `pack_gradient_stats`.
        """
        merged_ids, shapes = zip(*_merge_groupings(groupings))
        spans = list(pairwise(accumulate(map(math.prod, shapes), initial=0)))
        sums, cell_indices = np.zeros((num_bins, spans[-1][1]), complex), np.empty(
            len(packed_stats), np.intp
        )
        for codes, codebooks in zip(self.codes, self.meanings):
            grid_shape = [codebook.shape[1] for codebook in codebooks]
            major_sums, minor_sums = marginals = [
                np.empty((size, sums.shape[1]), complex) for size in grid_shape
            ]
            for joint_ids, (start, end) in zip(merged_ids, spans):
                cells = np.zeros((*grid_shape, end - start), complex)
                cell_indices[:] = (
                    codes * np.min_scalar_type(cells.size).type(end - start) + joint_ids
                )
                np.add.at(cells.reshape(-1), cell_indices, packed_stats)
                major_sums[:, start:end] = (
                    np.ones(grid_shape[1]) @ cells.view(float)
                ).view(complex)
                minor_sums[:, start:end] = cells.view(float).sum(axis=0).view(complex)
            for codebook, partial_sums in zip(codebooks, marginals):
                bin_ids, membership = _bin_membership(codebook)
                sums[bin_ids] = (membership @ partial_sums.view(float)).view(complex)
        histograms = []
        for shape, (start, end) in zip(shapes, spans):
            for axis, size in enumerate(shape):
                partial_sums = sums[:, start:end].reshape(
                    num_bins, math.prod(shape[:axis]), size, -1
                )
                histograms.append(partial_sums.sum(axis=(1, 3)).T[1:])
        sums = np.vstack(histograms)
        row_counts = np.floor(sums.imag / _ROW_COUNT_UNIT)
        return np.array(
            [sums.real, sums.imag - row_counts * _ROW_COUNT_UNIT, row_counts]
        )


def _merge_groupings(
    groupings: Sequence[tuple[np.ndarray, int]],
) -> Iterator[tuple[np.ndarray, list]]:
    """Merge adjacent groupings, yielding per-row joint group IDs and the shape they index."""
    joint_ids, shape = None, []
    for group_ids, num_groups in groupings:
        if shape and math.prod(shape) * (num_groups + 1) > _MAX_JOINT_GROUPS:
            yield joint_ids, shape
            shape = []
        joint_ids = joint_ids * (num_groups + 1) + group_ids if shape else group_ids
        shape = [*shape, num_groups + 1]
    yield joint_ids, shape


def _masks_by_code(
    bin_masks: np.ndarray, codebooks: Sequence[np.ndarray]
) -> np.ndarray:
    """Return, for each bundle code, the bitwise AND of its bins' masks."""
    major, minor = (
        np.bitwise_and.reduce(bin_masks.take(codebook, axis=0))
        for codebook in codebooks
    )
    return (np.tile(major, len(minor)) & minor.ravel()).reshape(-1, bin_masks.shape[1])


def _bin_membership(codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct bins in a half-bundle's codebook and a bin-by-code indicator matrix."""
    bin_ids = np.flatnonzero(np.bincount(codebook.ravel()))
    membership = np.zeros((len(bin_ids), codebook.shape[1]))
    membership[bin_ids.searchsorted(codebook), np.arange(codebook.shape[1])] = 1
    return bin_ids, membership


def quantise_for_sum(values: np.ndarray) -> np.ndarray:
    """Quantise values so that their sum is independent of summation order."""
    return np.rint(values / _QUANTISATION_STEP) * _QUANTISATION_STEP


def pack_gradient_stats(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Pack each row's gradient, Hessian and count into a complex. Hessians must not exceed 0.25."""
    packed_stats = np.empty(len(gradients), complex)
    packed_stats.real, packed_stats.imag = quantise_for_sum(
        gradients
    ), quantise_for_sum(hessians)
    packed_stats.imag += _ROW_COUNT_UNIT
    return packed_stats


def leaf_masks(allowed_bins: np.ndarray) -> np.ndarray:
    """Pack a boolean leaf-by-bin matrix into one row of bitmasks per 32 leaves."""
    padded = np.zeros(
        (allowed_bins.shape[1], -(-len(allowed_bins) // _MASK_BITS) * _MASK_BITS), bool
    )
    padded[:, : len(allowed_bins)] = allowed_bins.T
    return np.packbits(padded, axis=1, bitorder="little").view("<u4").T.copy()


def stack_leaf_masks(trees: Sequence[np.ndarray]) -> np.ndarray:
    """Stack the `leaf_masks` of several trees, zero-padding with leaves that match no bins."""
    masks = np.zeros((len(trees), *max(tree.shape for tree in trees)), trees[0].dtype)
    for padded, tree in zip(masks, trees):
        padded[: len(tree)] = tree
    return masks


def _build_half_bundles(
    columns: np.ndarray, bin_counts: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Greedily bundle features, most correlated first, while their joint cardinality stays low.

    Yields each half-bundle's per-row codes and its codebook mapping (feature, code) to a bin.
    """

    def count_distinct_pairs(codes: np.ndarray, feature_idx: int) -> int:
        return np.count_nonzero(
            np.bincount(codes * bin_counts[feature_idx] + columns[feature_idx])
        )

    empty_half = np.zeros(columns.shape[1], np.uint16), np.zeros((0, 1), np.int16)
    bin_offsets = np.cumsum([0, *bin_counts])
    num_halves = 0
    remaining = {
        feature_idx: count_distinct_pairs(empty_half[0], feature_idx)
        for feature_idx in range(len(bin_counts))
    }
    while remaining or num_halves % 2:
        codes, codebook = empty_half
        candidates = sorted(remaining, key=remaining.get, reverse=True)
        while candidates:
            del remaining[feature_idx := candidates.pop(0)]
            joint_codes = codes * bin_counts[feature_idx] + columns[feature_idx]
            is_present = np.bincount(joint_codes) > 0
            prev_codes, feature_bins = np.divmod(
                np.flatnonzero(is_present), bin_counts[feature_idx]
            )
            codes = (is_present.cumsum() - 1).astype(np.uint16)[joint_codes]
            codebook = np.vstack(
                [codebook[:, prev_codes], bin_offsets[feature_idx] + feature_bins]
            ).astype(np.int16)
            joint_cardinality = {
                idx: count_distinct_pairs(codes, idx) for idx in candidates
            }
            candidates = sorted(
                (
                    idx
                    for idx, count in joint_cardinality.items()
                    if count <= _CODES_PER_HALF
                ),
                key=lambda idx: (
                    joint_cardinality[idx] / remaining[idx],
                    -remaining[idx],
                ),
            )
        num_halves += 1
        yield codes, codebook


def _build_bundles(
    columns: np.ndarray, bin_counts: Sequence[int]
) -> Iterator[tuple[np.ndarray, tuple]]:
    """Build bundles by pairing the lowest- and highest-cardinality half-bundles."""
    halves = sorted(
        _build_half_bundles(columns, bin_counts), key=lambda half: half[1].shape[1]
    )
    while halves:
        (major_codes, major_codebook), (minor_codes, minor_codebook) = (
            halves.pop(0),
            halves.pop(),
        )
        yield major_codes * minor_codebook.shape[1] + minor_codes, (
            major_codebook,
            minor_codebook,
        )


def in_bins(
    partition: int, blocks: Iterator[Block], binning: Binning, watched_share: float
) -> Iterator[BinnedRows]:
    """Bin a partition's rows and yield them in batches of bounded size."""
    binned_blocks = (
        (binning.columns(b.inputs), b.labels > 0, b.draws < watched_share)
        for b in blocks
    )
    for batch_idx, batch in enumerate(
        iter(lambda: list(islice(binned_blocks, _BLOCKS_PER_BATCH)), [])
    ):
        columns, labels, is_validation = map(np.hstack, zip(*batch))
        order = np.argsort(is_validation, kind="stable")
        codes, codebooks = zip(
            *_build_bundles(columns.take(order, axis=1), binning.sizes)
        )
        num_train = int(np.count_nonzero(~is_validation))
        yield BinnedRows(
            (partition, batch_idx), np.array(codes), codebooks, labels[order], num_train
        )
