"""Word shingles and their MinHash signatures, encoded as paths in the tries of an LSH forest.

A path is one 64-bit integer: the tree index in the top byte, then one label per level. Sorting
paths therefore orders all tries, and each subtree is a contiguous range (Bawa, Condie and
Ganesan, 2005). Two sets share a label with a probability of at least their Jaccard similarity.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from callrank.llm import ragged
from callrank.llm.words import Words

LEVELS = 7
_SHINGLES_IN_CACHE = 1 << 15


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function for 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def prefix_shift(depth: int) -> int:
    """Return the right shift, in bits, that leaves a path's tree index and first `depth` labels."""
    return 8 * (LEVELS - depth)


@dataclass(frozen=True)
class Shingles:
    """A batch of sorted, non-empty sets of 64-bit shingle hashes."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> Self:
        """Build each text's set of `size`-word shingles, lower-cased and split on whitespace.

        A text with fewer words, even an empty one, yields a single zero-padded shingle.
        """
        words = Words.split(texts, lambda char: not char.isspace()).lowered()
        word_bytes = words.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            words.codes
        ]
        lengths = np.diff(words.offsets)
        padding = np.maximum(size - lengths, 0)
        padded = np.insert(word_hashes, words.offsets[1:].repeat(padding), 0)

        hashes = np.zeros(len(padded) - size + 1, np.uint64)
        for position in range(size):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += padded[position : position + len(hashes)]
        counts = lengths + padding - size + 1
        hashes = _splitmix64(
            hashes[
                ragged.concat_ranges(
                    ragged.lengths_to_offsets(lengths + padding)[:-1], counts
                )
            ]
        )

        offsets = ragged.lengths_to_offsets(counts)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:stop].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1]] = True
        unique_indices = np.flatnonzero(is_first)
        return cls(hashes[unique_indices], unique_indices.searchsorted(offsets))

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [
            xxhash.xxh128_digest(hashes)
            for hashes in np.split(self.hashes, self.offsets[1:-1])
        ]

    def paths(self, trees: int) -> np.ndarray:
        """Return the MinHash paths as a matrix with one row per set and one column per tree."""
        multipliers = (
            _splitmix64(np.arange(1, trees * LEVELS + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        min_hashes = np.empty((len(multipliers), len(self.offsets) - 1), np.uint32)
        for first, last in ragged.iter_batch_ranges(self.offsets, _SHINGLES_IN_CACHE):
            values = self.hashes[self.offsets[first] : self.offsets[last]].astype(
                np.uint32
            )
            starts = self.offsets[first:last] - self.offsets[first]
            permuted = np.empty_like(values)
            for multiplier, row in zip(multipliers, min_hashes[:, first:last]):
                np.minimum.reduceat(
                    np.multiply(values, multiplier, permuted), starts, out=row
                )
        labels = (_splitmix64(min_hashes.T.astype(np.uint64)) >> 56).astype(np.int64)
        labels = labels.reshape(-1, trees, LEVELS)
        shifts = [prefix_shift(depth) for depth in range(1, LEVELS + 1)]
        return np.arange(trees) << prefix_shift(0) | (labels << shifts).sum(axis=2)
