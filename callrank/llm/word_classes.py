"""Assign every word in a corpus to a class using exchange clustering.

The objective is the same as in Brown clustering: maximise the likelihood of the corpus under a
class bigram model. The exchange algorithm moves one word at a time to the class with the highest
gain (Martin, Liermann and Ney, 1998).

Moving a frequent word changes the class statistics, so these *anchors* are reassigned sequentially
until none moves, using their fixed-size bigram count matrix. Other words barely affect the
statistics, so they are all reassigned in parallel tasks (Uszkoreit and Brants, 2008). That step is
repeated with updated neighbour classes and statistics until it converges.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from callrank.frames import Store, scratch_space, scratch_table
from callrank.llm import ragged
from callrank.llm.chunks import LARGE_CHUNK_BYTES, map_batches, map_texts
from callrank.llm.word_graph import (
    FRAGMENT_SCHEMA,
    WordGraph,
    build_block_fragments,
    merge_block_fragments,
    kept_in_place,
)
from callrank.llm.words import Words
from callrank.session import parallelism

# End-of-text token. It has its own class, which also serves as the first word's left context.
END = ""
END_CLASS = 0
# Class for unknown words and words with too little context to be reassigned.
RARE_CLASS = 1
_RESERVED_CLASS_COUNT = 2

_WHITE_SPACE = " \t\n\v\f\r"
_MAX_KEY_BYTES = 64
_TOKENS_PER_BLOCK = 1 << 20
_CELL = np.dtype([("cell", "<u2"), ("count", "<u4")])


@dataclass(frozen=True)
class ClusteringConfig:
    """Configuration for word clustering.

    Attributes:
        classes: Number of classes, including the two reserved ones.
        anchors: Number of most frequent words to reassign sequentially.
        min_anchor_count: Minimum number of occurrences for a word to be an anchor.
        smoothing: Pseudo-count per class for smoothing transitions towards the class frequencies.
        tolerance: Convergence threshold on a step's log-likelihood gain per token.
    """

    classes: int = 32
    anchors: int = 1024
    min_anchor_count: int = 20
    smoothing: float = 20.0
    tolerance: float = 1e-3

    def __post_init__(self):
        if not (
            _RESERVED_CLASS_COUNT < self.classes < 255 and 0 < self.anchors <= 8192
        ):
            raise ValueError("there must be 3 to 254 classes and 1 to 8,192 anchors")


def tokenize(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercase A to Z, and append `END` to each text.

    Very long words are replaced by their digest to bound the key size.
    """
    words = Words.split(
        pc.ascii_lower(texts), lambda character: character not in _WHITE_SPACE
    )
    is_long = pc.greater(pc.binary_length(words.vocabulary), _MAX_KEY_BYTES)
    digests = [
        f" {xxhash.xxh128_hexdigest(w)}"
        for w in words.vocabulary.filter(is_long).tolist()
    ]
    keys = pc.replace_with_mask(
        words.vocabulary, is_long, pa.array(digests, pa.string())
    )
    return replace(
        words,
        vocabulary=pa.concat_arrays([keys, pa.array([END])]),
        codes=np.insert(words.codes, words.offsets[1:], len(keys)),
        offsets=words.offsets + np.arange(len(words.offsets)),
    )


def transition_probabilities(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute P(class | previous class) from a class bigram count matrix. Every row sums to 1."""
    class_probs = (counts.sum(axis=0) + 1 / len(counts)) / (counts.sum() + 1)
    prior_weight = smoothing * len(counts)
    return (counts + prior_weight * class_probs) / (
        counts.sum(axis=1, keepdims=True) + prior_weight
    )


def class_bigrams(
    bigrams: np.ndarray, assignment: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate a word bigram count matrix by word class."""
    membership = np.eye(num_classes)[assignment]
    return membership.T @ bigrams @ membership


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Return the change in n log n when `increments` is added to `counts`."""
    updated = counts + increments
    return updated * np.log(np.maximum(updated, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )


def _log_likelihood_gains(
    counts: np.ndarray, left: np.ndarray, right: np.ndarray, self_count: float
) -> np.ndarray:
    """Return the log-likelihood gain of adding a word to each class, given its neighbour counts."""
    diagonal = counts.diagonal()
    bigram_gains = _n_log_n_delta(counts, left[:, None]).sum(axis=0) + _n_log_n_delta(
        counts, right
    ).sum(axis=1)
    bigram_gains += _n_log_n_delta(
        diagonal + left, right + self_count
    ) - _n_log_n_delta(diagonal, right)
    return bigram_gains - 2 * _n_log_n_delta(
        counts.sum(axis=1) + left, left.sum() + self_count
    )


def run_exchange_clustering(bigrams: np.ndarray, num_classes: int) -> np.ndarray:
    """Assign classes to the words of a bigram matrix so that no single move raises the likelihood.

    The first rows represent the reserved classes, whose membership never changes.
    """
    words = np.arange(len(bigrams))
    assignment = np.where(
        words < _RESERVED_CLASS_COUNT,
        words,
        _RESERVED_CLASS_COUNT + words % (num_classes - _RESERVED_CLASS_COUNT),
    )
    counts = class_bigrams(bigrams, assignment, num_classes)
    epsilon = 1e-12 * bigrams.sum()

    def update_counts(
        class_id: int, left: np.ndarray, right: np.ndarray, self_count: float
    ) -> None:
        counts[:, class_id] += left
        counts[class_id] += right
        counts[class_id, class_id] += self_count

    changed = True
    while changed:
        changed = False
        for word in words[_RESERVED_CLASS_COUNT:]:
            old_class, self_count = assignment[word], bigrams[word, word]
            left = np.bincount(
                assignment, bigrams[:, word] * (words != word), num_classes
            )
            right = np.bincount(
                assignment, bigrams[word] * (words != word), num_classes
            )
            update_counts(old_class, -left, -right, -self_count)
            gains = _log_likelihood_gains(counts, left, right, self_count)
            best_class = _RESERVED_CLASS_COUNT + gains[_RESERVED_CLASS_COUNT:].argmax()
            if gains[best_class] > gains[old_class] + epsilon:
                assignment[word], changed = best_class, True
            update_counts(assignment[word], left, right, self_count)
    return assignment


def _sparse_histograms(keys: pa.Array, codes: np.ndarray, cells: np.ndarray) -> dict:
    """Build one row with a sparse histogram of `cells` for each key referenced by `codes`."""
    pairs = np.sort(codes.astype(np.int64) << 16 | cells)
    run_offsets = ragged.find_run_offsets(pairs)
    pairs = pairs[run_offsets[:-1]]
    entries = np.rec.fromarrays([pairs & 0xFFFF, np.diff(run_offsets)], _CELL)
    key_offsets = ragged.find_run_offsets(pairs >> 16)
    return {
        "key": keys.take(pairs[key_offsets[:-1]] >> 16),
        "cells": ragged.pack(entries, key_offsets),
    }


def _sum_histograms(
    histograms: DataFrame,
    width: int,
    to_rows: Callable[[pa.Array, np.ndarray], dict],
    ddl: str,
) -> DataFrame:
    """Sum sparse histograms by key, and convert the keys and dense totals to rows with `to_rows`.

    Rows are streamed in sorted order, so a frequent key needs no more memory than a rare one.
    """

    def sum_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pending_key = []
        pending_totals = np.zeros((0, width))
        for batch in batches:
            encoded = pa.concat_arrays([*pending_key, batch["key"]]).dictionary_encode()
            keys, (entries, offsets) = encoded.dictionary, ragged.unpack(
                batch["cells"], _CELL
            )
            rows = encoded.indices.to_numpy()[len(pending_totals) :].repeat(
                np.diff(offsets)
            )
            cells = rows * width + entries["cell"]
            totals = np.bincount(cells, entries["count"], len(keys) * width).reshape(
                -1, width
            )
            totals[: len(pending_totals)] += pending_totals
            yield to_rows(keys[:-1], totals[:-1])
            pending_key = [keys[-1:]]
            pending_totals = totals[-1:]
        if pending_key:
            yield to_rows(pending_key[0], pending_totals)

    return map_batches(
        histograms.repartition("key").sortWithinPartitions("key"), sum_by_key, ddl
    )


def _find_anchors(docs: DataFrame, config: ClusteringConfig) -> pa.Array:
    """Return `END`, a null placeholder for non-anchor words, and then the most frequent words."""

    def count_tokens(texts: pa.Array) -> dict:
        tokens = tokenize(texts)
        return {"word": tokens.vocabulary, "n": np.bincount(tokens.codes)}

    partial_counts = map_texts(
        docs, count_tokens, "word string, n long", LARGE_CHUNK_BYTES
    )
    counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    frequent = counts.filter(
        (col("word") != END) & (col("n") >= config.min_anchor_count)
    )
    top_rows = frequent.orderBy(desc("n"), "word").take(config.anchors)
    return pa.array([END, None, *(row.word for row in top_rows)])


def _get_anchor_indices(tokens: Words, anchors: pa.Array) -> np.ndarray:
    positions = tokens.positions_in(anchors)
    return np.where(positions < 0, RARE_CLASS, positions)[tokens.codes]


def _count_anchor_bigrams(docs: DataFrame, anchors: pa.Array) -> np.ndarray:
    """Return a matrix whose entry (i, j) counts how often anchor j follows anchor i."""
    size = len(anchors)

    def count_bigrams(texts: pa.Array) -> dict:
        indices = _get_anchor_indices(tokenize(texts), anchors)
        return _sparse_histograms(pa.array(range(size)), np.roll(indices, 1), indices)

    def to_rows(indices: pa.Array, totals: np.ndarray) -> dict:
        return {"number": indices, "followers": [row.tobytes() for row in totals]}

    histograms = map_texts(
        docs, count_bigrams, "key long, cells binary", LARGE_CHUNK_BYTES
    )
    bigrams = np.zeros((size, size))
    for row in _sum_histograms(
        histograms, size, to_rows, "number long, followers binary"
    ).collect():
        bigrams[row.number] = np.frombuffer(row.followers)
    return bigrams


def _cluster_non_anchors(
    graph: WordGraph,
    anchor_counts: np.ndarray,
    penalties: np.ndarray,
    config: ClusteringConfig,
    store: Store,
) -> DataFrame:
    """Reassign all non-anchor words until the penalised likelihood converges.

    Neighbours updated in parallel can swap classes forever, so the assignment may never stabilise.
    """
    assignment = store(graph.all_in(RARE_CLASS))
    prev_assignment = assignment
    prev_likelihood = -math.inf
    while True:
        non_anchor_counts, class_sizes = graph.class_bigrams(assignment)
        counts = anchor_counts + non_anchor_counts
        likelihood = (
            _n_log_n_delta(0, counts).sum()
            - 2 * _n_log_n_delta(0, counts.sum(axis=1)).sum()
        )
        likelihood -= class_sizes[class_sizes > 0] @ penalties[class_sizes > 0]
        if likelihood <= prev_likelihood + config.tolerance * counts.sum():
            return assignment if likelihood >= prev_likelihood else prev_assignment
        next_log_probs = np.log(transition_probabilities(counts, config.smoothing))
        preceding_log_probs = np.log(
            transition_probabilities(counts.T, config.smoothing)
        )
        prev_assignment = assignment
        prev_likelihood = likelihood
        assignment = store(
            graph.moved(
                assignment,
                np.hstack([preceding_log_probs, next_log_probs]).T,
                penalties,
            )
        )


def cluster_words(
    docs: DataFrame,
    config: ClusteringConfig = ClusteringConfig(),
    store_result: Store = scratch_table,
) -> DataFrame:
    """Cluster the distinct tokens in `text`, returning `word`, `n` (its count) and `word_class`.

    A non-anchor word leaves the rare class only if the likelihood gain exceeds the cost of encoding
    a class, which avoids overfitting to the chance neighbours of words that occur once.
    Null texts are treated as empty, duplicate rows are all counted, and empty input gives no rows.
    The result is materialised with `store_result`.
    """
    num_classes = config.classes
    anchors = _find_anchors(docs, config)
    bigrams = _count_anchor_bigrams(docs, anchors)
    anchor_classes = run_exchange_clustering(bigrams, num_classes)

    penalties = np.where(
        np.isin(np.arange(num_classes), anchor_classes[_RESERVED_CLASS_COUNT:]),
        math.log(num_classes),
        np.inf,
    )
    penalties[RARE_CLASS] = 0
    anchor_counts = class_bigrams(bigrams, anchor_classes, num_classes)
    non_anchor_tokens = anchor_counts[RARE_CLASS].sum()
    anchor_counts[RARE_CLASS] = anchor_counts[:, RARE_CLASS] = 0
    num_blocks = max(
        parallelism(docs.sparkSession), math.ceil(non_anchor_tokens / _TOKENS_PER_BLOCK)
    )

    def get_fixed_classes(words: pa.Array) -> np.ndarray:
        anchor_indices = pc.index_in(words, value_set=anchors).fill_null(-1).to_numpy()
        return np.where(anchor_indices < 0, -1, anchor_classes[anchor_indices])

    def build_fragments(texts: pa.Array) -> dict:
        tokens = tokenize(texts)
        return build_block_fragments(
            tokens, get_fixed_classes(tokens.vocabulary), num_blocks
        )

    table = merge_block_fragments(
        map_texts(docs, build_fragments, FRAGMENT_SCHEMA, LARGE_CHUNK_BYTES), num_blocks
    )
    with kept_in_place(table), scratch_space(docs.sparkSession) as store:
        graph = WordGraph(table, num_blocks, num_classes)
        assignment = _cluster_non_anchors(
            graph, anchor_counts, penalties, config, store
        )
        return store_result(graph.words(assignment, get_fixed_classes))
