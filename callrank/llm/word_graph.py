"""Word adjacency graph, partitioned into blocks that exchange word classes by message passing.

A block covers a range of word hashes and stays in its partition. Only class ids are shuffled, at
one byte each. Adjacency is symmetric, so sender and receiver both know which words a message
covers, and in what order. Words whose hashes collide share a class but keep separate counts.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, expr

from callrank.llm import ragged
from callrank.llm.chunks import arrow_schema, map_batches, release_memory
from callrank.llm.words import Words

FRAGMENT_SCHEMA = "block int, piece binary"
_BLOCK_SCHEMA = "size long, words binary, edges binary, audience binary"
_MESSAGE_SCHEMA = "block int, source int, classes binary"
# Ids below this are reserved: each represents any word whose class is fixed at that value.
_NUM_FIXED_IDS = 256
# Source id of the message that a block sends to itself with the classes of all its words.
_SELF_SOURCE = -1
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_WORDS_PER_PRODUCT = 2048


def _ids(words: pa.Array) -> np.ndarray:
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(False)), np.uint64
    )
    return np.maximum(hashes >> 1, _NUM_FIXED_IDS).astype(np.int64)


def _get_block_ids(ids: np.ndarray, num_blocks: int) -> np.ndarray:
    return (ids >> 32) * num_blocks >> 31


def _count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    run_offsets = ragged.find_run_offsets(values)
    return values[run_offsets[:-1]], np.diff(run_offsets)


def _compress(*columns: np.ndarray) -> bytes:
    """Compress non-negative integer arrays, downcast and byte-shuffled for the best ratio."""
    header, planes = [len(columns)], []
    for column in columns:
        downcast = column.astype(np.min_scalar_type(int(column.max(initial=0))))
        header += [len(downcast), downcast.itemsize]
        planes.append(downcast.view(np.uint8).reshape(-1, downcast.itemsize).T.ravel())
    return np.array(header, "<i8").tobytes() + pa.compress(
        np.concatenate(planes), "zstd", True
    )


def _decompress(compressed: pa.Scalar) -> Iterator[np.ndarray]:
    data = compressed.as_buffer()
    shapes = np.frombuffer(data, "<i8", 2 * data[0], 8).reshape(-1, 2)
    offsets = ragged.lengths_to_offsets(shapes.prod(axis=1))
    body = np.frombuffer(
        pa.decompress(data[8 + shapes.nbytes :], offsets[-1], "zstd"), np.uint8
    )
    for (length, width), planes in zip(shapes, np.split(body, offsets[1:-1])):
        yield np.stack(planes.reshape(width, length), axis=1).ravel().view(f"<u{width}")


def build_block_fragments(
    tokens: Words, fixed_classes: np.ndarray, num_blocks: int
) -> dict:
    """Build the per-block graph fragments for a chunk of tokenized texts.

    `fixed_classes` holds each word's class, or -1 if the word can be reassigned.
    """
    ids = _ids(tokens.vocabulary)
    order = ids.argsort()
    ids = ids[order]
    fixed_classes = fixed_classes[order]
    codes = order.argsort()[tokens.codes]
    block_offsets = _get_block_ids(ids, num_blocks).searchsorted(
        np.arange(num_blocks + 1)
    )

    nodes = np.where(
        fixed_classes < 0, _NUM_FIXED_IDS + np.arange(len(ids)), fixed_classes
    )[codes]
    is_movable = fixed_classes[codes] < 0
    left = np.roll(nodes, 1)
    right = 1 << 31 | np.roll(nodes, -1)
    pairs, edge_counts = _count_values(
        np.concatenate([(codes << 32 | side)[is_movable] for side in (left, right)])
    )
    edge_words = pairs >> 32
    edge_offsets = edge_words.searchsorted(block_offsets)
    word_bytes, offsets = ragged.unpack(tokens.vocabulary.take(order))
    node_ids = np.append(np.arange(_NUM_FIXED_IDS), ids)
    word_counts = np.bincount(codes)

    def build_fragment(block: int) -> bytes:
        (start, end), edges = block_offsets[block : block + 2], slice(
            *edge_offsets[block : block + 2]
        )
        neighbours, neighbour_idx = np.unique(
            pairs[edges] & 0x7FFFFFFF, return_inverse=True
        )
        degrees = np.bincount(
            (pairs[edges] >> 31) - 2 * start, minlength=2 * (end - start)
        )
        words = word_bytes[offsets[start] : offsets[end]], np.diff(
            offsets[start : end + 1]
        )
        return _compress(
            *words,
            word_counts[start:end],
            degrees,
            edge_counts[edges],
            node_ids[neighbours],
            neighbour_idx,
        )

    non_empty_blocks = np.flatnonzero(np.diff(block_offsets))
    return {
        "block": non_empty_blocks,
        "piece": [build_fragment(block) for block in non_empty_blocks],
    }


def _build_block(
    fragments: pa.Array, num_blocks: int
) -> tuple[int, bytes, bytes, bytes]:
    """Build a block, with words indexed by hash rank and edges sorted by word and side."""
    *columns, neighbour_ids, neighbour_idx = zip(*map(_decompress, fragments))
    word_bytes, lengths, word_counts, degrees, edge_counts = map(
        np.concatenate, columns
    )
    words = ragged.pack(
        word_bytes, ragged.lengths_to_offsets(lengths)
    ).dictionary_encode()
    ranks = np.unique(_ids(words.dictionary), return_inverse=True)[1]
    codes = words.indices
    word_bytes, offsets = ragged.unpack(words.dictionary)

    ids = np.concatenate(
        [*neighbour_ids, np.arange(_NUM_FIXED_IDS)], dtype=np.int64, casting="unsafe"
    )
    ids, inverse = np.unique(ids, return_inverse=True)
    starts = ragged.lengths_to_offsets([len(id_list) for id_list in neighbour_ids])
    neighbour_idx = np.concatenate(
        [inverse[start:][local_idx] for start, local_idx in zip(starts, neighbour_idx)]
    )
    sides = (2 * ranks[codes][:, None] + [0, 1]).ravel().repeat(degrees)
    keys, inverse = np.unique(sides << 31 | neighbour_idx, return_inverse=True)
    neighbour_idx, degrees = keys & 0x7FFFFFFF, np.bincount(
        keys >> 31, minlength=2 * len(ranks)
    )
    routes, _ = _count_values(
        (_get_block_ids(ids, num_blocks)[neighbour_idx] << 32 | keys >> 32)[
            neighbour_idx >= _NUM_FIXED_IDS
        ]
    )
    return (
        len(ranks),
        _compress(word_bytes, np.diff(offsets), np.bincount(codes, word_counts), ranks),
        _compress(degrees, neighbour_idx, np.bincount(inverse, edge_counts)),
        _compress(*_count_values(routes >> 32), routes & 0xFFFFFFFF),
    )


def merge_block_fragments(fragments: DataFrame, num_blocks: int) -> DataFrame:
    """Merge fragments into one row per block, co-partitioned with the messages it will receive."""

    @arrow_udf(_BLOCK_SCHEMA)
    def merge_fragments(fragment_lists: pa.Array) -> pa.Array:
        blocks = [_build_block(row.values, num_blocks) for row in fragment_lists]
        release_memory()
        return pa.array(blocks, result_type)

    result_type = pa.struct(arrow_schema(_BLOCK_SCHEMA))
    grouped = fragments.repartitionById(num_blocks, "block").groupBy("block")
    collected = grouped.agg(collect_list("piece").alias("pieces"))
    merged = collected.withColumn(
        "made", merge_fragments.asNondeterministic()("pieces")
    )
    return merged.select("block", "made.*").repartition(num_blocks, "block")


@contextmanager
def kept_in_place(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a table with AQE disabled, as an adaptive plan hides its partitioning from later steps.

    On exit, unpersist the table and clean up the shuffles that built it. Otherwise their files
    would stay on the executors until the JVM garbage-collects the plan.
    """
    conf = table.sparkSession.conf
    aqe_enabled = conf.get(_AQE_ENABLED_KEY)
    conf.set(_AQE_ENABLED_KEY, False)
    try:
        table.persist()
        lineage = table.select(table.columns[0]).rdd
    finally:
        conf.set(_AQE_ENABLED_KEY, aqe_enabled)
    try:
        yield table
    finally:
        table.unpersist(blocking=True)
        lineage.cleanShuffleDependencies(blocking=True)


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    return (
        pa.table(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    )


def _build_class_messages(block: pa.Table, word_classes: np.ndarray) -> dict:
    """Build the messages that send a block's word classes to neighbouring blocks and to itself."""
    block_id, (targets, sizes, words) = block["block"][0].as_py(), _decompress(
        block["audience"][0]
    )
    payload = np.append(word_classes[words], word_classes).astype(np.uint8)
    return {
        "block": [*targets.tolist(), block_id],
        "source": [block_id] * len(targets) + [_SELF_SOURCE],
        "classes": ragged.pack(
            payload, ragged.lengths_to_offsets([*sizes.tolist(), len(word_classes)])
        ),
    }


@dataclass(frozen=True)
class WordGraph:
    """Word graph backed by the `table` from `merge_block_fragments`.

    A class *assignment* is represented as a DataFrame of messages.
    """

    table: DataFrame
    blocks: int
    classes: int

    def _visit(
        self, assignment: DataFrame, columns: list, kernel: Callable, ddl: str
    ) -> DataFrame:
        """Run `kernel(block, word_classes, neighbour_classes)` for each block."""

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for block in _iter_single_rows(batches):
                payload, offsets = ragged.unpack(block["told"][0].values)
                word_classes = payload[: offsets[1]].astype(np.uint16)
                neighbour_classes = np.append(
                    np.arange(_NUM_FIXED_IDS), payload[offsets[1] :]
                ).astype(np.uint16)
                yield kernel(block, word_classes, neighbour_classes)

        grouped = assignment.repartition(self.blocks, "block").groupBy("block")
        messages = grouped.agg(
            expr("sort_array(collect_list((source, classes))).classes AS told")
        )
        joined = self.table.select("block", *columns).join(
            messages.hint("merge"), "block"
        )
        return map_batches(joined, apply_kernel, ddl)

    def all_in(self, word_class: int) -> DataFrame:
        """Return an assignment that puts every word in `word_class`."""

        def init_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for block in _iter_single_rows(batches):
                yield _build_class_messages(
                    block, np.full(block["size"][0].as_py(), word_class)
                )

        return map_batches(
            self.table.select("block", "size", "audience"),
            init_messages,
            _MESSAGE_SCHEMA,
        )

    def class_bigrams(self, assignment: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return class counts for bigrams with a movable word, and the word count of each class."""
        num_classes = self.classes

        def count_bigrams(
            block: pa.Table, word_classes: np.ndarray, neighbour_classes: np.ndarray
        ) -> dict:
            degrees, neighbour_idx, edge_counts = _decompress(block["edges"][0])
            is_left = np.tile([True, False], len(word_classes)).repeat(degrees)
            src_class = word_classes.repeat(2).repeat(degrees)
            dst_class = neighbour_classes[neighbour_idx]
            cells = np.where(
                is_left,
                dst_class * num_classes + src_class,
                src_class * num_classes + dst_class,
            )
            # A bigram of two movable words is stored as an edge of both, so count it only once.
            weights = edge_counts * (is_left | (neighbour_idx < _NUM_FIXED_IDS))
            counts = np.append(
                np.bincount(cells, weights, num_classes**2), np.bincount(word_classes)
            )
            return {
                "cell": np.flatnonzero(counts),
                "n": counts[counts > 0].astype(np.int64),
            }

        partial_counts = self._visit(
            assignment, ["edges"], count_bigrams, "cell long, n long"
        )
        totals = np.zeros((num_classes + 1, num_classes))
        for cell, n in partial_counts.groupBy("cell").sum("n").collect():
            totals.flat[cell] = n
        return totals[:-1], totals[-1]

    def moved(
        self, assignment: DataFrame, scores: np.ndarray, penalties: np.ndarray
    ) -> DataFrame:
        """Reassign each word to the class with the highest penalised score given its neighbours.

        `scores` has one row per left-neighbour class, followed by one per right-neighbour class.
        """
        num_classes = self.classes

        def reassign_block(
            block: pa.Table, word_classes: np.ndarray, neighbour_classes: np.ndarray
        ) -> dict:
            degrees, neighbour_idx, edge_counts = _decompress(block["edges"][0])
            offsets = ragged.lengths_to_offsets(degrees)
            best_classes = []
            for start in range(0, len(degrees), 2 * _WORDS_PER_PRODUCT):
                bounds = offsets[start : start + 2 * _WORDS_PER_PRODUCT + 1]
                edges = slice(bounds[0], bounds[-1])
                cells = (
                    ragged.owners(bounds) * num_classes
                    + neighbour_classes[neighbour_idx[edges]]
                )
                neighbour_counts = np.bincount(
                    cells, edge_counts[edges], (len(bounds) - 1) * num_classes
                )
                best_classes.append(
                    (
                        neighbour_counts.reshape(-1, len(scores)) @ scores - penalties
                    ).argmax(axis=1)
                )
            return _build_class_messages(block, np.concatenate(best_classes))

        return self._visit(
            assignment, ["edges", "audience"], reassign_block, _MESSAGE_SCHEMA
        )

    def words(
        self, assignment: DataFrame, get_fixed_classes: Callable[[pa.Array], np.ndarray]
    ) -> DataFrame:
        """Return each `word` with its count `n` and its `word_class`.

        The class from `get_fixed_classes` overrides the assignment, unless it is -1.
        """

        def decode_words(
            block: pa.Table, word_classes: np.ndarray, _: np.ndarray
        ) -> dict:
            word_bytes, lengths, word_counts, ranks = _decompress(block["words"][0])
            words = ragged.pack(word_bytes, ragged.lengths_to_offsets(lengths)).view(
                pa.string()
            )
            fixed_classes = get_fixed_classes(words)
            return {
                "word": words,
                "n": word_counts,
                "word_class": np.where(
                    fixed_classes < 0, word_classes[ranks], fixed_classes
                ),
            }

        ddl = "word string, n long, word_class int"
        return self._visit(assignment, ["words"], decode_words, ddl)
