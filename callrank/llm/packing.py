"""Pack tokenised documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost. Attention doesn't cross
document boundaries, so its cost is the sum of the squared piece lengths. Pieces are processed
longest first, and each is assigned to the best-fitting sequence that satisfies all three limits.

Pieces are hash-partitioned into shards that are packed independently, at a cost of at most one
partly filled sequence per shard. Large sources, duplicates and repeated ids cannot skew a shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from callrank.frames import scratch_table
from callrank.llm.bpe import TOKEN_ID
from callrank.llm.row_keys import bloom_might_contain
from callrank.llm.shards import repartition_by_shard

_PACKING_HEURISTICS = ("residual_norm", "dot_product")
_TOKEN_BYTES = TOKEN_ID.itemsize
# A shard is considered skewed if it exceeds this multiple of the target shard size.
_CROWDED = 2


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits and the heuristic used to select a sequence for each piece.

    Attributes:
        tokens: The sequence length.
        documents: The maximum number of pieces per sequence.
        attention: The maximum attention cost, as a fraction of the cost of one full-length piece.
            A piece that exceeds this limit on its own is placed in a dedicated sequence.
        weights: The weights of tokens, documents and attention, each normalised by its capacity.
        rule: `residual_norm` minimises the weighted norm of the remaining capacity, which gives
            the tightest packing. `dot_product` maximises the weighted dot product of the remaining
            capacity and the piece's demand, which balances the load.
    """

    tokens: int = 4096
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)
    rule: str = "residual_norm"

    def __post_init__(self):
        if self.rule not in _PACKING_HEURISTICS:
            raise ValueError(f"rule must be one of {_PACKING_HEURISTICS}")
        if min(self.tokens, self.documents, self.attention) <= 0:
            raise ValueError("capacities must be positive")


class SequencePacker:
    """Bin packer for a single shard that tracks the remaining capacity of each sequence."""

    def __init__(self, capacity: Capacity):
        self._rule = capacity.rule
        max_attention = capacity.attention * capacity.tokens**2
        self._empty = np.array(
            [[capacity.tokens], [capacity.documents], [max_attention]], float
        )
        self._scale = (np.array(capacity.weights) / self._empty[:, 0]) ** 2
        self._room, self._count = self._empty.copy(), 0

    def _open(self) -> int:
        if self._count == self._room.shape[1]:
            self._room = np.hstack(
                [self._room, self._empty.repeat(self._count, axis=1)]
            )
        self._count += 1
        return self._count - 1

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence and return (sequence index, offset)."""
        if length > self._empty[0, 0]:
            raise ValueError(
                f"a piece of {length} tokens fits no sequence; cut it first"
            )
        demand = np.array([[length], [1], [length**2]], float)
        candidates = np.flatnonzero(
            (self._room[:, : self._count] >= demand).all(axis=0)
        )
        remaining = self._room.take(candidates, axis=1)
        if not len(candidates):
            sequence_index = self._open()
        elif self._rule == "residual_norm":
            sequence_index = candidates[
                (self._scale @ (remaining - demand) ** 2).argmin()
            ]
        else:
            sequence_index = candidates[(self._scale @ (remaining * demand)).argmax()]
        offset = self._empty[0, 0] - self._room[0, sequence_index]
        self._room[:, sequence_index] -= demand[:, 0]
        return int(sequence_index), int(offset)


def split_documents(encoded: DataFrame, max_tokens: int, end_id: int) -> DataFrame:
    """Append `end_id` to each row's `token_ids` and split the rows that exceed `max_tokens`.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and the piece's `token_ids`; other
    columns are ignored. Null or empty `token_ids` produce a single piece containing only `end_id`.
    Duplicate rows and rows with a null `doc_id` are processed like any other.
    """
    end_token = lit(np.array([end_id], TOKEN_ID).tobytes())
    ids = concat(coalesce("token_ids", lit(b"")), end_token)
    step = max_tokens * _TOKEN_BYTES
    split_expr = (
        f"transform(sequence(1, length(ids), {step}), at -> substring(ids, at, {step}))"
    )
    return (
        encoded.select("doc_id", ids.alias("ids"))
        .selectExpr("doc_id", f"posexplode({split_expr}) AS (piece, token_ids)")
        .selectExpr(
            "doc_id",
            "piece",
            f"bigint(piece) * {max_tokens} AS start",
            f"length(token_ids) div {_TOKEN_BYTES} AS length",
            "token_ids",
        )
    )


def _assign_shards(pieces: DataFrame, pieces_per_shard: int) -> tuple[DataFrame, int]:
    """Return the pieces as `row` structs with their `shard`, and the number of shards.

    The shard depends only on the piece, so packing is reproducible across clusters. Skew only
    arises when many pieces share a hash key; skewed shards are rehashed by materialised row id.
    """
    row_id = monotonically_increasing_id().alias("number")
    rows = scratch_table(pieces.select(row_id, struct("*").alias("row")))
    n_shards = max(1, math.ceil(rows.count() / pieces_per_shard))

    def hash_to_shard(*columns: str) -> Column:
        return pmod(xxhash64(*columns), lit(n_shards))

    rows = rows.withColumn(
        "shard", hash_to_shard("row.doc_id", "row.piece", "row.length")
    )
    skewed = (
        rows.groupBy("shard").count().filter(col("count") > _CROWDED * pieces_per_shard)
    )
    shard = col("shard")
    if not skewed.isEmpty():
        shard = when(
            bloom_might_contain(skewed, "shard"), hash_to_shard("number")
        ).otherwise(shard)
    return rows.select(shard.alias("shard"), "row"), n_shards


def pack(
    pieces: DataFrame, capacity: Capacity = Capacity(), pieces_per_shard: int = 16_384
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset`. Pieces are contiguous from offset 0.

    `pieces` must have `doc_id`, `piece` and a non-null `length`. Ties on length are broken by
    `doc_id`, then `piece`. Other columns are carried through the shuffle, so drop `token_ids` if
    only the layout is needed. Existing `sequence_id` and `offset` columns are replaced. Empty input
    produces empty output.
    """
    rows, n_shards = _assign_shards(
        pieces.drop("sequence_id", "offset"), pieces_per_shard
    )

    @arrow_udf("sequence_id long, offset long")
    def place_pieces(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_shard = packer = None
        for shard_ids, lengths in batches:
            placements = []
            for shard, length in zip(shard_ids.to_pylist(), lengths.to_pylist()):
                if shard != current_shard:
                    current_shard = shard
                    packer = SequencePacker(capacity)
                sequence_index, offset = packer.place(length)
                placements.append((shard << 32 | sequence_index, offset))
            yield pa.array(
                placements, pa.struct({"sequence_id": pa.int64(), "offset": pa.int64()})
            )

    return (
        repartition_by_shard(rows, "shard", n_shards)
        .sortWithinPartitions("shard", desc("row.length"), "row.doc_id", "row.piece")
        # Placement depends on the preceding rows, so filters must not be pushed below the UDF.
        .select(
            "row",
            place_pieces.asNondeterministic()("shard", "row.length").alias("place"),
        )
        .select("row.*", "place.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids` and ordered `doc_ids` and `offsets`."""
    sorted_pieces_expr = (
        "array_sort(collect_list(struct(offset, doc_id, token_ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(expr(sorted_pieces_expr))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (before, ids) -> concat(before, ids)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
