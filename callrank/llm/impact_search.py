"""Exact score-at-a-time top-k search over integer vectors in an impact-ordered index.

Each dimension's postings are grouped into segments of equal quantised impact (Anh and Moffat,
2006). A query processes its segments in descending order of absolute contribution. The remaining
segments give an upper bound on what any row can still gain, and the exact scores of the current
top rows give a lower bound on the k-th best score. The query terminates early only once these
bounds prune all but a few candidates, which are then rescored exactly.

Rows are deduplicated and hash-partitioned by id and vector into bounded shards, each indexed
separately.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from callrank.llm import ragged
from callrank.llm.shards import repartition_by_shard
from callrank.llm.vectors import (
    as_matrix,
    top_k_hits,
    count_query_buckets,
    filter_finite_vectors,
    search_shards,
)

# Column name and dtype of each array serialised in a shard's row.
_ARRAYS = {
    "ids": "<i8",
    "vectors": "<i4",
    "postings": "<i4",
    "segment_dimensions": "<i4",
    "segment_impacts": "<i4",
    "segment_offsets": "<i8",
}
# Check for early termination after processing these fractions of a query's postings.
_BOUND_CHECK_FRACTIONS = (1 / 16, 1 / 4, 1 / 2, 5 / 8, 3 / 4, 7 / 8)
# Terminate once at most this fraction of the rows, or at most k rows, remain candidates.
_RESCORE_FRACTION = 1 / 16
_MAX_SAFE_SCORE = 1 << 52


@dataclass(frozen=True)
class ImpactIndex:
    """An index table with one row per shard, plus its shard count and vector dimensionality."""

    table: DataFrame
    shards: int
    width: int


def quantise(scale: int) -> Column:
    """Return floor(scale * x) for each component of `embedding`, or null if x is not finite."""
    quantised = f"if(abs(x) < double('inf'), floor({scale} * double(x)), NULL)"
    return expr(f"transform(embedding, x -> {quantised})")


def _integer_vectors(df: DataFrame, id_column: str) -> DataFrame:
    checked_cast = (
        "coalesce(try_cast(x AS int), raise_error('components must fit into 32 bits'))"
    )
    embedding = expr(f"transform(embedding, x -> {checked_cast})")
    return filter_finite_vectors(df, id_column).withColumn("embedding", embedding)


def build_index(
    vectors: DataFrame, levels: int = 255, rows_per_shard: int = 1 << 14
) -> ImpactIndex:
    """Index rows of `vec_id` and an integer `embedding`, with `levels` impact levels per sign.

    Rows with a null id, vector or vector component are dropped; zero vectors are kept. Short
    vectors are zero-padded. Other columns are ignored. `levels` and `rows_per_shard` affect only
    performance, never results.
    """
    vectors = _integer_vectors(vectors, "vec_id")
    num_rows, num_dims = vectors.selectExpr(
        "count(*)", "greatest(max(size(embedding)), 1)"
    ).first()
    num_shards = max(1, math.ceil(num_rows / rows_per_shard))

    def index_shard(rows: pa.Table) -> pa.Table:
        values = as_matrix(rows["embedding"], num_dims, np.int64)
        step = max(1, math.ceil(np.abs(values).max() / levels))
        impacts = (values + step // 2) // step
        row_idx, dim_idx = np.nonzero(impacts)
        segment_keys = dim_idx * (2 * levels + 1) + impacts[row_idx, dim_idx]
        order = segment_keys.argsort(kind="stable")
        offsets = ragged.find_run_offsets(segment_keys[order])
        first_postings = order[offsets[:-1]]
        arrays = {
            "ids": rows["vec_id"].to_numpy(),
            "vectors": values,
            "postings": row_idx[order],
            "segment_dimensions": dim_idx[first_postings],
            "segment_impacts": impacts[
                row_idx[first_postings], dim_idx[first_postings]
            ],
            "segment_offsets": offsets,
        }
        serialised = {
            name: [array.astype(_ARRAYS[name]).tobytes()]
            for name, array in arrays.items()
        }
        return pa.table({"shard": rows["shard"][:1], "step": [step], **serialised})

    ddl = "shard long, step long, " + ", ".join(f"{name} binary" for name in _ARRAYS)
    shard_id = pmod(xxhash64("vec_id", "embedding"), lit(num_shards))
    sharded = vectors.distinct().withColumn("shard", shard_id)
    table = (
        repartition_by_shard(sharded, "shard", num_shards)
        .groupBy("task", "shard")
        .applyInArrow(index_shard, ddl)
    )
    return ImpactIndex(table, num_shards, num_dims)


class Shard:
    """A searchable shard, deserialised from one row of the index table."""

    def __init__(self, shard_row: dict):
        arrays = {
            name: np.frombuffer(shard_row[name], dtype)
            for name, dtype in _ARRAYS.items()
        }
        self._ids = arrays["ids"]
        self._step = shard_row["step"]
        self._vectors = arrays["vectors"].reshape(len(self._ids), -1).astype(np.int64)
        self._postings = arrays["postings"]
        self._dimensions = arrays["segment_dimensions"]
        self._impacts = arrays["segment_impacts"]
        self._offsets = arrays["segment_offsets"]
        self._lengths = np.diff(self._offsets)
        self._largest = int(np.abs(self._vectors).max()) + self._step

    def possible_members(self, query_id: int, query: np.ndarray, k: int) -> np.ndarray:
        """Return candidate row indices guaranteed to include the query's top k."""
        l1_norm = int(np.abs(query).sum())
        if l1_norm * self._largest >= _MAX_SAFE_SCORE:
            raise OverflowError("scores could exceed 52 bits; scale the vectors down")
        contributions = query[self._dimensions] * self._impacts * float(self._step)
        segments = np.flatnonzero(contributions)
        segments = segments[np.argsort(-np.abs(contributions[segments]))]
        offsets = ragged.lengths_to_offsets(self._lengths[segments])
        boundaries = [
            0,
            *offsets.searchsorted(np.multiply(_BOUND_CHECK_FRACTIONS, offsets[-1])),
            len(segments),
        ]

        accumulators = np.where(self._ids == query_id, -np.inf, 0)
        for start, stop in itertools.pairwise(boundaries):
            batch = segments[start:stop]
            remaining = segments[stop:]
            rows = self._postings[
                ragged.concat_ranges(self._offsets[batch], self._lengths[batch])
            ]
            increments = contributions[batch].repeat(self._lengths[batch])
            accumulators += np.bincount(rows, increments, len(accumulators))

            max_gains = np.zeros(len(query))
            np.maximum.at(
                max_gains, self._dimensions[remaining], contributions[remaining]
            )
            slack = max_gains.sum() + l1_norm * (self._step // 2)
            candidates = np.flatnonzero(
                accumulators + slack >= self._floor(query, accumulators, k)
            )
            if len(candidates) <= max(k, _RESCORE_FRACTION * len(accumulators)):
                break
        return candidates

    def _floor(self, query: np.ndarray, accumulators: np.ndarray, k: int) -> int:
        """Return a lower bound on the k-th best score across distinct ids."""
        top_rows = np.argpartition(-accumulators, min(k, len(accumulators)) - 1)[:k]
        top_rows = top_rows[np.isfinite(accumulators[top_rows])]
        if len(set(self._ids[top_rows].tolist())) < k:
            return -_MAX_SAFE_SCORE
        return (self._vectors[top_rows] @ query).min()

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Return the query's top k hits as arrays of query ids, vector ids and exact scores."""
        candidates = self.possible_members(query_id, query, k)
        scores = self._vectors[candidates] @ query
        return top_k_hits(
            np.full(len(candidates), query_id), self._ids[candidates], scores, k
        )


def search(
    index: ImpactIndex, queries: DataFrame, k: int, queries_per_task: int = 1 << 13
) -> DataFrame:
    """Return the exact top k vectors by inner product for each query.

    `queries` has `query_id` and `embedding` and follows the input rules of `build_index`. A query
    never matches its own id. Ties go to the smaller id. Duplicate query or vector ids are
    deduplicated, keeping the best score. Vectors large enough to overflow a score raise an error.

    Returns:
        `query_id`, `rank` (1-based), `vec_id` and `score`. Empty if either input is empty.
    """
    queries = _integer_vectors(queries, "query_id").distinct()
    num_dims = index.width

    def search_shard(shard_table: pa.Table, query_table: pa.Table) -> dict:
        shard = Shard(shard_table.to_pylist()[0])
        vectors = as_matrix(query_table["embedding"], num_dims, np.int64)
        hits = [
            shard.top(*query, k)
            for query in zip(query_table["query_id"].to_pylist(), vectors)
        ]
        return dict(
            zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*hits)))
        )

    num_buckets = count_query_buckets(queries, index.shards, queries_per_task)
    replicated_queries = queries.withColumn(
        "shard", expr(f"explode(sequence(0, {index.shards - 1}))")
    )
    return search_shards(
        index.table,
        replicated_queries,
        search_shard,
        index.shards,
        num_buckets,
        k,
        "long",
    )
