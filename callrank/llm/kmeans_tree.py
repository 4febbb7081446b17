"""Approximate inner-product search in a hierarchical k-means tree (Muja and Lowe, 2009).

The tree is fitted on a bounded sample, and every vector is then assigned to a leaf. Queries use
best-bin-first traversal: a priority queue holds the unexplored branches, ordered by estimated
score. The number of leaves to visit is calibrated against brute-force search: it is increased
until a sample of the queries reaches the target recall with a safety margin.
"""

import heapq
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    xxhash64,
)

from callrank.frames import scratch_table, create_local_table
from callrank.llm import ragged
from callrank.llm.chunks import map_batches
from callrank.llm.vectors import (
    as_matrix,
    top_k_hits,
    count_query_buckets,
    filter_finite_vectors,
    search_shards,
)
from callrank.session import parallelism

_KMEANS_ITERATIONS = 12
# A branch's priority is its centroid's score plus this many standard deviations of its scores.
_OPTIMISM = 2.0
# Recall on the calibration sample must exceed the target by this many standard errors.
_CONFIDENCE = 3.0
_SCORES_PER_BATCH = 1 << 16


def _assign_to_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _kmeans(vectors: np.ndarray, k: int) -> list[np.ndarray]:
    """Split vectors into up to k clusters. The first k are the seeds, so order must be random."""
    centroids = vectors[:k]
    for _ in range(_KMEANS_ITERATIONS):
        membership = (
            _assign_to_centroids(vectors, centroids)
            == np.arange(len(centroids))[:, None]
        )
        membership = membership[membership.any(axis=1)]
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return [vectors[mask] for mask in membership]


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree. Node 0 is the root, and a node without children is a leaf."""

    centres: np.ndarray
    spreads: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> Self:
        """Split the sample repeatedly until each cluster fits in a leaf or has only duplicates."""
        queue = [sample]
        centroids = []
        spreads = []
        children = []
        for node, vectors in enumerate(queue):
            k = min(branching, math.ceil(len(vectors) / leaf_size))
            clusters = _kmeans(vectors, k) if k > 1 else []
            clusters = clusters if len(clusters) > 1 else []
            centroids.append(vectors.sum(axis=0) / max(len(vectors), 1))
            spreads.append(
                math.sqrt(((vectors - centroids[-1]) ** 2).sum() / max(vectors.size, 1))
            )
            children.append(range(len(queue), len(queue) + len(clusters)))
            queue += clusters
            queue[node] = None
        return cls(np.array(centroids), np.array(spreads), children)

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to a matrix with the tree's embedding dimension."""
        return as_matrix(vectors, self.centres.shape[1])

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if (children := self.children[node]) and len(rows):
                nearest = _assign_to_centroids(vectors[rows], self.centres[children])
                stack += [
                    (child, rows[nearest == i]) for i, child in enumerate(children)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order for the query."""
        queue = [(0.0, 0)]
        spread_weight = _OPTIMISM * math.sqrt(query @ query)
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                span = slice(children.start, children.stop)
                priorities = (
                    self.centres[span] @ query + spread_weight * self.spreads[span]
                )
                for entry in zip((-priorities).tolist(), children):
                    heapq.heappush(queue, entry)
            else:
                yield node


@dataclass(frozen=True)
class TreeIndex:
    """A tree, its distinct valid rows (`vec_id`, `embedding`, `leaf`), and row counts per node."""

    tree: KMeansTree
    rows: DataFrame
    sizes: np.ndarray


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    return filter_finite_vectors(df, id_column).filter("exists(embedding, x -> x != 0)")


def _draw(df: DataFrame, id_column: str, sample_size: int, row_count: int) -> pa.Table:
    """Sample about `sample_size` rows, never more, in a deterministic pseudorandom order."""
    row_hash = xxhash64(id_column, "embedding")
    sampled = df.filter(pmod(row_hash, lit(max(row_count, 1))) < sample_size).distinct()
    return sampled.orderBy(row_hash).limit(sample_size).toArrow()


def build_index(
    vectors: DataFrame,
    sample_size: int = 1 << 16,
    branching: int = 32,
    leaf_size: int = 32,
) -> TreeIndex:
    """Fit a tree on at most `sample_size` rows of `vec_id` and `embedding`, and index all rows.

    Rows with a null id, and vectors that are null, zero or not finite, are dropped. Short vectors
    are treated as zero-padded. Other columns are ignored.
    """
    vectors = _filter_valid_vectors(vectors, "vec_id")
    row_count, dim = vectors.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    sample = as_matrix(
        _draw(vectors, "vec_id", sample_size, row_count)["embedding"], dim
    )
    tree = KMeansTree.fit(sample, branching, leaf_size)

    @arrow_udf("int")
    def assign_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(tree.matrix(embeddings)))

    rows = scratch_table(
        vectors.distinct().withColumn("leaf", assign_leaf("embedding"))
    )
    sizes = np.zeros(len(tree.children), np.int64)
    for leaf, count in rows.groupBy("leaf").count().collect():
        sizes[leaf] = count
    return TreeIndex(tree, rows, sizes)


class _TopKNeighbours:
    """Accumulates the running top-k neighbours for a batch of queries."""

    def __init__(self, queries: pa.Table, tree: KMeansTree, k: int):
        self._ids = queries["query_id"].to_numpy()
        self._vectors = tree.matrix(queries["embedding"])
        self._k = k
        self._floor = np.full(len(queries), -np.inf)
        self._hits = [(np.empty(0, int), np.empty(0, np.int64), np.empty(0))]
        self._unsorted = 0

    def compare(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score vectors against the queries at `query_indices` and record the top-k candidates."""
        step = max(1, _SCORES_PER_BATCH // len(ids))
        max_abs = np.abs(vectors).max()
        for batch in (
            query_indices[i : i + step] for i in range(0, len(query_indices), step)
        ):
            # Matrix product rounding varies between cells, so use it only to select candidates.
            queries = self._vectors[batch]
            min_scores = self._floor[batch] - 1e-12 * max_abs * np.abs(queries).sum(
                axis=1
            )
            is_candidate = queries @ vectors.T >= min_scores[:, None]
            query, row = np.nonzero(is_candidate & (self._ids[batch, None] != ids))
            self._hits.append(
                (batch[query], ids[row], (queries[query] * vectors[row]).sum(axis=1))
            )
            self._unsorted += len(row)
            if self._unsorted > self._k * len(self._ids):
                self._sort()

    def _sort(self) -> None:
        query, ids, scores = top_k_hits(*map(np.concatenate, zip(*self._hits)), self._k)
        run_offsets = ragged.find_run_offsets(query)
        kth_indices = run_offsets[1:][np.diff(run_offsets) == self._k] - 1
        self._floor[query[kth_indices]] = scores[kth_indices]
        self._hits, self._unsorted = [(query, ids, scores)], 0

    def hits(self) -> dict:
        """Return the top k hits for each query."""
        self._sort()
        [(query, ids, scores)] = self._hits
        return {"query_id": self._ids[query], "vec_id": ids, "score": scores}


def _find_ground_truth_leaves(
    index: TreeIndex, probes: pa.Table, k: int
) -> dict[int, list[int]]:
    """Find the leaves of each probe query's exact top-k neighbours in a single full scan."""
    tree = index.tree
    probe_indices = np.arange(len(probes))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        top_k, leaf_by_id = _TopKNeighbours(probes, tree, k), {}
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            vectors = tree.matrix(batch["embedding"])
            for rows in np.array_split(
                np.arange(len(ids)), math.isqrt(len(ids) // k) + 1
            ):
                top_k.compare(probe_indices, ids[rows], vectors[rows])
            leaf_by_id.update(zip(ids.tolist(), batch["leaf"].to_pylist()))
            leaf_by_id = {
                vec_id: leaf_by_id[vec_id] for vec_id in top_k.hits()["vec_id"].tolist()
            }
        hits = top_k.hits()
        yield hits | {
            "leaf": [leaf_by_id[vec_id] for vec_id in hits["vec_id"].tolist()]
        }

    rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    hits = map_batches(
        index.rows, scan_partition, "query_id long, vec_id long, score double, leaf int"
    )
    top_hits = hits.withColumn("rank", expr(rank)).filter(col("rank") <= k)
    return dict(top_hits.groupBy("query_id").agg(collect_list("leaf")).collect())


def calibrate(
    index: TreeIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    probes: int = 256,
) -> int:
    """Return the fewest leaf visits that meet the target recall with a safety margin.

    Recall is measured on a sample of at most `probes` queries.
    """
    queries = _filter_valid_vectors(queries, "query_id")
    sample = _draw(queries, "query_id", probes, queries.count())
    ground_truth = _find_ground_truth_leaves(index, sample, k)
    vectors = index.tree.matrix(sample["embedding"])
    recalls = []
    for query_id, vector in zip(sample["query_id"].to_pylist(), vectors):
        if query_id in ground_truth:
            hits = np.bincount(ground_truth[query_id], minlength=len(index.sizes))
            recalls.append(
                hits[list(index.tree.best_bins(vector))].cumsum()
                / len(ground_truth[query_id])
            )
    if len(recalls) < 2:
        return len(index.sizes)
    std_error = np.std(recalls, axis=0, ddof=1) / math.sqrt(len(recalls))
    return 1 + int(
        (np.mean(recalls, axis=0) - _CONFIDENCE * std_error >= target_recall).argmax()
    )


def _assign_leaves_to_shards(
    sizes: np.ndarray, rows_per_shard: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first shard and shard count. Pack small leaves and split large ones."""
    first_shards = np.zeros(len(sizes), int)
    shard_counts = -(-sizes // rows_per_shard)
    n_shards = capacity = 0
    for leaf in np.flatnonzero(sizes):
        if sizes[leaf] > capacity:
            n_shards = n_shards + shard_counts[leaf]
            capacity = rows_per_shard
        first_shards[leaf], capacity = (
            n_shards - shard_counts[leaf],
            capacity - sizes[leaf],
        )
    return first_shards, shard_counts


def _route_queries(
    queries: DataFrame,
    index: TreeIndex,
    leaves: int,
    k: int,
    first_shards: np.ndarray,
    shard_counts: np.ndarray,
) -> DataFrame:
    """Return one row per query and target `shard`, with the `leaves` to search in that shard."""
    tree, sizes = index.tree, index.sizes.tolist()

    def route_query(query: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        visited, row_count = [], 0
        for leaf in tree.best_bins(query):
            if len(visited) >= leaves and row_count > k:
                break
            visited.append(leaf)
            row_count += sizes[leaf]
        visited = np.sort(visited)
        shards = ragged.concat_ranges(first_shards[visited], shard_counts[visited])
        run_offsets = ragged.find_run_offsets(shards)
        return (
            shards[run_offsets[:-1]],
            np.diff(run_offsets),
            visited.repeat(shard_counts[visited]),
        )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        step = max(1, _SCORES_PER_BATCH // (leaves * max(1, shard_counts.max())))
        for chunk in (
            batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
        ):
            shards, lengths, visited = zip(
                *map(route_query, tree.matrix(chunk["embedding"]))
            )
            rows = chunk.take(np.arange(len(chunk)).repeat([len(s) for s in shards]))
            offsets = ragged.lengths_to_offsets(np.concatenate(lengths))
            yield {
                "query_id": rows["query_id"],
                "embedding": rows["embedding"],
                "shard": np.concatenate(shards),
                "leaves": pa.ListArray.from_arrays(offsets, np.concatenate(visited)),
            }

    ddl = "query_id long, embedding array<double>, shard int, leaves array<int>"
    return map_batches(queries, route_batches, ddl)


def search(
    index: TreeIndex,
    queries: DataFrame,
    k: int,
    leaves: int,
    rows_per_shard: int = 1 << 15,
    queries_per_task: int = 1 << 12,
) -> DataFrame:
    """Return each query's top k rows by inner product, searching its first `leaves` leaves.

    `queries` has `query_id` and `embedding`, handled as in `build_index`. A query never matches its
    own id, and visits extra leaves if it has too few candidates. Ties go to the smaller id.
    Duplicate ids on either side count once, with their highest score.

    Returns:
        `query_id`, `rank` (from 1), `vec_id` and the exact `score`; empty if either side is empty.
    """
    tree = index.tree
    queries = _filter_valid_vectors(queries, "query_id").distinct()
    first_shards, shard_counts = _assign_leaves_to_shards(index.sizes, rows_per_shard)
    n_shards = max(1, int((first_shards + shard_counts).max()))
    n_buckets = count_query_buckets(queries, n_shards, queries_per_task)

    def search_shard(rows: pa.Table, shard_queries: pa.Table) -> dict:
        rows = rows.sort_by("leaf")
        top_k = _TopKNeighbours(shard_queries, tree, k)
        ids = rows["vec_id"].to_numpy()
        vectors = tree.matrix(rows["embedding"])
        row_leaves = rows["leaf"].to_numpy()
        query_leaves = pc.list_flatten(shard_queries["leaves"]).to_numpy()
        order = query_leaves.argsort()
        query_leaves = query_leaves[order]
        query_indices = pc.list_parent_indices(shard_queries["leaves"]).to_numpy()[
            order
        ]
        for start, stop in itertools.pairwise(ragged.find_run_offsets(row_leaves)):
            leaf_queries = query_indices[
                slice(
                    *query_leaves.searchsorted(
                        [row_leaves[start], row_leaves[start] + 1]
                    )
                )
            ]
            top_k.compare(leaf_queries, ids[start:stop], vectors[start:stop])
        return top_k.hits()

    layout = zip(range(len(first_shards)), first_shards.tolist(), shard_counts.tolist())
    layout = create_local_table(
        queries.sparkSession, layout, "leaf int, first int, shards int"
    )
    shard_expr = "first + int(pmod(xxhash64(vec_id, embedding), shards)) AS shard"
    rows = index.rows.join(broadcast(layout), "leaf").selectExpr(
        *index.rows.columns, shard_expr
    )
    # Tree traversal costs far more than adaptive execution would infer from the queries' size.
    n_partitions = max(n_buckets, parallelism(queries.sparkSession))
    routed = _route_queries(
        queries.repartition(n_partitions, *queries.columns),
        index,
        leaves,
        k,
        first_shards,
        shard_counts,
    )
    return search_shards(rows, routed, search_shard, n_shards, n_buckets, k, "double")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, target_recall: float = 0.95
) -> DataFrame:
    """Index the vectors, calibrate the leaf visits for these queries, and run `search`."""
    index = build_index(vectors)
    return search(index, queries, k, calibrate(index, queries, k, target_recall))
