"""A k-nearest-neighbour join that avoids comparing all pairs.

A table of *points* has a `lead_id`, double-valued coordinates, binary coordinates packed into the
`flags` bitmask, and a `locality` sort key that places similar points close together. Locality
affects only performance, never the result.

The corpus is sorted by locality and partitioned into equal-sized blocks. Each query first searches
its home block (the one it sorts into), which bounds its search radius. The squared radius is stored
in `reach`. The query is then routed only to blocks whose bounding box lies within that radius,
found by joining down a bounding box hierarchy. Tasks therefore process one block and a bounded
number of queries at a time. They subdivide the block further, so that a query is compared only
with the cells within its radius.

The search is exact. The trade-off is that the number of blocks searched grows with the corpus.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from callrank.frames import checkpoint, scratch_table
from callrank.functions.sql import named_columns, evaluate_once
from callrank.operators.joins import balanced_join, salt_hot_keys
from callrank.operators.ordering import with_running_totals
from callrank.session import parallelism, get_rows_per_task

# At about this size, searching a block costs as much as shuffling the query to it.
BLOCK_ROWS = 6_000
BOXES_PER_PARENT = 32
_BLOCKS_PER_TASK = 64
_MAX_TASKS = 100_000
# The distance to a bounding box is summed in chunks, so that distant boxes are pruned early.
_TERMS_PER_CHUNK = 5
_QUERIES_PER_PRODUCT = 128
_PAIRS_PER_PRODUCT = 1 << 17
# Up to this many rows or query-row pairs, searching a cell is faster than splitting it.
_CELL_ROWS, _CELL_PAIRS = 400, 1 << 18
# With this many row groups per neighbour, few of a query's neighbours share a group.
_GROUPS_PER_NEIGHBOUR = 16
# Up to this many candidates per query, computing exact distances is faster than pruning further.
_FEW_CANDIDATES_THRESHOLD = 16
# Well above the relative error of a single-precision dot product.
_SCREENING_TOLERANCE = 2e-5
_CANDIDATE_SCHEMA = (
    "lead_id bigint, ids array<bigint>, squared array<double>, labels array<int>"
)
_NEIGHBOUR_SCHEMA = "lead_id bigint, neighbour_no int, neighbour_id bigint, neighbour_label int, distance double"

# Parallel arrays of query indices, block row indices and squared distances.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _extract_coordinates(
    points: pa.Table, numbers: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.column_stack([points[n].to_numpy() for n in numbers]),
        points["flags"].to_numpy(),
    )


def _to_dense(values: np.ndarray, flags: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(np.ascontiguousarray(flags).view(np.uint8)).reshape(
        len(flags), -1
    )
    return np.hstack([values, bits], dtype=np.float32)


def _kth_at_most(
    lower_bounds: np.ndarray, error_margins: np.ndarray, kth_index: int
) -> np.ndarray:
    """Upper-bound the k-th neighbour's distance using group minima, which come from distinct rows."""
    upper_bounds = (
        lower_bounds.reshape(len(lower_bounds), -1, len(error_margins)).min(axis=1)
        + error_margins
    )
    upper_bounds.partition(kth_index, axis=1)
    return upper_bounds[:, kth_index]


def _closest(
    queries: pa.Table, block: pa.Table, numbers: Sequence[str], k: int
) -> Iterator[_Pairs]:
    """Yield (query, block row, squared distance) for each query's k nearest rows within `reach`.

    A single-precision matrix product prefilters the rows before exact distances are computed.
    """
    if len(queries) == 0 or len(block) == 0:
        return
    values, flags = _extract_coordinates(queries, numbers)
    block_values, block_flags = _extract_coordinates(block, numbers)
    sq_radius = queries["reach"].to_numpy()
    centre = np.median(block_values, axis=0)
    block_vectors = _to_dense(block_values - centre, block_flags)
    block_sq_norms = np.square(block_vectors).sum(axis=1)
    kth_index = min(k, len(block)) - 1
    # Rows in a block are similar, so many dimensions are all zero and can be skipped.
    nonzero_dims = block_vectors.any(axis=0)
    factors = np.vstack(
        [
            -2 * block_vectors.T[nonzero_dims],
            (1 - _SCREENING_TOLERANCE) * block_sq_norms,
        ]
    )
    num_groups = min(_GROUPS_PER_NEIGHBOUR * k, len(block))
    num_grouped_rows = len(block) // num_groups * num_groups
    error_margins = (
        2
        * _SCREENING_TOLERANCE
        * block_sq_norms[:num_grouped_rows].reshape(-1, num_groups).max(axis=0)
    )
    chunk_size = max(
        _QUERIES_PER_PRODUCT, _PAIRS_PER_PRODUCT // max(len(block), _CELL_ROWS)
    )
    products = np.empty((chunk_size, len(block)), np.float32)

    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        query_vectors = _to_dense(values[chunk] - centre, flags[chunk])
        query_sq_norms = np.square(query_vectors).sum(axis=1)
        # `lower_bounds` plus `shift` never exceeds the true squared distance.
        lower_bounds = products[: len(query_vectors)]
        np.matmul(
            np.column_stack(
                [query_vectors[:, nonzero_dims], np.ones_like(query_sq_norms)]
            ),
            factors,
            lower_bounds,
        )
        shift = (1 - _SCREENING_TOLERANCE) * query_sq_norms
        limit = (sq_radius[chunk] - shift).astype(np.float32)
        is_candidate = lower_bounds <= limit[:, None]
        if np.count_nonzero(is_candidate) > _FEW_CANDIDATES_THRESHOLD * len(
            lower_bounds
        ):
            upper_bounds = _kth_at_most(
                lower_bounds[:, :num_grouped_rows], error_margins, kth_index
            )
            limit = np.minimum(
                limit, upper_bounds + 2 * _SCREENING_TOLERANCE * query_sq_norms
            )
            np.less_equal(lower_bounds, limit[:, None], out=is_candidate)

        query_idx, row_idx = np.divmod(np.flatnonzero(is_candidate), len(block))
        query_idx += start
        sq_dist = np.square(values[query_idx] - block_values[row_idx]).sum(axis=1)
        sq_dist += np.bitwise_count(flags[query_idx] ^ block_flags[row_idx])
        order = np.lexsort((sq_dist, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            <= kth_index
        ]
        yield query_idx[top_k], row_idx[top_k], sq_dist[top_k]


def _split_into_cells(
    queries: pa.Table, block: pa.Table, numbers: Sequence[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a block on its highest-variance dimensions, yielding (in-range queries, rows) per cell."""
    if len(queries) == 0 or len(block) == 0:
        return
    values, flags = _extract_coordinates(queries, numbers)
    block_values, block_flags = _extract_coordinates(block, numbers)
    sq_radius = queries["reach"].to_numpy() * (1 + _SCREENING_TOLERANCE)
    block_vectors = _to_dense(block_values, block_flags)
    stack = [(np.arange(len(queries)), np.arange(len(block)))]
    while stack:
        cell_queries, cell_rows = stack.pop()
        cell_values = block_values[cell_rows]
        cell_flags = block_flags[cell_rows]
        gaps = values.take(cell_queries, axis=0)
        gaps -= np.minimum(
            np.maximum(gaps, cell_values.min(axis=0)), cell_values.max(axis=0)
        )
        shared_bits = np.bitwise_count(
            flags[cell_queries] & np.bitwise_or.reduce(cell_flags)
        ).astype(int)
        missing_bits = np.maximum(np.bitwise_count(cell_flags).min() - shared_bits, 0)
        min_hamming = np.bitwise_count(flags[cell_queries]) - shared_bits + missing_bits
        cell_queries = cell_queries[
            np.einsum("ij,ij->i", gaps, gaps) + min_hamming <= sq_radius[cell_queries]
        ]
        if (
            len(cell_rows) > _CELL_ROWS
            and len(cell_queries) * len(cell_rows) > _CELL_PAIRS
        ):
            split_values = block_vectors[
                cell_rows, block_vectors[cell_rows].var(axis=0).argmax()
            ]
            above_mean = split_values > split_values.mean()
            if above_mean.any() and not above_mean.all():
                stack += [
                    (cell_queries, cell_rows[above_mean]),
                    (cell_queries, cell_rows[~above_mean]),
                ]
                continue
        if len(cell_queries):
            yield cell_queries, cell_rows


def _top_k_pairs(found: Sequence[_Pairs], k: int) -> _Pairs:
    """Return each query's k closest pairs, breaking ties by lowest row index."""
    query_idx, row_idx, sq_dist = map(np.concatenate, zip(*found))
    in_top_k = np.bincount(query_idx)[query_idx] <= k
    to_rank = np.flatnonzero(~in_top_k)
    order = to_rank[
        np.lexsort((row_idx[to_rank], sq_dist[to_rank], query_idx[to_rank]))
    ]
    in_top_k[order] = (
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    )
    return query_idx[in_top_k], row_idx[in_top_k], sq_dist[in_top_k]


def _bound_search_radius(
    queries: pa.Table, block: pa.Table, *, numbers: Sequence[str], k: int
) -> pa.Table:
    sq_radius = np.zeros(len(queries))
    for query_idx, _, sq_dist in _closest(queries, block, numbers, k):
        np.maximum.at(sq_radius, query_idx, sq_dist)
    projected = queries.select(["lead_id", *numbers, "flags", "block", "home"])
    return projected.append_column("reach", pa.array(sq_radius))


def _find_candidates(
    queries: pa.Table, block: pa.Table, *, numbers: Sequence[str], k: int
) -> pa.Table:
    """Return lists of each query's k nearest rows within `reach`, omitting queries with none."""
    # Queries in their home block have many candidates, so group them apart from the other queries.
    queries, block = queries.sort_by("home"), block.sort_by("lead_id")
    pairs = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    num_new_pairs = 0
    for cell_queries, cell_rows in _split_into_cells(queries, block, numbers):
        for query_idx, row_idx, sq_dist in _closest(
            queries.take(cell_queries), block.take(cell_rows), numbers, k
        ):
            pairs.append((cell_queries[query_idx], cell_rows[row_idx], sq_dist))
            num_new_pairs += len(query_idx)
        if num_new_pairs > k * len(queries):
            pairs, num_new_pairs = [_top_k_pairs(pairs, k)], 0
    query_idx, row_idx, sq_dist = _top_k_pairs(pairs, k)
    order = query_idx.argsort()
    matched_queries, starts = np.unique(query_idx[order], return_index=True)
    ids, labels = (
        block[name].combine_chunks().take(row_idx[order])
        for name in ("lead_id", "label")
    )
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    list_columns = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (ids, sq_dist[order], labels)
    ]
    names = ["lead_id", "ids", "squared", "labels"]
    return pa.table([queries["lead_id"].take(matched_queries), *list_columns], names)


def _merged(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge candidate lists and rank each lead's k nearest. Input must be sorted by `lead_id`.

    The last lead in a batch may continue in the next, so its top candidates are carried over.
    """

    def to_output_batches(rows: pa.Table, ranks: np.ndarray) -> list[pa.RecordBatch]:
        rows = rows.set_column(3, "distance", pc.sqrt(rows["squared"]))
        return rows.add_column(
            1, "neighbour_no", pa.array(ranks, pa.int32())
        ).to_batches()

    names = ["lead_id", "neighbour_id", "neighbour_label", "squared"]
    carryover = []
    for batch in filter(len, batches):
        lead_ids = batch["lead_id"].take(pc.list_parent_indices(batch["ids"]))
        columns = [
            lead_ids,
            *(batch[name].flatten() for name in ("ids", "labels", "squared")),
        ]
        rows = pa.concat_tables([*carryover, pa.table(columns, names)]).combine_chunks()
        rows = rows.sort_by(
            [(key, "ascending") for key in ("lead_id", "squared", "neighbour_id")]
        )
        run_ends = pc.run_end_encode(
            rows["lead_id"].combine_chunks()
        ).run_ends.to_numpy()
        run_lengths = np.diff(run_ends, prepend=0)
        ranks = np.arange(1, len(rows) + 1) - (run_ends - run_lengths).repeat(
            run_lengths
        )
        rows, ranks, tail_size = (
            rows.filter(ranks <= k),
            ranks[ranks <= k],
            min(k, run_lengths[-1]),
        )
        yield from to_output_batches(rows[:-tail_size], ranks[:-tail_size])
        carryover = [rows[-tail_size:]]
    for rows in carryover:
        yield from to_output_batches(rows, np.arange(1, len(rows) + 1))


class _BlockIndex:
    """A corpus partitioned into blocks, with each query assigned to its `home` block."""

    def __init__(
        self,
        queries: DataFrame,
        corpus: DataFrame,
        numbers: Sequence[str],
        block_rows: int,
    ):
        self.numbers = numbers
        columns = ["lead_id", "label", *numbers, "flags"]
        points = checkpoint(
            corpus.selectExpr(*columns, "locality", "1 AS in_corpus").unionByName(
                queries.selectExpr(*columns, "locality", "0 AS in_corpus")
            )
        )
        row_counts = dict(points.groupBy("in_corpus").count().collect())
        self.query_count = row_counts.get(0, 0)
        # The last block takes the remainder, so that none is smaller than `block_rows`.
        self.count = max(1, row_counts.get(1, 0) // block_rows)
        if self.count == 1:
            assigned_points = points.selectExpr("*", "0L AS block")
        else:
            sort_keys = ["locality", "in_corpus", "lead_id"]
            block_sql = f"least(greatest(cum_n - 1, 0) div {block_rows}, {self.count - 1}) AS block"
            ranked_points = with_running_totals(
                points, [], sort_keys, {"n": "in_corpus"}
            )
            assigned_points = checkpoint(
                ranked_points.selectExpr(*columns, "in_corpus", block_sql)
            )
        self.corpus = assigned_points.filter("in_corpus = 1").select(*columns, "block")
        self.queries = assigned_points.filter("in_corpus = 0").selectExpr(
            "lead_id",
            *numbers,
            "flags",
            "block",
            "block AS home",
            "double('inf') AS reach",
        )

    def search(
        self,
        queries: DataFrame,
        kernel,
        result_schema: StructType | str,
        route: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Run `kernel(queries, block)` for each block and each salted group of queries routed to it.

        `route` expands the queries to one row per query and block to search.
        """

        def sample_routed_queries(fraction: float) -> DataFrame:
            return route(queries.sample(fraction=fraction, seed=0))

        routed_queries = route(queries)
        # Both sides share a lineage, so re-alias the columns to avoid ambiguity in the cogroup.
        corpus, keys = self.corpus.toDF(*self.corpus.columns), ["block"]
        num_query_tasks = self.query_count // get_rows_per_task(
            routed_queries.sparkSession
        )
        if num_query_tasks:
            routed_queries, corpus = salt_hot_keys(
                routed_queries, corpus, *keys, "lead_id", "piece", sample_routed_queries
            )
            keys.append("piece")
        # Set the partition count explicitly: Spark sizes tasks by bytes, but these are CPU-bound.
        tasks_by_parallelism = min(
            4 * self.count, 2 * parallelism(routed_queries.sparkSession)
        )
        tasks_by_size = max(self.count // _BLOCKS_PER_TASK, num_query_tasks)
        num_tasks = min(_MAX_TASKS, max(tasks_by_parallelism, tasks_by_size))
        left, right = (
            df.repartition(num_tasks, *keys).groupBy(*keys)
            for df in (routed_queries, corpus)
        )
        return left.cogroup(right).applyInArrow(
            lambda q, block: kernel(q, block), result_schema
        )

    def box_levels(self, fan_out: int) -> list[DataFrame]:
        """Build the bounding box hierarchy over consecutive blocks, finest level first."""
        point_aggs = {
            "any_flags": "bit_or(flags)",
            "fewest_flags": "min(bit_count(flags))",
        }
        box_aggs = {
            "any_flags": "bit_or(any_flags)",
            "fewest_flags": "min(fewest_flags)",
        }
        for name in self.numbers:
            point_aggs |= {f"min_{name}": f"min({name})", f"max_{name}": f"max({name})"}
            box_aggs |= {
                f"min_{name}": f"min(min_{name})",
                f"max_{name}": f"max(max_{name})",
            }
        levels = [
            scratch_table(
                self.corpus.groupBy(*named_columns(box="block")).agg(
                    *named_columns(**point_aggs)
                )
            )
        ]
        while fan_out ** len(levels) < self.count:
            parents = levels[-1].groupBy(*named_columns(box=f"box div {fan_out}"))
            levels.append(scratch_table(parents.agg(*named_columns(**box_aggs))))
        return levels

    def within_reach(
        self, queries: DataFrame, levels: list[DataFrame], fan_out: int
    ) -> DataFrame:
        """Return one row per query and `block` that may hold a point within the query's `reach`."""
        gaps = [
            f"greatest(min_{name} - {name}, {name} - max_{name}, 0D)"
            for name in self.numbers
        ]
        min_hamming = (
            "bit_count(flags) + fewest_flags - 2 * bit_count(flags & any_flags)"
        )
        terms = [*(f"pow({gap}, 2)" for gap in gaps), f"greatest({min_hamming}, 0)"]
        routed_queries = queries.withColumn(
            "block", expr(f"home div {fan_out ** len(levels)}")
        )
        for height, boxes in reversed(list(enumerate(levels))):
            children = boxes.select("*", *named_columns(block=f"box div {fan_out}"))
            is_home = f"box = home div {fan_out**height}"
            candidates = balanced_join(
                routed_queries, children, ["block"], row_id="lead_id"
            )
            candidates = candidates.withColumn("least_squared", lit(0.0))
            for start in range(0, len(terms), _TERMS_PER_CHUNK):
                partial_sum = " + ".join(
                    ["least_squared", *terms[start : start + _TERMS_PER_CHUNK]]
                )
                candidates = candidates.withColumn(
                    "least_squared", expr(evaluate_once(partial_sum))
                )
                candidates = candidates.filter(f"{is_home} OR least_squared < reach")
            routed_queries = candidates.withColumn("block", col("box")).select(
                *queries.columns
            )
        return routed_queries


def _top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: str, count: int, rank_column: str
) -> DataFrame:
    """Return each group's top `count` rows, ranked. Spark applies the limit before the shuffle."""
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY {order}) AS {rank_column}"
    return rows.selectExpr("*", rank_sql).filter(f"{rank_column} <= {count}")


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    numbers: Sequence[str],
    k: int,
    block_rows: int = BLOCK_ROWS,
    fan_out: int = BOXES_PER_PARENT,
) -> DataFrame:
    """Find each query's k nearest corpus points by Euclidean distance, or all if there are fewer.

    `numbers` lists the double-valued coordinate columns. The result has the query's `lead_id`, a
    1-based `neighbour_no`, `neighbour_id`, `neighbour_label` and `distance`.
    """
    # A query can match at most k duplicates of a point, so drop the rest before indexing.
    pruned_corpus = _top_n_per_group(
        corpus, ["flags", *numbers], "xxhash64(lead_id), lead_id", k, "copy_no"
    )
    index = _BlockIndex(queries, pruned_corpus, numbers, max(block_rows, k))
    queries = index.queries
    candidate_kernel = partial(_find_candidates, numbers=numbers, k=k)
    if index.count == 1:
        candidates = index.search(queries, candidate_kernel, _CANDIDATE_SCHEMA)
    else:
        radius_kernel = partial(_bound_search_radius, numbers=numbers, k=k)
        bounded_queries = checkpoint(
            index.search(queries, radius_kernel, queries.schema)
        )
        route = partial(
            index.within_reach, levels=index.box_levels(fan_out), fan_out=fan_out
        )
        candidates = index.search(
            bounded_queries, candidate_kernel, _CANDIDATE_SCHEMA, route
        )
    sorted_candidates = candidates.repartition("lead_id").sortWithinPartitions(
        "lead_id"
    )
    return sorted_candidates.mapInArrow(
        lambda batches: _merged(batches, k), _NEIGHBOUR_SCHEMA
    )


def find_neighbours_excluding_self(
    points: DataFrame, numbers: Sequence[str], k: int
) -> DataFrame:
    """Find each point's k nearest other points. Duplicates with a different ID count as neighbours."""
    neighbours = find_nearest_neighbours(points, points, numbers, k + 1)
    other_neighbours = neighbours.filter("neighbour_id != lead_id").withColumnRenamed(
        "neighbour_no", "found_no"
    )
    return _top_n_per_group(
        other_neighbours, ["lead_id"], "found_no", k, "neighbour_no"
    ).select("lead_id", "neighbour_no", "neighbour_id", "distance")
