"""Shared vector search utilities: vector filtering, work partitioning and top-k ranking."""

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from callrank.llm import ragged
from callrank.llm.chunks import arrow_schema
from callrank.llm.shards import repartition_by_shard
from callrank.session import parallelism


def filter_finite_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Select the id and `embedding` where both are non-null and every component is finite."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return df.filter(f"{id_column} IS NOT NULL AND {is_finite}").select(
        id_column, "embedding"
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype=np.float64
) -> np.ndarray:
    """Convert vectors to matrix rows, truncating or zero-padding each to `width`."""
    vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width), dtype)
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def top_k_hits(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top k distinct ids, ranked by maximum score and then by ascending id."""
    order = np.lexsort((-scores, ids, queries))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(queries[order]) != 0) | (np.diff(ids[order]) != 0)
    order = order[is_first]
    order = order[np.lexsort((-scores[order], queries[order]))]
    run_offsets = ragged.find_run_offsets(queries[order])
    order = order[
        ragged.concat_ranges(run_offsets[:-1], np.minimum(np.diff(run_offsets), k))
    ]
    return queries[order], ids[order], scores[order]


def count_query_buckets(
    queries: DataFrame, num_shards: int, queries_per_task: int
) -> int:
    """Return the number of query buckets needed to bound task size and use every core."""
    min_buckets = parallelism(queries.sparkSession) // num_shards
    return max(1, min_buckets, math.ceil(queries.count() / queries_per_task))


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], Mapping],
    num_shards: int,
    num_buckets: int,
    k: int,
    score_type: str,
) -> DataFrame:
    """Search each `shard` of the index with the queries routed to it, and rank each query's hits.

    Each task processes one shard and one bucket of its queries, which should be distinct. Queries
    may share an id without skewing the buckets. `search` returns at most k hits per query.
    """
    ddl = f"query_id long, vec_id long, score {score_type}"
    schema = arrow_schema(ddl)

    def search_block(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        if not (len(index_rows) and len(query_rows)):
            return schema.empty_table()
        return pa.table(search(index_rows, query_rows), schema)

    def group_by_block(df: DataFrame, bucket_expr: str) -> GroupedData:
        bucketed = df.withColumn("lane", expr(bucket_expr))
        with_block = bucketed.withColumn(
            "block", expr(f"bigint(shard) * {num_buckets} + lane")
        )
        return repartition_by_shard(
            with_block, "block", num_shards * num_buckets
        ).groupBy("task", "block")

    hits = (
        group_by_block(index, f"explode(sequence(0, {num_buckets - 1}))")
        .cogroup(
            group_by_block(
                queries, f"pmod(xxhash64(query_id, embedding), {num_buckets})"
            )
        )
        .applyInArrow(search_block, ddl)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        hits.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )
