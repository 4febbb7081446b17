"""Tests for k-means tree and impact search, checked against brute-force inner products."""

import math

import numpy as np
import pytest

from callrank.llm import impact_search, kmeans_tree, queries
from tests.llm import made_up
from tests.support import as_if_large, read_rows, records

INVALID_VECTOR_ROWS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [-math.inf]),
    (None, [9.0]),
]


def brute_force_search(rows, query_rows, k: int) -> list[tuple]:
    hits = []
    for query_id in sorted({query_id for query_id, _ in query_rows}):
        scores = {}
        for query in (vector for row_id, vector in query_rows if row_id == query_id):
            for vec_id, vector in rows:
                score = sum(a * b for a, b in zip(query, vector))
                scores[vec_id] = max(score, scores.get(vec_id, score))
        ranked = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        hits += [(query_id, rank, i, scores[i]) for rank, i in enumerate(ranked[:k], 1)]
    return hits


def collect_hits(df) -> list[tuple]:
    return sorted(tuple(row.values()) for row in records(df))


def make_vector_tables(spark, rows, query_rows, element_type: str):
    return (
        made_up.table(spark, rows, f"vec_id long, embedding array<{element_type}>"),
        made_up.table(
            spark, query_rows, f"query_id long, embedding array<{element_type}>"
        ),
    )


def make_tied_rows(max_abs: int) -> list[tuple]:
    """Generate integer vectors where a third are duplicates, two are short and two reuse an ID."""
    vectors = np.random.default_rng(0).integers(-max_abs, max_abs + 1, (400, 12))
    vectors[::3] = vectors[0]
    return [
        *enumerate(vectors.tolist()),
        (400, [3]),
        (401, [-1, 2]),
        (7, [max_abs] * 12),
        (8, [1]),
    ]


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    pairs = [
        {(query_id, vec_id) for query_id, _, vec_id, _ in hits}
        for hits in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(expected)


def test_probing_all_leaves_is_exact_across_shards_and_query_batches(spark):
    rows = [(i, list(map(float, vector))) for i, vector in make_tied_rows(3)]
    zero_rows = [(904, [0.0] * 12), (905, [])]
    vectors_df, queries_df = make_vector_tables(
        spark,
        rows + INVALID_VECTOR_ROWS + zero_rows,
        rows[::7] + INVALID_VECTOR_ROWS + zero_rows,
        "double",
    )
    with as_if_large(spark):
        index = kmeans_tree.build_index(
            vectors_df, sample_size=200, branching=3, leaf_size=8
        )
        hits_df = kmeans_tree.search(
            index, queries_df, 5, 10_000, rows_per_shard=50, queries_per_task=20
        )
        assert collect_hits(hits_df) == brute_force_search(rows, rows[::7], 5)
    assert index.sizes.sum() == len(rows) and index.sizes.max() > 100


def test_calibration_reaches_target_recall_with_few_leaves_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.3, (3000, 16)
    )
    rows = list(enumerate((points * rng.uniform(0.5, 2, (3000, 1))).tolist()))
    vectors_df, queries_df = make_vector_tables(spark, rows, rows[::30], "double")
    index = kmeans_tree.build_index(
        vectors_df, sample_size=2000, branching=6, leaf_size=16
    )
    leaves_50, leaves_95 = (
        kmeans_tree.calibrate(index, queries_df, 10, r, probes=50) for r in (0.5, 0.95)
    )
    assert leaves_50 < leaves_95 < np.count_nonzero(index.sizes) / 4
    actual = collect_hits(kmeans_tree.search(index, queries_df, 10, leaves_95))
    assert recall(actual, brute_force_search(rows, rows[::30], 10)) >= 0.95
    assert kmeans_tree.search(index, queries_df, 60, leaves=1).count() == 60 * 100


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_with_fewer_than_k_rows(spark, count):
    rows = [(i, [i + 1, -2]) for i in range(count)]
    vectors_df, queries_df = make_vector_tables(spark, rows, rows, "int")
    expected = brute_force_search(rows, rows, 5)
    assert (
        collect_hits(kmeans_tree.nearest_neighbours(vectors_df, queries_df, 5))
        == expected
    )
    assert (
        collect_hits(
            impact_search.search(impact_search.build_index(vectors_df), queries_df, 5)
        )
        == expected
    )


@pytest.mark.parametrize(("largest", "levels"), [(2, 255), (150, 255), (100_000, 7)])
def test_impact_search_is_exact_at_any_quantisation(spark, largest, levels):
    rows = [*make_tied_rows(largest), (402, [0] * 12), (403, [])]
    query_rows = rows[::7] + rows[-4:]
    invalid_rows = [(900, None), (901, [1, None]), (None, [9])]
    vectors_df, queries_df = make_vector_tables(
        spark, rows + invalid_rows, query_rows + invalid_rows, "long"
    )
    index = impact_search.build_index(vectors_df, levels, rows_per_shard=150)
    hits_df = impact_search.search(index, queries_df, 5, queries_per_task=25)
    assert collect_hits(hits_df) == brute_force_search(rows, query_rows, 5)


def test_skewed_ids_do_not_overfill_shards_or_drop_hits(spark):
    matrix = np.random.default_rng(3).integers(1, 100, (400, 4)).tolist()
    rows = [(min(i, 200), vector) for i, vector in enumerate(matrix)] + [
        (0, matrix[0])
    ] * 200
    vectors_df, queries_df = make_vector_tables(spark, rows, rows[::20], "long")
    expected = brute_force_search(rows, rows[::20], 5)

    index = impact_search.build_index(vectors_df, rows_per_shard=60)
    assert max(len(row.ids) // 8 for row in index.table.collect()) <= 60
    assert (
        collect_hits(impact_search.search(index, queries_df, 5, queries_per_task=8))
        == expected
    )

    tree_index = kmeans_tree.build_index(vectors_df, branching=3, leaf_size=4)
    assert tree_index.sizes.sum() == 400
    assert (
        collect_hits(kmeans_tree.search(tree_index, queries_df, 5, 10_000, 60, 8))
        == expected
    )


def test_score_bounds_prune_most_rows_and_overflow_raises(spark):
    matrix = np.random.default_rng(2).integers(-99, 100, (2000, 16))
    vectors_df, _ = make_vector_tables(spark, enumerate(matrix.tolist()), [], "long")
    shard = impact_search.Shard(
        impact_search.build_index(vectors_df).table.first().asDict()
    )
    candidates = shard.possible_members(0, matrix[0], 5)
    assert 5 <= len(candidates) <= 2000 / 16
    with pytest.raises(OverflowError):
        shard.possible_members(0, np.full(16, 1 << 45), 5)


def test_search_jobs_agree_with_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(sample_dir, "embeddings")
    ]
    expected = brute_force_search(rows, [row for row in rows if row[0] % 20 == 0], 20)
    actual = collect_hits(queries.tree_neighbours(spark, sample_dir))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    vectors = dict(rows)
    assert [hit[3] for hit in actual] == pytest.approx(
        [
            np.dot(vectors[query_id], vectors[vec_id])
            for query_id, _, vec_id, _ in actual
        ],
        abs=1e-12,
    )

    rows = [(i, [math.floor(256 * x) for x in vector]) for i, vector in rows]
    expected = brute_force_search(rows, [row for row in rows if row[0] % 50 == 0], 5)
    assert collect_hits(queries.exact_top_scores(spark, sample_dir)) == expected
