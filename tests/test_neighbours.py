"""Tests for nearest-neighbour search against brute-force pairwise distances."""

import numpy as np
import pandas as pd
import pytest

from callrank.frames import create_local_table
from callrank.learning import similarity
from callrank.learning.preparation import Encoding
from callrank.learning.similarity import to_search_points
from callrank.learning.training_set import TrainingSet
from callrank.operators.neighbours import BLOCK_ROWS, find_nearest_neighbours
from callrank.sources.contacts import read_clean_train, read_valid_holdout
from tests.design import Design
from tests.support import as_if_large, records


def compute_pairwise_distances(queries: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(corpus - query, axis=1) for query in queries])


@pytest.fixture(scope="module", params=["usual_blocks", "tiny_blocks"])
def case(request, odd_dir, sample_dir):
    """Return a data directory and a block size.

    Tiny blocks simulate a large table, where each query has many candidate blocks.
    """
    return (odd_dir, BLOCK_ROWS) if request.param == "usual_blocks" else (sample_dir, 6)


@pytest.fixture(scope="module")
def design(case):
    return Design.of_clean_rows(case[0])


def test_multilevel_block_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    coords = rng.normal(size=(900, 2)) * [1, 4]
    bits = rng.integers(0, 2, size=(900, 5))
    # Make a third of the points duplicates and one an extreme outlier.
    coords[::3], bits[::3], coords[1] = coords[0], bits[0], [1e6, -1e6]
    rows = [
        (
            i,
            0,
            *map(float, coords[i]),
            int(bits[i] @ (1 << np.arange(5))),
            float(coords[i, 1]),
        )
        for i in range(900)
    ]
    points_df = create_local_table(
        spark,
        rows,
        "lead_id bigint, label int, a double, b double, flags bigint, locality double",
    )
    with as_if_large(spark):
        actual = find_nearest_neighbours(
            points_df, points_df.where("lead_id < 700"), ["a", "b"], 7, 16, fan_out=4
        )
        actual = pd.DataFrame(records(actual.orderBy("lead_id", "neighbour_no")))

    vectors = np.hstack([coords, bits])
    expected = compute_pairwise_distances(vectors, vectors[:700])
    np.testing.assert_allclose(
        actual.distance, np.sort(expected)[:, :7].ravel(), atol=1e-12
    )
    np.testing.assert_allclose(
        actual.distance, expected[actual.lead_id, actual.neighbour_id], atol=1e-12
    )
    assert not actual.duplicated(["lead_id", "neighbour_id"]).any()


@pytest.mark.parametrize(
    ("encoding", "k"), [(Encoding.STANDARDISED, 51), (Encoding.ONE_HOT, 5)]
)
def test_search_matches_brute_force_on_large_table(spark, largest_dir, encoding, k):
    training = TrainingSet.of(read_clean_train(spark, largest_dir))
    leads_df = read_valid_holdout(spark, largest_dir).where("lead_id % 20 = 0")
    queries_df, corpus_df = (
        to_search_points(df, training.preparation, encoding)
        for df in (leads_df, training.rows)
    )
    numeric_cols = training.preparation.features.numeric
    # A third of the default block size yields more than 60 blocks.
    actual = find_nearest_neighbours(
        queries_df, corpus_df, numeric_cols, k, BLOCK_ROWS // 3
    ).toPandas()

    def collect_vectors(points_df) -> np.ndarray:
        points_pdf = points_df.drop("locality").toPandas().sort_values("lead_id")
        bits = points_pdf["flags"].to_numpy()[:, None] >> np.arange(64) & 1
        return np.hstack([points_pdf[list(numeric_cols)].to_numpy(), bits])

    corpus_vectors = collect_vectors(corpus_df)
    squared_norms = np.square(corpus_vectors).sum(axis=1)
    expected = []
    for query in collect_vectors(queries_df):
        nearest_indices = np.argpartition(
            squared_norms - 2 * (corpus_vectors @ query), k
        )[:k]
        expected.extend(
            np.sort(np.linalg.norm(corpus_vectors[nearest_indices] - query, axis=1))
        )
    actual = actual.sort_values(["lead_id", "neighbour_no"])
    np.testing.assert_allclose(actual.distance, expected, atol=1e-9)
