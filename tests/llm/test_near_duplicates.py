"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from callrank.frames import scratch_space, create_local_table
from callrank.llm import near_duplicates, queries
from callrank.llm.components import find_connected_components
from callrank.llm.minhash import Shingles, prefix_shift
from callrank.llm.near_duplicates import SimilarityConfig
from tests.llm import made_up
from tests.support import as_if_large, read_rows, records


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def expected_similar_pairs(
    rows: list[tuple], threshold: float = 0.8
) -> dict[tuple[int, int], float]:
    sets = [shingles(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    similarities = {
        (i, j): len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for i, j in pairs
    }
    return {pair: value for pair, value in similarities.items() if value >= threshold}


def classes(rows: list[tuple]) -> list[tuple]:
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j in expected_similar_pairs(rows):
        degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
        for member in (merged := clusters[i] | clusters[j]):
            clusters[member] = merged
    labels = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return sorted(
        ((row[0], label, n) for row, label, n in zip(rows, labels, degrees)), key=str
    )


def replace_random_words(rng: random.Random, words: list[str], count: int) -> list[str]:
    indices = rng.sample(range(len(words)), count)
    return [
        f"other{rng.random()}" if i in indices else word for i, word in enumerate(words)
    ]


@pytest.fixture(scope="module")
def rows():
    """Build many near and exact duplicates, a long similarity chain, boilerplate and edge cases."""
    rng = random.Random(0)
    base, chain, boilerplate = (made_up.words(rng, count) for count in (120, 400, 40))
    texts = [
        " ".join(replace_random_words(rng, base, rng.randint(0, 3))) for _ in range(110)
    ]
    texts += [made_up.random_text(rng, 30)] * 60
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [" ".join(boilerplate + made_up.words(rng, 15)) for _ in range(40)]
    # The first two are exactly at the threshold: they share four of five shingles.
    texts += [
        "a b c d e f g h",
        "A  b c d\ne f g h i",
        "two words",
        "Two words",
        "two others",
    ]
    texts += made_up.EDGE_CASE_TEXTS
    rng.shuffle(texts)
    id_cases = [
        (0, texts[0]),
        (1, "same id, other text"),
        (None, texts[2]),
        (None, "no id at all"),
    ]
    return [
        *enumerate(texts),
        *id_cases,
        (900, "delivered twice"),
        (900, "delivered twice"),
    ]


@pytest.mark.parametrize("block_shingles", [4000, 1 << 18])
def test_clusters_and_degrees_match_brute_force(spark, rows, block_shingles):
    docs = made_up.documents(spark, rows)
    config = SimilarityConfig(block_shingles=block_shingles)
    with as_if_large(spark):
        actual = records(near_duplicates.similarity_classes(docs, config))
    assert sorted((tuple(row.values()) for row in actual), key=str) == classes(rows)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_finds_similar_pairs_among_distinct_texts(spark, rows, threshold):
    rows = rows[:-6]
    distinct = sorted(
        {shingles(text): (i, text) for i, text in reversed(rows)}.values()
    )
    ids = [doc_id for doc_id, _ in distinct]
    expected = {
        (ids[i], ids[j], value)
        for (i, j), value in expected_similar_pairs(distinct, threshold).items()
    }
    actual = near_duplicates.similar_pairs(
        made_up.documents(spark, rows), SimilarityConfig(threshold)
    )
    assert sorted(actual.collect()) == sorted(expected)


def test_shortens_prefixes_until_measured_recall_meets_target(spark, monkeypatch):
    rng = random.Random(1)
    bases = [made_up.words(rng, 24) for _ in range(60)]
    rows = list(
        enumerate(" ".join(words) for base in bases for words in (base, base[:16]))
    )
    # Overestimate recall so the search starts with prefixes that would miss half of the pairs.
    monkeypatch.setattr(SimilarityConfig, "expected_recall", lambda *_: 1.0)
    actual = near_duplicates.similar_pairs(
        made_up.documents(spark, rows), SimilarityConfig(0.6)
    )
    assert actual.count() == 60


@pytest.mark.parametrize("block_nodes", [8, 1024])
def test_deduplication_keeps_one_row_per_cluster_and_all_columns(
    spark, rows, block_nodes
):
    docs = made_up.documents(spark, rows)
    deduped = near_duplicates.drop_near_duplicates(
        docs, SimilarityConfig(block_nodes=block_nodes)
    )
    assert deduped.columns == docs.columns
    actual = [(row["doc_id"], row["text"]) for row in records(deduped)]
    assert set(actual) <= set(rows) and not expected_similar_pairs(actual)
    assert {doc_id for doc_id, _ in actual} == {label for _, label, _ in classes(rows)}
    assert {(1, "same id, other text"), (900, "delivered twice")} <= set(actual)


def test_handles_empty_input(spark):
    assert near_duplicates.similarity_classes(made_up.documents(spark, [])).count() == 0


def test_prefix_collisions_match_binomial_mean_and_variance():
    rng = random.Random(2)
    bases = [made_up.words(rng, 104) for _ in range(1500)]
    texts = pa.array([" ".join(words) for base in bases for words in (base, base[:84])])
    prefixes = Shingles.of(texts, 5).paths(32) >> prefix_shift(6)
    matches = (prefixes[::2] == prefixes[1::2]).sum(axis=1)
    match_prob = 0.8**6
    assert matches.mean() == pytest.approx(32 * match_prob, rel=0.03)
    assert np.var(matches) == pytest.approx(
        32 * match_prob * (1 - match_prob), rel=0.15
    )


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((500, i) for i in range(100, 140)), (700, 700)]
    with scratch_space(spark) as store:
        roots = dict(
            find_connected_components(
                create_local_table(spark, edges, "a long, b long"), store
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 140), 500], 100
    )


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="target recall"):
        SimilarityConfig(threshold=0.2, trees=4)


def test_job_matches_brute_force(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    actual = queries.near_duplicate_classes(spark, sample_dir).collect()
    assert sorted(map(tuple, actual), key=str) == classes(rows)
