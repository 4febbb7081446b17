"""Tests for the class-based language model against a per-token reference implementation."""

import math
import random
import re
import string
import zlib
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from callrank.llm import queries
from callrank.llm.language_model import score_documents
from callrank.llm.word_classes import (
    RARE_CLASS,
    ClusteringConfig,
    cluster_words,
    run_exchange_clustering,
)
from callrank.llm.word_graph import kept_in_place
from tests.llm import made_up
from tests.support import as_if_large, read_rows, records

SETTINGS = ClusteringConfig(classes=5, anchors=12, min_anchor_count=2, smoothing=0.5)
WORDS_BY_CLASS = [
    [f"{stem}{i}" for i in range(n)]
    for stem, n in (("the", 3), ("cat", 30), ("ran", 5))
]
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokens(text: str | None) -> list[str]:
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        ),
        "",
    ]


def random_grammatical_text(rng: random.Random) -> str:
    return " ".join(
        rng.choice(words) for _ in range(rng.randint(1, 9)) for words in WORDS_BY_CLASS
    )


def expected_unigram_row(text: str | None, counts: Counter) -> dict:
    total = counts.total() + 0.5 * (len(counts) + 1)
    doc_tokens = tokens(text)
    return {
        "n_tokens": len(doc_tokens),
        "n_known": sum(token in counts for token in doc_tokens),
        "train_tokens": counts.total(),
        "base_score": pytest.approx(
            sum(math.log10((counts[t] + 0.5) / total) for t in doc_tokens)
        ),
    }


def test_exchange_clustering_reaches_local_optimum():
    rng = np.random.default_rng(0)
    word_ids = rng.zipf(1.4, 3000) % 14
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (np.roll(word_ids, 1), word_ids), 1)

    def log_likelihood(assignments) -> float:
        classes = assignments[word_ids]
        pairs = Counter(zip(np.roll(classes, 1), classes))
        sizes = Counter(classes)
        return sum(n * math.log(n / sizes[a] / sizes[b]) for (a, b), n in pairs.items())

    assignments = run_exchange_clustering(bigrams, 5)
    assert list(assignments[:2]) == [0, 1] and assignments[2:].min() >= 2
    for word, target_class in product(range(2, 14), range(2, 5)):
        reassigned = np.where(np.arange(14) == word, target_class, assignments)
        assert log_likelihood(reassigned) <= log_likelihood(assignments) + 1e-6


def test_similar_words_share_a_class_including_non_anchors(spark):
    rng = random.Random(0)
    noise = [" ".join(str(rng.random()) for _ in range(1000)) for _ in range(10)]
    docs = made_up.documents(
        spark, enumerate([*noise, *(random_grammatical_text(rng) for _ in range(300))])
    )
    classes = {
        row.word: row.word_class for row in cluster_words(docs, SETTINGS).collect()
    }
    assert sorted(
        tuple({classes[word] for word in words}) for words in WORDS_BY_CLASS
    ) == [(2,), (3,), (4,)]


def test_words_without_adjacent_anchors_are_clustered_by_neighbours(spark):
    rng = random.Random(0)
    stems = ("the", "cat", "ran")
    common = [
        " ".join(f"{stem}{rng.randrange(4)}" for stem in stems * 9) for _ in range(300)
    ]
    noise = [" ".join(str(rng.random()) for _ in range(1000)) for _ in range(10)]
    # Words ending in x are adjacent to anchors; words ending in y only occur between x words.
    outer = "the0 catx ran0 thex cat0 ranx the0 cat0 ran0"
    inner = "the0 catx rany thex caty ranx they catx ran0"
    docs = made_up.documents(
        spark, enumerate([*common, *noise, *[outer] * 200, *[inner] * 10])
    )
    with as_if_large(spark):
        classes = {
            row.word: row.word_class for row in cluster_words(docs, SETTINGS).collect()
        }
    actual = [tuple({classes[stem + suffix] for suffix in "0xy"}) for stem in stems]
    assert sorted(actual) == [(2,), (3,), (4,)]


@pytest.mark.parametrize("frequent_words", [4, 1000])
def test_scores_match_reference(spark, frequent_words):
    rng = random.Random(1)
    texts = [
        f"{random_grammatical_text(rng)} {made_up.random_text(rng, 2)}"
        for _ in range(120)
    ]
    texts += [None, "", "THE0\x0bcat1 x É", "word " * 30_000] * 3
    rows = [*enumerate(texts), (1, texts[1]), (None, "the1")]
    docs = made_up.documents(spark, rows)
    held_out = expr("doc_id % 3 = 0")
    with as_if_large(spark):
        actual = records(score_documents(docs, held_out, SETTINGS, frequent_words))

    train_docs = [tokens(text) for doc_id, text in rows if doc_id is None or doc_id % 3]
    counts = Counter(token for doc in train_docs for token in doc)
    vocabulary = cluster_words(
        docs.filter("doc_id IS NULL OR doc_id % 3 > 0"), SETTINGS
    ).collect()
    assert {row.word: row.n for row in vocabulary} == counts
    classes = {row.word: row.word_class for row in vocabulary}
    pairs = Counter(
        p for doc in train_docs for p in pairwise(map(classes.get, ["", *doc]))
    )
    sizes = Counter()
    masses = Counter({RARE_CLASS: 0.5})
    for word, count in counts.items():
        sizes[classes[word]] += count
        masses[classes[word]] += count + 0.5

    def probability(prev_word: str, word: str) -> float:
        a = classes.get(prev_word, RARE_CLASS)
        b = classes.get(word, RARE_CLASS)
        prior = (sizes[b] + 1 / 5) / (counts.total() + 1)
        return (
            (pairs[a, b] + 2.5 * prior)
            / (sizes[a] + 2.5)
            * (counts[word] + 0.5)
            / masses[b]
        )

    assert sum(
        probability("cat1", word) for word in [*counts, "unknown"]
    ) == pytest.approx(1)
    assert len(actual) == len(rows)
    for row in actual:
        text = dict(rows)[row["doc_id"]]
        score = sum(
            math.log10(probability(*pair)) for pair in pairwise(["", *tokens(text)])
        )
        assert row == row | expected_unigram_row(text, counts) | {
            "score": pytest.approx(score)
        }


def test_kept_in_place_removes_shuffle_files_on_exit(spark):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            file for path in local_dirs for file in Path(path).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    shuffled_df = (
        spark.range(100).repartition(2, "id").selectExpr("id", "rand(0) AS draw")
    )
    with kept_in_place(shuffled_df.repartition(3, "draw")) as table:
        assert len(table.select("id").collect()) == 100
        new_files = list_shuffle_files() - existing_files
    assert new_files and not new_files & list_shuffle_files()


def test_distinguishes_long_words_with_common_prefix(spark):
    docs = made_up.documents(
        spark, [(0, "a" * 3000), (1, "A" * 3000), (2, "a" * 3000 + "b")]
    )
    actual = score_documents(docs, expr("doc_id > 0")).select("doc_id", "n_known")
    assert sorted(actual.collect()) == [(0, 2), (1, 2), (2, 1)]


def test_handles_empty_training_set_and_empty_input(spark):
    docs = made_up.documents(spark, [(0, "two words")])
    (row,) = records(score_documents(docs, lit(True)))
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (
        0,
        0,
        pytest.approx(0),
    )
    assert math.isfinite(row["score"])
    assert score_documents(docs.limit(0), lit(False)).count() == 0


def test_job_outperforms_unigram_baseline_on_holdout(spark, larger_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(larger_dir, "documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    counts = Counter(
        t for doc_id in texts.keys() - held_out for t in tokens(texts[doc_id])
    )
    actual = records(queries.class_model_scores(spark, larger_dir))
    assert {row["doc_id"] for row in actual if row["held_out"]} == held_out
    assert all(
        row == row | expected_unigram_row(texts[row["doc_id"]], counts)
        for row in actual
    )
    gains = [
        (r["score"] - r["base_score"]) / r["n_tokens"] for r in actual if r["held_out"]
    ]
    assert len(actual) == len(texts) and np.median(gains) > 0.1
