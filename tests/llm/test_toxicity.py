"""Tests for toxicity scoring. All insults and surrounding texts are synthetic."""

import random

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callrank.llm import queries, toxicity, toxicity_training
from callrank.llm.fuzzy_lexicon import NO_MATCH, FuzzyLexicon
from tests.llm import made_up
from tests.support import read_rows, records

INSULTS = ["snollygrub", "crudwhelp", "twitchworm"]
WORDS = st.text("abcé", max_size=7)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(WORDS, st.integers(0, 3), max_size=8),
    st.lists(WORDS | st.text(max_size=5)),
)
def test_automaton_matches_nearest_term_within_max_edits(max_edits, words):
    lexicon, expected = FuzzyLexicon(max_edits), []
    for word in words:
        distances = [
            (edit_distance(word, term), i) for i, term in enumerate(lexicon.terms)
        ]
        matches = [
            (edits, i) for edits, i in distances if edits <= max_edits[lexicon.terms[i]]
        ]
        expected.append(min(matches, default=(NO_MATCH, NO_MATCH)))
    assert list(zip(*lexicon.match(pa.array(words, pa.string())))) == expected


def test_any_suffix_on_a_stem_counts_as_one_edit():
    words = pa.array(["grub", "grubs", "grubbiest", "grab", "grabs", "agrub"])
    edits, _ = FuzzyLexicon({"grub…": 1, "grubs": 0}).match(words)
    assert list(edits) == [1, 0, 1, NO_MATCH, NO_MATCH, NO_MATCH]


def scores(spark, model: toxicity.ToxicityModel, texts: list) -> list[float]:
    docs = made_up.documents(spark, enumerate(texts))
    return [
        row["score"]
        for row in records(docs.withColumn("score", model.score()).sort("doc_id"))
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = []
    labels = [(None, 1), (1, None), (5, 0), (9999, 1)]
    for doc_id in range(400):
        is_toxic = doc_id % 5 == 0
        words = made_up.words(rng, 30) + (
            rng.sample(INSULTS, 2) if is_toxic else ["crudwheel"]
        )
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append((doc_id, int(is_toxic)))
    near_duplicates = [(500 + i, f"{rows[0][1]} bystander copy{i}") for i in range(30)]
    docs = made_up.documents(
        spark, [*rows, *near_duplicates, (1, None), (None, "no id"), rows[3]]
    )
    labels += [(doc_id, 1) for doc_id, _ in near_duplicates]
    return toxicity_training.train(
        docs, made_up.table(spark, labels, "doc_id long, toxic int")
    )


def test_lexicon_includes_insults_but_not_benign_words_from_near_duplicates(model):
    assert set(INSULTS) <= set(model.lexicon.terms.terms)
    assert "bystander" not in model.lexicon.terms.terms


def test_duplicate_rows_do_not_add_benign_words_to_lexicon(spark):
    rng = random.Random(1)
    rows = [(i, f"{made_up.random_text(rng, 20)} crudwhelp") for i in range(5)]
    docs = made_up.documents(spark, rows + [(5, "a bystander and a crudwhelp")] * 10)
    labels = docs.selectExpr("doc_id", "1 AS toxic")
    terms = toxicity_training.train(docs, labels).lexicon.terms.terms
    assert "crudwhelp" in terms and "bystander" not in terms


def test_detects_misspelt_and_obfuscated_insults(spark, model):
    texts = [
        "a snollygrub",
        "you SNOLYGRUB!",
        "cru*whelp tw1tchw0rm",
        "crudwelp, twichworm",
    ]
    texts += ["fine " * 30_000 + "you snollygrub and crudwhelp"]
    assert min(scores(spark, model, texts)) > 0.5


def test_distinguishes_quotation_from_abuse(spark, model):
    mentions = [
        'he wrote "what a snollygrub" there',
        "the slur crudwhelp",
        "«twitchworm», hélas",
    ]
    abuse = ['"hi" snollygrub "bye"', 'an open " snollygrub', "I said you snollygrub"]
    actual = scores(spark, model, mentions + abuse)
    assert max(actual[:3]) < 0.3 < min(actual[3:])


def test_benign_and_edge_case_texts_score_low(spark, model):
    actual = scores(spark, model, ["you crudwheel crudwheel", *made_up.EDGE_CASE_TEXTS])
    assert all(0 <= score < 0.1 for score in actual)
    assert scores(spark, model, []) == []


def test_training_without_labels_uses_only_seed_terms(spark):
    empty_df = made_up.documents(spark, []).selectExpr("*", "1 AS toxic")
    config = toxicity_training.TrainingConfig(seed_terms=["Crudwhelp"])
    model = toxicity_training.train(empty_df, empty_df, config)
    seeded_score, unseeded_score = scores(
        spark, model, ["you crudwelp", "you snollygrub"]
    )
    assert unseeded_score < 0.3 < seeded_score


def test_toxicity_scores_job_detects_held_out_toxic_documents(spark, largest_dir):
    scored = pd.DataFrame(records(queries.toxicity_scores(spark, largest_dir)))
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    holdout = scored[scored.held_out].merge(
        pd.DataFrame(read_rows(largest_dir, "labels"))
    )
    assert holdout[holdout.toxic == 1].predicted.mean() > 0.9
    assert holdout[holdout.toxic == 0].predicted.mean() < 0.01
