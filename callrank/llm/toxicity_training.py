"""Train a toxicity lexicon, its per-term edit distances and its weights on labelled documents.

All steps run on a bounded sample, which also bounds the data that is broadcast or collected.
"""

import itertools
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    length,
    monotonically_increasing_id,
    xxhash64,
)

from callrank.frames import Store, scratch_space
from callrank.functions.sql import named_columns, struct
from callrank.llm.chunks import chunked_udf, iter_chunks, map_batches, normalise_text
from callrank.llm.fuzzy_lexicon import SUFFIX_WILDCARD, FuzzyLexicon
from callrank.llm.minhash import Shingles
from callrank.llm.row_keys import row_key
from callrank.llm.toxicity import (
    FEATURES,
    Lexicon,
    TokenizedTexts,
    ToxicityModel,
    predict_probabilities,
    deobfuscate,
)

# Prior weight of each feature. Training regularises towards these values, so the model still
# distinguishes misspellings and quotations when the labelled texts contain none.
_PRIOR_WEIGHTS = {
    "bias": -4,
    "used": 4,
    "misspelt": 3,
    "quoted": 0,
    "addressed": 2,
    "density": 4,
}
_PRIOR_PRECISION = 1.0
_NEWTON_STEPS = 200

_MAX_WORD_LENGTH = 40
# Allow one edit per this many characters of a term, up to a maximum of two.
_CHARS_PER_EDIT = 4
_MAX_EDIT_DISTANCE = 2
# A stem (shared prefix) is also a term if it occurs in at least `_STEM_GAIN` times as many toxic
# texts as any single term with that stem.
_STEM_CHARS = 5
_STEM_GAIN = 1.25
# Number of MinHash trees. Texts are near-duplicates if they share a full path in any tree.
_TREES = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for training the toxicity model.

    Attributes:
        sample_size: Maximum number of labelled documents to train on.
        max_terms: Maximum number of terms to learn, ranked by toxic document count.
        min_documents: Minimum number of toxic documents per term. Near-duplicates count once.
        min_precision: Minimum fraction of the documents containing a term that must be toxic.
        max_confusion: Maximum expected false matches on unseen harmless words, per toxic document
            containing the term. Above this rate, the term's allowed edit distance is reduced.
        max_harmless_words: Maximum size of the allowlist of harmless words that fuzzy-match a term.
        window: Number of context words on each side of a match.
        seed_terms: Terms that are always in the lexicon, regardless of the labels.
    """

    sample_size: int = 50_000
    max_terms: int = 5_000
    min_documents: int = 3
    min_precision: float = 0.85
    max_confusion: float = 0.05
    max_harmless_words: int = 200_000
    window: int = 8
    seed_terms: Collection[str] = ()


def _draw_sample(
    docs: DataFrame, labels: DataFrame, size: int, store: Store
) -> DataFrame:
    """Sample at most `size` labelled texts, even if document ids are duplicated.

    Duplicates and near-duplicates are dropped; otherwise every rare word in them would look toxic.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        *named_columns(toxic="max(toxic) = 1")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(size)
    paths_udf = chunked_udf(
        lambda texts: list(Shingles.of(texts, 5).paths(_TREES)), "array<long>"
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    row_id = monotonically_increasing_id()
    new_columns = {
        "number": row_id,
        "text": normalise_text(),
        "paths": paths_udf(normalise_text()),
    }
    texts = store(texts.select("*", row_key()).withColumns(new_columns))
    row_paths = texts.selectExpr(
        "struct(row_key.*, number) AS row", "explode(paths) AS path"
    )
    first_per_path = row_paths.groupBy("path").agg(F.min("row").alias("row"))
    deduplicated = (
        first_per_path.select("row.*").groupBy("doc_id", "text_hash", "number").count()
    )
    deduplicated = (
        deduplicated.filter(f"count >= {_TREES}").orderBy("text_hash").limit(size)
    )
    sample = texts.join(
        broadcast(store(deduplicated.select("number"))), "number", "left_semi"
    )
    return sample.select(
        "text", "toxic", *named_columns(set_aside="pmod(xxhash64(text), 4) = 0")
    )


def _document_frequencies(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and stems in `texts`, and the document frequency of each."""
    words = TokenizedTexts(texts).words
    prefixes = pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_CHARS)
    stems = words.renamed(pc.binary_join_element_wise(prefixes, SUFFIX_WILDCARD, ""))
    is_full_stem = pc.utf8_length(stems.vocabulary).to_numpy() > _STEM_CHARS
    return (
        pa.concat_arrays([words.vocabulary, stems.vocabulary.filter(is_full_stem)]),
        np.concatenate(
            [words.document_frequencies(), stems.document_frequencies()[is_full_stem]]
        ),
    )


def _count_words(sample: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` texts containing each `word`.

    `in_all` covers the full sample, and `in_most` excludes the holdout set.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for toxic, holdout in itertools.product([False, True], repeat=2):
                in_group = (pc.field("toxic") == toxic) & (
                    pc.field("set_aside") == holdout
                )
                for texts in iter_chunks([batch.filter(in_group)["text"]]):
                    words, n = _document_frequencies(texts)
                    flags = {
                        "toxic": np.full(len(n), toxic),
                        "aside": np.full(len(n), holdout),
                    }
                    yield {"word": words, "n": n, **flags}

    def sum_by_label(expr: str) -> str:
        return struct(
            toxic=f"sum(if(toxic, {expr}, 0))", clean=f"sum(if(toxic, 0, {expr}))"
        )

    return (
        map_batches(
            sample, count_batches, "word string, n long, toxic boolean, aside boolean"
        )
        .filter(length("word") <= _MAX_WORD_LENGTH)
        .groupBy("word")
        .agg(
            *named_columns(
                in_all=sum_by_label("n"), in_most=sum_by_label("if(aside, 0, n)")
            )
        )
    )


def _choose_terms(counts: DataFrame, config: TrainingConfig) -> dict[str, int]:
    """Select the lexicon terms and map each to its toxic document count."""
    meets_precision = f"toxic >= {config.min_precision} * (toxic + clean)"
    candidates = counts.filter(f"toxic >= {config.min_documents} AND {meets_precision}")
    ranked = candidates.orderBy(desc("toxic"), "word").select("word", "toxic")
    terms = dict(ranked.take(config.max_terms))
    for word, support in list(terms.items()):
        stem = word[:_STEM_CHARS] + SUFFIX_WILDCARD
        if stem != word and terms.get(stem, 0) < _STEM_GAIN * support:
            terms.pop(stem, None)
    seeds = deobfuscate(pa.array(list(config.seed_terms), pa.string())).to_pylist()
    return dict.fromkeys(seeds, config.min_documents) | terms


def _learn_lexicon(counts: DataFrame, config: TrainingConfig) -> Lexicon:
    """Select terms and their maximum edit distances from per-word `toxic` and `clean` counts."""
    support = _choose_terms(counts, config)
    max_edits = {
        term: min(len(term) // _CHARS_PER_EDIT, _MAX_EDIT_DISTANCE) for term in support
    }
    permissive_lexicon = FuzzyLexicon(max_edits)

    def match(words: pa.Array) -> dict:
        return dict(zip(("edits", "term"), permissive_lexicon.match(words)))

    clean_words = counts.filter(
        (col("clean") > 0) & ~col("word").endswith(SUFFIX_WILDCARD)
    )
    matches = clean_words.withColumn(
        "match", chunked_udf(match, "edits int, term int")("word")
    )
    matches = matches.select("word", "clean", "match.*").filter("edits > 0")
    harmless = matches.orderBy(desc("clean"), "word").take(config.max_harmless_words)

    # Use harmless words that occur in only one text to estimate the rate of unseen ones.
    singleton_counts = Counter(
        (permissive_lexicon.terms[row.term], row.edits)
        for row in harmless
        if row.clean == 1
    )
    for (term, edits), count in singleton_counts.items():
        if count > config.max_confusion * support[term]:
            max_edits[term] = min(max_edits[term], edits - 1)
    allowlist = pa.array([row.word for row in harmless], pa.string())
    return Lexicon(FuzzyLexicon(max_edits), allowlist, config.window)


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps, regularised towards the prior weights."""
    prior = weights = np.array([_PRIOR_WEIGHTS[name] for name in FEATURES], float)
    for _ in range(_NEWTON_STEPS):
        p = predict_probabilities(features, weights)
        gradient = features.T @ (p - labels) + _PRIOR_PRECISION * (weights - prior)
        hessian = features.T * (p * (1 - p)) @ features + _PRIOR_PRECISION * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.abs(step).sum())
        if np.abs(step).sum() < 1e-9:
            break
    return weights


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic` as 0 or 1).

    A lexicon always fits its own training texts, so the weights are fitted on a 25% holdout set
    using a lexicon learned from the rest. The final lexicon is learned from the full sample.

    Labels with a null in either column or no matching document are ignored. A document with both
    labels is treated as toxic, and duplicate rows count once. Without labels, only the seed terms
    are used. No other columns are read.
    """
    with scratch_space(docs.sparkSession) as store:
        sample = _draw_sample(docs, labels, config.sample_size, store)
        counts = store(_count_words(sample))
        train_lexicon = _learn_lexicon(counts.select("word", "in_most.*"), config)
        features_udf = chunked_udf(
            lambda texts: list(train_lexicon.features(texts)), "array<double>"
        )
        holdout = sample.filter("set_aside").select(
            features_udf("text").alias("features"), "toxic"
        )
        holdout = (
            holdout.orderBy("features", "toxic").limit(config.sample_size).toArrow()
        )
        matrix = (
            pc.list_flatten(holdout["features"]).to_numpy().reshape(-1, len(FEATURES))
        )
        weights = _fit_weights(matrix, holdout["toxic"].to_numpy())
        return ToxicityModel(
            _learn_lexicon(counts.select("word", "in_all.*"), config), weights
        )
