"""Text scoring with a Brown class-based bigram model.

    P(word | previous word) = P(class | previous class) * P(word | class)

Transitions are smoothed towards the class frequencies. Emissions use additive smoothing of 0.5,
including for the single unknown-word token. The vocabulary stays distributed: only its most
frequent words are sent to the tasks. The rest are joined, and are too infrequent to skew the join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    size,
)

from callrank.frames import Store, scratch_space, scratch_table
from callrank.llm import ragged
from callrank.llm.chunks import (
    LARGE_CHUNK_BYTES,
    chunked_udf,
    iter_chunks,
    map_batches,
    normalise_text,
)
from callrank.llm.word_classes import (
    END_CLASS,
    RARE_CLASS,
    ClusteringConfig,
    cluster_words,
    tokenize,
    transition_probabilities,
)

_ADDITIVE_SMOOTHING = 0.5
_PENDING = 255


def _class_sequences(
    docs: DataFrame, vocabulary: DataFrame, frequent_words: int, store: Store
) -> DataFrame:
    """Encode each text as a sequence of word classes.

    Computes `classes` (one byte per token), `n_known` (the number of in-vocabulary tokens) and
    `log_counts` (the sum of log10(n + 0.5), where n is each token's training count).
    """
    frequent = vocabulary.orderBy(desc("n"), "word").limit(frequent_words).toArrow()
    words = frequent["word"].combine_chunks()
    word_classes = np.append(frequent["word_class"], _PENDING).astype(np.uint8)
    log_counts = np.append(np.log10(frequent["n"].to_numpy() + _ADDITIVE_SMOOTHING), 0)

    def encode_frequent_words(texts: pa.Array) -> dict:
        tokens = tokenize(texts)
        word_indices = tokens.positions_in(words)[tokens.codes]
        missing = np.flatnonzero(word_indices < 0)
        pending = tokens.vocabulary.take(tokens.codes[missing])
        return {
            "classes": ragged.pack(word_classes[word_indices], tokens.offsets),
            "log_counts": np.add.reduceat(
                log_counts[word_indices], tokens.offsets[:-1]
            ),
            "pending": pa.ListArray.from_arrays(
                missing.searchsorted(tokens.offsets), pending
            ),
        }

    @arrow_udf("binary")
    def fill_pending_classes(
        sequences: pa.Array, positions: pa.Array, matched: pa.Array
    ) -> pa.Array:
        classes, offsets = ragged.unpack(sequences)
        classes, pending = classes.copy(), np.flatnonzero(classes == _PENDING)
        first_pending = pending.searchsorted(offsets)[positions.value_parent_indices()]
        classes[pending] = RARE_CLASS
        classes[pending[first_pending + positions.flatten().to_numpy()]] = (
            matched.flatten().to_numpy()
        )
        classes[offsets[1:] - 1] = END_CLASS
        return ragged.pack(classes, offsets)

    ddl = "classes binary, log_counts double, pending array<string>"
    encode_udf = chunked_udf(encode_frequent_words, ddl, LARGE_CHUNK_BYTES)
    texts = docs.select(
        "doc_id", "held_out", encode_udf(normalise_text()).alias("text")
    )
    texts = texts.select("doc_id", "held_out", "text.*")
    texts = store(texts.withColumn("row", monotonically_increasing_id()))
    matched_words = (
        texts.selectExpr("row", "posexplode(pending) AS (place, word)")
        .join(vocabulary, "word")
        .groupBy("row")
        .agg(expr("sort_array(collect_list(struct(place, word_class, n))) AS known"))
    )
    return (
        texts.withColumn("pending", size("pending"))
        .join(matched_words, "row", "left")
        .withColumn("known", coalesce("known", array()))
        .selectExpr(
            "doc_id",
            "held_out",
            "classes",
            "known",
            "bigint(length(classes) - pending + size(known)) AS n_known",
            f"""aggregate(known.n, log_counts + (pending - size(known)) * log10({_ADDITIVE_SMOOTHING}),
                (total, n) -> total + log10(n + {_ADDITIVE_SMOOTHING}D)) AS log_counts""",
        )
        .withColumn(
            "classes",
            fill_pending_classes("classes", "known.place", "known.word_class"),
        )
        .drop("known")
    )


def _transition_indices(
    sequences: pa.Array, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's flat index into the transition matrix, and the sequence offsets.

    Every text ends with the same class, which also serves as the start state of the next text.
    """
    classes, offsets = ragged.unpack(sequences)
    return np.roll(classes, 1).astype(np.uint16) * n_classes + classes, offsets


def _count_transitions(sequences: DataFrame, n_classes: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in iter_chunks(batch["classes"] for batch in batches):
            counts = np.bincount(_transition_indices(chunk, n_classes)[0])
            yield {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_batches(
        sequences.select("classes"), count_partition, "cell long, n long"
    )
    counts = np.zeros(n_classes * n_classes)
    for cell, n in partial_counts.groupBy("cell").sum("n").collect():
        counts[cell] = n
    return counts.reshape(n_classes, n_classes)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    settings: ClusteringConfig = ClusteringConfig(),
    frequent_words: int = 1 << 17,
) -> DataFrame:
    """Train a model on the documents that aren't `held_out`, then score all documents.

    Tokenization follows `word_classes.tokenize`, so a null or empty text has only an end token.
    There is one output row per input row, including duplicates. Rows with a null `held_out` are
    used for training. Columns other than `doc_id` and `text` are ignored. `frequent_words`, the
    number of words sent to the tasks, has no effect on the result.

    Returns:
        `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
        `base_score` (the log10 probability under a unigram baseline), `score` (the log10
        probability under the class model) and its `perplexity`.
    """
    docs = docs.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "text"
    )
    with scratch_space(docs.sparkSession) as store:
        vocabulary = cluster_words(docs.filter("NOT held_out"), settings, store)
        class_totals = (
            vocabulary.groupBy("word_class").agg(F.sum("n"), F.count("*")).collect()
        )
        sequences = scratch_table(
            _class_sequences(docs, vocabulary, frequent_words, store)
        )

    smoothed_totals = np.zeros(settings.classes)
    smoothed_totals[RARE_CLASS] = _ADDITIVE_SMOOTHING
    for word_class, token_count, word_count in class_totals:
        smoothed_totals[word_class] += token_count + _ADDITIVE_SMOOTHING * word_count
    counts = _count_transitions(sequences.filter("NOT held_out"), settings.classes)
    transitions = transition_probabilities(counts, settings.smoothing)
    log_weights = np.log10(
        transitions / np.maximum(smoothed_totals, _ADDITIVE_SMOOTHING)
    ).ravel()

    def sum_log_weights(chunk: pa.Array) -> np.ndarray:
        cells, offsets = _transition_indices(chunk, settings.classes)
        return np.add.reduceat(log_weights[cells], offsets[:-1])

    n_tokens = length("classes").cast("long")
    log_counts = col("log_counts")
    return sequences.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        "n_known",
        lit(sum(count for _, count, _ in class_totals))
        .cast("long")
        .alias("train_tokens"),
        (log_counts - n_tokens * float(np.log10(smoothed_totals.sum()))).alias(
            "base_score"
        ),
        (log_counts + chunked_udf(sum_log_weights, "double")("classes")).alias("score"),
    ).withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
