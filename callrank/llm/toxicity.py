"""Score texts for toxicity using fuzzy, context-aware lexicon matching.

Words are matched against the lexicon with Levenshtein automata. The context window around each hit
determines whether the term is quoted or reported rather than used directly, and whether it targets
the reader. A logistic model converts these counts to a probability in one scan with no shuffle.
The lexicon and weights are trained in `toxicity_training`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from callrank.llm import ragged
from callrank.llm.chunks import chunked_udf, normalise_text
from callrank.llm.fuzzy_lexicon import NO_MATCH, FuzzyLexicon
from callrank.llm.words import Words, character_classes

FEATURES = ("bias", "used", "misspelt", "quoted", "addressed", "density")

# Maps leetspeak characters to the letters they represent.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
# Reported-speech and second-person cue words in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = (
    "said says wrote writes called quoted quote word term slur insult "
    "sagte schrieb nannte wort zitat dit écrit traité mot citation dijo escribió llamó palabra"
).split()
_SECOND_PERSON_WORDS = (
    "you your yourself du dich dir dein euch tu toi vous tú eres usted".split()
)

_OTHER, _LETTER, _MASK, _QUOTATION_MARK = range(4)
# A masking symbol counts as part of a word when it appears between two letters.
_SYMBOL_CLASSES = dict.fromkeys("@$!*", _MASK) | dict.fromkeys(
    '"“”„«»', _QUOTATION_MARK
)


def _classify_character(character: str) -> int:
    return _LETTER if character.isalnum() else _SYMBOL_CLASSES.get(character, _OTHER)


def deobfuscate(words: pa.Array) -> pa.Array:
    """Lower-case words and decode leetspeak, leaving all-digit words unchanged."""
    data, offsets = ragged.unpack(pc.utf8_lower(words))
    decoded = ragged.pack(
        np.frombuffer(data.tobytes().translate(_LEETSPEAK_TABLE), np.uint8), offsets
    )
    return pc.if_else(pc.utf8_is_digit(words), words, decoded.view(pa.string()))


class TokenizedTexts:
    """The deobfuscated `words` and quotation mark positions of a batch of texts.

    `hits` are positions in `words.codes`, and `text_indices` identify the text of each hit.
    """

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        data, self._byte_offsets = ragged.unpack(padded)
        classes = character_classes(data, _classify_character)
        in_word = classes == _LETTER
        in_word[1:-1] |= (classes[1:-1] == _MASK) & in_word[:-2] & in_word[2:]
        words = Words.cut(data, self._byte_offsets, in_word)
        self.words = words.renamed(deobfuscate(words.vocabulary))
        quote_offsets = np.flatnonzero(classes == _QUOTATION_MARK)
        self._marks = quote_offsets[data[quote_offsets] & 0xC0 != 0x80]

    def closeness(
        self, hits: np.ndarray, text_indices: np.ndarray, cues: list[str], window: int
    ) -> np.ndarray:
        """Score each hit's proximity to a cue: 1 if adjacent, decaying to 0 outside the window."""
        words = self.words
        is_cue = words.positions_in(pa.array(cues)) >= 0
        proximity = np.zeros(len(hits))
        for distance in range(window, 0, -1):
            for pos in (hits - distance, hits + distance):
                in_text = (words.offsets[text_indices] <= pos) & (
                    pos < words.offsets[text_indices + 1]
                )
                has_cue = in_text & is_cue[words.codes.take(pos, mode="clip")]
                proximity[has_cue] = 1 - (distance - 1) / window
        return proximity

    def is_quoted(
        self, hits: np.ndarray, text_indices: np.ndarray, window: int
    ) -> np.ndarray:
        """Return whether each hit is in a quotation that opens and closes within the window."""
        quote_offsets = np.append(self._marks, self._byte_offsets[-1])
        closing = quote_offsets.searchsorted(self.words.starts[hits])
        is_open = (
            closing - quote_offsets.searchsorted(self._byte_offsets[text_indices])
        ) % 2 == 1
        has_closing_quote = (
            quote_offsets[closing] < self._byte_offsets[text_indices + 1]
        )
        next_word = self.words.starts.searchsorted(quote_offsets)
        max_distance = np.maximum(
            hits - next_word[closing - 1], next_word[closing] - hits - 1
        )
        return is_open & has_closing_quote & (max_distance <= window)


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms, an allowlist of similarly spelt harmless words, and the context window size."""

    terms: FuzzyLexicon
    harmless: pa.Array
    window: int

    def features(self, texts: pa.Array) -> np.ndarray:
        """Compute the feature matrix, with one row of `FEATURES` per text."""
        batch = TokenizedTexts(texts)
        words = batch.words
        edits, _ = self.terms.match(words.vocabulary)
        edits[(edits > 0) & (words.positions_in(self.harmless) >= 0)] = NO_MATCH
        hits = np.flatnonzero((edits != NO_MATCH)[words.codes])
        edits = edits[words.codes[hits]]
        text_indices = words.offsets.searchsorted(hits, "right") - 1

        addressed = batch.closeness(
            hits, text_indices, _SECOND_PERSON_WORDS, self.window
        )
        reported = batch.closeness(
            hits, text_indices, _REPORTED_SPEECH_WORDS, self.window
        ) * (1 - addressed)
        quoted = np.maximum(batch.is_quoted(hits, text_indices, self.window), reported)
        abuse = (1 - quoted) / np.maximum(edits, 1)
        hit_weights = (
            abuse * (edits == 0),
            abuse * (edits > 0),
            quoted,
            abuse * addressed,
        )
        counts = [
            np.bincount(text_indices, weights, len(texts)) for weights in hit_weights
        ]
        density = np.bincount(text_indices, abuse, len(texts)) / np.maximum(
            np.diff(words.offsets), 1
        )
        return np.column_stack(
            [np.ones(len(texts)), *np.log1p(counts), np.sqrt(density)]
        )


def predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Apply the logistic function to each row's weighted feature sum."""
    return 0.5 + 0.5 * np.tanh((features * weights).sum(axis=1) / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression weights for its features."""

    lexicon: Lexicon
    weights: np.ndarray

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that the full text is toxic, independent of other columns.

        A null or empty text gets the same score as any other text with no lexicon hits.
        """

        def score_chunk(texts: pa.Array) -> np.ndarray:
            return predict_probabilities(self.lexicon.features(texts), self.weights)

        return chunked_udf(score_chunk, "double")(normalise_text(text))
