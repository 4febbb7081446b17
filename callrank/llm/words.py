"""Batch tokenization with dictionary encoding, so later work runs once per distinct word."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callrank.llm import ragged


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def character_classes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Map each byte of UTF-8 text to the class (0 to 255) of the character it belongs to."""
    ascii_classes = bytes(classify(chr(byte)) for byte in range(128)).ljust(256, b"\0")
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        points = code_points(data[non_ascii])
        lookup = np.bincount(points)
        distinct_points = np.flatnonzero(lookup)
        lookup[distinct_points] = [classify(chr(point)) for point in distinct_points]
        classes[non_ascii] = lookup[points][np.cumsum(data[non_ascii] >= 0xC0) - 1]
    return classes


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Attributes:
        vocabulary: The distinct words.
        codes: Index into `vocabulary` for each word of each text, in order.
        offsets: Start offset of each text in `codes`.
        starts: Byte offset of each word in the concatenated texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, is_word_char: Callable[[str], bool]) -> Self:
        """Split texts into maximal runs of characters that satisfy `is_word_char`."""
        data, offsets = ragged.unpack(texts)
        return cls.cut(data, offsets, character_classes(data, is_word_char).view(bool))

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray, breaks=False
    ) -> Self:
        """Extract the byte runs in `word_mask` as words, also splitting before each of `breaks`."""
        after_boundary = np.append(True, ~word_mask)
        after_boundary[offsets] = True
        is_start = word_mask & (after_boundary[:-1] | breaks)
        starts = np.flatnonzero(is_start)
        ends = np.flatnonzero(word_mask & np.append(is_start | ~word_mask, True)[1:])
        words = ragged.pack(
            data[word_mask], ragged.lengths_to_offsets(ends - starts + 1)
        )
        encoded = words.view(pa.string()).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts.searchsorted(offsets),
            starts,
        )

    def renamed(self, replacements: pa.Array) -> Self:
        """Return a copy with each vocabulary entry mapped to its replacement, merging duplicates."""
        encoded = replacements.dictionary_encode()
        codes = encoded.indices.to_numpy()[self.codes]
        return replace(self, vocabulary=encoded.dictionary, codes=codes)

    def lowered(self) -> Self:
        """Return a copy with all words lowercased."""
        return self.renamed(pc.utf8_lower(self.vocabulary))

    def positions_in(self, known_words: pa.Array) -> np.ndarray:
        """Return the index of each vocabulary entry in `known_words`, or -1 if it is missing."""
        return (
            pc.index_in(self.vocabulary, value_set=known_words).fill_null(-1).to_numpy()
        )

    def document_frequencies(self) -> np.ndarray:
        """Return the number of texts containing each vocabulary entry."""
        vocab_size = len(self.vocabulary)
        pairs = np.sort(ragged.owners(self.offsets) * vocab_size + self.codes)
        return np.bincount(
            pairs[ragged.find_run_offsets(pairs)[:-1]] % max(vocab_size, 1),
            minlength=vocab_size,
        )
