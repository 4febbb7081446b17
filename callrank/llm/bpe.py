"""Byte-pair encoding (BPE) with end-of-word suffixes, vectorised over contiguous rank arrays.

A word is represented by the start offset of each token and the rank of merging that token with the
next. Each merge step finds the lowest rank, merges that pair and recomputes the adjacent ranks.
Words with the same token count are batched into one matrix and merged together.

Token ids are packed into one binary value per text as little-endian unsigned 32-bit integers, so
Spark can count, slice and hash them with `length`, `substring` and `sha2`.
"""

import heapq
import json
import re
import unicodedata
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Regex, normalizers, pre_tokenizers

from callrank.llm import ragged
from callrank.llm.chunks import chunked_udf, normalise_text
from callrank.llm.words import Words, character_classes

TOKEN_ID = np.dtype("<u4")

# The split pattern and normalizers a tokenizer file must declare to match `Tokenizer._split`.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)

# Scanning is quadratic in word length, so longer words keep their ranks in a heap.
_SHORT_WORD_BYTES = 256
_NO_MERGE = np.iinfo(np.int32).max
_DELETED = -1


def _byte_symbols() -> list[str]:
    """Return each byte's symbol: printable bytes map to themselves, the rest to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


class Merges:
    """Stores a vocabulary's BPE merge rules and applies them to words."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._pairs = pd.Index(left << 32 | right)
        self._merged = merged

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self._pairs.get_indexer(left << 32 | right)
        return np.where(indices < 0, _NO_MERGE, indices).astype(np.int32)

    def apply(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's byte-level tokens and return the resulting tokens and word offsets.

        During merging, each token is stored at the position of its first byte.
        """
        tokens = tokens.astype(np.int64)
        lengths = np.diff(offsets)
        ranks = self._ranks(tokens, np.roll(tokens, -1))
        ranks[offsets[1:] - 1] = _NO_MERGE
        is_short = lengths <= _SHORT_WORD_BYTES
        self._merge_short_words(
            tokens, ranks, offsets[:-1][is_short], lengths[is_short]
        )
        for word_idx in np.flatnonzero(~is_short):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            tokens[span] = self._merge_long_word(
                tokens[span].tolist(), ranks[span].tolist()
            )
        remaining = np.flatnonzero(tokens != _DELETED)
        return tokens[remaining].astype(TOKEN_ID), remaining.searchsorted(offsets)

    def _merge_short_words(self, tokens, initial_ranks, starts, lengths) -> None:
        """Merge in place, longest first, adding words once the batch shrinks to their length."""
        max_length = lengths.max(initial=0)
        bounds = ranks = np.empty((0, max_length), np.int32)
        for num_tokens in range(max_length, 1, -1):
            new_bounds = (
                starts[lengths == num_tokens, None] + np.arange(num_tokens)
            ).astype(np.int32)
            bounds = np.vstack([bounds, new_bounds])
            ranks = np.vstack([ranks, initial_ranks[new_bounds]])
            bounds, ranks = self._merge_lowest(tokens, bounds, ranks)

    def _merge_lowest(self, tokens, bounds, ranks) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each row and drop rows with no mergeable pair."""
        num_tokens = bounds.shape[1] - 1
        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
        can_merge = min_ranks != _NO_MERGE
        rows = np.flatnonzero(can_merge)
        merge_pos = merge_pos[can_merge]
        tokens[bounds[rows, merge_pos]] = self._merged[min_ranks[rows]]
        tokens[bounds[rows, merge_pos + 1]] = _DELETED

        keep = np.repeat(can_merge[:, None], num_tokens + 1, axis=1)
        keep[rows, merge_pos + 1] = False
        bounds = bounds[keep].reshape(-1, num_tokens)
        ranks = ranks[keep].reshape(-1, num_tokens)
        ranks[:, -1] = _NO_MERGE
        for neighbour in (merge_pos - 1, merge_pos):
            rows = np.flatnonzero((neighbour >= 0) & (neighbour < num_tokens - 1))
            pair_pos = neighbour[rows]
            left = tokens[bounds[rows, pair_pos]]
            right = tokens[bounds[rows, pair_pos + 1]]
            ranks[rows, pair_pos] = self._ranks(left, right)
        return bounds, ranks

    def _merge_long_word(self, tokens: list[int], ranks: list[int]) -> list[int]:
        end = len(tokens)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], ranks[right] = (
                int(self._merged[rank]),
                _DELETED,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for i in {max(prev_pos[pos], 0), pos}:
                pair = (
                    tokens[i] << 32 | tokens[next_pos[i]] if next_pos[i] < end else -1
                )
                ranks[i] = (
                    self._pairs.get_loc(pair) if pair in self._pairs else _NO_MERGE
                )
                if ranks[i] != _NO_MERGE:
                    heapq.heappush(heap, (ranks[i], i))
        return tokens


class Tokenizer:
    """A lower-casing BPE tokenizer that adds end-of-word suffixes and drops whitespace.

    Produces the same ids and decoded text as the `tokenizers` library and uses its Unicode tables.

    Args:
        spec: A parsed tokenizer file in that library's JSON format.
        special_tokens: Whether special token strings in the input are encoded as special tokens.
            Disable this if a special token id will be used as a document separator.
    """

    def __init__(self, spec: dict, special_tokens: bool = True):
        model = spec["model"]
        vocabulary = spec["model"]["vocab"]
        steps = [
            step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])
        ]
        has_split_pattern = json.dumps(_SPLIT_PATTERN) in json.dumps(
            spec["pre_tokenizer"]
        )
        suffix = model.get("end_of_word_suffix")
        if not (
            suffix
            and has_split_pattern
            and steps == _NORMALIZERS
            and spec["decoder"] is None
        ):
            raise ValueError(
                "only lower-casing byte-level BPE with word ends is supported"
            )

        rules = [
            [vocabulary[token] for token in (a, b, a + b)] for a, b in model["merges"]
        ]
        self._merges = Merges(*np.array(rules, np.int64).reshape(-1, 3).T)
        self._inner_ids = np.array([vocabulary[symbol] for symbol in _byte_symbols()])
        self._last_ids = np.array(
            [vocabulary[symbol + suffix] for symbol in _byte_symbols()]
        )
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in (vocabulary | self.special_ids).items()
        }
        self._strings = pa.array(
            [id_to_token[token_id] for token_id in range(len(id_to_token))]
        )

        # Lower-cased text has no capitals, so a capital is a safe placeholder for a special token.
        self._capitals = dict(
            enumerate(self.special_ids if special_tokens else (), ord("A"))
        )
        for placeholder, special_token in self._capitals.items():
            self._last_ids[placeholder] = self.special_ids[special_token]
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )

    @classmethod
    def from_file(cls, path: str, special_tokens: bool = True) -> Self:
        """Load a tokenizer from a local file. Executors do not need access to the file."""
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file), special_tokens)

    def _normalise(self, text: str) -> str:
        for placeholder, special_token in self._capitals.items():
            if special_token in text:
                return f" {chr(placeholder)} ".join(
                    map(self._normalise, text.split(special_token))
                )
        all_chars_known = (
            text.isascii() or text.replace("\n", " ").replace("\t", " ").isprintable()
        )
        if all_chars_known and unicodedata.is_normalized("NFC", text):
            # `tokenizers` lower-cases per character, so a capital sigma never becomes final sigma.
            return text.replace("Σ", "σ").lower()
        return self._normalizer.normalize_str(text)

    def _split(self, texts: pa.Array) -> Words:
        patterns = {_SPACE: r"\s", _LETTER: r"\p{L}", _NUMBER: r"\p{N}"}
        splitters = {
            k: pre_tokenizers.Split(Regex(p), "removed") for k, p in patterns.items()
        }

        def classify(character: str) -> int:
            matches = (
                k for k in splitters if not splitters[k].pre_tokenize_str(character)
            )
            return next(matches, _OTHER)

        normalised = pa.array(
            [self._normalise(text) for text in texts.to_pylist()], pa.string()
        )
        data, offsets = ragged.unpack(pc.binary_join_element_wise(normalised, "", " "))
        classes = character_classes(data, classify)
        breaks = (classes != np.roll(classes, 1)) | (
            (classes == _NUMBER) & (data & 0xC0 != 0x80)
        )
        for match in _CONTRACTION.finditer(data.data):
            if breaks[match.start()]:
                breaks[match.start() + 1], breaks[match.end()] = False, True
        return Words.cut(data, offsets, classes != _SPACE, breaks)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Each distinct word is merged only once."""
        words = self._split(texts)
        data, offsets = ragged.unpack(words.vocabulary)
        tokens = self._inner_ids[data]
        tokens[offsets[1:] - 1] = self._last_ids[data[offsets[1:] - 1]]
        ids_by_word = ragged.pack(*self._merges.apply(tokens, offsets))
        ids, word_offsets = ragged.unpack(ids_by_word.take(words.codes), TOKEN_ID)
        return ragged.pack(ids, word_offsets[words.offsets])

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Return the token strings joined by spaces, skipping out-of-vocabulary ids."""
        ids, offsets = ragged.unpack(token_ids, TOKEN_ID)
        valid = np.flatnonzero(ids < len(self._strings))
        tokens = self._strings.take(ids[valid])
        return pc.binary_join(
            pa.ListArray.from_arrays(valid.searchsorted(offsets), tokens), " "
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `token_ids`, the packed ids of each `text`, without truncation or a shuffle.

    Null, empty or blank text produces no ids. All rows, including duplicates, and all columns are
    preserved, except that an existing `token_ids` column is overwritten.
    """
    return docs.withColumn(
        "token_ids", chunked_udf(tokenizer.encode, "binary")(normalise_text())
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or overwrite `decoded` with the text of `token_ids`. Null ids are treated as empty."""
    token_ids = coalesce("token_ids", lit(b""))
    return df.withColumn("decoded", chunked_udf(tokenizer.decode, "string")(token_ids))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run `encode` and `decode` in a single UDF to show each text as a model will see it."""

    def encode_and_decode(texts: pa.Array) -> dict:
        token_ids = tokenizer.encode(texts)
        return {"token_ids": token_ids, "text": tokenizer.decode(token_ids)}

    result = chunked_udf(encode_and_decode, "token_ids binary, text string")(
        normalise_text()
    )
    return docs.withColumn("decoded", result).withColumns(
        {"token_ids": col("decoded.token_ids"), "decoded": col("decoded.text")}
    )
