"""Tests for byte-pair encoding, using the `tokenizers` library as the reference."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callrank.frames import create_local_table
from callrank.llm import bpe, queries
from tests.llm import made_up
from tests.support import read_rows, records

EDGE_CASE_FRAGMENTS = [
    *"ab 'stlrevmd.!Σİßé\n\t12٣½中😀́ \x1c\x85\0ǅ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map(
    "".join
) | st.text(max_size=60)


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, bpe.TOKEN_ID).tolist()


@settings(deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=20))
def test_encode_and_decode_match_reference(tokenizer, library_tokenizer, texts):
    expected = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    encoded = tokenizer.encode(pa.array(texts))
    assert [unpack_token_ids(packed) for packed in encoded.to_pylist()] == expected
    decoded = library_tokenizer.decode_batch(expected, skip_special_tokens=False)
    assert tokenizer.decode(encoded).to_pylist() == decoded


@pytest.mark.parametrize("size", [255, 256, 257, 5000])
def test_encodes_words_around_rank_array_limit(tokenizer, library_tokenizer, size):
    for word in ("a" * size, ("theinternationalé" * size)[:size]):
        expected = library_tokenizer.encode(word, add_special_tokens=False).ids
        assert (
            unpack_token_ids(tokenizer.encode(pa.array([word]))[0].as_py()) == expected
        )


def test_disabled_special_tokens_encode_as_plain_text():
    tokenizer = queries.load_tokenizer(special_tokens=False)
    (packed,) = tokenizer.encode(pa.array(["A <|endoftext|> B"])).to_pylist()
    assert not set(unpack_token_ids(packed)) & set(tokenizer.special_ids.values())


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_edge_case_and_duplicate_rows_preserve_columns(
    spark, tokenizer, library_tokenizer
):
    rows = [*enumerate(made_up.EDGE_CASE_TEXTS), (3, "x"), (None, "no id")]
    docs = made_up.documents(spark, rows).selectExpr(
        "*", "7 AS token_ids", "8 AS decoded"
    )
    two_step_df = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    for result in map(records, (two_step_df, bpe.round_trip(docs, tokenizer))):
        assert len(result) == len(rows)
        for row in result:
            ids = library_tokenizer.encode(
                row["text"] or "", add_special_tokens=False
            ).ids
            assert unpack_token_ids(row["token_ids"]) == ids
            assert (row["decoded"], row["a.b"]) == (
                library_tokenizer.decode(ids),
                "kept",
            )
    assert bpe.round_trip(docs.limit(0), tokenizer).count() == 0


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    packed = np.array([0, 999_999], bpe.TOKEN_ID).tobytes()
    df = create_local_table(spark, [[None], [packed]], "token_ids binary")
    assert [row.decoded for row in bpe.decode(df, tokenizer).collect()] == ["", "!"]


def test_round_trip_job_hashes_every_document(spark, sample_dir, library_tokenizer):
    actual = {
        row[0]: row[1:] for row in queries.token_round_trip(spark, sample_dir).collect()
    }
    expected = {}
    for doc in read_rows(sample_dir, "documents"):
        ids = library_tokenizer.encode(doc["text"], add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4").tobytes(),
            library_tokenizer.decode(ids, False).encode(),
        )
        expected[doc["doc_id"]] = (
            len(ids),
            *(hashlib.sha256(c).hexdigest() for c in contents),
        )
    assert actual == expected
