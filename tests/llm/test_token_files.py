"""Tests for the separator scan, checked against a token-by-token reference implementation."""

import numpy as np
import pytest

from callrank.llm.token_files import count_tokens
from callrank.sources.files import list_files
from tests.support import records

SEPARATOR = 257
FILES = {
    "random.bin": np.random.default_rng(0).choice(
        [1, 256, SEPARATOR], 400, p=[0.45, 0.45, 0.1]
    ),
    "long document.bin": [5] * 9000 + [SEPARATOR, 5, SEPARATOR],
    "only_separators.bin": [SEPARATOR] * 9,
    "_no_separator.bin": [256, 1] * 10,
    "empty.bin": [],
}


def expected_documents(file_uri: str, tokens) -> list[tuple]:
    documents, start = [], 0
    for position, token in enumerate(tokens):
        if token == SEPARATOR:
            documents.append((file_uri, len(documents), start, position - start, True))
            start = position + 1
    if start < len(tokens):
        documents.append((file_uri, len(documents), start, len(tokens) - start, False))
    return documents


@pytest.mark.parametrize(
    ("token_bytes", "block_tokens"), [(2, 2), (4, 7), (2, 1 << 20)]
)
def test_documents_are_merged_across_block_boundaries(
    spark, tmp_path, token_bytes, block_tokens
):
    expected = []
    for name, tokens in FILES.items():
        np.array(tokens, f"<u{token_bytes}").tofile(tmp_path / name)
        expected += expected_documents((tmp_path / name).as_uri(), tokens)
    files_df = list_files(spark, str(tmp_path))
    edge_case_df = files_df.union(files_df).union(
        files_df.selectExpr("NULL", "8", "NULL")
    )
    edge_case_df = edge_case_df.selectExpr("*", "1 AS block", "2 AS ends")
    actual = records(count_tokens(edge_case_df, SEPARATOR, token_bytes, block_tokens))
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)


def test_empty_directory_returns_no_rows_and_truncated_file_raises(spark, tmp_path):
    assert count_tokens(list_files(spark, str(tmp_path)), SEPARATOR).count() == 0
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(ValueError, match="cut.bin ends in the middle"):
        count_tokens(list_files(spark, str(tmp_path)), SEPARATOR)
