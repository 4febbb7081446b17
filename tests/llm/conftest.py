"""Fixtures for our tokenizer and the reference tokenizer from the `tokenizers` library."""

import os

import pytest
import tokenizers

from callrank.llm import queries


@pytest.fixture(scope="session")
def tokenizer():
    return queries.load_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    return tokenizers.Tokenizer.from_file(path)
