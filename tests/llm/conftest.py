"""Shared document and tokenizer fixtures for the training-data operator tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from sitegauge.llm.recipe import TOKENIZER_FILE
from sitegauge.llm.tokens import tokenizer_path
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, add_conflicting_columns


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Return `EDGE_CASE_DOCUMENTS` with extra columns whose names collide with operator columns."""
    return add_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return tokenizer_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    """Return a reference encoder that tokenizes a whole text in a single `tokenizers` call."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
