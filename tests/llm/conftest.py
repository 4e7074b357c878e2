"""Fixtures for the corpus operators."""

from pathlib import Path

import pytest
from tokenizers import Tokenizer

from hushroute.llm.queries import VOCABULARY_FILE
from hushroute.llm.tokens import resolve_tokenizer_path
from tests.support import DataFolder


@pytest.fixture(scope="session")
def vocabulary() -> Path:
    return resolve_tokenizer_path(VOCABULARY_FILE)


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a function that encodes text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def corpus() -> DataFolder:
    return DataFolder.given("sf0.01")


@pytest.fixture(scope="session")
def texts(corpus) -> dict[int, str]:
    return dict(corpus.rows("SELECT doc_id, text FROM documents ORDER BY doc_id"))
