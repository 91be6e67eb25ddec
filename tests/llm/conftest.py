"""Shared fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from depthline.llm.queries import tokenizer_path


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that gets token IDs directly from the tokenizer library."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def recorded_documents(recorded_dir) -> list[dict]:
    return pq.read_table(f"{recorded_dir}/documents.parquet").to_pylist()
