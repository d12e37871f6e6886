"""Fixtures for the text operators."""

import os

import pytest

from tests.llm.corpus import make_edge_case_documents


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "Set TOKENIZER_DIR to the folder of the vocabulary files"
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_edge_case_documents(spark)
