"""Fixtures shared by the corpus operator tests."""

import os

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    return make_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents(spark, [])
