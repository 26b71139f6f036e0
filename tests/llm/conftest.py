import pytest

from tapcast.llm.corpus import read_table
from tapcast.llm.tokens import Tokenizer


@pytest.fixture(scope="session")
def documents(spark, small_data):
    return read_table(spark, small_data, "documents")


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer()
