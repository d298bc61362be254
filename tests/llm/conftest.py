"""Vocabulary and sample table fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest
import tiktoken

from quotelens.llm.vocabulary import SPLIT_PATTERN, read_ranks


@pytest.fixture(scope="session")
def ranks():
    return read_ranks()


@pytest.fixture(scope="session")
def tiktoken_ids(ranks):
    encoding = tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="session")
def sample(medium_tables):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{medium_tables}/{name}.parquet").to_pylist()
