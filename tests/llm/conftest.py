"""Shared tokenizer fixtures for the token file, packing and pipeline tests."""

import pytest
from tokenizers import Tokenizer

from tallyard.llm import queries


@pytest.fixture(scope="session")
def encoder():
    """Load the production encoder."""
    return queries.load_training_encoder()


@pytest.fixture(scope="session")
def library_ids(encoder):
    """Return a function that encodes text directly with ``tokenizers`` and appends the EOS id."""
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
