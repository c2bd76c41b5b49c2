"""Shared tokenizer fixtures."""

import os

import pytest
from tokenizers import Tokenizer

from loamline.llm.tokens import DEFAULT_VOCABULARY, Vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def vocabulary(spark, tokenizer_dir):
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_dir):
    """Return a function that encodes text directly with the tokenizer and appends the EOS ID."""
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, DEFAULT_VOCABULARY))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
