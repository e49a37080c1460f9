"""Shared tokenizer fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from shelfscore.llm.bpe import DEFAULT_TOKENIZER, ByteLevelBpe


@pytest.fixture(scope="session")
def tokenizer():
    return ByteLevelBpe.from_file()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
