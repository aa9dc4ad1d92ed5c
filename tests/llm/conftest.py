"""Fixtures for the LLM tests. TOKENIZER_DIR points to the directory with the vocabulary files."""

import os
import random

import pytest
from tokenizers import Tokenizer

from waypost.llm.bpe import Vocabulary
from waypost.llm.queries import VOCABULARY_FILE, load_vocabulary


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
