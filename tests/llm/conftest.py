"""Shared vocabulary file fixtures for the tokenizer tests."""

import os

import pytest

from platewise.llm.tables import BYTE_PAIR_MODEL, SENTENCE_PIECE_MODEL, tokenizer_file


def vocabulary_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(f"set TOKENIZER_DIR to the folder that holds {name}")
    return tokenizer_file(name)


@pytest.fixture(scope="session")
def piece_file() -> str:
    return vocabulary_path(SENTENCE_PIECE_MODEL)


@pytest.fixture(scope="session")
def byte_pair_file() -> str:
    return vocabulary_path(BYTE_PAIR_MODEL)


@pytest.fixture(scope="session")
def word_pair_file() -> str:
    return vocabulary_path("word_bpe_49k.json")
