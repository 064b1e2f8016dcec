import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tablewright.llm.queries import TOKENIZER


@pytest.fixture(scope="session")
def corpus_dir(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def encode():
    """Return a function that encodes text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
