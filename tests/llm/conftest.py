from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tidemart.llm.queries import default_tokenizer


@pytest.fixture(scope="session")
def corpus_dir(sample_dir):
    """Return the path to a sample dataset large enough for model training."""
    return str(Path(sample_dir).with_name("sf0.01"))


@pytest.fixture(scope="session")
def tokenizer_file():
    return default_tokenizer()


@pytest.fixture(scope="session")
def definition(tokenizer_file):
    return Path(tokenizer_file).read_text(encoding="utf-8")


@pytest.fixture(scope="session")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="session")
def ids_of(library):
    """Return a function that encodes a full text to token IDs with the reference tokenizer."""
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
