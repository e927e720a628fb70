import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_folder(sample_folder):
    """Return the path to the smallest sample tables, for fast brute-force comparisons."""
    return str(Path(sample_folder).with_name("sf0.001"))


@pytest.fixture(scope="session")
def large_folder(sample_folder):
    """Return the path to the largest sample tables, for measuring accuracy."""
    return str(Path(sample_folder).with_name("sf0.1"))


@pytest.fixture(scope="session")
def tokenizer_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return os.environ["TOKENIZER_DIR"]
