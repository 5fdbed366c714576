import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    """Return the directory containing the public tokenizer vocabularies."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def examples(data_root) -> str:
    return str(data_root / "sf0.001")
