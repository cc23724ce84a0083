import os

import pytest

from firmlake.llm.queries import TOKENIZER_FILE
from tests.support import open_duckdb


@pytest.fixture(scope="session")
def small_db(small_dir):
    return open_duckdb(small_dir)


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
