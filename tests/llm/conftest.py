import os

import pytest


@pytest.fixture(scope="session")
def ranks():
    from racefold.llm.byte_bpe import read_ranks
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no tokenizer folder")
    return read_ranks()
