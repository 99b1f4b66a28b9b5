import os

import pytest
from tokenizers import Tokenizer

from moodtape.llm.jobs import TOKENIZER_FILE
from moodtape.llm.tokenizer import BytePairTokenizer


@pytest.fixture
def tokenizer() -> BytePairTokenizer:
    return BytePairTokenizer.load(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text to reference token ids with the ``tokenizers`` library."""
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids
