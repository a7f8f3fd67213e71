"""Reference tokenizer fixture for verifying token IDs."""

import pytest
from tokenizers import Tokenizer

from starforge.llm.queries import word_vocabulary


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes an entire text in a single tokenizer call."""
    tokenizer = Tokenizer.from_str(word_vocabulary(0).definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
