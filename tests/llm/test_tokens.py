"""Tests that word-by-word encoding produces the same token ids as encoding the full text."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starforge.llm import tokens
from starforge.llm.queries import word_vocabulary
from starforge.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from tests.llm.brute_force import generate_prose

EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "\u0301",
    "'s",
    "'",
    "Σ",
    "İ",
    "<|endoftext|>",
    "12",
]
EDGE_CASE_STRINGS += [".", ",", "a", "Z", "!", "\r"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4), max_size=12
).map("".join)


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for ids in vocabulary.encode(pa.array(texts))
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(plain_ids, texts):
    assert encode_texts(word_vocabulary(7), texts) == [
        [*plain_ids(text), 7] for text in texts
    ]


def test_full_word_cache_does_not_affect_encoding(monkeypatch, plain_ids):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    for text in (generate_prose(seed, 200) for seed in range(4)):
        assert encode_texts(word_vocabulary(0), [text]) == [[*plain_ids(text), 0]]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    vocabulary = Vocabulary.load("byte_bpe_50k.json", 50256)
    text = "two  words\n\n here "
    expected = (
        Tokenizer.from_str(vocabulary.definition)
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert encode_texts(vocabulary, [text, ""]) == [[*expected, 50256], [50256]]
