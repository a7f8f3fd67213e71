"""Tokenization of texts into binary values of packed little-endian uint32 token ids."""

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starforge.llm.arrays import counts_to_offsets
from starforge.llm.tasks import as_bytes, slice_texts

TOKEN_ID_DTYPE = np.dtype("<u4")

# Every call scans the entire word cache, so use large batches to amortize the cost.
ENCODE_BYTES = 4 * 1024 * 1024
_REMEMBERED_WORDS = 1_500_000
_TOKENIZER_CALL_BYTES = 16 * 1024


@dataclass(frozen=True)
class Vocabulary:
    """A serialized ``tokenizers`` tokenizer and its end-of-document token id.

    Set ``by_word`` if the tokenizer splits on and discards whitespace, and also splits between a
    letter and a comma or period. Words and punctuation are then encoded independently and cached
    on the executor, so repeated words are not encoded again.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls, name: str, end_id: int, by_word: bool = False, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer file, by default from ``TOKENIZER_DIR``. Only the driver needs it."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id, by_word)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text and append ``end_id``. No other special tokens are added."""
        encoder = _get_encoder(self.definition)
        encoded = encoder.by_word(texts) if self.by_word else encoder.whole(texts)
        # Arrow's memory pool would otherwise retain a few hundred megabytes of unused memory.
        pa.default_memory_pool().release_unused()
        end_token = np.array(self.end_id, TOKEN_ID_DTYPE).tobytes()
        return [ids + end_token for ids in encoded.to_pylist()]


class _Encoder:
    """A loaded tokenizer with a bounded cache of encoded words."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())

    def whole(self, texts: pa.Array) -> pa.Array:
        chunks = [
            self._call(texts[batch])
            for batch in slice_texts(texts, _TOKENIZER_CALL_BYTES)
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    def by_word(self, texts: pa.Array) -> pa.Array:
        words = _pretokenize(texts)
        dict_encoded = words.values.dictionary_encode()
        ids_per_word = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids_per_word), b""
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses."""
        input_positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_positions >= 0)
        cache_positions = np.full(len(words), -1)
        cache_positions[input_positions[hits]] = hits
        misses = np.flatnonzero(cache_positions < 0)
        cache_positions[misses] = len(self._words) + np.arange(len(misses))
        all_words = pa.concat_arrays([self._words, words.take(misses)])
        ids = pa.concat_arrays([self._word_ids, self.whole(words.take(misses))])

        # Frequent words tend to appear early, so evict the newest entries when the cache is full.
        cache_size = (
            len(all_words)
            if len(all_words) <= _REMEMBERED_WORDS
            else _REMEMBERED_WORDS * 3 // 4
        )
        self._words, self._word_ids = all_words[:cache_size], ids[:cache_size]
        return ids.take(cache_positions)

    def _call(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        offsets = (
            counts_to_offsets(list(map(len, ids))) * TOKEN_ID_DTYPE.itemsize
        ).astype(np.int32)
        values = np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def _pretokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts before ASCII whitespace and between an ASCII letter and a comma or period."""
    text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(b"".join([*as_bytes(texts), b" "]), np.uint8)
    is_boundary = (data == ord(" ")) | (data - ord("\t") < 5)
    is_letter = (data | 32) - ord("a") < 26
    is_punct = (data == ord(",")) | (data == ord("."))
    is_boundary[1:] |= is_letter[:-1] & is_punct[1:]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(offsets, text_offsets).astype(np.int32), words
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return this Python worker's cached encoder, which is reused across tasks."""
    return _Encoder(definition)
