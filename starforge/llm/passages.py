"""Split texts into passages and extract a fixed-length feature vector from each."""

import string
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starforge.llm.arrays import counts_to_offsets, distinct, mixed, concat_ranges

PASSAGE_BYTES = 384

# Each byte class is one histogram bin. All unlisted bytes share an additional class.
_BYTE_CLASSES = [
    *(
        bytes([code])
        for code in f"{string.ascii_lowercase}{string.punctuation} \n".encode()
    ),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
]
_NUM_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, byte_class in enumerate(_BYTE_CLASSES, 1) if code in byte_class),
            0,
        )
        for code in range(256)
    ],
    np.uint8,
)
_PAIR_HASH = mixed(np.arange(1 << 16, dtype=np.uint64)).astype(np.uint32)
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 64

NUM_FEATURES = _NUM_CLASSES + _WORD_LENGTH_BINS + _WORD_BUCKETS + 3


class Passages:
    """Texts split into contiguous, evenly sized passages. An empty text yields one empty passage."""

    def __init__(self, texts: Sequence[bytes]):
        text_lengths = np.array([len(text) for text in texts], np.int64)
        self.counts = np.maximum(-(-text_lengths // PASSAGE_BYTES), 1)
        text_idx = np.repeat(np.arange(len(texts)), self.counts)
        offsets = (
            concat_ranges(0, self.counts)
            * text_lengths[text_idx]
            // self.counts[text_idx]
        )
        self._starts = counts_to_offsets(text_lengths)[text_idx] + offsets
        self._lengths = np.diff(self._starts, append=text_lengths.sum())
        buffer = np.frombuffer(b"".join([*texts, bytes(PASSAGE_BYTES + 1)]), np.uint8)
        self._windows = sliding_window_view(buffer, PASSAGE_BYTES + 1)

    def features(self, indices: slice | np.ndarray) -> np.ndarray:
        """Return byte-class, word-length, hashed-word and repetition features per selected passage."""
        lengths = self._lengths[indices]
        num_passages = len(lengths)
        width = PASSAGE_BYTES + 1
        byte_matrix = self._windows[self._starts[indices]] * (
            np.arange(width) < lengths[:, None]
        )

        def histogram(
            rows: np.ndarray, values: np.ndarray | int, num_bins: int
        ) -> np.ndarray:
            flat_idx = (rows * num_bins + values).ravel()
            return np.bincount(flat_idx, minlength=num_passages * num_bins).reshape(
                num_passages, num_bins
            )

        class_counts = histogram(
            np.arange(num_passages)[:, None],
            _BYTE_TO_CLASS.take(byte_matrix),
            _NUM_CLASSES,
        )
        class_counts[:, 0] -= width - lengths

        in_word = byte_matrix.ravel() > ord(" ")
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        word_bytes = (byte_matrix.ravel() * in_word).astype(np.uint16)
        bigram_hashes = _PAIR_HASH.take(
            (word_bytes << 8 | np.roll(word_bytes, -1)) * in_word
        )
        word_hashes = np.add.reduceat(bigram_hashes, starts, dtype=np.uint32)
        passage_idx = starts // width
        word_keys = passage_idx << 32 | word_hashes
        word_histograms = [
            histogram(
                passage_idx,
                np.minimum(ends - starts, _WORD_LENGTH_BINS) - 1,
                _WORD_LENGTH_BINS,
            ),
            histogram(passage_idx, word_hashes % _WORD_BUCKETS, _WORD_BUCKETS),
            histogram(distinct(word_keys) >> 32, 0, 1),
            histogram(passage_idx[1:][word_keys[1:] == word_keys[:-1]], 0, 1),
        ]
        normalized_features = [
            class_counts / np.maximum(lengths, 1)[:, None],
            np.hstack(word_histograms) / np.maximum(histogram(passage_idx, 0, 1), 1),
            lengths[:, None] / PASSAGE_BYTES,
        ]
        return np.sqrt(np.hstack(normalized_features, dtype=np.float32))
