"""Partition-based (pigeonhole) filtering for Jaccard similarity joins on shingle sets.

Two similar sets differ in at most H shingles, where H depends on their sizes. Shingles are hashed
into segments, and a budget of H + 1 is allocated across the segments, at most two each. In at least
one segment the sets then differ by less than its allocation, so they match there either exactly or
after deleting a single shingle.
See Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins".

The segment count grows with set size, so sizes are bucketed into bands, each identified by its
upper bound. A pair is found in the band of its larger set, to which the smaller set is replicated.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from starforge.llm.arrays import counts_to_offsets, distinct, mixed, concat_ranges


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and threshold. Texts match if their Jaccard similarity is at least ``percent``.

    A shingle is an n-gram of ``words`` words, or the whole text if it is shorter. Texts are split
    on ASCII whitespace, and only ASCII letters are lowercased.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be 1 to 100 percent"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the shingle set of a text."""
        words = text.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.words, len(words)))))
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes of a text."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        shingles = word_hashes[: max(len(word_hashes) - self.words + 1, 1)].copy()
        for shift in range(1, min(self.words, len(word_hashes))):
            shingles *= 0x9E3779B97F4A7C15
            shingles += word_hashes[shift : shift + len(shingles)]
        return distinct(mixed(shingles))

    def links(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check whether two sets match, given their intersection size and summed sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def distance(self, size: int, max_other_size: int) -> int:
        """Return the maximum Hamming distance to a matching set of size <= ``max_other_size``."""
        total_size = size + min(max_other_size, size * 100 // self.percent)
        return total_size * (100 - self.percent) // (100 + self.percent)

    def bands(self, size: int) -> Iterator[int]:
        """Yield a set's own band, then the bands it is replicated to. An empty set has none."""
        band = 0
        while band < size * 100 // self.percent:
            band += band // 2 + 1
            if band >= size:
                yield band

    def segments(self, band: int) -> int:
        """Return the segment count: 10% more than exact matching needs, to allow skipping some."""
        return self.distance(band, band) * 11 // 10 + 1

    def signatures(self, hashes: np.ndarray, band: int) -> np.ndarray:
        """Return one hash per segment. Hashes are additive, so a shingle can be subtracted."""
        num_segments = self.segments(band)
        sums = mixed(np.arange(num_segments, dtype=np.uint64) + (band << 32))
        np.add.at(sums, (hashes % num_segments).astype(np.intp), hashes)
        return sums


class SegmentIndex:
    """An index of one band's sets by their segment signatures and one-deletion variants."""

    def __init__(self, texts: Sequence[bytes], band: int, similarity: SimilarityConfig):
        self._similarity = similarity
        self._segments = similarity.segments(band)
        hash_sets = [similarity.hashes(text) for text in texts]
        self.sizes = np.array([len(hashes) for hashes in hash_sets])
        self._bounds = counts_to_offsets(self.sizes)

        signatures = np.concatenate(
            [similarity.signatures(hashes, band) for hashes in hash_sets]
        )
        shingles = np.concatenate(hash_sets)
        set_ids = np.repeat(np.arange(len(texts)), self.sizes)
        self._segment_of = (shingles % self._segments).astype(np.intp)
        signature_idx = set_ids * self._segments + self._segment_of
        keys = _factorize(
            pa.array(np.append(signatures, signatures[signature_idx] - shingles))
        )
        self._whole, self._shortened = np.split(keys, [len(signatures)])
        self._as_whole = _InvertedIndex(
            self._whole, np.arange(len(signatures)) // self._segments, len(keys)
        )
        self._as_shortened = _InvertedIndex(self._shortened, set_ids, len(keys))

    def candidates(self, query_id: int) -> np.ndarray:
        """Return candidate set ids, including every match no larger than the query set."""
        query_slice = slice(self._bounds[query_id], self._bounds[query_id + 1])
        exact_keys = self._whole[query_id * self._segments :][: self._segments]
        deletion_keys = self._shortened[query_slice]
        segment_ids = self._segment_of[query_slice]

        # Allocate the budget to the cheapest probes, measured by total posting list length.
        exact_cost = self._as_whole.lengths[exact_keys] - 1
        deletion_cost = self._as_shortened.lengths[exact_keys] + np.bincount(
            segment_ids, self._as_whole.lengths[deletion_keys], self._segments
        )
        cost_order = np.argsort(
            np.append(exact_cost, np.maximum(exact_cost, deletion_cost)), kind="stable"
        )
        budget = self._similarity.distance(len(deletion_keys), len(deletion_keys)) + 1
        allocation = np.bincount(
            cost_order[:budget] % self._segments, minlength=self._segments
        )

        is_candidate = np.zeros(len(self.sizes), bool)
        is_candidate[
            self._as_whole.of(
                np.append(
                    exact_keys[allocation > 0],
                    deletion_keys[allocation[segment_ids] > 1],
                )
            )
        ] = 1
        is_candidate[self._as_shortened.of(exact_keys[allocation > 1])] = True
        is_candidate[query_id] = False
        size = self.sizes[query_id]
        in_size_range = (self.sizes <= size) & (
            100 * self.sizes >= self._similarity.percent * size
        )
        return np.flatnonzero(is_candidate & in_size_range)


class ExactSets:
    """Shingle sets for exact verification, compared by their words rather than by hashes."""

    def __init__(self, texts: Sequence[bytes], similarity: SimilarityConfig):
        self._similarity = similarity
        # Pad short texts with empty tokens, which cannot collide with real words.
        tokenized = [text.lower().split() for text in texts]
        tokenized = [
            words + [b""] * (similarity.words - len(words)) for words in tokenized
        ]
        lengths = np.array([len(words) for words in tokenized])
        word_ids = _factorize(
            pa.array(chain.from_iterable(tokenized), pa.large_binary())
        )

        counts = lengths - similarity.words + 1
        starts = concat_ranges(counts_to_offsets(lengths)[:-1], counts)
        shingles = word_ids[starts]
        for shift in range(1, similarity.words):
            shingles = _factorize(
                pa.array(shingles * len(word_ids) + word_ids[starts + shift])
            )
        self._sets = [
            distinct(ids) for ids in np.split(shingles, counts_to_offsets(counts)[1:-1])
        ]
        self._sizes = np.array([len(shingle_set) for shingle_set in self._sets])
        self._marks = np.zeros(len(word_ids), bool)

    def linked(self, query_id: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that match the query set. ``candidates`` must not be empty."""
        self._marks[self._sets[query_id]] = True
        in_query = self._marks[
            np.concatenate([self._sets[i] for i in candidates.tolist()])
        ]
        self._marks[self._sets[query_id]] = False
        overlap = np.add.reduceat(
            in_query, counts_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            self._similarity.links(
                overlap, self._sizes[query_id] + self._sizes[candidates]
            )
        ]


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


class _InvertedIndex:
    """Posting lists that map integer keys to the ids of the sets containing them."""

    def __init__(self, keys: np.ndarray, set_ids: np.ndarray, num_keys: int):
        self.lengths = np.bincount(keys, minlength=num_keys)
        self._starts = counts_to_offsets(self.lengths)
        self._owners = set_ids[np.argsort(keys)]

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self._owners[concat_ranges(self._starts[keys], self.lengths[keys])]
