"""Batched approximate string matching of short passages, based on the q-gram lemma.

A match within k edits of a passage of n characters shares at least n + 1 - q (k + 1) of the
passage's q-grams, and these lie on k + 1 adjacent diagonals of the alignment matrix. Shared q-grams
are therefore counted in overlapping diagonal bands, and only bands that reach this threshold are
aligned. The filter has no false negatives. See Rasmussen, Stoye and Myers, "Efficient q-Gram
Filters for Finding All Epsilon-Matches over a Given Length".
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from starforge.llm.arrays import (
    blocks,
    counts_to_offsets,
    distinct,
    concat_ranges,
    batch_by_weight,
)

_SPACE = ord(" ")
_CHARACTERS_AT_ONCE = 1_000_000
_HITS_AT_ONCE = 1_000_000
_ALIGNMENTS_PER_BATCH = 4096


@dataclass(frozen=True)
class MatchTolerance:
    """Match criteria: ``passage`` characters of an item, within an edit distance of ``edits``.

    Passages start every ``stride`` characters, with a final one aligned to the end of the item. A
    shorter item is a single passage whose edit budget drops by one per ``q`` missing characters,
    rounded up. Items too short even for an exact match (under 16 characters by default) never match.
    """

    passage: int = 64
    edits: int = 6
    stride: int = 16
    q: int = 8

    def __post_init__(self):
        if self.shared_qgrams < 1:
            raise ValueError(
                "so many edits can destroy every q-gram of a passage; lower q"
            )

    @property
    def shared_qgrams(self) -> int:
        """Minimum number of q-grams that a match shares with its passage."""
        return self.passage + 1 - self.q * (self.edits + 1)

    @property
    def band_step(self) -> int:
        """Stride between bands, in diagonals. Adjacent bands overlap by ``edits`` diagonals."""
        return 2 * (self.edits + 1)

    def budget(self, length: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return (length + 1 - self.shared_qgrams) // self.q - 1


class NormalizedTexts:
    """Concatenated texts as code points, normalized to space-delimited lowercase alphanumerics."""

    def __init__(self, texts: Sequence[str]):
        raw_codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
        codes = _build_normalization_table().take(raw_codes)
        keep_mask = codes != _SPACE
        keep_mask[1:] |= codes[:-1] != _SPACE
        self._origins = np.flatnonzero(keep_mask)
        self._raw_starts = counts_to_offsets([len(text) + 1 for text in texts])
        self.codes = codes.take(self._origins)
        bounds = np.searchsorted(self._origins, self._raw_starts)
        self.starts = bounds[:-1]
        self.ends = np.maximum(bounds[1:] - 1, bounds[:-1])

    def unfolded(self, text: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Clip normalized positions to their text's bounds and map them to original offsets."""
        clipped = np.clip(place, self.starts[text], self.ends[text] - 1)
        return self._origins[clipped] - self._raw_starts[text]


class PassageIndex:
    """Index of item passages, backed by a hash table from q-grams to their positions."""

    def __init__(
        self,
        item_ids: Sequence[int | None],
        texts: Sequence[str],
        tolerance: MatchTolerance,
    ):
        self._item_ids = list(item_ids)
        self._tolerance = tolerance
        items = NormalizedTexts(texts)
        self._codes = items.codes

        widths = np.minimum(items.ends - items.starts, tolerance.passage)
        max_offsets = items.ends - items.starts - widths
        self._passage_counts = (tolerance.budget(widths) >= 0) * (
            1 - -max_offsets // tolerance.stride
        )
        self._item = np.repeat(np.arange(len(texts)), self._passage_counts)
        offsets = np.minimum(
            concat_ranges(0, self._passage_counts) * tolerance.stride,
            max_offsets[self._item],
        )
        self._starts = items.starts[self._item] + offsets
        self._ends = self._starts + widths[self._item]

        self._slot_bits = min(24, len(items.codes).bit_length() + 5)
        slots = self._slots(items.codes)
        self._places = np.argsort(slots, kind="stable").astype(np.int32)
        slot_sizes = np.bincount(slots, minlength=1 << self._slot_bits)
        self._slot_bounds = counts_to_offsets(slot_sizes).astype(np.int32)
        self._slot_used = slot_sizes > 0

    def search(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return the matching items for each text as (item id, start, end, edits, coverage)."""
        chunks = [
            (doc, *span) for doc, text in enumerate(texts) for span in self._cuts(text)
        ]
        lengths = np.array([end - start for _, start, end in chunks])
        matches_by_doc_item = defaultdict(list)
        for batch in (
            chunks[batch_slice]
            for batch_slice in batch_by_weight(lengths, _CHARACTERS_AT_ONCE)
        ):
            docs = NormalizedTexts([texts[doc][start:end] for doc, start, end in batch])
            for chunk_idx, passage, start, end, edits in self._matches(docs):
                doc, chunk_start, _ = batch[chunk_idx]
                match = passage, start + chunk_start, end + chunk_start, edits
                matches_by_doc_item[doc, self._item[passage]].append(match)

        results: list[list[tuple]] = [[] for _ in texts]
        for (doc, item), matches in sorted(matches_by_doc_item.items()):
            passages, starts, ends, edits = zip(*matches)
            coverage = len(set(passages)) / self._passage_counts[item]
            results[doc].append(
                (self._item_ids[item], min(starts), max(ends), min(edits), coverage)
            )
        return results

    def _cuts(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield (start, end) chunks that overlap by more alphanumerics than a match can contain."""
        overlap_chars = self._tolerance.passage + self._tolerance.edits + 1
        overlap_pattern = re.compile(rf"(?:[\W_]*(?:[^\W_]|\Z)){{0,{overlap_chars}}}")
        for start in range(0, len(text), _CHARACTERS_AT_ONCE):
            yield start, overlap_pattern.match(text, start + _CHARACTERS_AT_ONCE).end()

    def _matches(self, docs: NormalizedTexts) -> Iterator[list[int]]:
        for regions in self._regions(docs):
            for batch_slice in blocks(regions.shape[1], _ALIGNMENTS_PER_BATCH):
                yield from self._align(docs, *regions[:, batch_slice]).T.tolist()

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a slot. Collisions only add hits, so the filter stays lossless."""
        num_qgrams = max(len(codes) - self._tolerance.q + 1, 0)
        hashes = np.zeros(num_qgrams, np.uint32)
        for offset in range(self._tolerance.q):
            hashes += codes[offset : offset + num_qgrams]
            hashes *= 0x9E3779B1
        return hashes >> (32 - self._slot_bits)

    def _regions(self, docs: NormalizedTexts) -> Iterator[np.ndarray]:
        """Yield regions passing the q-gram filter as (document, passage, lowest diagonal) columns."""
        tolerance = self._tolerance
        slots = self._slots(docs.codes)
        hit_positions = np.flatnonzero(self._slot_used.take(slots))
        slot_starts = self._slot_bounds[slots[hit_positions]]
        hit_counts = self._slot_bounds[slots[hit_positions] + 1] - slot_starts

        # Pad between documents so that all hits for a (band, passage) pair come from one document.
        padding = tolerance.passage + tolerance.band_step + tolerance.edits
        doc_shifts = len(self._codes) + 2 * padding * np.arange(len(docs.starts))
        shifted_positions = hit_positions + np.repeat(
            doc_shifts,
            np.diff(
                np.searchsorted(hit_positions, docs.starts), append=len(hit_positions)
            ),
        )

        for batch_slice in batch_by_weight(hit_counts, _HITS_AT_ONCE):
            batch_slice = slice(
                batch_slice.start,
                batch_slice.stop + tolerance.passage + tolerance.edits,
            )
            item_positions = self._places[
                concat_ranges(slot_starts[batch_slice], hit_counts[batch_slice])
            ]
            band, passage = self._full_bands(
                np.repeat(shifted_positions[batch_slice], hit_counts[batch_slice])
                - item_positions,
                item_positions,
            )
            diagonal = band * tolerance.band_step
            lookup_positions = diagonal + self._starts[passage] + padding
            doc = (
                np.searchsorted(docs.starts + doc_shifts, lookup_positions, "right") - 1
            )
            yield np.stack([doc, passage, diagonal - doc_shifts[doc]])

    def _full_bands(
        self, diagonals: np.ndarray, places: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the (band, passage) pairs that reach the shared q-gram threshold, as two arrays."""
        tolerance = self._tolerance
        min_hits = self._tolerance.shared_qgrams
        key_stride = len(self._codes) + tolerance.passage
        bands = diagonals // tolerance.band_step
        keys = bands * key_stride + places
        in_overlap = diagonals - bands * tolerance.band_step < tolerance.edits
        keys = distinct(np.concatenate([keys, keys[in_overlap] - key_stride]))

        window_ends = keys[min_hits - 1 :]
        dense_windows = np.flatnonzero(
            window_ends - keys[: len(window_ends)] <= tolerance.passage - tolerance.q
        )
        first_passage = np.searchsorted(
            self._ends, window_ends[dense_windows] % key_stride + tolerance.q
        )
        counts = np.maximum(
            np.searchsorted(self._starts, keys[dense_windows] % key_stride, "right")
            - first_passage,
            0,
        )
        pair_keys = np.repeat(
            keys[dense_windows] // key_stride, counts
        ) * key_stride + concat_ranges(first_passage, counts)
        return np.divmod(distinct(pair_keys), key_stride)

    def _align(
        self,
        docs: NormalizedTexts,
        doc: np.ndarray,
        passage: np.ndarray,
        diagonal: np.ndarray,
    ) -> np.ndarray:
        """Run banded alignment and return matches as (document, passage, start, end, edits) columns.

        Each DP cell is packed as edit distance * band width + the starting diagonal of its path.
        """
        tolerance = self._tolerance
        band_width = tolerance.band_step + 3 * tolerance.edits
        starts = self._starts[passage]
        lengths = self._ends[passage] - self._starts[passage]
        band_start = starts + diagonal - tolerance.edits
        positions = band_start + np.arange(tolerance.passage + band_width)[:, None]
        in_bounds = (positions >= docs.starts[doc]) & (positions < docs.ends[doc])
        doc_codes = docs.codes.take(positions, mode="clip") * in_bounds

        band_offsets = np.arange(band_width, dtype=np.int32)[:, None]
        costs = np.repeat(band_offsets, len(doc), axis=1)
        edit_cost = np.int32(band_width)
        for row in range(lengths.max()):
            passage_codes = self._codes.take(starts + row, mode="clip")
            next_costs = costs + edit_cost * (
                doc_codes[row : row + band_width] != passage_codes
            )
            np.minimum(next_costs[:-1], costs[1:] + edit_cost, out=next_costs[:-1])
            next_costs = (
                np.minimum.accumulate(next_costs - edit_cost * band_offsets)
                + edit_cost * band_offsets
            )
            costs = np.where(row < lengths, next_costs, costs)

        edits, start_offset = np.divmod(costs.min(axis=0), band_width)
        start = docs.unfolded(doc, band_start + start_offset)
        end = docs.unfolded(doc, band_start + costs.argmin(axis=0) + lengths - 1) + 1
        return np.stack([doc, passage, start, end, edits])[
            :, edits <= tolerance.budget(lengths)
        ]


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a code point lookup table that lowercases alphanumerics and maps the rest to a space."""
    codes = np.arange(0x110000, dtype="<u4")
    table = np.where(np.char.isalnum(codes.view("<U1")), codes, _SPACE).astype("<u4")
    for code in np.flatnonzero(np.char.istitle(table.view("<U1"))):
        table[code] = ord(chr(code).lower()[0])
    return table
