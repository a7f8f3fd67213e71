"""NumPy helpers for ragged arrays, shared by executor-side code."""

from collections.abc import Iterator

import numpy as np


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    ends = np.cumsum(counts, dtype=np.int64)
    return np.repeat(starts - ends + counts, counts) + np.arange(
        ends[-1] if len(ends) else 0
    )


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def batch_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_weight``. Oversized items get their own."""
    offsets = counts_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def blocks(count: int, block_size: int) -> Iterator[slice]:
    """Split ``count`` items into consecutive fixed-size slices."""
    return (slice(start, start + block_size) for start in range(0, count, block_size))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is faster than ``np.unique``."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
