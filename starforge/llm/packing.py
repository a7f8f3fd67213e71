"""Pack documents into training sequences using sum-of-squares bin packing.

The algorithm counts open sequences by gap (remaining capacity) and places each chunk so as to
minimize the sum of the squared counts. This keeps all gap sizes available, so most sequences
are filled exactly. See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing".
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from starforge.llm.corpus import estimate_text_partitions, select_texts
from starforge.llm.tasks import map_texts
from starforge.llm.tokens import ENCODE_BYTES, TOKEN_ID_DTYPE, Vocabulary

POOL_BYTES = 32 * 1024 * 1024

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def pack_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, splitting only longer documents.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based), ``start`` (within the document),
    ``length``, ``ids``, ``sequence_id`` and ``offset`` (within the sequence, without gaps).

    Chunks are hash-partitioned at about ``pool_bytes`` of text per partition, so each partition has
    the length distribution of the corpus. Each task streams one partition, longest chunk first.

    A null or empty text yields one chunk holding only the end token. Duplicate rows and null
    ``doc_id`` values are preserved. Length ties are broken by ID. Empty input returns no rows.
    """
    chunk_fn = partial(_chunk_documents, vocabulary=vocabulary, capacity=capacity)
    return (
        map_texts(select_texts(docs_df), chunk_fn, _CHUNKS_SCHEMA, ENCODE_BYTES)
        .repartition(
            estimate_text_partitions(docs_df, pool_bytes),
            "doc_id",
            "piece",
            expr("crc32(ids)"),
        )
        .sortWithinPartitions(desc("length"), "doc_id", "piece", "ids")
        .mapInArrow(
            partial(_pack_chunks, capacity=capacity),
            f"{_CHUNKS_SCHEMA}, sequence_id long, offset long",
        )
    )


def assemble_sequences(chunks_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    return (
        chunks_df.groupBy("sequence_id")
        .agg(expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, X'', (joined, piece) -> concat(joined, piece.ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


class SumOfSquaresPacker:
    """Bin packer that indexes open sequences by remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self._counts = np.zeros(capacity, np.int64)
        self._open: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence ID and the offset within it."""
        gap = self._best_gap(length)
        if gap == self.capacity:
            sequence_id = self.sequences
            self.sequences += 1
        else:
            sequence_id = self._open[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._open[gap - length].append(sequence_id)
            self._counts[gap - length] += 1
        return sequence_id, self.capacity - gap

    def _best_gap(self, length: int) -> int:
        """Return the smallest gap that minimizes the sum of squares, or ``capacity`` if none fits.

        Chunks arrive longest first, so a sequence opened early just to diversify gap sizes might
        have no chunks left to fill it.
        """
        gaps = np.flatnonzero(self._counts[length:]) + length
        if not len(gaps):
            return self.capacity
        remaining = gaps - length
        cost_delta = (
            1
            - 2 * self._counts[gaps]
            + (remaining > 0) * (2 * self._counts[remaining] + 1)
        )
        return int(gaps[cost_delta.argmin()])


def _chunk_documents(
    batch: pa.RecordBatch, vocabulary: Vocabulary, capacity: int
) -> list:
    chunks = []
    for doc_id, encoded in zip(
        batch["doc_id"].to_pylist(), vocabulary.encode(batch["text"])
    ):
        token_ids = np.frombuffer(encoded, TOKEN_ID_DTYPE)
        for chunk_idx, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append((doc_id, chunk_idx, start, len(chunk), chunk.tobytes()))
    return list(zip(*chunks))


def _pack_chunks(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    packer = SumOfSquaresPacker(capacity)
    base_sequence_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        placements = [packer.place(length) for length in batch["length"].to_pylist()]
        local_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
        batch_with_ids = batch.append_column(
            "sequence_id", pa.array(base_sequence_id + local_ids)
        )
        yield batch_with_ids.append_column("offset", pa.array(offsets))
    pa.default_memory_pool().release_unused()
