"""Tests that packing preserves all tokens, follows the sum-of-squares rule and has low waste."""

import random
from collections import Counter, defaultdict

import numpy as np

from starforge.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from starforge.llm.queries import word_vocabulary
from starforge.llm.tokens import TOKEN_ID_DTYPE
from tests.llm.brute_force import documents, generate_prose


def test_chunk_placement_minimizes_sum_of_squares():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(30)
    gaps = {}

    def placement_cost(sequence_id: int, length: int) -> int:
        counts = Counter({**gaps, sequence_id: gaps[sequence_id] - length}.values())
        return sum(count**2 for gap, count in counts.items() if gap)

    for length in (rng.randint(1, 30) for _ in range(400)):
        costs = {
            candidate: placement_cost(candidate, length)
            for candidate, gap in gaps.items()
            if gap >= length
        }
        sequence_id, offset = packer.place(length)
        assert (
            costs[sequence_id] == min(costs.values())
            if costs
            else sequence_id not in gaps
        )
        assert offset == 30 - gaps.get(sequence_id, 30)
        gaps[sequence_id] = 30 - offset - length


def test_packs_all_tokens_into_contiguous_sequences(spark, plain_ids):
    rows = [(i, generate_prose(i, i % 37)) for i in range(300)]
    rows += [
        (300, None),
        (301, "a " * 63),
        (302, "a " * 64),
        (303, generate_prose(1, 30_000)),
    ]
    rows += [(None, "no id"), (304, "twice"), (304, "twice")]
    packed = pack_documents(
        documents(spark, rows), word_vocabulary(0), 64, pool_bytes=80_000
    )
    chunks = packed.collect()

    expected = Counter(
        (doc_id, start // 64, start, tuple(ids[start : start + 64]))
        for doc_id, text in rows
        for ids in [[*plain_ids(text), 0]]
        for start in range(0, len(ids), 64)
    )
    assert expected == Counter(
        (*c[:3], tuple(np.frombuffer(c.ids, TOKEN_ID_DTYPE))) for c in chunks
    )

    sequences = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (chunk.offset, chunk.length) == (
            len(sequences[chunk.sequence_id]) / 4,
            len(chunk.ids) / 4,
        )
        sequences[chunk.sequence_id] += chunk.ids
    assert max(map(len, sequences.values())) == 64 * 4
    assert len(sequences) <= 1.01 * sum(chunk.length for chunk in chunks) / 64
    assert (
        dict(assemble_sequences(packed).select("sequence_id", "ids").collect())
        == sequences
    )


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(documents(spark, []), word_vocabulary(0)).isEmpty()
