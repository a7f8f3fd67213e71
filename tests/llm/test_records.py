"""Tests for record round trips, in sorted and shuffled order, and corruption detection."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from starforge.llm.queries import word_vocabulary
from starforge.llm.records import (
    CorruptRecord,
    frame_record,
    read_records,
    unframe_record,
    write_records,
)
from starforge.llm.tokens import TOKEN_ID_DTYPE
from tests.llm.brute_force import documents, generate_prose

SORTED_DOCUMENTS = [
    (None, "no id"),
    (-5, None),
    (0, ""),
    (1, "a"),
    (1, "b"),
    (1, "b"),
    (2, generate_prose(0, 9000)),
]
SORTED_DOCUMENTS += [(i, generate_prose(i, 100)) for i in range(3, 90)]


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_round_trip_preserves_token_ids_and_order(spark, tmp_path, plain_ids, end_id):
    output_dir = str(tmp_path / "with space")
    write_records(
        documents(spark, SORTED_DOCUMENTS[::-1]),
        word_vocabulary(end_id),
        output_dir,
        30_000,
    )
    assert len(list(tmp_path.glob("*/*.records"))) > 2

    records = read_records(spark, output_dir).collect()
    start = 0
    for record, (doc_id, text) in zip(records, SORTED_DOCUMENTS, strict=True):
        ids = [*plain_ids(text), end_id]
        assert record[:3] == (doc_id, start, len(ids))
        assert np.frombuffer(record.ids, TOKEN_ID_DTYPE).tolist() == ids
        start += len(ids)

    shuffled = read_records(spark, output_dir, shuffle_seed=3).collect()
    assert shuffled != records
    assert shuffled == read_records(spark, output_dir, shuffle_seed=3).collect()
    assert sorted(shuffled, key=lambda record: record.start) == records


def test_detects_corruption_and_truncation_at_every_offset():
    record = frame_record(b"payload")
    assert (len(record), unframe_record(record)) == (8 + 4 + 7 + 4, b"payload")
    for offset in range(len(record)):
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[:offset], bytes(offset)):
            with pytest.raises(CorruptRecord):
                unframe_record(corrupted)


def test_raises_on_overwrite_and_on_reading_corrupt_shard(spark, tmp_path):
    docs = documents(spark, [(1, "some words")])
    write_records(docs, word_vocabulary(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        write_records(docs, word_vocabulary(1), str(tmp_path))
    (shard,) = tmp_path.glob("*.records")
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecord"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_records(documents(spark, []), word_vocabulary(1), str(tmp_path))
    assert read_records(spark, str(tmp_path)).isEmpty()
