"""Length-delimited binary records of token ids, with an offset index for shuffled reads.

A dataset is a directory of shards plus a Parquet ``manifest`` that lists them. The manifest is
committed last, so a directory without one is incomplete. All numbers are little-endian.

``NNNNNN.records``
    One record per document: payload length (8 bytes), masked checksum of the length (4), payload,
    and masked checksum of the payload (4). The payload contains the document id (8), a non-null
    flag (1), the token id width (1), and the token ids, 2 bytes each if all fit and 4 otherwise.
``NNNNNN.index``
    One entry per record, plus one for the end of the shard: byte offset (8) and token offset within
    the shard (8). The entire index is framed as a single record.

Checksums are CRC-32, masked with a rotation and an addition so that a run of zero bytes or data
that embeds its own checksum does not pass validation.
"""

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starforge.llm.arrays import batch_by_weight
from starforge.llm.corpus import estimate_text_partitions, select_texts
from starforge.llm.tasks import arrow_schema, ship_library, slice_texts
from starforge.llm.tokens import ENCODE_BYTES, TOKEN_ID_DTYPE, Vocabulary
from starforge.sources.files import exists, qualify_path

SHARD_BYTES = 32 * 1024 * 1024

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<q?B")
_CRC_MASK_DELTA = 0xA282EAD8
_READ_BYTES = 4 * 1024 * 1024
_RECORDS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class CorruptRecord(ValueError):
    """Raised when a record fails length or checksum validation."""


def write_records(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, shard_bytes: int = SHARD_BYTES
) -> None:
    """Tokenize all documents and write them to a new dataset in ascending ``doc_id`` order.

    Each task writes one shard, covering about ``shard_bytes`` of text, to a temporary file and then
    renames it, so failed or duplicate task attempts leave no partial shards. Raises
    ``FileExistsError`` if ``folder`` already contains a dataset.

    Null or empty text produces a record containing only the end token. Null ids sort first. Rows
    with duplicate ids are all written, sorted by text. Empty input produces a dataset with no shards.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileExistsError(f"{folder} already holds a data set")
    ship_library(spark)
    write_partition = partial(
        _write_shard, vocabulary=vocabulary, folder=qualify_path(spark, folder)
    )
    # Add a text prefix to the partition key so that skewed or null ids can span multiple shards.
    shards = (
        select_texts(docs)
        .repartitionByRange(
            estimate_text_partitions(docs, shard_bytes),
            "doc_id",
            expr("left(text, 32)"),
        )
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, "shard long, records long, tokens long")
    )
    # There is only one row per shard, so a single-partition window is safe for the running total.
    manifest = shards.selectExpr(
        "*", "sum(tokens) OVER (ORDER BY shard) - tokens AS start"
    )
    manifest.write.mode("overwrite").parquet(f"{folder}/manifest")


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records in a dataset, returning ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the record's global token offset. If ``shuffle_seed`` is set, shards and the records
    within each shard are shuffled deterministically. Each record is fetched by its indexed offset.
    A corrupt record or index fails the read with ``CorruptRecord``.
    """
    ship_library(spark)
    manifest = spark.read.parquet(f"{folder}/manifest")
    sort_key = "shard" if shuffle_seed is None else f"xxhash64({shuffle_seed}, shard)"
    ranked_shards = manifest.selectExpr(
        "*", f"row_number() OVER (ORDER BY {sort_key}) - 1 AS turn"
    )
    location = qualify_path(spark, folder)
    schema = arrow_schema(_RECORDS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            for rows in _read_shard(
                location, shard["shard"], shard["start"], shuffle_seed
            ):
                yield pa.record_batch(list(zip(*rows)), schema=schema)

    return ranked_shards.repartitionById(max(manifest.count(), 1), "turn").mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )


def frame_record(payload: bytes) -> bytes:
    """Frame a payload with a length prefix and checksums of the length and the payload."""
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def unframe_record(record: bytes) -> bytes:
    """Validate a record's length and checksums and return its payload."""
    payload = record[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size]
    if frame_record(payload) != record:
        raise CorruptRecord("a record does not match its length or checksum")
    return payload


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return _CHECKSUM.pack(
        ((checksum >> 15 | checksum << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    )


def _serialize(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    width = 2 if token_ids.max() <= 0xFFFF else 4
    return (
        _HEADER.pack(doc_id or 0, doc_id is not None, width)
        + token_ids.astype(f"<u{width}").tobytes()
    )


def _deserialize(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, width = _HEADER.unpack_from(payload)
    token_ids = np.frombuffer(payload, f"<u{width}", offset=_HEADER.size)
    return doc_id if has_id else None, token_ids.astype(TOKEN_ID_DTYPE)


def _write_shard(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, folder: str
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"], ENCODE_BYTES)
    )
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    shard_id = TaskContext.get().partitionId()
    index, num_bytes, num_tokens = [(0, 0)], 0, 0
    with _open_atomic_output(folder, f"{shard_id:06d}.records") as out:
        for chunk in chain([first_chunk], chunks):
            for doc_id, encoded in zip(
                chunk["doc_id"].to_pylist(), vocabulary.encode(chunk["text"])
            ):
                token_ids = np.frombuffer(encoded, TOKEN_ID_DTYPE)
                num_bytes += out.write(frame_record(_serialize(doc_id, token_ids)))
                num_tokens += len(token_ids)
                index.append((num_bytes, num_tokens))
    with _open_atomic_output(folder, f"{shard_id:06d}.index") as out:
        out.write(frame_record(np.array(index, "<i8").tobytes()))
    yield pa.record_batch(
        {"shard": [shard_id], "records": [len(index) - 1], "tokens": [num_tokens]}
    )


def _read_shard(
    folder: str, shard_id: int, base_token_offset: int, seed: int | None
) -> Iterator[list[tuple]]:
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_input_file(f"{path}/{shard_id:06d}.index") as source:
        byte_offsets, token_offsets = (
            np.frombuffer(unframe_record(source.read()), "<i8").reshape(-1, 2).T
        )
    sizes = np.diff(byte_offsets)
    read_order = np.arange(len(sizes))
    if seed is not None:
        np.random.default_rng([abs(seed), shard_id]).shuffle(read_order)
    with filesystem.open_input_file(f"{path}/{shard_id:06d}.records") as source:
        for batch_slice in batch_by_weight(sizes[read_order], _READ_BYTES):
            rows = []
            for record_idx in read_order[batch_slice]:
                doc_id, token_ids = _deserialize(
                    unframe_record(
                        source.read_at(sizes[record_idx], byte_offsets[record_idx])
                    )
                )
                rows.append(
                    (
                        doc_id,
                        base_token_offset + token_offsets[record_idx],
                        len(token_ids),
                        token_ids.tobytes(),
                    )
                )
            yield rows


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file and rename it to ``name`` on success."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{name}-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as out:
        yield out
    filesystem.move(temp_path, f"{path}/{name}")


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), os.path.normpath(path)
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)
