"""Store token sequences as length-delimited binary records, with a separate index for random access.

Record layout (all fields little-endian):

    uint64  length of the payload
    uint32  masked CRC-32 of those eight bytes
    payload: int64 doc_id, uint8 1 if that id is not null, uint8 bytes per token id (2 or 4), the token ids
    uint32  masked CRC-32 of the payload

A dataset is a directory with the record files in `data` and a Parquet table in `index`. Every task attempt writes
a uniquely named file, and only the file of the attempt that Spark commits is indexed. Executor loss therefore
cannot corrupt the dataset, and no rename is needed. Readers must use the index instead of listing the files.
"""

import math
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
    zeroifnull,
)

from sigmaloom.llm.corpus import size_aware_join, text_or_empty
from sigmaloom.llm.ragged import Ragged
from sigmaloom.llm.tokens import Encoder, token_id_dtype, broadcast_tokenizer
from sigmaloom.session import get_shuffle_partitions
from sigmaloom.sources.folder import Folder

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER = "<q?B"

# Standard CRC masking constant, as used by TFRecord.
_MASK_DELTA = 0xA282EAD8

_INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, size bigint, tokens_before bigint, n_tokens bigint"

# Approximate size of the record batches that a read task emits.
_READ_BYTES = 4 * 2**20


class CorruptRecordError(ValueError):
    """Raised when a record's length or checksums do not match its bytes."""


def write_records(
    documents: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    file_bytes: int = 32 * 2**20,
) -> None:
    """Tokenize each text, append `end_id`, and write a new dataset sorted by `doc_id`.

    Files hold about `file_bytes` of text each, and their names also sort in id order. Every row becomes a record:
    empty text yields only `end_id`, null ids sort first, and rows with the same id are ordered by text.
    """
    spark = documents.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_json)
    data_uri = (Folder(spark, path) / "data").uri()
    dtype = token_id_dtype(tokenizer.value, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = Encoder(tokenizer.value)
        filename = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.rec"
        fs, folder = FileSystem.from_uri(data_uri)
        fs.create_dir(folder)
        offset = n_tokens = 0
        with fs.open_output_stream(f"{folder}/{filename}") as file:
            for batch in chain([first_batch], batches):
                ids = encoder.encode(batch["text"], end_id)
                cast_ids = ids.holding(ids.values.astype(dtype))
                records = [
                    frame(_encode_payload(*row))
                    for row in zip(batch["doc_id"].to_pylist(), cast_ids, strict=True)
                ]
                file.write(b"".join(records))
                sizes = np.array([len(record) for record in records])
                columns = [
                    [filename] * len(sizes),
                    offset + sizes.cumsum() - sizes,
                    sizes,
                    n_tokens + ids.offsets[:-1],
                ]
                column_names = [
                    "doc_id",
                    "file",
                    "offset",
                    "size",
                    "tokens_before",
                    "n_tokens",
                ]
                yield pa.record_batch(
                    [batch["doc_id"], *columns, ids.lengths], column_names
                )
                offset, n_tokens = offset + sizes.sum(), n_tokens + len(ids.values)

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    (n_bytes,) = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()
    # Parallelise a small corpus across cores too, with files as small as a sixteenth of the target size.
    n_files = max(
        math.ceil(n_bytes / file_bytes),
        min(spark.sparkContext.defaultParallelism, 16 * n_bytes // file_bytes),
        1,
    )
    sorted_texts = texts.repartitionByRange(n_files, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{path}/index"
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's `doc_id`, `file`, byte `offset` and `size`, and `start` (its global token offset)."""
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    files = files.select(
        "file",
        (F.sum("tokens").over(Window.orderBy("file")) - col("tokens")).alias("earlier"),
    )
    start = col("earlier") + col("tokens_before")
    return size_aware_join(index, files, "file").select(
        "doc_id", "file", "offset", "size", start.alias("start")
    )


def sort_index_by_file(index: DataFrame) -> DataFrame:
    """Repartition and sort the index so that each task reads large byte ranges sequentially."""
    block_id = floor(col("offset") / _READ_BYTES)
    n_partitions = get_shuffle_partitions(index.sparkSession)
    return index.repartition(n_partitions, "file", block_id).sortWithinPartitions(
        "file", "offset"
    )


def shuffle_index(index: DataFrame, seed: int) -> DataFrame:
    """Shuffle the index into a random order that depends only on `seed`, without rewriting any records."""
    sort_key = xxhash64(lit(seed), "start")
    return index.repartitionByRange(
        get_shuffle_partitions(index.sparkSession), sort_key
    ).sortWithinPartitions(sort_key)


def read_records(path: str, index: DataFrame) -> DataFrame:
    """Read and validate the records for the given index rows, preserving their order.

    Returns `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32). A corrupt record fails the job.
    """
    data_uri = (Folder(index.sparkSession, path) / "data").uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(data_uri)
        for batch in batches:
            slice_starts = np.flatnonzero(
                np.diff(batch["size"].to_numpy().cumsum() // _READ_BYTES, prepend=-1)
            )
            for start, n_rows in zip(
                slice_starts, np.diff(slice_starts, append=batch.num_rows), strict=True
            ):
                yield _read_records(fs, folder, batch.slice(start, n_rows))

    return index.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def masked_crc32(data: bytes) -> bytes:
    """Return the CRC-32, rotated and offset so that it stays reliable for data with embedded checksums."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def frame(payload: bytes) -> bytes:
    """Encode `payload` as a record with a length prefix and checksums."""
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return length + masked_crc32(length) + payload + masked_crc32(payload)


def decode_record(record: bytes) -> bytes:
    """Validate a complete record and return its payload."""
    payload = record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
    if frame(payload) != record:
        raise CorruptRecordError("The length or a checksum of the record is wrong")
    return payload


def _encode_payload(doc_id: int | None, ids: np.ndarray) -> bytes:
    return (
        struct.pack(_HEADER, doc_id or 0, doc_id is not None, ids.itemsize)
        + ids.tobytes()
    )


def _read_records(
    fs: FileSystem, folder: str, entries: pa.RecordBatch
) -> pa.RecordBatch:
    doc_ids, sequences = [], []
    locations = entries.select(["file", "offset", "size"]).to_pylist()
    for filename, file_locations in groupby(
        locations, lambda location: location["file"]
    ):
        with fs.open_input_file(f"{folder}/{filename}") as file:
            for location in file_locations:
                try:
                    payload = decode_record(
                        file.read_at(location["size"], location["offset"])
                    )
                except CorruptRecordError as error:
                    error.add_note(f"At byte {location['offset']} of {filename}")
                    raise
                doc_id, has_id, itemsize = struct.unpack_from(_HEADER, payload)
                doc_ids.append(doc_id if has_id else None)
                sequences.append(
                    np.frombuffer(
                        payload, f"<u{itemsize}", offset=struct.calcsize(_HEADER)
                    )
                )
    ids = Ragged.of_lengths(
        np.concatenate(sequences, dtype="<u4"),
        [len(sequence) for sequence in sequences],
    )
    columns = [
        pa.array(doc_ids, pa.int64()),
        entries["start"],
        ids.lengths,
        ids.to_binary(),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
