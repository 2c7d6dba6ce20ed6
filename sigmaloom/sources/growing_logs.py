"""Incremental reads of append-only CSV logs. Spark's file sources can only read whole files.

A *range* covers the bytes of `file_path` from `start` (inclusive) to `end` (exclusive). A line belongs to the range
that contains its line feed, so ranges can be split at any offset, and an incomplete line is deferred to a later
range with no timeout. Each range also records the log's `size`, `modified` time and `checksum` at planning time.
"""

import zlib
from collections.abc import Iterator
from io import BufferedReader
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    least,
    lit,
    regexp_replace,
    sequence,
    struct,
    unix_millis,
    when,
)

from sigmaloom.session import get_shuffle_partitions
from sigmaloom.sources.csv_logs import LOG_SUFFIX, WHOLE_FILE_BYTES, file_origin_columns
from sigmaloom.sources.tables import create_empty_df

# A logger marks `name.csv` as complete by writing a non-empty marker file, `name.csv.closed`.
CLOSED_SUFFIX = ".closed"

_RANGES_SCHEMA = "file_path string, start bigint, end bigint, size bigint, modified bigint, checksum bigint"
_PAGE_BYTES = 4096
_BLANK_BYTES = " \r\n\ufeff".encode()


def find_unread_ranges(
    spark: SparkSession,
    path: str,
    previous_ranges: DataFrame | None,
    all_closed: bool = False,
) -> DataFrame:
    """Return one range per log under `path`, from its end offset in `previous_ranges` to its current size.

    A closed log's range is extended by one byte to represent the trailing line feed that it may lack. A log that
    has shrunk, or whose previously read bytes differ at the start or end, is treated as replaced and read from the
    beginning. Only logs whose size or modification time has changed are opened.
    """
    glob_pattern = f"*{LOG_SUFFIX}{{,{CLOSED_SUFFIX}}}"
    files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=glob_pattern
    )
    is_marker = col("_metadata.file_path").endswith(CLOSED_SUFFIX)
    logs = files.groupBy(
        regexp_replace("_metadata.file_path", rf"\Q{CLOSED_SUFFIX}\E\z", "").alias(
            "file_path"
        )
    ).agg(
        F.max(when(~is_marker, col("length"))).alias("size"),
        F.max(when(~is_marker, unix_millis("modificationTime"))).alias("modified"),
        bool_or(is_marker | lit(all_closed)).alias("closed"),
    )
    known_ranges = (
        create_empty_df(spark, _RANGES_SCHEMA)
        if previous_ranges is None
        else previous_ranges
    )
    joined = logs.dropna().join(
        known_ranges.select("file_path", struct("*").alias("known")),
        "file_path",
        "full",
    )
    return joined.repartition(get_shuffle_partitions(spark), "file_path").mapInArrow(
        _plan_ranges, _RANGES_SCHEMA
    )


def read_ranges(ranges: DataFrame, chunk_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """Read the ranges as standalone CSV chunks, returning `folder`, `file_name` and `csv_text` with a header."""
    start, end = col("start"), col("end")
    return (
        ranges.where(start < end)
        .withColumn(
            "start", explode(sequence(start, end - 1, lit(chunk_bytes).cast("long")))
        )
        .withColumn("end", least(end, start + chunk_bytes))
        .repartition(get_shuffle_partitions(ranges.sparkSession), "file_path", "start")
        .mapInArrow(_read_chunks, "file_path string, content binary")
        .select(*file_origin_columns(), col("content").cast("string").alias("csv_text"))
    )


def _plan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ranges = [_next_range(log) for log in batch.to_pylist()]
        yield pa.RecordBatch.from_struct_array(pa.array(ranges, batch["known"].type))


def _next_range(log: dict) -> dict:
    previous = log["known"]
    if log["size"] is None:
        return previous | {"start": previous["end"]}
    if previous and (previous["size"], previous["modified"]) == (
        log["size"],
        log["modified"],
    ):
        start = previous["end"]
        checksum = previous["checksum"]
    else:
        with _open(log["file_path"]) as file:
            can_resume = (
                previous
                and previous["size"] <= log["size"]
                and _checksum(file, previous["size"]) == previous["checksum"]
            )
            start, checksum = previous["end"] if can_resume else 0, _checksum(
                file, log["size"]
            )
    return log | {
        "start": start,
        "end": max(start, log["size"] + log["closed"]),
        "checksum": checksum,
    }


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in batch.to_pylist():
            with _open(chunk["file_path"]) as file:
                # Skip a log that was replaced after its range was planned. The next planning pass picks it up.
                if _checksum(file, chunk["size"]) != chunk["checksum"]:
                    continue
                file.seek(0)
                header = next((line for line in file if line.strip(_BLANK_BYTES)), b"")
                lines = _read_lines_ending_in_range(
                    file, chunk["start"], chunk["end"], chunk["size"]
                )
            yield pa.record_batch(
                {"file_path": [chunk["file_path"]], "content": [header + b"\n" + lines]}
            )


def _open(hadoop_uri: str) -> BufferedReader:
    """Open a Hadoop URI with Arrow, which requires ASCII-only URIs and uses `s3://` instead of `s3a://`."""
    filesystem, path = FileSystem.from_uri(
        quote(hadoop_uri, safe=punctuation).replace("s3a://", "s3://", 1)
    )
    return BufferedReader(filesystem.open_input_file(path))


def _checksum(file: BufferedReader, size: int) -> int:
    """Return the CRC32 of the first and last pages of the file's first `size` bytes, tolerating truncation."""
    checksum = 0
    page_size = min(size, _PAGE_BYTES)
    current_size = file.raw.size()
    for start in (0, size - page_size):
        file.seek(min(start, current_size))
        checksum = zlib.crc32(file.read(page_size), checksum)
    return checksum


def _read_lines_ending_in_range(
    file: BufferedReader, start: int, end: int, size: int
) -> bytes:
    line_start = file.seek(_find_line_start(file, start))
    data = file.read(min(end, size) - line_start)
    return data if end > size else data[: data.rfind(b"\n") + 1]


def _find_line_start(file: BufferedReader, position: int) -> int:
    """Return the start offset of the line containing the byte at `position`."""
    while position > 0:
        page_start = file.seek(max(position - _PAGE_BYTES, 0))
        if (line_feed := file.read(position - page_start).rfind(b"\n")) >= 0:
            return page_start + line_feed + 1
        position = page_start
    return 0
