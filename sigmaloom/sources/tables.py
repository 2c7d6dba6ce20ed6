"""Idempotent table writes: a rerun or a replayed micro-batch produces the same rows as a single run."""

import json
import logging
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sigmaloom.sources.folder import Folder

_log = logging.getLogger(__name__)

_BATCH_FOLDER_PATTERN = re.compile(r"batch_id=(\d+)")
_METADATA_FILE = "_notes.json"

# By default, JSON output omits null fields and truncates timestamps to milliseconds.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if `path` does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if Folder(spark, path).exists()
        else create_empty_df(spark, schema)
    )


def list_partition_folders(
    spark: SparkSession, path: str, column: str
) -> dict[str, str]:
    """Map each value of a table's first partition column to its folder path."""
    names = (
        name for name in Folder(spark, path).names() if name.startswith(f"{column}=")
    )
    return {unquote(name.partition("=")[2]): f"{path}/{name}" for name in names}


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    column: str,
    values: Iterable[Any],
) -> DataFrame:
    """Read selected partitions of a Parquet table. Unlike a filter, this avoids listing files in other partitions."""
    partition_paths = list_partition_folders(spark, path, column)
    folders = [
        partition_paths[value]
        for value in partition_paths.keys() & set(map(str, values))
    ]
    return (
        spark.read.schema(schema).option("basePath", path).parquet(*folders)
        if folders
        else create_empty_df(spark, schema)
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader (oldest file first). Writers must move only complete files into the source folder."""
    # By default, Spark ignores a file that arrives over a week late with its original modification time.
    reader = spark.readStream.option("maxFileAge", "3650d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream. The streaming jobs also accept any other source with the same schema."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(path, recursiveFileLookup=True)
    )


def replace_partitions(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    file_format: str = "parquet",
    rebalance: bool = True,
) -> None:
    """Write `rows` with dynamic partition overwrite, leaving other partitions unchanged.

    Rebalancing produces few files per partition while still splitting large partitions across tasks. Disable it
    to avoid the shuffle when each task holds only a few partitions.
    """
    output_df = rows.hint("rebalance", *partition_by) if rebalance else rows
    writer = (
        output_df.write.partitionBy(*partition_by).mode("overwrite").format(file_format)
    )
    writer.options(partitionOverwriteMode="dynamic", **_JSON_OPTIONS).save(path)
    _log.info("Wrote partitions of %s", path)


def overwrite_day_partitions(
    rows: DataFrame, day: Column, days: DataFrame, path: str
) -> None:
    """Write JSON Lines partitioned by `day`, overwriting all `days` (a single column), even those with no rows.

    A blank line, which JSON readers skip, is written to each of those partitions to force the overwrite.
    """
    lines = rows.select(
        day.alias("day"), to_json(struct("*"), _JSON_OPTIONS).alias("line_text")
    )
    replace_partitions(
        lines.union(days.withColumn("_blank", lit(""))), path, "day", file_format="text"
    )


def append_batch(
    rows: DataFrame,
    path: str,
    partition_column: str,
    batch_id: int,
    rebalance: bool = True,
) -> None:
    """Append a micro-batch to a Parquet table, subpartitioned by `batch_id` so a replay overwrites its own output."""
    replace_partitions(
        rows.withColumn("batch_id", lit(batch_id)),
        path,
        partition_column,
        "batch_id",
        rebalance=rebalance,
    )


def collect_distinct_values(rows: DataFrame, column: str) -> list[Any]:
    """Collect a column's distinct values to the driver, such as the day partitions affected by a batch."""
    return [value for (value,) in rows.select(column).distinct().collect()]


class BatchTable:
    """An append-only table with one folder per micro-batch.

    Each batch is written to a staging folder and committed by rename, so readers never see a partial batch.
    Committed batches are never recomputed. Like streaming checkpoints, this requires an atomic rename.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.file_format = file_format
        self._schema: StructType | None = None

    def write(
        self,
        batch_id: int | str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit a batch by number or name unless it already exists. `notes` is small metadata stored with it."""
        self._schema = rows.schema
        if self.has(batch_id):
            _log.info("Batch %s is already in %s", batch_id, self.folder.path)
            return
        staging_folder = self.folder / f"_staged-{uuid.uuid4().hex}"
        writer = rows.write.format(self.file_format).partitionBy(*partition_by)
        writer.options(**_JSON_OPTIONS).save(staging_folder.path)
        if notes is not None:
            staging_folder.write_text(_METADATA_FILE, json.dumps(notes))
        staging_folder.rename(self._batch_folder(batch_id))
        _log.info("Wrote batch %s to %s", batch_id, self.folder.path)

    def has(self, batch_id: int | str) -> bool:
        return self._batch_folder(batch_id).exists()

    def latest(self, before: int | None = None) -> int | None:
        """Return the highest committed batch ID (below `before`, if given), or None if there is none."""
        # Check the two preceding IDs first so a running job avoids listing a folder that grows with every batch.
        for batch_id in () if before is None else (before - 1, before - 2):
            if self.has(batch_id):
                return batch_id
        batch_ids = (
            int(match[1])
            for match in map(_BATCH_FOLDER_PATTERN.fullmatch, self.folder.names())
            if match
        )
        return max(
            (batch_id for batch_id in batch_ids if before is None or batch_id < before),
            default=None,
        )

    def read(
        self, batch_id: int | None = None, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a single batch or, by default, all batches with a `batch_id` column."""
        schema = schema or self._schema
        reader = self.spark.read.format(self.file_format)
        source = self.folder if batch_id is None else self._batch_folder(batch_id)
        return (reader.schema(schema) if schema else reader).load(source.path)

    def notes(self, batch_id: int) -> dict[str, Any]:
        return json.loads(self._batch_folder(batch_id).read_text(_METADATA_FILE))

    def _batch_folder(self, batch_id: int | str) -> Folder:
        return self.folder / f"batch_id={batch_id}"


class SnapshotStore(BatchTable):
    """State persisted between micro-batches as a table, for use in regular joins and aggregations.

    A replay needs only the preceding snapshot, so older snapshots written by this instance are deleted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._written: list[int] = []

    def save(
        self, batch_id: int, rows: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Write the snapshot unless it already exists, and return the stored rows."""
        if not self.has(batch_id):
            self.write(batch_id, rows, notes=notes)
            self._written.append(batch_id)
            while len(self._written) > 2:
                self._batch_folder(self._written.pop(0)).remove()
        return self.read(batch_id, rows.schema)

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the latest snapshot before `batch_id`, or None if there is none."""
        previous_id = self.latest(before=batch_id)
        return None if previous_id is None else self.read(previous_id)
