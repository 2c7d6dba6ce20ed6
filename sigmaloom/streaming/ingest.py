"""Jobs that ingest measurements from CSV logs into the stream and the archives."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sigmaloom.functions.times import hour_key, parse_timestamp
from sigmaloom.operators.delivery import (
    DEFAULT_RETRY_POLICY,
    RetryPolicy,
    Sender,
    deliver_records,
)
from sigmaloom.operators.prepare import prepare_readings, with_event_time
from sigmaloom.schemas import MEASUREMENT_COLUMNS, READINGS
from sigmaloom.sources import csv_logs
from sigmaloom.sources.archive import archive_lines
from sigmaloom.sources.measurements import parse_records
from sigmaloom.sources.tables import BatchTable, append_batch, read_table
from sigmaloom.streaming.log_feeds import FINISHED_LOG_FEED, LogFeed
from sigmaloom.streaming.runner import CONTINUOUS, RunConfig, start, start_foreach_batch

BAD_TIME = "bad_time"
PARSED_READINGS_SCHEMA = f"{READINGS}, event_time timestamp_ntz, date_key string"

_DELIVERIES_FOLDER = "deliveries"
_DELIVERIES_SCHEMA = (
    "folder string, file_name string, routing_key string, payload binary, "
    "chunk_id string, attempts int, delivered boolean, waited_seconds double, send_error string"
)
_QUARANTINE_FOLDER = "quarantine"
_QUARANTINE_SCHEMA = "folder string, file_name string, line string, reason string"


def read_deliveries(spark: SparkSession, progress_dir: str) -> DataFrame:
    """Read the delivery status of every produced record. Pass undelivered records to `deliver_records` to retry."""
    return read_table(spark, f"{progress_dir}/{_DELIVERIES_FOLDER}", _DELIVERIES_SCHEMA)


def read_quarantine(spark: SparkSession, progress_dir: str) -> DataFrame:
    """Read a job's quarantined CSV lines, with their source file and rejection `reason`."""
    return read_table(spark, f"{progress_dir}/{_QUARANTINE_FOLDER}", _QUARANTINE_SCHEMA)


def start_producer(
    spark: SparkSession,
    csv_dir: str,
    sender: Sender,
    progress_dir: str,
    *,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    feed: LogFeed = FINISHED_LOG_FEED,
    run: RunConfig = CONTINUOUS,
) -> StreamingQuery:
    """Send each new CSV log record as JSON. See `read_deliveries` and `read_quarantine` for failures."""
    deliveries = BatchTable(spark, f"{progress_dir}/{_DELIVERIES_FOLDER}")
    quarantine = BatchTable(spark, f"{progress_dir}/{_QUARANTINE_FOLDER}")

    def send_batch(lines: DataFrame, batch_id: int) -> None:
        quarantine.write(
            batch_id, _select_quarantined_lines(lines, _surplus_fields_reason())
        )
        deliveries.write(
            batch_id, deliver_records(csv_logs.encode_records(lines), sender, policy)
        )

    return feed.start(spark, csv_dir, send_batch, progress_dir, run)


def start_csv_archiver(
    spark: SparkSession,
    csv_dir: str,
    archive_dir: str,
    progress_dir: str,
    *,
    feed: LogFeed = FINISHED_LOG_FEED,
    run: RunConfig = CONTINUOUS,
) -> StreamingQuery:
    """Append new CSV log records to a typed Parquet archive partitioned by event hour."""
    quarantine = BatchTable(spark, f"{progress_dir}/{_QUARANTINE_FOLDER}")

    def archive_batch(lines: DataFrame, batch_id: int) -> None:
        has_bad_time = (col("kind") == csv_logs.RECORD) & parse_timestamp(
            col("time_text")
        ).isNull()
        lines_with_time = csv_logs.with_field_columns(lines, {"time_text": "timestamp"})
        quarantine.write(
            batch_id,
            _select_quarantined_lines(
                lines_with_time, _surplus_fields_reason().when(has_bad_time, BAD_TIME)
            ),
        )
        readings = prepare_readings(csv_logs.parse_csv_measurements(lines), require=())
        rows = readings.select(
            *MEASUREMENT_COLUMNS, hour_key(col("event_time")).alias("event_hour")
        )
        append_batch(rows, archive_dir, "event_hour", batch_id)

    return feed.start(spark, csv_dir, archive_batch, progress_dir, run)


def _surplus_fields_reason() -> Column:
    return when(col("kind") == csv_logs.SURPLUS_FIELDS, csv_logs.SURPLUS_FIELDS)


def _select_quarantined_lines(lines: DataFrame, reason: Column) -> DataFrame:
    return lines.select("folder", "file_name", "line", reason.alias("reason")).where(
        "reason IS NOT NULL"
    )


def start_raw_archiver(
    records: DataFrame,
    archive_dir: str,
    progress_dir: str,
    *,
    run: RunConfig = CONTINUOUS,
) -> StreamingQuery:
    """Append the unparsed lines of a raw record stream to an archive partitioned by UTC arrival hour.

    Records arrive in time order, so no shuffle is needed. Spark's file sink guarantees exactly-once writes.
    """
    if run.from_latest:
        raise ValueError(
            "The raw archive keeps the whole stream and cannot skip its history"
        )

    def configure_sink(writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("text").partitionBy("datehour").option("path", archive_dir)

    return start(archive_lines(records), configure_sink, progress_dir, run)


def start_parser(
    records: DataFrame,
    table_dir: str,
    progress_dir: str,
    *,
    run: RunConfig = CONTINUOUS,
) -> StreamingQuery:
    """Parse a raw stream and append the readable records to a `BatchTable` with `PARSED_READINGS_SCHEMA`."""
    table = BatchTable(records.sparkSession, table_dir)
    readings = with_event_time(
        parse_records(records.select("seq_no", "arrived_utc", "payload"))
    )
    return start_foreach_batch(
        readings,
        lambda batch, batch_id: table.write(batch_id, batch),
        progress_dir,
        run,
    )
