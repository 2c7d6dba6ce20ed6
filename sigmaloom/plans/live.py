"""Queries that run a streaming job to completion over a stored table and return its output."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, octet_length

from sigmaloom.operators.prepare import prepare_readings
from sigmaloom.plans.inputs import read_stream, table
from sigmaloom.schemas import (
    ALERT_COLUMNS,
    ALERT_NUMERIC_COLUMNS,
    LIMIT_NUMERIC_COLUMNS,
    MEASUREMENT_COLUMNS,
)
from sigmaloom.session import scratch_folder
from sigmaloom.sources.alert_files import read_alerts
from sigmaloom.sources.archive import read_archive
from sigmaloom.sources.limit_files import read_limits, write_limit_lines, write_limits
from sigmaloom.sources.tables import BatchTable, read_table
from sigmaloom.streaming import ingest, live_tables, resends
from sigmaloom.streaming.context import AlertContextTracker
from sigmaloom.streaming.cooldown import Cooldown
from sigmaloom.streaming.detector import Detector
from sigmaloom.streaming.monitor import DailyCycle, Monitor
from sigmaloom.streaming.notifier import Outbox, start_notifier
from sigmaloom.streaming.runner import ONCE
from sigmaloom.streaming.sequencer import LatenessPolicy, Sequencer
from sigmaloom.streaming.silence import SilenceMonitor


def parse_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw JSON stream into typed measurements, dropping malformed messages."""
    output_dir, checkpoint_dir = create_job_dirs(spark)
    ingest.start_parser(
        read_stream(spark, data_dir, "stream_records"),
        output_dir,
        checkpoint_dir,
        run=ONCE,
    ).awaitTermination()
    parsed = read_table(spark, output_dir, ingest.PARSED_READINGS_SCHEMA)
    return parsed.select("seq_no", *MEASUREMENT_COLUMNS, "event_time", "date_key")


def archive_stream_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw stream unchanged, and return line and byte counts per hourly partition."""
    archive_dir, checkpoint_dir = create_job_dirs(spark)
    records = read_stream(spark, data_dir, "stream_records")
    ingest.start_raw_archiver(
        records, archive_dir, checkpoint_dir, run=ONCE
    ).awaitTermination()
    return (
        read_archive(spark, archive_dir)
        .where(col("line_text") != "")
        .groupBy("datehour")
        .agg(
            count("*").alias("line_count"),
            count_distinct("line_text").alias("distinct_lines"),
            F.sum(octet_length("line_text")).alias("byte_count"),
        )
    )


def stream_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number streaming readings in event-time order, dropping those over five seconds late within their series."""
    output_dir, checkpoint_dir = create_job_dirs(spark)
    points_table = BatchTable(spark, output_dir)
    lateness = LatenessPolicy(disorder=5, patience=None)
    sequencer = Sequencer(
        spark,
        lambda batch_df, batch_id: points_table.write(batch_id, batch_df),
        checkpoint_dir,
        lateness,
    )
    key_columns = ["seq_no", "date_key", "product_id", "event_time"]
    readings = prepare_readings(read_stream(spark, data_dir, "readings")).select(
        *key_columns, "arrived_utc", "thickness"
    )
    sequencer.start(readings, ONCE).awaitTermination()
    sequencer.drain()
    return points_table.read().select(*key_columns, "row_num", "moving_avg")


def detect_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect alerts on the raw stream with no lateness cutoff, flushing buffered readings at the end."""
    detector, alerts_dir = create_stored_limits_detector(spark, data_dir)
    detector.start_on_records(
        read_stream(spark, data_dir, "stream_records"), ONCE
    ).awaitTermination()
    detector.drain()
    return read_alerts(spark, alerts_dir, kept=["seq_no bigint"])


def stream_to_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline as deployed and return its outbox.

    Late readings are excluded from row numbering, and notifications are emitted while the pipeline runs.
    """
    limits_dir = scratch_folder(spark, "limits")
    write_limits(table(spark, data_dir, "day_limits"), limits_dir)
    monitor = Monitor(spark, limits_dir, scratch_folder(spark, "monitor"))
    monitor.start(read_stream(spark, data_dir, "stream_records"), ONCE).wait()
    monitor.drain()
    return monitor.messages().select(
        "seq_no", "row_num", *ALERT_COLUMNS, "breach", "subject", "message"
    )


def stream_daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily readings, limits and alerts per product, computing the limits from a cold start."""
    cycle = DailyCycle(spark, scratch_folder(spark, "cycle"))
    cycle.start(read_stream(spark, data_dir, "stream_records"), ONCE).wait()
    cycle.monitor.drain()
    return cycle.report()


def stream_detect_limit_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect alerts while limits files arrive late or are rewritten, tagging each alert with the version used."""
    limits_dir, (alerts_dir, checkpoint_dir) = scratch_folder(
        spark, "limits"
    ), create_job_dirs(spark)
    write_limit_lines(table(spark, data_dir, "limit_lines"), limits_dir)
    detector = Detector(
        spark,
        limits_dir,
        alerts_dir,
        checkpoint_dir,
        lateness=None,
        keep=["written_utc"],
    )
    detector.start(read_stream(spark, data_dir, "readings"), ONCE).awaitTermination()
    detector.drain()
    alerts = read_alerts(
        spark, alerts_dir, kept=["seq_no bigint", "written_utc timestamp_ntz"]
    )
    return alerts.select(
        "seq_no", "product_id", "anomaly_type", *ALERT_NUMERIC_COLUMNS, "written_utc"
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, removing readings repeated by producer retries."""
    output_dir, checkpoint_dir = create_job_dirs(spark)
    resends.start_deduplicator(
        read_stream(spark, data_dir, "readings"), output_dir, checkpoint_dir, run=ONCE
    ).awaitTermination()
    return resends.read_deduplicated_readings(spark, output_dir)


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate thickness and speed per machine and product over ten-minute windows sliding every five minutes."""
    output_dir, checkpoint_dir = create_job_dirs(spark)
    live_tables.start_window_stats(
        read_stream(spark, data_dir, "readings"), output_dir, checkpoint_dir, run=ONCE
    ).awaitTermination()
    return live_tables.read_window_stats(spark, output_dir)


def stream_limits_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily limits from the stream, including late readings, and return the stored limits."""
    limits_dir, checkpoint_dir = create_job_dirs(spark)
    live_tables.start_live_limits(
        read_stream(spark, data_dir, "readings"), limits_dir, checkpoint_dir, run=ONCE
    ).awaitTermination()
    limits = read_limits(
        spark, limits_dir, numbers=[*LIMIT_NUMERIC_COLUMNS, "value_count"]
    )
    return limits.withColumn("value_count", col("value_count").cast("long"))


def stream_machine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's latest reading and whether it is within limits."""

    def load_limits(date_keys: Collection[str]) -> DataFrame:
        return table(spark, data_dir, "day_limits").where(
            col("date_key").isin(*date_keys)
        )

    readings, (output_dir, checkpoint_dir) = read_stream(
        spark, data_dir, "readings"
    ), create_job_dirs(spark)
    live_tables.start_machine_status(
        readings, load_limits, output_dir, checkpoint_dir, run=ONCE
    ).awaitTermination()
    return live_tables.read_machine_status(spark, output_dir)


def stream_silent_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect arrival gaps longer than 30 minutes for each machine, including ongoing gaps."""
    output_dir, checkpoint_dir = create_job_dirs(spark)
    monitor = SilenceMonitor(spark, output_dir)
    monitor.start(
        read_stream(spark, data_dir, "readings"), checkpoint_dir, ONCE
    ).awaitTermination()
    return monitor.silences()


def notify_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox with a subject and body per parseable alert, using its received time as the send time."""
    outbox_dir, checkpoint_dir = create_job_dirs(spark)
    envelopes = read_stream(spark, data_dir, "alert_envelopes")
    start_notifier(
        envelopes, outbox_dir, checkpoint_dir, sent_utc=col("received_utc"), run=ONCE
    ).awaitTermination()
    alert_columns = [
        "envelope_id",
        "record_no",
        "anomaly_type",
        "target_text",
        "baseline_ref",
        "product_id",
        "breach",
    ]
    formatted_columns = ["value_text", "upper_text", "lower_text", "sent_text"]
    return (
        Outbox(spark, outbox_dir)
        .messages.read()
        .select(*alert_columns, *formatted_columns, "subject", "message")
    )


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle alerts to one every 15 minutes per product and type, and return those sent with suppression counts."""
    cooldown = Cooldown(spark, *create_job_dirs(spark))
    cooldown.start(
        read_stream(spark, data_dir, "alert_envelopes"), ONCE
    ).awaitTermination()
    return cooldown.sent_alerts().select(
        "envelope_id",
        "record_no",
        "product_id",
        "anomaly_type",
        "received_utc",
        "held_count",
    )


def stream_alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with statistics on its product's readings in the minute leading up to it."""
    output_dir, checkpoint_dir = create_job_dirs(spark)
    tracker = AlertContextTracker(spark, output_dir)
    envelopes = read_stream(spark, data_dir, "alert_envelopes")
    readings = read_stream(spark, data_dir, "readings")
    tracker.start(envelopes, readings, checkpoint_dir, ONCE).awaitTermination()
    return tracker.contexts()


def create_stored_limits_detector(
    spark: SparkSession, data_dir: str
) -> tuple[Detector, str]:
    """Publish the stored limits, and return a detector for them (no lateness cutoff) and its alerts directory."""
    limits_dir, (alerts_dir, checkpoint_dir) = scratch_folder(
        spark, "limits"
    ), create_job_dirs(spark)
    write_limits(table(spark, data_dir, "day_limits"), limits_dir)
    return (
        Detector(spark, limits_dir, alerts_dir, checkpoint_dir, lateness=None),
        alerts_dir,
    )


def create_job_dirs(spark: SparkSession) -> tuple[str, str]:
    """Return new output and checkpoint directory paths for a single job run."""
    base_dir = scratch_folder(spark, "stream")
    return f"{base_dir}/output", f"{base_dir}/progress"
