"""Ingestion and data quality queries over raw CSV logs, archive lines and alert envelopes."""

from pyspark.sql import DataFrame, SparkSession

from sigmaloom.analysis import data_quality, repairs
from sigmaloom.analysis.audits import profile_json_keys
from sigmaloom.jobs import housekeeping
from sigmaloom.operators.prepare import prepare_readings
from sigmaloom.plans.inputs import table
from sigmaloom.schemas import ALERT_COLUMNS
from sigmaloom.session import scratch_folder
from sigmaloom.sources.csv_logs import parse_csv_measurements, lines_from_files
from sigmaloom.sources.envelopes import decode_alerts, explode_envelopes
from sigmaloom.sources.measurements import parse_lines
from sigmaloom.sources.views import daily_volumes, register_views


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV logs to a typed table, and report each column's inferred type per file and overall."""
    lines_df = lines_from_files(table(spark, data_dir, "gauge_files"))
    return housekeeping.convert_csv_logs(
        lines_df, scratch_folder(spark, "typed-logs"), file_keys=["file_id"]
    )


def decode_alert_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each envelope record into a typed alert, reporting the error for malformed records."""
    records_df = decode_alerts(
        explode_envelopes(table(spark, data_dir, "alert_envelopes"))
    )
    return records_df.select("envelope_id", "record_no", "error", *ALERT_COLUMNS)


def sql_views_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the archive, stream, limits and alerts as SQL views, and compare their daily volumes."""
    register_views(
        archive=parse_lines(
            table(spark, data_dir, "archive_lines"),
            ["time_text", "product_id", "thickness"],
        ),
        stream=table(spark, data_dir, "readings"),
        limits=table(spark, data_dir, "day_limits"),
        alerts=decode_alerts(
            explode_envelopes(table(spark, data_dir, "alert_envelopes"))
        ).where("error IS NULL"),
    )
    return daily_volumes(spark)


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the raw archive by event date, quarantine invalid lines and return a daily summary."""
    output_dir = scratch_folder(spark, "compaction")
    return housekeeping.compact(
        table(spark, data_dir, "archive_lines"),
        f"{output_dir}/table",
        f"{output_dir}/quarantine",
    )


def reconcile_files_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV logs with the archive, reporting missing and duplicate readings per day and machine."""
    csv_df = parse_csv_measurements(
        lines_from_files(table(spark, data_dir, "gauge_files"))
    )
    archive_df = parse_lines(
        table(spark, data_dir, "archive_lines"), data_quality.IDENTITY_COLUMNS
    )
    return data_quality.reconcile(csv_df, archive_df)


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid readings with a rejection reason, and count all readings by day, machine and status."""
    output_dir = scratch_folder(spark, "validation")
    return housekeeping.validate(
        table(spark, data_dir, "readings"),
        f"{output_dir}/clean",
        f"{output_dir}/quarantine",
    )


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings dropped by a global watermark, and how many are due to machine clocks running ahead."""
    return data_quality.count_late_readings(_timed_readings(spark, data_dir))


def stuck_gauge_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of identical values, which control limits miss and which lower the next baseline's standard deviation."""
    return data_quality.find_stuck_runs(_timed_readings(spark, data_dir))


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay percentiles per machine to identify clock skew and slow network links."""
    return data_quality.summarise_arrival_delays(_timed_readings(spark, data_dir))


def notification_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise alert delivery latency to the notifier and the frequency of redeliveries."""
    return data_quality.summarise_delivery_latency(
        table(spark, data_dir, "alert_envelopes")
    )


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys in gauge payloads by day to expose key variants that the parser silently ignores."""
    return profile_json_keys(table(spark, data_dir, "stream_records"))


def repair_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate corrected timestamps for readings with clock errors, so they can be included in baselines."""
    return repairs.repair_faulty_timestamps(table(spark, data_dir, "readings")).select(
        "seq_no", "machine_id", "time_text", "fault", "delay_seconds", "repaired_time"
    )


def resend_alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert counts per product and day before and after deduplicating resent readings."""
    return repairs.compare_deduplicated_alert_counts(
        table(spark, data_dir, "readings"), table(spark, data_dir, "day_limits")
    )


def _timed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_readings(table(spark, data_dir, "readings"), require=())
