"""Queries that compute, publish and audit control limits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sigmaloom.analysis.assumptions import check_normality
from sigmaloom.analysis.audits import audit_limit_file_versions
from sigmaloom.analysis.baselines import (
    compute_baseline_drift,
    compute_mad_limits,
    compute_percentile_limits,
)
from sigmaloom.analysis.bootstrap import bootstrap_limits
from sigmaloom.analysis.coverage import find_unmonitored_days
from sigmaloom.analysis.trimming import compute_trimmed_limits
from sigmaloom.jobs.limits import Restatement, backfill_limits
from sigmaloom.operators.limits import hourly_limits, process_stats
from sigmaloom.operators.prepare import prepare_readings, filter_lookback_window
from sigmaloom.plans.inputs import product_readings, readings_and_limits, table
from sigmaloom.schemas import LIMIT_NUMERIC_COLUMNS
from sigmaloom.session import scratch_folder
from sigmaloom.sources import limit_files


def window_process_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 3, 1, 13, 30)
) -> DataFrame:
    """Compute each product's raw mean, standard deviation and counts over the 72 hours before `as_of`."""
    return process_stats(
        filter_lookback_window(
            prepare_readings(table(spark, data_dir, "readings"), require=()), as_of
        )
    )


def backfill_daily_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return daily limits as if the job had run every midnight."""
    limits_dir = scratch_folder(spark, "limits")
    backfill_limits(table(spark, data_dir, "readings"), limits_dir)
    return limit_files.read_limits(spark, limits_dir)


def hourly_rolling_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's limits on the hour over a rolling 72-hour window."""
    return hourly_limits(product_readings(spark, data_dir))


def late_data_limit_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish limits as of each midnight, merge in late-arriving readings, and return the corrections."""
    limits_dir = scratch_folder(spark, "limits")
    restatement = Restatement(table(spark, data_dir, "readings"))
    limit_files.write_limits(restatement.known_at_midnight(), limits_dir)
    return restatement.merge_into(limits_dir)


def replace_limit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged writes and reruns, and return each day's latest limits with their write timestamp."""
    limits_dir = scratch_folder(spark, "limits")
    limit_files.write_limit_lines(table(spark, data_dir, "limit_lines"), limits_dir)
    lines = limit_files.read_limit_lines(spark, limits_dir)
    return limit_files.parse_limit_lines(lines).select(
        "product_id", "date_key", *LIMIT_NUMERIC_COLUMNS, "written_utc"
    )


def trimmed_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily limits after iteratively removing baseline outliers until none remain."""
    return compute_trimmed_limits(product_readings(spark, data_dir))


def percentile_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily limits at the percentiles equivalent to three sigma, for non-normal thickness distributions."""
    return compute_percentile_limits(product_readings(spark, data_dir))


def robust_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier-robust daily limits from the median and the median absolute deviation (MAD)."""
    return compute_mad_limits(product_readings(spark, data_dir))


def limit_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily limits with 95% bootstrap confidence intervals, to identify baselines with too few samples."""
    return bootstrap_limits(product_readings(spark, data_dir))


def baseline_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each baseline is too skewed or heavy-tailed for three-sigma limits."""
    return check_normality(product_readings(spark, data_dir))


def limit_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each limits file version for write delay, invalid or conflicting lines, and changes made by reruns."""
    return audit_limit_file_versions(table(spark, data_dir, "limit_lines"))


def limit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each product's published baseline, since rolling limits can mask gradual drift."""
    return compute_baseline_drift(table(spark, data_dir, "day_limits"))


def limits_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products and days that went unmonitored because they had no usable limits."""
    return find_unmonitored_days(*readings_and_limits(spark, data_dir)).select(
        "date_key",
        "product_id",
        "reason",
        "reading_count",
        "first_time",
        "last_time",
        "last_usable_day",
    )
