"""Queries that build control charts from stored readings and detect out-of-control points."""

from pyspark.sql import DataFrame, SparkSession

from sigmaloom.analysis.charts import (
    compute_ewma,
    compute_range_chart,
    find_run_rule_violations,
)
from sigmaloom.analysis.cusum import detect_cusum_signals
from sigmaloom.analysis.segments import find_steady_segments
from sigmaloom.analysis.tuning import sweep_parameters
from sigmaloom.jobs.alerts import replay_alerts
from sigmaloom.operators.detection import (
    backtest,
    chart_points,
    detect,
    detect_with_fallback,
)
from sigmaloom.operators.limits import daily_limits
from sigmaloom.operators.prepare import prepare_series, filter_not_null
from sigmaloom.plans.inputs import (
    product_readings,
    readings_and_limits,
    table,
    thickness_readings,
)
from sigmaloom.schemas import ALERT_COLUMNS, ALERT_NUMERIC_COLUMNS
from sigmaloom.session import scratch_folder
from sigmaloom.settings import MACHINE_CHART, Chart
from sigmaloom.sources.alert_files import read_alerts
from sigmaloom.sources.archive import row_id


def replay_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored readings against the published limits, write the alerts as JSON Lines and read them back."""
    alerts_dir = scratch_folder(spark, "alerts")
    replay_alerts(
        table(spark, data_dir, "readings"),
        table(spark, data_dir, "day_limits"),
        alerts_dir,
        keep=["seq_no"],
    )
    return read_alerts(spark, alerts_dir, kept=["seq_no bigint"])


def backtest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that violate daily control limits computed from the preceding 72 hours."""
    return backtest(thickness_readings(spark, data_dir)).select(
        "seq_no", *ALERT_COLUMNS
    )


def control_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's control chart position, applicable limits and classification."""
    return chart_points(*readings_and_limits(spark, data_dir)).select(
        "seq_no",
        "date_key",
        "product_id",
        "row_num",
        "moving_avg",
        "upper_limit",
        "lower_limit",
        "verdict",
    )


def detect_with_fallback_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect alerts using each product's latest complete limits, so a missed nightly run leaves no monitoring gap."""
    return detect_with_fallback(*readings_and_limits(spark, data_dir)).select(
        "seq_no", *ALERT_COLUMNS, "stale"
    )


def machine_level_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect alerts using per-machine baselines and charts, so pooling cannot mask a single machine's drift."""
    readings_df = filter_not_null(thickness_readings(spark, data_dir), "machine_id")
    alerts_df = detect(
        readings_df, daily_limits(readings_df, MACHINE_CHART), MACHINE_CHART
    )
    return alerts_df.select("seq_no", *ALERT_COLUMNS, "machine_id")


def chart_any_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same limit calculation and detection to a generic keyed time series: event values by event type."""
    chart = Chart(
        keys=("event_type",),
        value="value",
        time="ts",
        tiebreak=("event_id", "value", "row_id"),
    )
    events_df = prepare_series(
        table(spark, data_dir, "events").withColumn("row_id", row_id()), chart
    )
    return detect(events_df, daily_limits(events_df, chart), chart).select(
        "event_type",
        "baseline_ref",
        "row_num",
        "event_id",
        "target_time",
        "anomaly_type",
        *ALERT_NUMERIC_COLUMNS
    )


def chart_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts for each combination of lookback period, limit width and subgroup size."""
    return sweep_parameters(product_readings(spark, data_dir))


def subgroup_range_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subgroup means and ranges to detect increased variability when the mean is stable."""
    return compute_range_chart(product_readings(spark, data_dir)).select(
        "date_key",
        "product_id",
        "subgroup_no",
        "closed_at",
        "subgroup_mean",
        "subgroup_range",
        "range_limit",
        "too_wide",
    )


def run_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that trigger a standard run rule for shifts and trends within the control limits."""
    return find_run_rule_violations(*readings_and_limits(spark, data_dir))


def ewma_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially weighted moving average per product and day to detect small drifts early."""
    return compute_ewma(*readings_and_limits(spark, data_dir)).select(
        "seq_no",
        "date_key",
        "product_id",
        "point_no",
        "ewma",
        "upper_limit",
        "lower_limit",
        "out_of_control",
    )


def cusum_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings where the cumulative sum (CUSUM) signals a small but sustained shift."""
    return detect_cusum_signals(*readings_and_limits(spark, data_dir))


def mean_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each machine's daily series into steady segments at change points in the mean."""
    return find_steady_segments(*readings_and_limits(spark, data_dir))
