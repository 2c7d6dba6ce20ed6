"""Reporting queries for alerts raised against the published control limits."""

from pyspark.sql import DataFrame, SparkSession

from sigmaloom.analysis import alerts
from sigmaloom.operators.detection import chart_points, detect, judge
from sigmaloom.plans.inputs import readings_and_limits, table


def alert_rates_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert rates by day and product, with subtotals for each and a plant-wide total."""
    return alerts.compute_alert_rates(judge(*readings_and_limits(spark, data_dir)))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each product's alerts into episodes with a start time, end time and alert counts."""
    return alerts.sessionize_alerts(detect(*readings_and_limits(spark, data_dir)))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts into incidents: connected components of alerts close in time that share a product or machine."""
    return alerts.assign_incidents(detect(*readings_and_limits(spark, data_dir)))


def provisional_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which provisional alerts escalated to a confirmed alert, and their lead time."""
    return alerts.find_escalations(detect(*readings_and_limits(spark, data_dir)))


def masked_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes that raise no alert because they end a subgroup whose mean is within limits."""
    return alerts.find_unreported_spikes(judge(*readings_and_limits(spark, data_dir)))


def top_alerting_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten machines by alert count per day, for maintenance planning."""
    return alerts.rank_machines_by_alerts(detect(*readings_and_limits(spark, data_dir)))


def alerts_versus_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify hits, misses and false alarms, using roll inspection results as ground truth."""
    points_df = chart_points(*readings_and_limits(spark, data_dir))
    return alerts.compare_with_inspections(
        points_df, table(spark, data_dir, "roll_inspections")
    )
