"""Monitoring coverage reports: days without usable limits, baseline activity and audit samples."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    date_add,
    explode,
    isnull,
    lit,
    row_number,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from sigmaloom.operators.detection import aggregate_subgroups
from sigmaloom.operators.prepare import prepare_limits, filter_not_null
from sigmaloom.schemas import LIMIT_COLUMNS
from sigmaloom.session import checkpoint
from sigmaloom.settings import PRODUCT_CHART, Chart

# Input columns for each distinct count. Theta sketches keep the smallest hashes, so row order and duplicates
# cannot change an estimate. They are exact up to 2^14 distinct values and within about 1% above that.
_DISTINCT_COUNT_COLUMNS = {
    "product_count": ("product_id",),
    "machine_count": ("machine_id",),
    "machine_seconds": ("machine_id", "event_time"),
}
_SKETCH_LOG_ENTRIES = 14


def find_unmonitored_days(
    readings: DataFrame, limits: DataFrame, chart: Chart = PRODUCT_CHART
) -> DataFrame:
    """Find the days on which a process ran with `missing`, `incomplete` or `collapsed` limits."""
    is_incomplete = array_contains(
        array(*(isnull(name) for name in LIMIT_COLUMNS)), True
    )
    is_collapsed = (col("ucl_i_d") <= col("lcl_i_d")) | (col("ucl_d") <= col("lcl_d"))
    status = (
        when(is_incomplete, "incomplete")
        .when(is_collapsed, "collapsed")
        .otherwise("usable")
    )
    limit_statuses = prepare_limits(limits).select(
        *chart.series_keys, status.alias("reason")
    )
    production_days = readings.groupBy(*chart.series_keys).agg(
        count("*").alias("reading_count"),
        F.min(chart.time).alias("first_time"),
        F.max(chart.time).alias("last_time"),
    )
    usable_day = when(col("reason") == "usable", col("date_key"))
    return (
        limit_statuses.join(production_days, chart.series_keys, "full")
        .fillna("missing", ["reason"])
        .withColumn(
            "last_usable_day",
            F.max(usable_day).over(Window.partitionBy(*chart.keys).orderBy("date_key")),
        )
        .where((col("reason") != "usable") & col("reading_count").isNotNull())
    )


def summarise_daily_activity(readings: DataFrame) -> DataFrame:
    """Return one compact row per `day` with its reading count and mergeable distinct-count sketches."""
    return (
        filter_not_null(readings, "product_id", "machine_id")
        .groupBy(col("event_time").cast("date").alias("day"))
        .agg(
            count("*").alias("reading_count"),
            *(
                theta_sketch_agg(xxhash64(*columns), _SKETCH_LOG_ENTRIES).alias(name)
                for name, columns in _DISTINCT_COUNT_COLUMNS.items()
            ),
        )
    )


def estimate_activity_between(
    summaries: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct activity counts over an inclusive date range from `summarise_daily_activity` output."""
    return summaries.where(col("day").between(first_day, last_day)).agg(
        *_build_activity_aggregates()
    )


def estimate_baseline_activity(
    summaries: DataFrame, lookback_days: int = 3
) -> DataFrame:
    """Estimate distinct activity counts over the `lookback_days` before each `date_key`."""
    target_day = explode(sequence(date_add("day", 1), date_add("day", lookback_days)))
    date_key = col("served").cast("string").alias("date_key")
    return (
        summaries.withColumn("served", target_day)
        .groupBy(date_key)
        .agg(*_build_activity_aggregates())
    )


def _build_activity_aggregates() -> list[Column]:
    return [
        F.sum("reading_count").alias("reading_count"),
        *(
            theta_sketch_estimate(theta_union_agg(name, _SKETCH_LOG_ENTRIES)).alias(
                name
            )
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    ]


def sample_subgroups_for_audit(
    readings: DataFrame,
    sample_size: int = 3,
    seed: int = 0,
    chart: Chart = PRODUCT_CHART,
) -> DataFrame:
    """Draw a deterministic, uniform sample of up to `sample_size` completed subgroups per process and day."""
    keys = chart.series_keys
    completed_subgroups = checkpoint(aggregate_subgroups(readings, chart))
    sampling_window = Window.partitionBy(*keys).orderBy(
        xxhash64(lit(seed), *keys, "subgroup_no"), "subgroup_no"
    )
    return (
        completed_subgroups.withColumn("pick_no", row_number().over(sampling_window))
        .where(col("pick_no") <= sample_size)
        .withColumn(
            "pick_no",
            row_number().over(Window.partitionBy(*keys).orderBy("subgroup_no")),
        )
        .join(
            completed_subgroups.groupBy(*keys).agg(count("*").alias("subgroup_count")),
            keys,
        )
    )
