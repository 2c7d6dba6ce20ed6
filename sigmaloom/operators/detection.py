"""Detect anomalies by testing readings against control limits.

Readings are numbered per process and day. The last reading of a subgroup is tested only on the subgroup
mean and can raise a `Confirmed` alert. Every other reading is tested on its individual value and can raise
a `Provisional` alert. The streaming detector shares `classify` and `filter_alerts` with this batch version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, max_by, struct, when

from sigmaloom.functions.numbers import outside, integer_divide
from sigmaloom.operators.limits import (
    baseline_day_range,
    explode_baseline_days,
    with_limits,
)
from sigmaloom.operators.moments import merge_summaries, summary_aggregates, with_sigma
from sigmaloom.operators.prepare import prepare_limits, filter_not_null
from sigmaloom.operators.series import Series
from sigmaloom.schemas import LIMIT_COLUMNS
from sigmaloom.session import checkpoint
from sigmaloom.settings import PRODUCT_CHART, Chart

CONFIRMED = "Confirmed"
PROVISIONAL = "Provisional"
NORMAL = "Normal"
UNJUDGED = "Unjudged"


def number_readings(
    readings: DataFrame, chart: Chart = PRODUCT_CHART, keep: Sequence[str] = ()
) -> Series:
    """Select the chart and `keep` columns and number rows from 1 per process and day, including null values."""
    return Series.of(
        readings.select(*dict.fromkeys([*keep, *chart.columns])),
        chart.series_keys,
        chart.order,
    )


def with_moving_average(series: Series, chart: Chart = PRODUCT_CHART) -> Series:
    """Add `moving_avg`, the mean of the non-null values in the last `subgroup_size` rows."""
    lookback_rows = chart.subgroup_size - 1
    return series.trailing(
        lookback_rows,
        lambda window: {
            "moving_avg": avg(chart.value).over(window().rowsBetween(-lookback_rows, 0))
        },
    )


def chart_series(readings: DataFrame, chart: Chart = PRODUCT_CHART) -> Series:
    """Build a `Series` of prepared readings with `row_num` and `moving_avg`."""
    return with_moving_average(
        number_readings(readings, chart, keep=readings.columns), chart
    )


def closes_subgroup(subgroup_size: Column | int) -> Column:
    """Return whether a numbered reading is the last of its subgroup."""
    return col("row_num") % subgroup_size == 0


def subgroup_number(subgroup_size: int) -> Column:
    """Return the 1-based subgroup number of a numbered reading."""
    return integer_divide(col("row_num") - 1, subgroup_size) + 1


def aggregate_subgroups(readings: DataFrame, chart: Chart = PRODUCT_CHART) -> DataFrame:
    """Return one row per complete subgroup, with its last reading and the statistics of its non-null values."""
    value = col(chart.value)
    return (
        number_readings(readings, chart)
        .rows.groupBy(
            *chart.series_keys,
            subgroup_number(chart.subgroup_size).alias("subgroup_no"),
        )
        .agg(
            count("*").alias("_rows"),
            count(value).alias("value_count"),
            avg(value).alias("subgroup_mean"),
            (F.max(value) - F.min(value)).alias("subgroup_range"),
            F.max(chart.time).alias("closed_at"),
            *(
                max_by(name, "row_num").alias(f"closing_{name}")
                for name in chart.tiebreak
            ),
        )
        .where(col("_rows") == chart.subgroup_size)
        .drop("_rows")
    )


def apply_limit_tests(
    points: DataFrame, value: Column, is_subgroup_end: Column
) -> DataFrame:
    """Add the tested `measured_value`, the applicable limits and the resulting `anomaly_type`."""
    points_with_limits = points.withColumns(
        {
            "measured_value": when(is_subgroup_end, col("moving_avg")).otherwise(value),
            "upper_limit": when(is_subgroup_end, col("ucl_d")).otherwise(
                col("ucl_i_d")
            ),
            "lower_limit": when(is_subgroup_end, col("lcl_d")).otherwise(
                col("lcl_i_d")
            ),
        }
    )
    is_breach = outside(col("measured_value"), col("lower_limit"), col("upper_limit"))
    anomaly_type = (
        when(~is_breach, NORMAL).when(is_subgroup_end, CONFIRMED).otherwise(PROVISIONAL)
    )
    return points_with_limits.withColumn("anomaly_type", anomaly_type)


def classify(points: DataFrame, chart: Chart = PRODUCT_CHART) -> DataFrame:
    """Add the alert columns to chart points that are already joined to their limits."""
    classified = apply_limit_tests(
        points, col(chart.value), closes_subgroup(chart.subgroup_size)
    )
    return classified.withColumns(
        {"target_time": col(chart.time), "baseline_ref": col("date_key")}
    )


def filter_alerts(classified: DataFrame) -> DataFrame:
    """Return the classified readings that breach a control limit."""
    return classified.where(col("anomaly_type") != NORMAL)


def judge(
    readings: DataFrame, limits: DataFrame, chart: Chart = PRODUCT_CHART
) -> DataFrame:
    """Classify every prepared reading whose process has limits for that day. Input columns are preserved."""
    return classify(
        chart_series(readings, chart).lookup(prepare_limits(limits)).rows, chart
    )


def detect(
    readings: DataFrame, limits: DataFrame, chart: Chart = PRODUCT_CHART
) -> DataFrame:
    """Test prepared readings against a limits table and return the alerts."""
    return filter_alerts(judge(readings, limits, chart))


def backtest(readings: DataFrame, chart: Chart = PRODUCT_CHART) -> DataFrame:
    """Detect alerts against the readings' own `daily_limits` in two passes; the first also counts rows per series."""
    by_day = readings.groupBy(*chart.series_keys, baseline_day_range(chart))
    summaries = checkpoint(
        by_day.agg(*summary_aggregates(chart.value), count("*").alias("row_count"))
    )
    baselines = merge_summaries(
        explode_baseline_days(summaries.where("value_count > 0")), chart.series_keys
    )
    limits = with_limits(with_sigma(baselines), chart).select(
        *chart.series_keys, *LIMIT_COLUMNS
    )
    series = with_moving_average(
        Series.of(readings, chart.series_keys, chart.order, summaries), chart
    )
    return filter_alerts(classify(series.lookup(prepare_limits(limits)).rows, chart))


def chart_points(
    readings: DataFrame, limits: DataFrame, chart: Chart = PRODUCT_CHART
) -> DataFrame:
    """Return every prepared reading with its `verdict`, which is `Unjudged` where there are no limits."""
    published_limits = prepare_limits(limits).withColumn("_published", lit(True))
    points = classify(
        chart_series(readings, chart).lookup(published_limits, how="left").rows, chart
    )
    verdict = when(col("_published"), col("anomaly_type")).otherwise(UNJUDGED)
    return points.withColumn("verdict", verdict).drop("_published", "anomaly_type")


def latest_complete_limits(
    days: DataFrame, limits: DataFrame, chart: Chart = PRODUCT_CHART
) -> DataFrame:
    """Return the latest set of four non-null limits and its `limits_day`, as of each process and day in `days`."""
    complete_limits = filter_not_null(prepare_limits(limits), *LIMIT_COLUMNS).select(
        *chart.series_keys,
        struct(col("date_key").alias("limits_day"), *LIMIT_COLUMNS).alias("offered"),
    )
    timeline = (
        days.select(*chart.series_keys)
        .distinct()
        .unionByName(complete_limits, allowMissingColumns=True)
    )
    latest_limits = F.max("offered").over(
        Window.partitionBy(*chart.keys).orderBy("date_key")
    )
    return (
        timeline.withColumn("newest", latest_limits)
        .where(col("offered").isNull() & col("newest").isNotNull())
        .select(*chart.series_keys, "newest.*")
    )


def detect_with_fallback(
    readings: DataFrame, limits: DataFrame, chart: Chart = PRODUCT_CHART
) -> DataFrame:
    """Like `detect`, but days without complete limits fall back to the latest earlier ones and are flagged `stale`."""
    alerts = detect(readings, latest_complete_limits(readings, limits, chart), chart)
    fallback_columns = {
        "baseline_ref": col("limits_day"),
        "stale": col("limits_day") != col("date_key"),
    }
    return alerts.withColumns(fallback_columns).drop("limits_day")


def alert_counts() -> list[Column]:
    """Return the `provisional_count` and `confirmed_count` aggregates for classified readings."""
    return [
        count_if(col("anomaly_type") == PROVISIONAL).alias("provisional_count"),
        count_if(col("anomaly_type") == CONFIRMED).alias("confirmed_count"),
    ]
