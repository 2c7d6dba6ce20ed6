"""Checks that prepared readings meet the assumptions of three-sigma limits: independence and normality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    kurtosis,
    lag,
    skewness,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from sigmaloom.operators.detection import number_readings
from sigmaloom.operators.limits import explode_baseline_rows
from sigmaloom.operators.prepare import filter_not_null
from sigmaloom.settings import (
    MACHINE_CHART,
    PRODUCT_CHART,
    THREE_SIGMA_CHI_SQUARED,
    Chart,
)

# Control chart constant d2: the expected range of two normal values, in standard deviations.
MOVING_RANGE_D2 = 1.128


def check_stability(
    readings: DataFrame, min_readings: int = 10, chart: Chart = MACHINE_CHART
) -> DataFrame:
    """Compare each series' overall sigma with the short-term sigma estimated from consecutive readings.

    The two agree when variation is purely random. If the mean drifts, the `autocorrelation` (von Neumann's
    estimate) rises, and the series is flagged as `wandering` once it exceeds `chart.sigmas` standard errors.
    Limits estimated from such a day are too wide for individual readings and too narrow for means. The flag
    is null for a series that cannot be tested because it is constant or has fewer than `min_readings` values.
    """
    value = col(chart.value)
    count = col("value_count").cast("double")
    series = number_readings(filter_not_null(readings, *chart.keys, chart.value), chart)
    differences = series.trailing(
        1, lambda window: {"step": value - lag(value).over(window())}
    ).rows
    sum_squares = var_pop(value) * F.count("*")
    standard_error = sqrt(try_divide(count - 2, count**2 - 1))
    return (
        differences.groupBy(*chart.series_keys)
        .agg(
            F.count("*").alias("value_count"),
            stddev_samp(value).alias("overall_sigma"),
            (avg(F.abs("step")) / MOVING_RANGE_D2).alias("short_term_sigma"),
            (1 - try_divide(F.sum(col("step") ** 2), 2 * sum_squares)).alias(
                "autocorrelation"
            ),
        )
        .withColumn(
            "autocorrelation", when(col("short_term_sigma") > 0, col("autocorrelation"))
        )
        .withColumn(
            "wandering",
            when(
                count >= min_readings,
                col("autocorrelation") > chart.sigmas * standard_error,
            ),
        )
    )


def check_normality(
    readings: DataFrame, min_readings: int = 30, chart: Chart = PRODUCT_CHART
) -> DataFrame:
    """Compute each baseline's skewness and excess kurtosis, and set `looks_normal` using the Jarque-Bera test.

    For non-normal baselines, percentile or robust limits control the false-alarm rate better. The flag is null
    for a baseline that cannot be tested because it is constant or has fewer than `min_readings` values.
    """
    has_variation = F.min(chart.value) < F.max(chart.value)
    has_enough_readings = col("value_count") >= min_readings
    moment_terms = col("skewness") ** 2 + col("excess_kurtosis") ** 2 / 4
    return (
        explode_baseline_rows(filter_not_null(readings, chart.value), chart)
        .groupBy(*chart.series_keys)
        .agg(
            F.count("*").alias("value_count"),
            when(has_variation, skewness(chart.value)).alias("skewness"),
            when(has_variation, kurtosis(chart.value)).alias("excess_kurtosis"),
        )
        .withColumn("jarque_bera", col("value_count") / 6 * moment_terms)
        .withColumn(
            "looks_normal",
            when(has_enough_readings, col("jarque_bera") <= THREE_SIGMA_CHI_SQUARED),
        )
    )
