"""Hotelling's T-squared chart for jointly monitoring thickness and line speed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    stddev_samp,
    try_divide,
    when,
)

from sigmaloom.operators.limits import explode_baseline_rows
from sigmaloom.operators.prepare import filter_not_null
from sigmaloom.operators.skew import lookup
from sigmaloom.session import checkpoint
from sigmaloom.settings import PRODUCT_CHART, THREE_SIGMA_CHI_SQUARED, Chart

# Above this correlation the two variables are nearly collinear, and rounding error dominates T-squared.
_MAX_CORRELATION = 0.999


def detect_multivariate_outliers(
    readings: DataFrame,
    other_col: str = "line_speed",
    min_baseline: int = 30,
    threshold: float = THREE_SIGMA_CHI_SQUARED,
    chart: Chart = PRODUCT_CHART,
) -> DataFrame:
    """Return readings whose `t_squared` against their daily baseline (size `baseline_count`) exceeds `threshold`."""
    value_cols = (chart.value, other_col)
    valid_readings = filter_not_null(readings, *value_cols)
    covariance = covar_samp(*value_cols)
    stddev_product = stddev_samp(chart.value) * stddev_samp(other_col)
    both_vary = (F.min(chart.value) < F.max(chart.value)) & (
        F.min(other_col) < F.max(other_col)
    )
    baselines = (
        explode_baseline_rows(valid_readings, chart)
        .groupBy(*chart.series_keys)
        .agg(
            count("*").alias("baseline_count"),
            when(both_vary, try_divide(covariance, stddev_product)).alias(
                "correlation"
            ),
            *(avg(name).alias(f"mean_{name}") for name in value_cols),
            *(stddev_samp(name).alias(f"sigma_{name}") for name in value_cols),
        )
        .where(
            (col("baseline_count") >= min_baseline)
            & (F.abs("correlation") < _MAX_CORRELATION)
        )
    )
    z1, z2 = (
        try_divide(col(name) - col(f"mean_{name}"), f"sigma_{name}")
        for name in value_cols
    )
    r = col("correlation")
    t_squared = try_divide(z1 * z1 - 2 * r * z1 * z2 + z2 * z2, 1 - r * r)
    return (
        lookup(valid_readings, checkpoint(baselines), chart.series_keys)
        .select(*readings.columns, t_squared.alias("t_squared"), "baseline_count")
        .where(col("t_squared") > threshold)
    )
