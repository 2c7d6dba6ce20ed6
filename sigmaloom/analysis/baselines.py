"""Alternative limit estimators for contaminated or non-normal baselines, and drift checks on published limits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    first,
    lag,
    percentile_approx,
    struct,
)

from sigmaloom.analysis.charts import get_valid_baselines
from sigmaloom.functions.times import parse_date
from sigmaloom.operators.limits import (
    explode_baseline_rows,
    sigma_or_default,
    limit_columns,
)
from sigmaloom.operators.prepare import filter_not_null
from sigmaloom.operators.skew import lookup
from sigmaloom.session import checkpoint
from sigmaloom.settings import PRODUCT_CHART, Chart

# One-sided tail probability of a normal distribution beyond three sigma.
THREE_SIGMA_TAIL = 0.00135

# Ratio of the standard deviation to the median absolute deviation for a normal distribution.
MAD_TO_SIGMA = 1.4826

# Quantile sketches have a relative rank error of at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000


def compute_percentile_limits(
    readings: DataFrame,
    tail_prob: float = THREE_SIGMA_TAIL,
    chart: Chart = PRODUCT_CHART,
) -> DataFrame:
    """Compute distribution-free daily limits: the baseline's median and its `tail_prob` quantile at each end."""
    quantiles = percentile_approx(
        chart.value, [tail_prob, 0.5, 1 - tail_prob], _SKETCH_ACCURACY
    )
    return (
        explode_baseline_rows(filter_not_null(readings, chart.value), chart)
        .groupBy(*chart.series_keys)
        .agg(
            count("*").alias("value_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("lower_limit", "centre", "upper_limit"))
            ),
        )
    )


def compute_mad_limits(readings: DataFrame, chart: Chart = PRODUCT_CHART) -> DataFrame:
    """Compute unrounded daily limits from the median (`centre`) and the median absolute deviation (`mad`)."""
    baseline_values = explode_baseline_rows(
        filter_not_null(readings, chart.value), chart
    ).select(*chart.series_keys, chart.value)
    # Approximate percentiles can change when recomputed, so checkpoint the medians before using them.
    medians = checkpoint(
        baseline_values.groupBy(*chart.series_keys).agg(
            percentile_approx(chart.value, 0.5, _SKETCH_ACCURACY).alias("centre")
        )
    )
    deviation = F.abs(col(chart.value) - col("centre"))
    sigma = sigma_or_default(col("mad") * MAD_TO_SIGMA, chart.sigma_floor)
    return (
        lookup(baseline_values, medians, chart.series_keys)
        .groupBy(*chart.series_keys)
        .agg(
            count("*").alias("value_count"),
            first("centre").alias("centre"),
            percentile_approx(deviation, 0.5, _SKETCH_ACCURACY).alias("mad"),
        )
        .withColumns(
            limit_columns(col("centre"), sigma, chart.sigmas, chart.subgroup_size)
        )
    )


def compute_baseline_drift(
    limits: DataFrame, chart: Chart = PRODUCT_CHART
) -> DataFrame:
    """Compute each published baseline's drift from the previous and first baselines, in units of their sigmas."""
    history_window = Window.partitionBy(*chart.keys).orderBy("date_key")
    baseline = struct("date_key", "day", "mean", "std_dev")
    dated_baselines = filter_not_null(
        get_valid_baselines(limits, chart).withColumn(
            "day", parse_date(col("date_key"))
        ),
        "day",
    )
    return (
        dated_baselines.withColumns(
            {
                "previous": lag(baseline).over(history_window),
                "first": first(baseline).over(history_window),
            }
        )
        .where(col("previous").isNotNull())
        .select(
            *chart.series_keys,
            col("previous.date_key").alias("previous_day"),
            datediff("day", "previous.day").alias("gap_days"),
            ((col("mean") - col("previous.mean")) / col("previous.std_dev")).alias(
                "step_sigmas"
            ),
            (col("std_dev") / col("previous.std_dev")).alias("spread_ratio"),
            ((col("mean") - col("first.mean")) / col("first.std_dev")).alias(
                "total_sigmas"
            ),
        )
    )
