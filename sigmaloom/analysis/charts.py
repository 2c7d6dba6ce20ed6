"""Control charts that detect what individual readings and subgroup means miss: spread, small shifts and trends."""

import math
from collections.abc import Iterable
from functools import reduce
from itertools import pairwise
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lag,
    last,
    lit,
    sqrt,
    when,
)

from sigmaloom.functions.numbers import above, below, outside, integer_divide
from sigmaloom.operators.detection import number_readings, aggregate_subgroups
from sigmaloom.operators.limits import baseline_day_range, explode_baseline_days
from sigmaloom.operators.prepare import prepare_limits, filter_not_null
from sigmaloom.operators.series import Series, WindowFactory
from sigmaloom.operators.skew import lookup
from sigmaloom.session import checkpoint
from sigmaloom.settings import PRODUCT_CHART, Chart

# Control chart constant D4 by subgroup size: the ratio of the range chart's upper limit to the mean range.
RANGE_D4_FACTORS = {
    2: 3.267,
    3: 2.574,
    4: 2.282,
    5: 2.114,
    6: 2.004,
    7: 1.924,
    8: 1.864,
    9: 1.816,
    10: 1.777,
}

# Weights below this are lost in double precision, yet dividing a realistic value by it does not overflow.
_NEGLIGIBLE_WEIGHT = 1e-100


def get_valid_baselines(limits: DataFrame, chart: Chart = PRODUCT_CHART) -> DataFrame:
    """Return the baselines that can standardise a reading: those with a non-null `mean` and a positive `std_dev`."""
    is_valid = col("mean").isNotNull() & (col("std_dev") > 0)
    return (
        prepare_limits(limits)
        .where(is_valid)
        .select(*chart.series_keys, "mean", "std_dev")
    )


def build_series_with_baseline(
    readings: DataFrame, limits: DataFrame, chart: Chart = PRODUCT_CHART
) -> Series:
    """Number the non-null readings and join `mean` and `std_dev`, dropping series without a valid baseline."""
    return number_readings(filter_not_null(readings, chart.value), chart).lookup(
        get_valid_baselines(limits, chart)
    )


def compute_range_chart(readings: DataFrame, chart: Chart = PRODUCT_CHART) -> DataFrame:
    """Compute each full subgroup's range, flagged `too_wide` above D4 times the mean range of its day's baseline."""
    d4_factor = RANGE_D4_FACTORS[chart.subgroup_size]
    full_subgroups = checkpoint(
        aggregate_subgroups(readings, chart)
        .where(col("value_count") == chart.subgroup_size)
        .select(
            *chart.series_keys,
            "subgroup_no",
            "closed_at",
            "subgroup_mean",
            "subgroup_range",
        )
    )
    partial_sums = (
        full_subgroups.withColumnRenamed("closed_at", chart.time)
        .groupBy(*chart.keys, baseline_day_range(chart))
        .agg(F.sum("subgroup_range").alias("ranges"), count("*").alias("subgroups"))
    )
    limits = (
        explode_baseline_days(partial_sums)
        .groupBy(*chart.series_keys)
        .agg((F.sum("ranges") / F.sum("subgroups") * d4_factor).alias("range_limit"))
    )
    exceeds_limit = coalesce(
        above(col("subgroup_range"), col("range_limit")), lit(False)
    )
    return lookup(
        full_subgroups, checkpoint(limits), chart.series_keys, "left"
    ).withColumn("too_wide", exceeds_limit)


def find_run_rule_violations(
    readings: DataFrame, limits: DataFrame, chart: Chart = PRODUCT_CHART
) -> DataFrame:
    """Return one row for each reading and run rule (`rule_name`) that it triggers.

    The rules are `two_of_three` beyond two sigma, `four_of_five` beyond one sigma and `eight_one_side` of the mean,
    each on the current reading's side, and `six_trend` for six strictly increasing or decreasing readings.
    """
    recent_values = [
        col(chart.value),
        *(col(f"_back_{offset}") for offset in range(1, 8)),
    ]
    series = build_series_with_baseline(readings, limits, chart).trailing(
        7,
        lambda window: {
            f"_back_{offset}": lag(chart.value, offset).over(window())
            for offset in range(1, 8)
        },
    )

    def violates_zone_rule(min_count: int, window_size: int, sigmas: int) -> Column:
        margin = col("std_dev") * sigmas
        is_above = [
            above(value, col("mean") + margin) for value in recent_values[:window_size]
        ]
        is_below = [
            below(value, col("mean") - margin) for value in recent_values[:window_size]
        ]
        return (is_above[0] & (_count_true(is_above) >= min_count)) | (
            is_below[0] & (_count_true(is_below) >= min_count)
        )

    is_increasing = reduce(
        and_, (later > earlier for later, earlier in pairwise(recent_values[:6]))
    )
    is_decreasing = reduce(
        and_, (later < earlier for later, earlier in pairwise(recent_values[:6]))
    )
    rules = {
        "two_of_three": violates_zone_rule(2, window_size=3, sigmas=2),
        "four_of_five": violates_zone_rule(4, window_size=5, sigmas=1),
        "eight_one_side": violates_zone_rule(8, window_size=8, sigmas=0),
        "six_trend": is_increasing | is_decreasing,
    }
    rule_name = explode(
        array(*(when(condition, name) for name, condition in rules.items()))
    ).alias("rule_name")
    violations = series.rows.select(
        *chart.tiebreak, rule_name, *chart.keys, chart.time, chart.value
    )
    return filter_not_null(violations, "rule_name")


def _count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions. Returns null if any is null, so a rule never triggers on an incomplete window."""
    return reduce(add, (condition.cast("int") for condition in conditions))


def compute_ewma(
    readings: DataFrame,
    limits: DataFrame,
    weight: float = 0.2,
    chart: Chart = PRODUCT_CHART,
) -> DataFrame:
    """Add `point_no`, the exponentially weighted moving average `ewma`, its limits, and `out_of_control`.

    The EWMA starts at the baseline mean each day. Its recurrence is unrolled into a running sum within
    chunks that are just long enough for weights from before the previous chunk to be negligible.
    """
    if not 0 < weight < 1:
        raise ValueError(f"weight must lie strictly between 0 and 1, not {weight}")
    decay = lit(1 - weight)
    chunk_size = max(1, int(math.log(_NEGLIGIBLE_WEIGHT, 1 - weight)))
    position_in_chunk = (col("row_num") - 1) % chunk_size + 1
    cumulative_decay = F.pow(decay, position_in_chunk)

    def add_ewma(df: DataFrame, window: WindowFactory) -> DataFrame:
        chunk_window = window(integer_divide(col("row_num") - 1, chunk_size))
        scaled_deviation = (col(chart.value) - col("mean")) * weight / cumulative_decay
        chunk_contribution = cumulative_decay * F.sum(scaled_deviation).over(
            chunk_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        chunk_end_value = last(
            when(position_in_chunk == chunk_size, col("_own")), ignorenulls=True
        )
        carryover = coalesce(
            chunk_end_value.over(window().rowsBetween(Window.unboundedPreceding, -1)),
            lit(0.0),
        )
        smoothed = col("mean") + col("_own") + cumulative_decay * carryover
        return (
            df.withColumn("_own", chunk_contribution)
            .withColumn("ewma", smoothed)
            .drop("_own")
        )

    variance_factor = (1 - F.pow(decay, 2 * col("row_num"))) * (weight / (2 - weight))
    margin = col("std_dev") * sqrt(variance_factor) * chart.sigmas
    return (
        build_series_with_baseline(readings, limits, chart)
        .transform_trailing(2 * chunk_size, add_ewma)
        .rows.withColumns(
            {"upper_limit": col("mean") + margin, "lower_limit": col("mean") - margin}
        )
        .withColumn(
            "out_of_control",
            outside(col("ewma"), col("lower_limit"), col("upper_limit")),
        )
        .withColumnRenamed("row_num", "point_no")
    )
