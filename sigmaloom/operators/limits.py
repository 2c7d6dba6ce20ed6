"""Compute control limits from a trailing baseline window. All functions expect prepared readings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    rint,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from sigmaloom.functions.numbers import finite_or_null, round_half_even
from sigmaloom.functions.times import (
    HOUR_SECONDS,
    seconds_interval,
    slot_number,
    slot_start,
)
from sigmaloom.operators.moments import merge_summaries, summarise, with_sigma
from sigmaloom.operators.prepare import filter_lookback_window, filter_not_null
from sigmaloom.schemas import LIMIT_NUMERIC_COLUMNS
from sigmaloom.session import get_shuffle_partitions
from sigmaloom.settings import PRODUCT_CHART, Chart


def process_stats(readings: DataFrame, chart: Chart = PRODUCT_CHART) -> DataFrame:
    """Compute each process's mean `mu`, sample standard deviation `sigma`, `row_count` and non-null `value_count`."""
    value = col(chart.value)
    is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
    return readings.groupBy(*chart.keys).agg(
        avg(value).alias("mu"),
        when(is_constant, 0.0).otherwise(stddev_samp(value)).alias("sigma"),
        count("*").alias("row_count"),
        count(value).alias("value_count"),
    )


def sigma_or_default(sigma: Column, default: float) -> Column:
    """Return `sigma` if it is positive, however small, or `default` if it is zero or undefined."""
    return when(finite_or_null(sigma) > 0, sigma).otherwise(default)


def limit_columns(
    centre: Column,
    sigma: Column,
    sigma_multiplier: Column | float,
    subgroup_size: Column | int,
) -> dict[str, Column]:
    """Return the unrounded control limits for individual readings and for subgroup means."""
    individual_margin = sigma * sigma_multiplier
    mean_margin = sigma / sqrt(lit(subgroup_size)) * sigma_multiplier
    return {
        "ucl_i_d": centre + individual_margin,
        "lcl_i_d": centre - individual_margin,
        "ucl_d": centre + mean_margin,
        "lcl_d": centre - mean_margin,
    }


def with_limits(stats: DataFrame, chart: Chart = PRODUCT_CHART) -> DataFrame:
    """Add `mean`, `std_dev` and the four control limits from `mu` and `sigma`. Rounding is applied last."""
    mu, sigma = col("mu"), col("sigma")
    columns = {
        # These two often land on a rounding tie. Pre-round to 12 decimals so summation order cannot affect the result.
        "mean": rint(mu * 1e12) / 1e12,
        "std_dev": rint(coalesce(finite_or_null(sigma), lit(0.0)) * 1e12) / 1e12,
        **limit_columns(
            mu,
            sigma_or_default(sigma, chart.sigma_floor),
            chart.sigmas,
            chart.subgroup_size,
        ),
    }
    return stats.withColumns(
        {
            name: round_half_even(column, chart.decimals)
            for name, column in columns.items()
        }
    )


def control_limits(
    readings: DataFrame, as_of: datetime, chart: Chart = PRODUCT_CHART
) -> DataFrame:
    """Compute the limits at `as_of`, keyed by its date, for every process with a non-null baseline value."""
    baseline = filter_not_null(
        filter_lookback_window(readings, as_of, chart), *chart.keys, chart.value
    )
    limits = with_limits(process_stats(baseline, chart), chart)
    return limits.select(
        *chart.keys,
        lit(as_of.date().isoformat()).alias("date_key"),
        *LIMIT_NUMERIC_COLUMNS
    )


def daily_limits(readings: DataFrame, chart: Chart = PRODUCT_CHART) -> DataFrame:
    """Compute the equivalent of `control_limits` at every midnight, in one pass over the readings."""
    limits = with_limits(daily_baselines(readings, chart), chart)
    return limits.select(*chart.series_keys, *LIMIT_NUMERIC_COLUMNS)


def daily_baselines(readings: DataFrame, chart: Chart = PRODUCT_CHART) -> DataFrame:
    """Compute the summary statistics and `sigma` for every process and day with a non-empty baseline."""
    summaries = summarise(
        readings, [*chart.keys, baseline_day_range(chart)], chart.value
    )
    return with_sigma(
        merge_summaries(explode_baseline_days(summaries), chart.series_keys)
    )


def hourly_limits(readings: DataFrame, chart: Chart = PRODUCT_CHART) -> DataFrame:
    """Compute the limits and `value_count` at every hour boundary `as_of` with a non-empty baseline."""
    hour = slot_number(col(chart.time), HOUR_SECONDS).alias("hour")
    # Repartition before the explode so each hourly summary is shuffled once rather than once per target hour.
    # The partition count is explicit because Spark would size partitions for the rows before the explode.
    summaries = summarise(readings, [*chart.keys, hour], chart.value)
    summaries = summaries.repartition(
        get_shuffle_partitions(readings.sparkSession), *chart.keys
    )
    target_hours = sequence(col("hour") + 1, col("hour") + chart.lookback_hours)
    baselines = merge_summaries(
        summaries.withColumn("hour", explode(target_hours)), [*chart.keys, "hour"]
    )
    return with_limits(with_sigma(baselines), chart).select(
        *chart.keys,
        slot_start(col("hour"), HOUR_SECONDS).alias("as_of"),
        "value_count",
        *LIMIT_NUMERIC_COLUMNS
    )


def baseline_day_range(chart: Chart = PRODUCT_CHART) -> Column:
    """Return the `served` struct: the days from `own` + 1 to `last` include the reading in their baseline.

    Aggregate by it first, then pass the much smaller result to `explode_baseline_days`.
    """
    timestamp = col(chart.time)
    last_as_of = timestamp + seconds_interval(chart.lookback_hours * HOUR_SECONDS)
    return struct(
        timestamp.cast("date").alias("own"), last_as_of.cast("date").alias("last")
    ).alias("served")


def explode_baseline_days(df: DataFrame) -> DataFrame:
    """Explode each row into one row per day in its `served` range, with that day as `date_key`."""
    return (
        df.withColumn("_day", explode(sequence("served.own", "served.last")))
        .where(col("_day") > col("served.own"))
        .withColumn("date_key", col("_day").cast("string"))
        .drop("served", "_day")
    )


def explode_baseline_rows(df: DataFrame, chart: Chart = PRODUCT_CHART) -> DataFrame:
    """Explode each row into one row per `date_key` whose baseline includes it."""
    return explode_baseline_days(df.select("*", baseline_day_range(chart)))
