"""Control chart tuning: compare alert counts across a parameter grid."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from sigmaloom.functions.numbers import round_half_even
from sigmaloom.functions.times import HOUR_SECONDS, slot_number, slot_start
from sigmaloom.operators.detection import (
    alert_counts,
    apply_limit_tests,
    closes_subgroup,
    number_readings,
)
from sigmaloom.operators.limits import (
    baseline_day_range,
    explode_baseline_days,
    sigma_or_default,
    limit_columns,
)
from sigmaloom.operators.moments import merge_summaries, summarise, with_sigma
from sigmaloom.settings import PRODUCT_CHART, Chart

_PARAMETER_COLUMNS = ["lookback_hours", "sigmas", "subgroup_size"]


def sweep_parameters(
    readings: DataFrame,
    lookback_hours: Sequence[int] = (24, 72, 168),
    sigmas: Sequence[float] = (2, 3, 4),
    subgroup_sizes: Sequence[int] = (3, 5, 10),
    chart: Chart = PRODUCT_CHART,
) -> DataFrame:
    """Count evaluated readings and alerts for every parameter combination. The readings are sorted only once."""

    def expand_grid(df: DataFrame) -> DataFrame:
        with_sigmas = df.withColumn("sigmas", explode(lit(list(sigmas))))
        return with_sigmas.withColumn(
            "subgroup_size", explode(lit(list(subgroup_sizes)))
        )

    lookbacks = [
        struct(
            lit(hours).alias("lookback_hours"),
            baseline_day_range(replace(chart, lookback_hours=hours)),
        )
        for hours in lookback_hours
    ]
    hour = slot_start(slot_number(col(chart.time), HOUR_SECONDS), HOUR_SECONDS).alias(
        chart.time
    )
    hourly_stats = summarise(readings, [*chart.keys, hour], chart.value)
    stats_by_baseline_day = explode_baseline_days(
        hourly_stats.select("*", inline(array(*lookbacks)))
    )
    baselines = with_sigma(
        merge_summaries(stats_by_baseline_day, [*chart.series_keys, "lookback_hours"])
    )

    subgroup_size = col("subgroup_size")
    bounds = limit_columns(
        col("mu"),
        sigma_or_default(col("sigma"), chart.sigma_floor),
        col("sigmas"),
        subgroup_size,
    )
    limits = expand_grid(baselines).select(
        *chart.series_keys,
        *_PARAMETER_COLUMNS,
        *(
            round_half_even(bound, chart.decimals).alias(name)
            for name, bound in bounds.items()
        ),
    )

    series = number_readings(readings, chart).trailing(
        max(subgroup_sizes) - 1,
        lambda window: {
            f"avg_{n}": avg(chart.value).over(window().rowsBetween(1 - n, 0))
            for n in subgroup_sizes
        },
    )
    moving_avg = coalesce(
        *(when(subgroup_size == n, col(f"avg_{n}")) for n in subgroup_sizes)
    )
    points = series.lookup(limits).rows.withColumn("moving_avg", moving_avg)
    counts = (
        apply_limit_tests(points, col(chart.value), closes_subgroup(subgroup_size))
        .groupBy(*_PARAMETER_COLUMNS)
        .agg(count("*").alias("judged_count"), *alert_counts())
    )
    grid = expand_grid(
        readings.sparkSession.range(1).select(
            explode(lit(list(lookback_hours))).alias("lookback_hours")
        )
    )
    return grid.join(counts, _PARAMETER_COLUMNS, "left").fillna(0)
