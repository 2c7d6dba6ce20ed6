"""Control limits from in-control data only: outliers are iteratively removed until each baseline converges.

Readings are first aggregated into value frequencies. A baseline whose frequencies fit in one task is
trimmed within that task; a hot baseline uses one distributed aggregation per iteration.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, max_by

from sigmaloom.functions.numbers import outside
from sigmaloom.operators.arrow import (
    group_indices,
    map_groups,
    extend_schema,
    append_arrays,
)
from sigmaloom.operators.limits import (
    explode_baseline_rows,
    baseline_day_range,
    explode_baseline_days,
    with_limits,
)
from sigmaloom.operators.moments import summarise, with_sigma
from sigmaloom.operators.prepare import filter_not_null
from sigmaloom.operators.skew import find_hot_groups, broadcast_join_null_safe
from sigmaloom.schemas import LIMIT_NUMERIC_COLUMNS
from sigmaloom.session import checkpoint
from sigmaloom.settings import PRODUCT_CHART, TOLERANCE, Chart

_TRIM_RESULT_SCHEMA = pa.struct(
    {
        "mu": pa.float64(),
        "sigma": pa.float64(),
        "rounds": pa.int32(),
        "dropped_count": pa.int64(),
        "kept_count": pa.int64(),
    }
)


def compute_trimmed_limits(
    readings: DataFrame, max_trims: int = 20, chart: Chart = PRODUCT_CHART
) -> DataFrame:
    """Compute daily limits after trimming, with `dropped_count`, `kept_count` and `rounds` (the number of trims).

    Each trim permanently drops values more than `chart.sigmas` sample standard deviations from the mean
    of the remaining values.
    """
    valid_readings = filter_not_null(readings, chart.value)
    frequencies = explode_baseline_days(
        checkpoint(
            valid_readings.groupBy(
                *chart.keys, baseline_day_range(chart), chart.value
            ).agg(F.count("*").alias("frequency"))
        )
    )
    if hot_groups := find_hot_groups(frequencies, chart.series_keys):
        hot_values = hot_groups.inside(
            explode_baseline_rows(valid_readings, chart)
        ).select(*chart.series_keys, chart.value)
        trimmed = _trim_in_tasks(
            hot_groups.outside(frequencies), max_trims, chart
        ).unionByName(_trim_distributed(checkpoint(hot_values), max_trims, chart))
    else:
        trimmed = _trim_in_tasks(frequencies, max_trims, chart)
    return with_limits(trimmed, chart).select(
        *chart.series_keys,
        *LIMIT_NUMERIC_COLUMNS,
        "rounds",
        "dropped_count",
        "kept_count",
    )


def _trim_in_tasks(frequencies: DataFrame, max_trims: int, chart: Chart) -> DataFrame:
    """Trim baselines in vectorised batches. Dropped values are masked with a weight of zero."""

    def trim_batch(baselines: pa.Table, group_starts: np.ndarray) -> pa.Table:
        values = baselines[chart.value].to_numpy()
        weights = baselines["frequency"].to_numpy()
        group_ids = group_indices(group_starts, len(values))
        group_sum = partial(np.add.reduceat, indices=group_starts)
        initial_count = group_sum(weights)
        rounds = np.zeros(len(group_starts), np.int32)
        for rounds_left in range(max_trims, -1, -1):
            count = group_sum(weights)
            mu = group_sum(values * weights) / count
            # Adding the mean residual corrects rounding error, so identical values get an exact mean.
            mu += group_sum((values - mu[group_ids]) * weights) / count
            deviations = np.where(weights > 0, values - mu[group_ids], 0.0)
            sigma = np.sqrt(
                group_sum(deviations**2 * weights) / np.maximum(count - 1, 1)
            )
            inlier_weights = np.where(
                np.abs(deviations) > chart.sigmas * sigma[group_ids] + TOLERANCE,
                0,
                weights,
            )
            should_trim = (group_sum(inlier_weights) > 0) & (
                group_sum(inlier_weights) < count
            )
            if not rounds_left or not should_trim.any():
                break
            weights = np.where(should_trim[group_ids], inlier_weights, weights)
            rounds = rounds + should_trim
        stats = [mu, sigma, rounds, initial_count - count, count]
        return append_arrays(
            baselines.select(chart.series_keys).take(group_starts),
            stats,
            _TRIM_RESULT_SCHEMA,
        )

    schema = extend_schema(frequencies.select(*chart.series_keys), _TRIM_RESULT_SCHEMA)
    return map_groups(frequencies, chart.series_keys, [chart.value], trim_batch, schema)


def _trim_distributed(values: DataFrame, max_trims: int, chart: Chart) -> DataFrame:
    """Trim hot baselines. The inliers always form an interval, so only its bounds are carried between iterations."""
    keys = chart.series_keys
    margin = col("sigma") * chart.sigmas
    lower = col("mu") - margin
    upper = col("mu") + margin
    remaining, stats_by_round = values, []
    for round_num in range(max_trims + 1):
        stats = checkpoint(with_sigma(summarise(remaining, keys, chart.value)))
        stats_by_round.append(stats.withColumn("rounds", lit(round_num)))
        unconverged = stats.where(
            outside(col("least"), lower, upper) | outside(col("most"), lower, upper)
        )
        if unconverged.isEmpty():
            break
        intervals = unconverged.select(
            *keys,
            greatest("least", lower - TOLERANCE).alias("lowest"),
            least("most", upper + TOLERANCE).alias("highest"),
        )
        remaining = broadcast_join_null_safe(values, intervals, keys).where(
            col(chart.value).between(col("lowest"), col("highest"))
        )
    return (
        reduce(DataFrame.union, stats_by_round)
        .groupBy(*keys)
        .agg(
            *(max_by(name, "rounds").alias(name) for name in ("mu", "sigma", "rounds")),
            (F.max("value_count") - F.min("value_count")).alias("dropped_count"),
            F.min("value_count").alias("kept_count"),
        )
    )
