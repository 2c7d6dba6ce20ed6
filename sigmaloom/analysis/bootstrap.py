"""Confidence intervals for daily limits, using a percentile bootstrap over whole subgroups.

Resampling subgroups instead of readings preserves the correlation between adjacent readings. Each replicate gives
every subgroup an independent Poisson(1) weight, so each chunk of a baseline can be resampled separately and
reduced to one summary per replicate. The final merge only needs those summaries, never the raw readings.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from sigmaloom.functions.numbers import finite_or_null, round_half_even, integer_divide
from sigmaloom.operators.arrow import (
    group_indices,
    map_groups,
    extend_schema,
    append_arrays,
)
from sigmaloom.operators.detection import number_readings, subgroup_number
from sigmaloom.operators.limits import baseline_day_range, explode_baseline_days
from sigmaloom.operators.moments import summarise
from sigmaloom.schemas import LIMIT_NUMERIC_COLUMNS
from sigmaloom.settings import PRODUCT_CHART, Chart

# Maximum subgroups per resampling chunk, and per batch of weights held in memory.
_SUBGROUPS_PER_CHUNK = 100_000
_RESAMPLE_BATCH_SIZE = 5_000

# Each list holds the original sample's value at index 0, followed by one value per replicate.
_SUMMARY_SCHEMA = pa.struct(
    {
        "subgroups": pa.int64(),
        **dict.fromkeys(("counts", "means", "squares"), pa.list_(pa.float64())),
    }
)
_ESTIMATE_COLUMNS = [
    f"{name}{suffix}"
    for name in LIMIT_NUMERIC_COLUMNS
    for suffix in ("", "_low", "_high")
]
_INTERVAL_SCHEMA = pa.struct(
    {
        **dict.fromkeys(
            ("subgroup_count", "value_count", "replicate_count"), pa.int64()
        ),
        **dict.fromkeys(_ESTIMATE_COLUMNS, pa.float64()),
    }
)


def bootstrap_limits(
    readings: DataFrame,
    replicates: int = 200,
    confidence: float = 0.95,
    seed: int = 0,
    chart: Chart = PRODUCT_CHART,
) -> DataFrame:
    """Estimate each day's six limit statistics with their `_low` and `_high` confidence bounds.

    An incomplete final subgroup is also resampled. `replicate_count` excludes replicates that drew no
    subgroups. Results are deterministic for the same readings and `seed`, regardless of row order. A single
    subgroup always resamples to itself, so such a baseline is flagged as `too_thin` and its bounds are null.
    """
    subgroup_keys = [
        *chart.keys,
        baseline_day_range(chart),
        subgroup_number(chart.subgroup_size).alias("subgroup_no"),
    ]
    subgroups = summarise(
        number_readings(readings, chart).rows, subgroup_keys, chart.value
    )
    summaries = explode_baseline_days(
        _resample_chunks(subgroups, replicates, seed, chart)
    )
    intervals = _merge_into_intervals(summaries, confidence, chart)
    too_few_subgroups = col("subgroup_count") < 2
    estimates = {
        name: round_half_even(finite_or_null(col(name)), chart.decimals)
        for name in _ESTIMATE_COLUMNS
    }
    bounds = {
        name: when(~too_few_subgroups, estimate)
        for name, estimate in estimates.items()
        if name not in LIMIT_NUMERIC_COLUMNS
    }
    return intervals.withColumns({**estimates, **bounds, "too_thin": too_few_subgroups})


def _resample_chunks(
    subgroups: DataFrame, replicates: int, seed: int, chart: Chart
) -> DataFrame:
    """Resample each series' subgroups in chunks, returning one `_SUMMARY_SCHEMA` row per chunk."""
    group_keys = [*chart.keys, "served"]

    def resample(chunks: pa.Table, starts: np.ndarray) -> pa.Table:
        columns = [chunks[name].to_numpy() for name in ("value_count", "mu", "squares")]
        seeds = chunks["seed"].to_numpy().view(np.uint64)
        summaries = [
            _resample(
                *(column[start:end] for column in columns),
                replicates,
                np.random.default_rng(seeds[start]),
            )
            for start, end in pairwise([*starts, chunks.num_rows])
        ]
        chunk_sizes = np.diff(starts, append=chunks.num_rows)
        return append_arrays(
            chunks.select(group_keys).take(starts),
            [chunk_sizes, *zip(*summaries, strict=True)],
            _SUMMARY_SCHEMA,
        )

    chunks = subgroups.withColumn(
        "stretch", integer_divide(col("subgroup_no"), _SUBGROUPS_PER_CHUNK)
    )
    seeded_chunks = chunks.withColumn(
        "seed", xxhash64(lit(seed), *group_keys, "stretch")
    ).drop("least", "most")
    schema = extend_schema(subgroups.select(*group_keys), _SUMMARY_SCHEMA)
    return map_groups(
        seeded_chunks, [*group_keys, "stretch"], ["subgroup_no"], resample, schema
    )


def _resample(
    counts: np.ndarray,
    means: np.ndarray,
    sum_squares: np.ndarray,
    replicates: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pooled count, mean and sum of squared deviations for the original sample and each replicate."""
    # Centre on the median subgroup mean to keep the squared terms small, for numerical stability.
    centre = np.sort(means)[len(means) // 2]
    offsets = means - centre
    terms = np.stack([counts, counts * offsets, sum_squares + counts * offsets**2])
    batches = np.split(
        terms, range(_RESAMPLE_BATCH_SIZE, len(means), _RESAMPLE_BATCH_SIZE), axis=1
    )
    replicate_sums = sum(
        batch @ rng.poisson(1.0, (batch.shape[1], replicates)) for batch in batches
    )
    count, offset_sum, squared_offset_sum = np.column_stack(
        [terms.sum(axis=1), replicate_sums]
    )
    mean_offset = offset_sum / np.maximum(count, 1)
    return (
        count,
        centre + mean_offset,
        np.maximum(squared_offset_sum - mean_offset * offset_sum, 0.0),
    )


def _merge_into_intervals(
    summaries: DataFrame, confidence: float, chart: Chart
) -> DataFrame:
    """Merge each baseline's summaries per replicate and compute percentile intervals for the resulting limits."""
    probabilities = [(1 - confidence) / 2, (1 + confidence) / 2]

    def merge(baselines: pa.Table, starts: np.ndarray) -> pa.Table:
        counts, means, sum_squares = (
            np.stack(baselines[name].to_numpy())
            for name in ("counts", "means", "squares")
        )
        baseline_index = group_indices(starts, len(counts))
        count = np.add.reduceat(counts, starts)
        centre = means[starts, :1]
        mu = centre + np.add.reduceat(
            counts * (means - centre[baseline_index]), starts
        ) / np.where(count > 0, count, np.nan)
        pooled_sum_squares = np.add.reduceat(
            sum_squares + counts * (means - mu[baseline_index]) ** 2, starts
        )
        sigma = np.sqrt(pooled_sum_squares / np.maximum(count - 1, 1))

        individual_margin = np.where(sigma > 0, sigma, chart.sigma_floor) * chart.sigmas
        subgroup_margin = individual_margin / np.sqrt(chart.subgroup_size)
        results = [
            np.add.reduceat(baselines["subgroups"].to_numpy(), starts),
            count[:, 0],
            (count[:, 1:] > 0).sum(1),
        ]
        for estimate in (
            mu,
            sigma,
            mu + individual_margin,
            mu - individual_margin,
            mu + subgroup_margin,
            mu - subgroup_margin,
        ):
            results += [
                estimate[:, 0].round(12),
                *_row_quantiles(estimate[:, 1:], probabilities),
            ]
        return append_arrays(
            baselines.select(chart.series_keys).take(starts), results, _INTERVAL_SCHEMA
        )

    schema = extend_schema(summaries.select(*chart.series_keys), _INTERVAL_SCHEMA)
    return map_groups(
        summaries, chart.series_keys, ["subgroups", "means"], merge, schema
    )


def _row_quantiles(values: np.ndarray, probabilities: list[float]) -> np.ndarray:
    """Compute interpolated quantiles per row, ignoring NaNs. Avoids `np.nanquantile`, which loops over the rows."""
    sorted_values = np.sort(values, axis=1)
    positions = np.outer(
        np.maximum((~np.isnan(values)).sum(axis=1) - 1, 0), probabilities
    )
    lower, upper = (
        np.take_along_axis(sorted_values, round_fn(positions).astype(int), 1)
        for round_fn in (np.floor, np.ceil)
    )
    return (lower + (upper - lower) * (positions % 1)).T
