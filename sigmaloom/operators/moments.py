"""Mergeable summary statistics, so that overlapping baselines need only one pass over the readings.

A summary has `value_count`, the mean `mu`, the sum of squared deviations `squares`, the minimum `least`
and the maximum `most`. The minimum and maximum identify constant data despite floating-point error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    regr_sxy,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def summarise(
    df: DataFrame, keys: Sequence[Column | str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute a summary and any `extra_aggs` per group, over the rows where `value_col` is not null."""
    return (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(*summary_aggregates(value_col), *extra_aggs)
    )


def summary_aggregates(value_col: str) -> list[Column]:
    """Return the aggregate expressions for a summary of `value_col`."""
    is_constant = F.min(value_col) == F.max(value_col)
    return [
        F.count(value_col).alias("value_count"),
        when(is_constant, F.min(value_col)).otherwise(avg(value_col)).alias("mu"),
        when(is_constant, 0.0)
        .otherwise(var_pop(value_col) * F.count(value_col))
        .alias("squares"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("most"),
    ]


def merge_summaries(
    summaries: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge the partial summaries of each group. `between_squares` and `within_squares` add up to `squares`.

    Spark has no weighted variance, so the weighted sum of squares of the partial means is derived from two co-moments.
    These are centred, which avoids subtracting large squares, and they allow partial aggregation before the shuffle.
    """
    count, mean = col("value_count"), col("mu")
    min_value = F.min("least")
    max_value = F.max("most")
    pooled_mean = when(min_value == max_value, min_value).otherwise(
        F.sum(count * mean) / F.sum(count)
    )
    between_squares = regr_sxy(count * mean, mean) - pooled_mean * regr_sxy(count, mean)
    return (
        summaries.groupBy(*keys)
        .agg(
            F.sum(count).alias("value_count"),
            pooled_mean.alias("mu"),
            greatest(between_squares, lit(0.0)).alias("between_squares"),
            F.sum("squares").alias("within_squares"),
            min_value.alias("least"),
            max_value.alias("most"),
            *extra_aggs,
        )
        .withColumn("squares", col("between_squares") + col("within_squares"))
    )


def with_sigma(summaries: DataFrame) -> DataFrame:
    """Add the sample standard deviation `sigma`, which is null for a single value."""
    return summaries.withColumn(
        "sigma", sqrt(try_divide("squares", col("value_count") - 1))
    )
