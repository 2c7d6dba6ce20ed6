"""Compute exact medians without holding a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from sigmaloom.operators.series import Series, running_sum
from sigmaloom.session import checkpoint


def histogram(
    df: DataFrame,
    keys: Sequence[Column | str],
    value: Column | str,
    *extra_aggs: Column
) -> DataFrame:
    """Count the `frequency` of each distinct value per group. Checkpointed because `exact_medians` reads it twice."""
    return checkpoint(
        df.groupBy(*keys, value).agg(count("*").alias("frequency"), *extra_aggs)
    )


def exact_medians(
    frequencies: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute each group's `median`, `value_count` and any `extra_aggs` from non-null values and their frequencies.

    The two middle values are averaged when the count is even.
    """
    frequency = col("frequency")
    cumulative_counts = (
        Series.of(frequencies, keys, [value_col])
        .running(_reached=running_sum(frequency))
        .totals(_total=F.sum(frequency))
        .rows
    )
    lower_median = F.min(when(2 * col("_reached") >= col("_total"), col(value_col)))
    upper_median = F.min(when(2 * col("_reached") > col("_total"), col(value_col)))
    return cumulative_counts.groupBy(*keys).agg(
        F.sum(frequency).alias("value_count"),
        (lower_median / 2 + upper_median / 2).alias("median"),
        *extra_aggs
    )
