"""Sessionization and time-range aggregation without self-joins or range joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lag, lit, struct, when

from sigmaloom.functions.times import seconds_interval, slot_number
from sigmaloom.operators.prepare import filter_not_null
from sigmaloom.operators.series import Series, running_sum
from sigmaloom.operators.skew import lookup
from sigmaloom.session import checkpoint


def sessionize(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int, label_col: str
) -> DataFrame:
    """Add a session ID column, `burst`, holding the minimum `label_col` value in each session.

    Consecutive rows of a key share a session if they are at most `gap_seconds` apart. Rows in the same time
    bucket of that width always do, so only one aggregate per bucket is sorted, and the window cost for a hot
    key is bounded by the time range rather than the row count. Rows with a null key are dropped. `df` is
    scanned twice.
    """
    bucketed_df = df.withColumn("_slot", slot_number(col(time_col), gap_seconds))
    bucket_stats_df = bucketed_df.groupBy(*keys, "_slot").agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        F.min(label_col).alias("label"),
    )
    bucket_window = Window.partitionBy(*keys).orderBy("_slot")
    exceeds_gap = col("first") > lag("last").over(bucket_window) + seconds_interval(
        gap_seconds
    )
    sessions_df = (
        bucket_stats_df.withColumn("after_pause", exceeds_gap)
        .withColumn("pauses", count_if("after_pause").over(bucket_window))
        .select(
            *keys,
            "_slot",
            F.min("label").over(Window.partitionBy(*keys, "pauses")).alias("burst")
        )
    )
    return lookup(bucketed_df, checkpoint(sessions_df), [*keys, "_slot"]).drop("_slot")


def with_span_totals(
    spans_df: DataFrame,
    span_id_col: str,
    points_df: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column
) -> DataFrame:
    """Add aggregates to each span over its key's points from `started_at` to `ended_at`, inclusive.

    `agg_exprs` must be aliased counts or sums of exact numeric types over `points_df`, whose timestamp column
    is `event_time`. Each total is the difference between the cumulative sums at the span's end and start, so
    the cost is independent of span length and overlap. Spans with null keys, null bounds or reversed bounds
    get totals of 0.
    """
    timestamp_totals_df = (
        filter_not_null(points_df, *keys).groupBy(*keys, "event_time").agg(*agg_exprs)
    )
    agg_names = timestamp_totals_df.columns[len(keys) + 1 :]
    boundaries = array(
        struct(col("started_at").alias("event_time"), lit(-1).alias("sign")),
        struct(col("ended_at").alias("event_time"), lit(1).alias("sign")),
    )
    boundaries_df = (
        filter_not_null(spans_df, *keys)
        .where(col("started_at") <= col("ended_at"))
        .select(span_id_col, *keys, inline(boundaries))
    )
    timeline_df = checkpoint(
        timestamp_totals_df.withColumn("sign", lit(0)).unionByName(
            boundaries_df, allowMissingColumns=True
        )
    )
    span_totals_df = (
        Series.of(timeline_df, keys, ["event_time", "sign", span_id_col])
        .running(**{name: running_sum(col(name)) for name in agg_names})
        .rows.where(col("sign") != 0)
        .groupBy(span_id_col)
        .agg(*(F.sum(_apply_sign(col(name))).alias(name) for name in agg_names))
    )
    return spans_df.join(span_totals_df, span_id_col, "left").fillna(
        0, subset=agg_names
    )


def _apply_sign(total: Column) -> Column:
    # Negation preserves decimal scale, whereas multiplying by the sign would reduce it.
    return when(col("sign") < 0, -total).otherwise(total)
