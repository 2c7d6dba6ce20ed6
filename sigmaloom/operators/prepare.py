"""Clean typed but unvalidated rows for use as control chart input."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, substring

from sigmaloom.functions.numbers import finite_or_null
from sigmaloom.functions.times import (
    day_key,
    timestamp_literal,
    parse_timestamp,
    slot_number,
    slot_start,
)
from sigmaloom.schemas import DOUBLE_COLUMNS, LIMIT_NUMERIC_COLUMNS, MEASUREMENT_COLUMNS
from sigmaloom.settings import PRODUCT_CHART, Chart


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add `event_time` and `date_key`; both are null where `time_text` is not a valid timestamp."""
    parsed_df = readings.withColumn("event_time", parse_timestamp(col("time_text")))
    return parsed_df.withColumn("date_key", day_key(col("event_time")))


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null in `columns`, skipping any that `df` does not have."""
    return df.withColumns(
        {name: finite_or_null(col(name)) for name in df.columns if name in columns}
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows where all `columns` are non-null. Unlike `dropna`, this is pushed down to the file scan."""
    condition = lit(True)
    for name in columns:
        condition &= col(name).isNotNull()
    return df.where(condition)


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate raw readings, keeping the earliest arrival. Uses partial aggregation before the shuffle."""
    return (
        readings.groupBy(*MEASUREMENT_COLUMNS)
        .agg(F.min(struct("arrived_utc", "seq_no")).alias("first"))
        .select("first.seq_no", "first.arrived_utc", *MEASUREMENT_COLUMNS)
    )


def prepare_readings(
    readings: DataFrame, require: Sequence[str] = ("product_id",)
) -> DataFrame:
    """Keep the readings with a valid timestamp and non-null `require` columns. Also supports streaming input.

    Non-finite numbers are treated as null. A null thickness is kept unless required, because the reading still
    counts towards its subgroup.
    """
    time_text = col("time_text")
    valid_df = filter_not_null(
        nullify_non_finite(readings, DOUBLE_COLUMNS), *require
    ).where(parse_timestamp(time_text).isNotNull())
    return valid_df.withColumns(
        {
            "event_time": time_text.try_cast("timestamp_ntz"),
            "date_key": substring(time_text, 1, 10),
        }
    )


def prepare_series(df: DataFrame, chart: Chart) -> DataFrame:
    """Prepare any keyed time series for charting: truncate timestamps to seconds and add `date_key`."""
    timestamp = col(chart.time).cast("timestamp_ntz")
    columns = {
        chart.time: slot_start(slot_number(timestamp, 1), 1),
        chart.value: finite_or_null(col(chart.value).cast("double")),
        "date_key": day_key(timestamp),
    }
    return filter_not_null(df, *chart.keys, chart.time).withColumns(columns)


def prepare_limits(limits: DataFrame) -> DataFrame:
    """Replace non-finite values in a limits table with null, since Spark orders every reading below a NaN limit."""
    return nullify_non_finite(limits, LIMIT_NUMERIC_COLUMNS)


def filter_lookback_window(
    readings: DataFrame, as_of: datetime, chart: Chart = PRODUCT_CHART
) -> DataFrame:
    """Return the readings in the lookback window ending at `as_of` (start inclusive, end exclusive)."""
    timestamp = col(chart.time)
    start = as_of - timedelta(hours=chart.lookback_hours)
    if chart.time == "event_time" and "time_text" in readings.columns:
        # Valid timestamp strings sort chronologically, and a filter on the raw column is pushed down to the file scan.
        bounds = (bound.isoformat(" ", "seconds") for bound in (start, as_of))
        readings = readings.where(col("time_text").between(*bounds))
    return readings.where(
        (timestamp >= timestamp_literal(start)) & (timestamp < timestamp_literal(as_of))
    )
