"""Data quality checks for invalid readings, missing records, stuck gauges, delivery latency and clock errors."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnan,
    lag,
    least,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
)

from sigmaloom.functions.numbers import finite_or_null
from sigmaloom.functions.reuse import with_columns_no_pushdown
from sigmaloom.functions.times import (
    HOUR_SECONDS,
    day_key,
    is_clock_ahead,
    timestamp_literal,
    parse_timestamp,
    utc_to_plant_time,
    seconds_interval,
    seconds_between,
    slot_number,
)
from sigmaloom.operators.medians import exact_medians, histogram
from sigmaloom.operators.prepare import prepare_readings, filter_not_null
from sigmaloom.operators.series import Series, WindowFactory, running_max
from sigmaloom.sources.envelopes import decode_alerts, explode_envelopes

STATUS_OK = "ok"
CLOCK_FAULTS = ("bad_time", "too_old", "future")
ARCHIVE_START = datetime(2024, 1, 1)

# Composite key used to match logged measurements to archived ones.
IDENTITY_COLUMNS = ("time_text", "machine_id", "product_id", "thickness")


def with_status(
    readings: DataFrame, archive_start: datetime = ARCHIVE_START
) -> DataFrame:
    """Add `arrival_day` (in plant time) and `status` (`ok` or the first failed check) to raw readings."""
    event_time = col("_time")
    thickness = col("thickness")
    status = (
        when(event_time.isNull(), "bad_time")
        .when(event_time < timestamp_literal(archive_start), "too_old")
        .when(is_clock_ahead(event_time, col("arrived_utc")), "future")
        .when(coalesce("product_id", lit("")) == "", "no_product")
        .when(thickness.isNull() | isnan(thickness), "no_value")
        .when(finite_or_null(thickness) > 0, STATUS_OK)
        .otherwise("impossible_value")
    )
    parsed = with_columns_no_pushdown(
        readings, {"_time": parse_timestamp(col("time_text"))}
    )
    return parsed.withColumns(
        {
            "status": status,
            "arrival_day": day_key(utc_to_plant_time(col("arrived_utc"))),
        }
    ).drop("_time")


def reconcile(logged: DataFrame, archived: DataFrame) -> DataFrame:
    """Count matched, lost (logged only) and surplus (archived only) measurements per day and machine."""
    combined = logged.select(*IDENTITY_COLUMNS, lit(True).alias("is_logged")).union(
        archived.select(*IDENTITY_COLUMNS, lit(False))
    )
    counts_by_key = combined.groupBy(*IDENTITY_COLUMNS).agg(
        count_if("is_logged").alias("logged"),
        count_if(~col("is_logged")).alias("archived"),
    )
    matched = least("logged", "archived")
    return (
        prepare_readings(counts_by_key, require=["machine_id"])
        .groupBy("date_key", "machine_id")
        .agg(
            F.sum(matched).alias("matched_count"),
            F.sum(col("logged") - matched).alias("lost_count"),
            F.sum(col("archived") - matched).alias("surplus_count"),
        )
    )


def find_stuck_runs(readings: DataFrame, min_readings: int = 8) -> DataFrame:
    """Find runs of prepared readings in which a machine reports an identical thickness.

    A working gauge starts a new run on nearly every reading, so grouping every run would hold them all in memory.
    Instead, only readings that end a window of `min_readings` within one run are grouped, each carrying the
    values from its window's first row.
    """
    order_by = ["event_time", "seq_no"]
    lookback = max(min_readings - 1, 0)
    valid_readings = filter_not_null(readings, "machine_id", "thickness").select(
        "machine_id", *order_by, "thickness"
    )

    def build_lag_columns(window: WindowFactory) -> dict[str, Column]:
        return {
            f"opening_{name}": lag(name, lookback).over(window())
            for name in ("run_no", *order_by, "thickness")
        }

    return (
        Series.of(valid_readings, ["machine_id"], order_by)
        .runs(lambda previous: col("thickness") == previous("thickness"))
        .trailing(lookback, build_lag_columns)
        .rows.where(col("opening_run_no") == col("run_no"))
        .groupBy("machine_id", "run_no")
        .agg(
            min_by("opening_seq_no", "row_num").alias("first_seq_no"),
            F.min("opening_event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.min("opening_thickness").alias("thickness"),
            (count("*") + lookback).alias("reading_count"),
        )
        .drop("run_no")
    )


def summarise_arrival_delays(readings: DataFrame) -> DataFrame:
    """Summarise each machine's delay from event time to arrival, with exact min/max and approximate percentiles."""
    delay = col("delay")
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        delay, [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        filter_not_null(readings, "machine_id")
        .withColumn(
            "delay",
            seconds_between(col("event_time"), utc_to_plant_time(col("arrived_utc"))),
        )
        .groupBy("machine_id")
        .agg(
            count("*").alias("reading_count"),
            F.min(delay).alias("min_seconds"),
            F.max(delay).alias("max_seconds"),
            count_if(delay > 5).alias("over_five_count"),
            *(
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def count_late_readings(
    readings: DataFrame, delays: Sequence[int] = (0, 5, 30, 300, 3600)
) -> DataFrame:
    """Count the prepared readings that a global watermark would drop, per day and watermark delay.

    `guarded_late_count` is the number dropped if readings timestamped after their arrival cannot advance the watermark.
    The stream is globally ordered, so it is partitioned by arrival hour, each seeded with the maximum earlier event time.
    """
    event_time = col("event_time")
    arrival_time = utc_to_plant_time(col("arrived_utc"))
    watermark_inputs = {
        "late_count": event_time,
        "guarded_late_count": when(event_time <= arrival_time, event_time),
    }
    hourly = readings.select(
        "seq_no",
        "arrived_utc",
        event_time,
        slot_number(arrival_time, HOUR_SECONDS).alias("hour"),
    )

    # This unpartitioned window only sees one row per calendar hour.
    earlier_hours = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    seeds = hourly.groupBy("hour").agg(
        *(
            F.max(F.max(timestamp)).over(earlier_hours).alias(f"seed_{name}")
            for name, timestamp in watermark_inputs.items()
        )
    )
    series = Series.of(hourly, ["hour"], ["arrived_utc", "seq_no"])
    stream = (
        series.running(
            **{
                name: running_max(timestamp)
                for name, timestamp in watermark_inputs.items()
            }
        )
        .lookup(seeds)
        .rows
    )

    late_counts = [
        struct(
            lit(delay).alias("delay_seconds"),
            count("*").alias("reading_count"),
            *(
                count_if(
                    event_time
                    < greatest(name, f"seed_{name}") - seconds_interval(delay)
                ).alias(name)
                for name in watermark_inputs
            ),
        )
        for delay in delays
    ]
    daily_counts = stream.groupBy(day_key(arrival_time).alias("arrival_day")).agg(
        array(*late_counts).alias("losses")
    )
    return daily_counts.select("arrival_day", inline("losses"))


def summarise_delivery_latency(
    envelopes: DataFrame, slow_seconds: int = 60
) -> DataFrame:
    """Summarise first-delivery latency to the notifier and redelivery counts per day and alert type."""
    distinct_alerts = (
        explode_envelopes(envelopes)
        .groupBy("data")
        .agg(
            F.min("received_utc").alias("first_utc"), (count("*") - 1).alias("repeats")
        )
    )
    latency = seconds_between(col("target_time"), utc_to_plant_time(col("first_utc")))
    latency_histogram = histogram(
        filter_not_null(decode_alerts(distinct_alerts), "anomaly_type", "target_time"),
        [day_key(col("target_time")).alias("date_key"), "anomaly_type"],
        latency.alias("latency"),
        F.sum("repeats").alias("repeats"),
    )
    return exact_medians(
        latency_histogram,
        ["date_key", "anomaly_type"],
        "latency",
        F.sum("repeats").alias("repeat_count"),
        F.max("latency").alias("max_seconds"),
        F.sum(when(col("latency") > slow_seconds, col("frequency")).otherwise(0)).alias(
            "slow_count"
        ),
    ).select(
        "date_key",
        "anomaly_type",
        col("value_count").alias("alert_count"),
        "repeat_count",
        col("median").alias("median_seconds"),
        "max_seconds",
        "slow_count",
    )
