"""Repair two ingestion faults, bad timestamps and duplicate deliveries, and measure their impact."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, floor, lit

from sigmaloom.analysis.data_quality import CLOCK_FAULTS, with_status
from sigmaloom.functions.times import (
    format_timestamp,
    parse_timestamp,
    utc_to_plant_time,
    seconds_interval,
    seconds_between,
    slot_number,
    slot_start,
)
from sigmaloom.operators.detection import alert_counts, judge
from sigmaloom.operators.medians import exact_medians, histogram
from sigmaloom.operators.prepare import (
    deduplicate_readings,
    prepare_readings,
    filter_not_null,
)
from sigmaloom.operators.skew import lookup
from sigmaloom.session import checkpoint
from sigmaloom.settings import PRODUCT_CHART


def repair_faulty_timestamps(readings: DataFrame) -> DataFrame:
    """Return raw readings with an invalid or implausible timestamp, adding `fault` and `repaired_time`.

    `repaired_time` is the arrival time minus the median delay of the machine's readings with valid timestamps, in
    whole seconds. If the machine has no such readings, `delay_seconds` is null and the arrival time is used.
    """
    arrival_time = slot_start(slot_number(utc_to_plant_time(col("arrived_utc")), 1), 1)
    readings_with_status = with_status(readings)
    has_clock_fault = col("status").isin(*CLOCK_FAULTS)
    delay = seconds_between(parse_timestamp(col("time_text")), arrival_time).alias(
        "delay"
    )
    delay_histogram = histogram(
        filter_not_null(readings_with_status, "machine_id").where(~has_clock_fault),
        ["machine_id"],
        delay,
    )
    median_delays = exact_medians(delay_histogram, ["machine_id"], "delay").select(
        "machine_id", floor("median").alias("delay_seconds")
    )
    return lookup(
        readings_with_status.where(has_clock_fault),
        checkpoint(median_delays),
        ["machine_id"],
        "left",
    ).select(
        *readings.columns,
        col("status").alias("fault"),
        "delay_seconds",
        (arrival_time - seconds_interval(1) * coalesce("delay_seconds", lit(0))).alias(
            "repaired_time"
        ),
    )


def with_repaired_timestamps(readings: DataFrame) -> DataFrame:
    """Return all raw readings, with faulty `time_text` values repaired and flagged as `retimed`."""
    unchanged = (
        with_status(readings)
        .where(~col("status").isin(*CLOCK_FAULTS))
        .withColumn("retimed", lit(False))
    )
    repaired = repair_faulty_timestamps(readings).withColumns(
        {"time_text": format_timestamp(col("repaired_time")), "retimed": lit(True)}
    )
    return unchanged.select(*readings.columns, "retimed").union(
        checkpoint(repaired.select(*readings.columns, "retimed"))
    )


def compare_deduplicated_alert_counts(
    readings: DataFrame, limits: DataFrame
) -> DataFrame:
    """Compare raw and deduplicated (`clean_` prefix) alert counts for each evaluated product and day with duplicates.

    A duplicate reading can repeat an alert, and it shifts the boundary of every later subgroup that day.
    """

    def count_alerts(df: DataFrame) -> DataFrame:
        evaluated = judge(prepare_readings(df), limits)
        return evaluated.groupBy(*PRODUCT_CHART.series_keys).agg(
            count("*").alias("reading_count"), *alert_counts()
        )

    raw_counts = count_alerts(readings)
    clean_counts = count_alerts(checkpoint(deduplicate_readings(readings)))
    prefixed_counts = clean_counts.withColumnsRenamed(
        {
            name: f"clean_{name}"
            for name in clean_counts.columns
            if name.endswith("_count")
        }
    )
    return raw_counts.join(prefixed_counts, PRODUCT_CHART.series_keys).where(
        "reading_count > clean_reading_count"
    )
