"""Jobs that publish control limits: nightly runs, backfills and restatements for late-arriving readings."""

from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from sigmaloom.functions.times import day_key, plant_now, utc_to_plant_time
from sigmaloom.operators.limits import (
    control_limits,
    daily_limits,
    baseline_day_range,
    explode_baseline_days,
    with_limits,
)
from sigmaloom.operators.moments import merge_summaries, summarise, with_sigma
from sigmaloom.operators.prepare import prepare_readings
from sigmaloom.schemas import LIMIT_NUMERIC_COLUMNS
from sigmaloom.session import checkpoint
from sigmaloom.settings import PLANT_UTC_OFFSET_HOURS, PRODUCT_CHART, Chart
from sigmaloom.sources.archive import FIRST_HOUR, read_archive
from sigmaloom.sources.limit_files import merge_limits, write_limits
from sigmaloom.sources.measurements import parse_lines


def run_nightly_limits(
    spark: SparkSession,
    archive_dir: str,
    limits_dir: str,
    as_of: datetime | None = None,
    *,
    clock_lead_hours: int | None = None,
    chart: Chart = PRODUCT_CHART,
) -> None:
    """Compute and publish one day's limits from the raw archive. `as_of` is in plant time and defaults to now.

    The archive is partitioned by arrival time, and a clock running ahead can put a baseline reading in any
    earlier partition, so all partitions are scanned by default. Set `clock_lead_hours` to the maximum forward
    clock skew to prune older partitions, so that the job's cost no longer grows with the archive.
    """
    as_of = as_of or plant_now()
    start = as_of - timedelta(hours=chart.lookback_hours)
    first_hour = FIRST_HOUR
    if clock_lead_hours is not None:
        first_hour = f"{start - timedelta(hours=PLANT_UTC_OFFSET_HOURS + clock_lead_hours):%Y/%m/%d/%H}"
    lines = read_archive(spark, archive_dir, first_hour).where(
        _may_match_date_range(start, as_of)
    )
    readings = prepare_readings(
        parse_lines(lines, ["time_text", *chart.keys, chart.value]), require=chart.keys
    )
    write_limits(control_limits(readings, as_of, chart), limits_dir)


def _may_match_date_range(start: datetime, end: datetime) -> Column:
    """Prefilter lines to avoid most JSON parsing: a line in range contains one of the dates or a Unicode escape."""
    days = (
        start.date() + timedelta(offset)
        for offset in range((end.date() - start.date()).days + 1)
    )
    return reduce(
        or_, (col("line_text").contains(text) for text in ("\\u00", *map(str, days)))
    )


def backfill_limits(
    readings: DataFrame, limits_dir: str, chart: Chart = PRODUCT_CHART
) -> None:
    """Publish limits for every day that has baseline data in the typed `readings`."""
    write_limits(
        daily_limits(prepare_readings(readings, require=chart.keys), chart), limits_dir
    )


class Restatement:
    """Control limits as of each nightly run, and their corrections for late-arriving readings."""

    def __init__(self, readings: DataFrame, chart: Chart = PRODUCT_CHART) -> None:
        self.chart = chart
        arrival_day = day_key(utc_to_plant_time(col("arrived_utc"))).alias(
            "arrival_day"
        )
        group_keys = [*chart.keys, baseline_day_range(chart), arrival_day]
        summaries = checkpoint(
            summarise(
                prepare_readings(readings, require=chart.keys), group_keys, chart.value
            )
        )
        self._parts = explode_baseline_days(summaries).withColumn(
            "on_time", col("arrival_day") < col("date_key")
        )

    def known_at_midnight(self) -> DataFrame:
        """Return each day's limits using only the readings that arrived before that day."""
        return self._limits(self._parts.where("on_time")).select(
            *self.chart.series_keys, *LIMIT_NUMERIC_COLUMNS
        )

    def corrections(self) -> DataFrame:
        """Recompute the limits affected by late values, adding `late_count`, `on_time_count` and `old_mean`."""
        on_time_count = when(col("on_time"), col("value_count")).otherwise(0)
        limits = self._limits(
            self._parts,
            F.sum(col("value_count") - on_time_count).alias("late_count"),
            F.sum(on_time_count).alias("on_time_count"),
            try_divide(F.sum(on_time_count * col("mu")), F.sum(on_time_count)).alias(
                "old_mean"
            ),
        )
        return limits.where("late_count > 0").select(
            *self.chart.series_keys,
            "late_count",
            "on_time_count",
            "old_mean",
            *LIMIT_NUMERIC_COLUMNS,
        )

    def merge_into(self, limits_dir: str) -> DataFrame:
        """Upsert the corrections into `limits_dir` and return them. Other rows are preserved."""
        corrections = checkpoint(self.corrections())
        merge_limits(
            corrections.select(*self.chart.series_keys, *LIMIT_NUMERIC_COLUMNS),
            limits_dir,
            self.chart,
        )
        return corrections

    def _limits(self, summaries: DataFrame, *extra_aggs: Column) -> DataFrame:
        return with_limits(
            with_sigma(merge_summaries(summaries, self.chart.series_keys, *extra_aggs)),
            self.chart,
        )
