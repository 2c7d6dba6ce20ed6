"""Tables updated incrementally from a stream of typed readings. Late readings are applied rather than dropped.

Spark partially aggregates before the shuffle, so a hot key contributes only one row per task.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    pmod,
    stddev_samp,
    struct,
    try_divide,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from sigmaloom.functions.times import day_key, is_clock_ahead
from sigmaloom.operators.limits import explode_baseline_rows, with_limits
from sigmaloom.operators.prepare import prepare_limits, prepare_readings
from sigmaloom.operators.skew import lookup
from sigmaloom.schemas import LIMIT_NUMERIC_COLUMNS
from sigmaloom.session import checkpoint
from sigmaloom.settings import PRODUCT_CHART, Chart
from sigmaloom.sources.limit_files import merge_limit_lines, write_limit_lines
from sigmaloom.sources.tables import (
    SnapshotStore,
    append_batch,
    collect_distinct_values,
    read_partitions,
    read_table,
    replace_partitions,
)
from sigmaloom.streaming.runner import CONTINUOUS, RunConfig, start_foreach_batch

_WINDOW_KEYS = ("machine_id", "product_id")
_WINDOW_PARTIALS_SCHEMA = (
    "window_start timestamp_ntz, machine_id string, product_id string, row_count bigint, value_count bigint, "
    "mean_thickness double, min_thickness double, max_thickness double, speed_count bigint, mean_speed double"
)
_MACHINE_STATUS_SCHEMA = (
    "machine_id string, seq_no bigint, event_time timestamp_ntz, product_id string, thickness double, "
    "status string, reading_count bigint"
)


def start_window_stats(
    readings: DataFrame,
    table_dir: str,
    progress_dir: str,
    *,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    run: RunConfig = CONTINUOUS,
) -> StreamingQuery:
    """Maintain sliding-window statistics per machine and product. Read them with `read_window_stats`.

    Windows never close, so a streaming aggregation would accumulate unbounded executor state. Instead, each
    batch appends its partial aggregates to a Parquet table partitioned by `day`, without reading that table.
    """

    def append_partials(batch: DataFrame, batch_id: int) -> None:
        partials = batch.groupBy(
            window("event_time", length, slide).start.alias("window_start"),
            *_WINDOW_KEYS,
        ).agg(
            count("*").alias("row_count"),
            count("thickness").alias("value_count"),
            avg("thickness").alias("mean_thickness"),
            F.min("thickness").alias("min_thickness"),
            F.max("thickness").alias("max_thickness"),
            count("line_speed").alias("speed_count"),
            avg("line_speed").alias("mean_speed"),
        )
        append_batch(
            partials.withColumn("day", day_key(col("window_start"))),
            table_dir,
            "day",
            batch_id,
        )

    measurements = prepare_readings(readings, _WINDOW_KEYS).select(
        *_WINDOW_KEYS, "event_time", "thickness", "line_speed"
    )
    return start_foreach_batch(measurements, append_partials, progress_dir, run)


def read_window_stats(
    spark: SparkSession, table_dir: str, days: Collection[str] | None = None
) -> DataFrame:
    """Merge per-batch partial aggregates into window statistics, optionally only for windows starting on `days`."""
    if days is None:
        partials = read_table(spark, table_dir, _WINDOW_PARTIALS_SCHEMA)
    else:
        partials = read_partitions(
            spark, table_dir, _WINDOW_PARTIALS_SCHEMA, "day", days
        )
    return partials.groupBy("window_start", *_WINDOW_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("row_count", "value_count")),
        _weighted_mean("mean_thickness", weight="value_count"),
        F.min("min_thickness").alias("min_thickness"),
        F.max("max_thickness").alias("max_thickness"),
        _weighted_mean("mean_speed", weight="speed_count"),
    )


def start_live_limits(
    readings: DataFrame,
    limits_dir: str,
    progress_dir: str,
    *,
    chart: Chart = PRODUCT_CHART,
    run: RunConfig = CONTINUOUS,
) -> StreamingQuery:
    """Incrementally update the limits and their `value_count` in `limits_dir`, without rereading earlier readings.

    The state is three running moments per process and day, so it is no larger than the limits table itself.
    """
    baselines = (
        explode_baseline_rows(
            prepare_readings(readings, require=[*chart.keys, chart.value]), chart
        )
        .groupBy(*chart.series_keys)
        .agg(
            count("*").alias("value_count"),
            avg(chart.value).alias("mu"),
            stddev_samp(chart.value).alias("sigma"),
        )
    )
    upsert = _UpsertSink(
        readings.sparkSession,
        progress_dir,
        lambda changes: merge_limit_lines(changes, limits_dir, chart),
        lambda lines: write_limit_lines(lines, limits_dir),
    )
    limits = with_limits(baselines, chart).select(
        *chart.series_keys, *LIMIT_NUMERIC_COLUMNS, "value_count"
    )
    return start_foreach_batch(limits, upsert, progress_dir, run, "update")


def start_machine_status(
    readings: DataFrame,
    load_limits: Callable[[Collection[str]], DataFrame],
    table_dir: str,
    progress_dir: str,
    *,
    buckets: int = 32,
    run: RunConfig = CONTINUOUS,
) -> StreamingQuery:
    """Upsert each machine's latest reading and its `status` into a Parquet table partitioned by `bucket`.

    Each batch evaluates machines with new readings or an `unknown` status, calls `load_limits` for only their
    days, and rewrites only the changed buckets. Do not change `buckets` between restarts. Future-dated readings
    caused by clock skew are ignored, since they would mask subsequent readings.
    """
    spark = readings.sparkSession
    valid_readings = prepare_readings(
        readings, require=["machine_id", "product_id", "thickness"]
    )
    latest_readings = (
        valid_readings.where(~is_clock_ahead(col("event_time"), col("arrived_utc")))
        .groupBy("machine_id")
        .agg(
            F.max(
                struct("event_time", "seq_no", "product_id", "date_key", "thickness")
            ).alias("reading"),
            count("*").alias("reading_count"),
        )
        .select("machine_id", "reading.*", "reading_count")
        .withColumn("bucket", pmod(F.hash("machine_id"), buckets))
    )
    thickness = col("thickness")
    upper_limit = col("ucl_i_d")
    lower_limit = col("lcl_i_d")
    status = (
        when(upper_limit.isNull() | lower_limit.isNull(), "unknown")
        .when(thickness > upper_limit, "above")
        .when(thickness < lower_limit, "below")
        .otherwise("within")
    )

    def merge_changes(changes: DataFrame) -> DataFrame:
        schema = changes.withColumn("status", lit("")).schema
        unknown_rows = read_table(spark, table_dir, schema).where("status = 'unknown'")
        candidates = changes.unionByName(
            unknown_rows.join(changes, "machine_id", "left_anti"),
            allowMissingColumns=True,
        )
        limits = prepare_limits(
            load_limits(collect_distinct_values(candidates, "date_key"))
        )
        to_update = lookup(candidates, limits, PRODUCT_CHART.series_keys, "left").where(
            ~status.eqNullSafe(col("status"))
        )
        updates = checkpoint(to_update.select(*changes.columns, status.alias("status")))
        existing = read_partitions(
            spark,
            table_dir,
            schema,
            "bucket",
            collect_distinct_values(updates, "bucket"),
        )
        return updates.unionByName(existing.join(updates, "machine_id", "left_anti"))

    upsert = _UpsertSink(
        spark,
        progress_dir,
        merge_changes,
        lambda rows: replace_partitions(rows, table_dir, "bucket"),
    )
    return start_foreach_batch(latest_readings, upsert, progress_dir, run, "update")


def read_machine_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the table maintained by `start_machine_status`."""
    return read_table(spark, table_dir, _MACHINE_STATUS_SCHEMA).drop("bucket")


def _weighted_mean(mean: str, weight: str) -> Column:
    return try_divide(F.sum(col(mean) * col(weight)), F.sum(weight)).alias(mean)


class _UpsertSink:
    """An idempotent micro-batch sink: `merge` computes the updated partitions and `replace` writes them.

    The merged partitions are snapshotted first. A replay writes that snapshot again rather than merging into
    a table that a crash may have left partially overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        progress_dir: str,
        merge: Callable[[DataFrame], DataFrame],
        replace: Callable[[DataFrame], None],
    ) -> None:
        self.merge = merge
        self.replace = replace
        self._changed = SnapshotStore(spark, f"{progress_dir}/changed")
        self._merged = SnapshotStore(spark, f"{progress_dir}/merged")

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        if self._changed.has(batch_id):
            # A streaming aggregation commits its state only when the batch is fully consumed, even on replay.
            updates.write.format("noop").mode("append").save()
        changes = self._changed.save(batch_id, updates)
        if not self._merged.has(batch_id):
            self._merged.save(batch_id, self.merge(changes))
        self.replace(self._merged.read(batch_id))
