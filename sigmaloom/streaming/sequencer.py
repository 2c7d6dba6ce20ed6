"""Assign row numbers to streaming readings in event-time order.

Spark does not support row-based windows on streams, and keyed state would route all readings of a hot product
through one task. Instead, the batch operators number each micro-batch together with a small amount of state
carried over from the previous batch: the pending rows and the last numbered rows of each series.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from sigmaloom.functions.times import timestamp_literal, seconds_interval
from sigmaloom.operators.detection import with_moving_average
from sigmaloom.operators.series import Series, running_max, running_min
from sigmaloom.session import cached, checkpoint
from sigmaloom.settings import PLANT_UTC_OFFSET_HOURS, PRODUCT_CHART, Chart
from sigmaloom.sources.folder import Folder
from sigmaloom.sources.tables import (
    BatchTable,
    SnapshotStore,
    append_batch,
    read_partitions,
)
from sigmaloom.streaming.runner import CONTINUOUS, RunConfig, start_foreach_batch

# Called with the readings numbered in a step and the step ID. The same readings are redelivered after a failure.
PointSink = Callable[[DataFrame, int], None]

OUT_OF_ORDER = "out_of_order"
OVERDUE = "overdue"

# Values of the `_stage` column: numbered in an earlier step, still pending, or new in this step.
_NUMBERED, _WAITING, _NEW = 0, 1, 2

# A day is closed once the latest arrival time is this far past the end of the day.
_DAY_CLOSE_DELAY = timedelta(hours=1)


@dataclass(frozen=True)
class LatenessPolicy:
    """Thresholds for marking a reading as late. Lateness depends only on readings in the same series.

    Attributes:
        disorder: Out-of-order tolerance in seconds. A reading is `OUT_OF_ORDER` if its event time is more than
            this far behind that of an earlier arrival.
        patience: Maximum wait in seconds. A reading is `OVERDUE` if any reading with a later event time arrived
            more than this long before it. This bounds the wait even in an idle series, and event-time ties are
            numbered in arrival order. If None, a reading stays pending until its series receives a newer one.
    """

    disorder: int = 5
    patience: int | None = 60


DEFAULT_LATENESS = LatenessPolicy()


class Sequencer:
    """Assigns `row_num` and `moving_avg` to each prepared reading in a stream once both values are final.

    Every reading is either numbered, pending, or written to the `late` table with a `reason`, regardless of
    micro-batch boundaries. Series of closed days are evicted from the carried-over state and archived. They are
    reloaded only if they receive a delayed reading.
    """

    def __init__(
        self,
        spark: SparkSession,
        sink: PointSink,
        progress_dir: str,
        lateness: LatenessPolicy = DEFAULT_LATENESS,
        chart: Chart = PRODUCT_CHART,
    ) -> None:
        self.sink = sink
        self.progress_dir = progress_dir
        self.lateness = lateness
        self.chart = chart
        self.late = BatchTable(spark, f"{progress_dir}/late")
        self._snapshots = SnapshotStore(spark, f"{progress_dir}/series")
        self._leftovers = SnapshotStore(spark, f"{progress_dir}/leftovers")
        self._closed_dir = f"{progress_dir}/closed"

    def start(self, readings: DataFrame, run: RunConfig = CONTINUOUS) -> StreamingQuery:
        """Start a query over prepared readings in `arrived_utc` order. All input columns are passed to the sink."""
        return start_foreach_batch(readings, self.add_batch, self.progress_dir, run)

    def add_batch(self, readings: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Batches use even step IDs; odd IDs are reserved for `drain`."""
        step = 2 * batch_id
        if not self._snapshots.has(step):
            previous_step = self._snapshots.latest(before=step)
            with cached(readings):
                df = readings.withColumns(
                    {"_stage": lit(_NEW), "_number": lit(None).cast("long")}
                )
                if previous_step is not None:
                    df = df.unionByName(self.carried_rows(previous_step))
                self._advance(df, previous_step, step)
        self._emit(step)

    def drain(self) -> None:
        """Flush all pending readings at the end of a bounded stream. The query must be stopped first."""
        if (step := self._snapshots.latest()) is None:
            return
        if step % 2 == 0:
            self._advance(self.carried_rows(step), step, step + 1)
            step += 1
        self._emit(step)

    def carried_rows(self, step: int) -> DataFrame:
        """Return the state for the next step: pending rows and the last numbered rows of open days."""
        is_open = col("date_key") >= _first_open_day(self._clock_after(step))
        return self._on_time_rows(step).where(col("_number").isNull() | is_open)

    def _advance(self, df: DataFrame, previous_step: int | None, step: int) -> None:
        keys = self.chart.series_keys
        summary = checkpoint(
            df.groupBy(*keys).agg(
                count("*").alias("row_count"),
                F.max("arrived_utc").alias("_arrival"),
                bool_or(col("_number").isNull()).alias("_active"),
            )
        )
        day_stats = (
            summary.groupBy("date_key")
            .agg(F.max("_arrival"), bool_or("_active"))
            .collect()
        )
        previous_clock = self._clock_after(previous_step)
        clock = max([previous_clock, *(arrival for _, arrival, _ in day_stats)])
        if reopened_days := [
            day
            for day, _, active in day_stats
            if active and day < _first_open_day(previous_clock)
        ]:
            schema = f"{df.schema.toNullable().toDDL()}, batch_id bigint"
            archived_df = read_partitions(
                df.sparkSession, self._closed_dir, schema, "date_key", reopened_days
            )
            archived_df = archived_df.where(col("batch_id") < step).drop("batch_id")
            restored_df = archived_df.join(summary.where("_active"), keys, "left_semi")
            # This adds at most one subgroup per series, so the summary is still valid for detecting hot keys.
            df = df.unionByName(self._tails(restored_df.distinct()))
        series = Series.of(
            df, keys, ["_stage", "arrived_utc", *self.chart.tiebreak], summary
        )
        metadata = {
            "clock": clock.isoformat(),
            "closes": any(day < _first_open_day(clock) for day, _, _ in day_stats),
        }
        self._snapshots.save(
            step, self._number(series, clock, is_last=step % 2 == 1), metadata
        )

    def _number(self, series: Series, clock: datetime, is_last: bool) -> DataFrame:
        """Tag late rows with a reason in `_late`, and assign `_number` once no on-time arrival can precede a row."""
        event_time = col(self.chart.time)
        arrival_time = col("arrived_utc")
        tiebreak = self.chart.tiebreak
        is_new = col("_stage") == _NEW
        behind_watermark = event_time < col("_newest") - seconds_interval(
            self.lateness.disorder
        )
        series = series.running(_newest=running_max(event_time))
        order, late_reason = self.chart.order, when(
            is_new & behind_watermark, OUT_OF_ORDER
        )
        is_finalized = lit(is_last) | (col("_stage") == _NUMBERED) | behind_watermark
        if self.lateness.patience is not None:
            order = [self.chart.time, "arrived_utc", *tiebreak]
            # A position is finalized `patience` seconds after the earliest arrival that sorts at or after it.
            deadline = running_min(
                arrival_time + seconds_interval(self.lateness.patience)
            )
            series = series.renumbered([desc(name) for name in order]).running(
                _closing=deadline
            )
            late_reason = late_reason.when(
                is_new & (arrival_time > col("_closing")), OVERDUE
            )
            is_finalized |= timestamp_literal(clock) > col("_closing")

        is_on_time = col("_late").isNull()
        ordered = series.with_columns({"_late": late_reason}).renumbered(
            ["_late", asc_nulls_last("_number"), *order]
        )
        ordered = with_moving_average(
            ordered.totals(_first=F.min("_number"), _newest=F.max(event_time)),
            self.chart,
        )
        row_number = when(
            is_on_time & is_finalized, coalesce("_first", lit(1)) + col("row_num") - 1
        )
        return ordered.rows.withColumn("_number", row_number).drop(
            "row_num", "_first", "_newest", "_closing"
        )

    def _emit(self, step: int) -> None:
        if self._snapshots.notes(step)["closes"]:
            closed_df = self._on_time_rows(step).where(
                col("date_key") < _first_open_day(self._clock_after(step))
            )
            append_batch(
                closed_df.where(col("_number").isNotNull()),
                self._closed_dir,
                "date_key",
                step,
            )
        if step % 2 == 0:
            late_df = (
                self._left_by(step)
                .where(col("_late").isNotNull())
                .withColumnRenamed("_late", "reason")
            )
            self.late.write(step, late_df.drop("_stage", "_number"))
        output_df = self._snapshots.read(step).where(
            col("_number").isNotNull() & (col("_stage") != _NUMBERED)
        )
        self.sink(
            output_df.withColumnRenamed("_number", "row_num").drop("_stage", "_late"),
            step,
        )

    def _left_by(self, step: int) -> DataFrame:
        """Return a step's late, pending and last numbered rows, materializing them on first use to avoid rescans."""
        if self._leftovers.has(step):
            return self._leftovers.read(step)
        snapshot_df = self._snapshots.read(step).drop("moving_avg")
        unnumbered_df = snapshot_df.where(col("_number").isNull()).withColumn(
            "_stage", lit(_WAITING)
        )
        tails_df = self._tails(snapshot_df.drop("_late"))
        return self._leftovers.save(
            step, unnumbered_df.unionByName(tails_df, allowMissingColumns=True)
        )

    def _on_time_rows(self, step: int) -> DataFrame:
        """Return a step's pending and last numbered rows."""
        return self._left_by(step).where(col("_late").isNull()).drop("_late")

    def _tails(self, df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.chart.series_keys).orderBy(
            desc("_number")
        )
        return (
            df.where(col("_number").isNotNull())
            .withColumns(
                {
                    "_from_end": F.row_number().over(newest_first),
                    "_stage": lit(_NUMBERED),
                }
            )
            .where(col("_from_end") <= self.chart.subgroup_size)
            .drop("_from_end")
        )

    def _clock_after(self, step: int | None) -> datetime:
        """Return the latest arrival time as of the given step."""
        return (
            datetime.min
            if step is None
            else datetime.fromisoformat(self._snapshots.notes(step)["clock"])
        )


class BacklogSequencer:
    """Alternative to `Sequencer` that never marks readings as late: it buffers batches and numbers them in `drain`.

    Attributes:
        drained_series: One row per series for which the latest drain emits readings to the sink.
    """

    def __init__(
        self,
        spark: SparkSession,
        sink: PointSink,
        progress_dir: str,
        chart: Chart = PRODUCT_CHART,
    ) -> None:
        self.sink = sink
        self.chart = chart
        self.drained_series: DataFrame | None = None
        self._batches = BatchTable(spark, f"{progress_dir}/backlog")
        self._drains = Folder(spark, f"{progress_dir}/drains")

    def add_batch(self, readings: DataFrame, batch_id: int) -> None:
        self._batches.write(batch_id, readings)

    def drain(self) -> None:
        """Emit the readings buffered since the last drain, continuing its numbering. No data is rewritten."""
        if (step := self._batches.latest()) is None:
            return
        previous_drains = [
            drain_id for drain_id in map(int, self._drains.names()) if drain_id < step
        ]
        (self._drains / str(step)).create()
        drain_index = sum(
            ((col("batch_id") > drain_id).cast("int") for drain_id in previous_drains),
            lit(0),
        )
        df = self._batches.read().withColumn("_drain", drain_index).drop("batch_id")
        keys = self.chart.series_keys
        is_new = col("_drain") == len(previous_drains)
        summary = checkpoint(
            df.groupBy(*keys).agg(
                count("*").alias("row_count"), F.max("_drain").alias("_drain")
            )
        )
        self.drained_series = summary.where(is_new).select(*keys)
        series = Series.of(df, keys, ["_drain", *self.chart.order], summary)
        points = with_moving_average(series, self.chart).rows
        self.sink(points.where(is_new).drop("_drain"), step)


def _first_open_day(clock: datetime) -> str:
    return (
        (clock + (timedelta(hours=PLANT_UTC_OFFSET_HOURS) - _DAY_CLOSE_DELAY))
        .date()
        .isoformat()
    )
