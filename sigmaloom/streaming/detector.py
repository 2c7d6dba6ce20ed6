"""Streaming anomaly detection on raw records, using control limits that can be updated at runtime."""

import logging
from collections.abc import Callable, Collection, Sequence
from threading import RLock, Thread
from time import sleep

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from sigmaloom.functions.json_text import decode_utf8
from sigmaloom.functions.times import parse_timestamp
from sigmaloom.operators.detection import filter_alerts, classify
from sigmaloom.operators.prepare import prepare_readings
from sigmaloom.operators.skew import lookup
from sigmaloom.schemas import LIMIT_COLUMNS
from sigmaloom.session import cached, checkpoint
from sigmaloom.settings import PRODUCT_CHART, Chart
from sigmaloom.sources.alert_files import to_alert_fields
from sigmaloom.sources.folder import Folder
from sigmaloom.sources.limit_files import (
    file_day,
    list_limit_versions,
    parse_limit_lines,
    read_limit_history,
)
from sigmaloom.sources.measurements import with_measurement
from sigmaloom.sources.tables import (
    BatchTable,
    append_batch,
    collect_distinct_values,
    list_partition_folders,
)
from sigmaloom.streaming.runner import CONTINUOUS, RunConfig, start_foreach_batch
from sigmaloom.streaming.sequencer import (
    DEFAULT_LATENESS,
    BacklogSequencer,
    LatenessPolicy,
    Sequencer,
)

_log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

# Interval at which an idle detector polls for missing limits.
_IDLE_SECONDS = 2

_MISSING_FILE_ERRORS = ("FAILED_READ_FILE.FILE_NOT_EXIST", "PATH_NOT_FOUND")


def start_detector(
    records: DataFrame,
    limits_dir: str,
    alerts_dir: str,
    progress_dir: str,
    *,
    lateness: LatenessPolicy = DEFAULT_LATENESS,
    chart: Chart = PRODUCT_CHART,
    run: RunConfig = CONTINUOUS,
) -> StreamingQuery:
    """Parse a stream of raw records, evaluate the readings against their limits, and append alerts as JSON lines."""
    detector = Detector(
        records.sparkSession, limits_dir, alerts_dir, progress_dir, lateness, chart
    )
    return detector.start_on_records(records, run)


class Detector:
    """Evaluates each streamed reading against the version of its day's limits in effect at its arrival time.

    Readings whose day has no limits yet are sequenced and held, then evaluated as soon as limits are published,
    even without new input. Alerts are append-only. In addition to the seven alert fields, each alert includes its
    reading's tie-break columns and `row_num`, which distinguish otherwise identical alerts from different readings.

    Args:
        lateness: Late-data policy. If None, no reading is considered late and evaluation is deferred until `drain`.
        keep: Additional columns to write with each alert.

    Attributes:
        unusable: Raw records that did not yield a valid reading, with the rejection `reason`.
    """

    def __init__(
        self,
        spark: SparkSession,
        limits_dir: str,
        alerts_dir: str,
        progress_dir: str,
        lateness: LatenessPolicy | None = DEFAULT_LATENESS,
        chart: Chart = PRODUCT_CHART,
        keep: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.limits_dir = limits_dir
        self.progress_dir = progress_dir
        self.chart = chart
        self.keep = [*chart.tiebreak, "row_num", *keep]
        self.sequencer = (
            Sequencer(spark, self._judge_step, progress_dir, lateness, chart)
            if lateness
            else BacklogSequencer(spark, self._judge_backlog, progress_dir, chart)
        )
        self.unusable = BatchTable(spark, f"{progress_dir}/unusable")
        self._alerts = BatchTable(spark, alerts_dir, "json")
        self._held = Folder(spark, f"{progress_dir}/held")
        self._days_held_by_this_run: set[str] = set()
        self._judging = RLock()

    def start(self, readings: DataFrame, run: RunConfig = CONTINUOUS) -> StreamingQuery:
        """Start detection on a stream of typed readings with `time_text`, `arrived_utc` and the chart's columns."""
        return self.follow(self._prepared(readings), self.sequencer.add_batch, run)

    def start_on_records(
        self, records: DataFrame, run: RunConfig = CONTINUOUS
    ) -> StreamingQuery:
        """Start detection on a stream of raw records."""
        return self.follow(records, self.add_records, run)

    def follow(
        self,
        stream: DataFrame,
        batch_handler: BatchHandler,
        run: RunConfig = CONTINUOUS,
    ) -> StreamingQuery:
        """Start a query that feeds this detector through `batch_handler`, retrying held readings while it runs."""
        self.judge_held()
        query = start_foreach_batch(stream, batch_handler, self.progress_dir, run)
        if not run.once:
            Thread(target=self._judge_held_while, args=[query], daemon=True).start()
        return query

    def add_records(self, records: DataFrame, batch_id: int) -> None:
        """Parse a micro-batch of raw records, quarantine the invalid ones and pass the rest to the sequencer."""
        reason = when(~col("readable"), "unreadable").when(
            parse_timestamp(col("time_text")).isNull(), "bad_time"
        )
        for key in self.chart.keys:
            reason = reason.when(col(key).isNull(), f"no_{key}")
        measurement_columns = ["time_text", *self.chart.keys, self.chart.value]
        parsed = with_measurement(
            records, decode_utf8(col("payload")), measurement_columns
        ).withColumn("reason", reason)
        is_invalid = col("reason").isNotNull()
        id_columns = ["seq_no", "arrived_utc"]
        parsed = parsed.select(
            *id_columns,
            *measurement_columns,
            "reason",
            when(is_invalid, col("payload")).alias("payload"),
        )
        with cached(parsed):
            self.unusable.write(
                batch_id,
                parsed.where(is_invalid).select(*id_columns, "payload", "reason"),
            )
            self.sequencer.add_batch(self._prepared(parsed), batch_id)

    def drain(self) -> None:
        """Evaluate the readings still buffered at the end of a bounded stream. The query must be stopped first."""
        self.sequencer.drain()

    def judge_held(self) -> None:
        """Evaluate held readings for days that now have limits. If there are none, this only lists two directories."""
        with self._judging:
            days = list_partition_folders(self.spark, self._held.path, "date_key")
            for day in (
                sorted(list_limit_versions(self.spark, self.limits_dir, days))
                if days
                else ()
            ):
                held_table = self._held_on(day)
                last_step = held_table.latest()
                # A step that has not written its alerts will write its held readings again on retry.
                if last_step is None or not self._alerts.has(last_step):
                    continue
                batch_name = f"{last_step}-held-{day}"
                self._write_alerts(
                    batch_name,
                    held_table.read().drop("batch_id").withColumn("date_key", lit(day)),
                    [day],
                )
                if day in self._days_held_by_this_run:
                    self._days_held_by_this_run.remove(day)
                    held_table.folder.remove()
                else:
                    held_table.folder.rename(self._held / f"_judged-{batch_name}")

    def _judge_held_while(self, query: StreamingQuery) -> None:
        while query.isActive:
            try:
                self.judge_held()
            except (Py4JJavaError, PySparkException, OSError):
                _log.exception("Could not judge the held readings; trying again")
            sleep(_IDLE_SECONDS)

    def _prepared(self, readings: DataFrame) -> DataFrame:
        return prepare_readings(readings, require=self.chart.keys).select(
            *self.chart.columns, "arrived_utc"
        )

    def _held_on(self, day: str) -> BatchTable:
        return BatchTable(self.spark, (self._held / f"date_key={day}").path)

    def _judge_backlog(self, points: DataFrame, step: int) -> None:
        self._judge_step(points, step, self.sequencer.drained_series)

    def _judge_step(
        self, points: DataFrame, step: int, series: DataFrame | None = None
    ) -> None:
        """Evaluate one sequencer step. Passing the points' `series` avoids scanning `points` for distinct days."""
        date_source = points if series is None else series
        with self._judging:
            if not self._alerts.has(step) and (
                days := set(collect_distinct_values(date_source, "date_key"))
            ):
                # Readings held by a previous attempt of this step stay held, even if their limits now exist.
                limit_versions = list_limit_versions(self.spark, self.limits_dir, days)
                ready_days = {
                    day for day in limit_versions if not self._held_on(day).has(step)
                }
                self._hold(points, days - ready_days, step)
                self._write_alerts(
                    step, points.where(col("date_key").isin(*ready_days)), ready_days
                )
            self.judge_held()

    def _hold(self, points: DataFrame, days: set[str], step: int) -> None:
        if new_days := {day for day in days if not self._held_on(day).folder.exists()}:
            _log.warning(
                "Holding readings until there are limits for %s",
                ", ".join(sorted(new_days)),
            )
            self._days_held_by_this_run |= new_days
        if days:
            append_batch(
                points.where(col("date_key").isin(*days)),
                self._held.path,
                "date_key",
                step,
            )

    def _write_alerts(
        self, batch_name: int | str, points: DataFrame, days: Collection[str]
    ) -> None:
        """Classify `points` and write the alerts, retrying once if a limits file is replaced during the read."""

        def classify_and_write() -> None:
            limit_history = read_limit_history(self.spark, self.limits_dir, days)
            alerts = filter_alerts(
                classify(
                    attach_limit_versions(points, limit_history, self.chart), self.chart
                )
            )
            self._alerts.write(batch_name, to_alert_fields(alerts, self.keep))

        try:
            classify_and_write()
        except (Py4JJavaError, PySparkException) as error:
            if not any(condition in str(error) for condition in _MISSING_FILE_ERRORS):
                raise
            _log.info(
                "The limits changed during step %s, which starts over", batch_name
            )
            classify_and_write()


def attach_limit_versions(
    points: DataFrame, limit_history: DataFrame, chart: Chart = PRODUCT_CHART
) -> DataFrame:
    """Join each reading to its day's limits as of its arrival time, including the version's `written_utc`.

    Uses the latest version written at or before the arrival time, falling back to the earliest version.
    """
    limits = checkpoint(
        parse_limit_lines(limit_history, chart, LIMIT_COLUMNS).where(
            col("date_key") == file_day()
        )
    )
    arrival_time = col("arrived_utc")
    has_taken_effect = col("is_first") | (arrival_time >= col("written_utc"))
    not_superseded = col("replaced_utc").isNull() | (arrival_time < col("replaced_utc"))
    return (
        lookup(points, limits, chart.series_keys)
        .where(has_taken_effect & not_superseded)
        .drop("is_first", "replaced_utc")
    )
