"""The end-to-end streaming monitor, and the daily cycle that also computes its control limits."""

from datetime import timedelta
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from sigmaloom.functions.times import (
    HOUR_SECONDS,
    day_key,
    hour_key_to_timestamp,
    utc_to_plant_time,
    seconds_interval,
)
from sigmaloom.operators.detection import alert_counts
from sigmaloom.operators.limits import (
    baseline_day_range,
    explode_baseline_days,
    with_limits,
)
from sigmaloom.operators.moments import merge_summaries, summarise, with_sigma
from sigmaloom.operators.notifications import MessageSender
from sigmaloom.operators.prepare import prepare_readings
from sigmaloom.schemas import LIMIT_COLUMNS, LIMIT_NUMERIC_COLUMNS
from sigmaloom.session import checkpoint
from sigmaloom.settings import PLANT_UTC_OFFSET_HOURS, PRODUCT_CHART, Chart
from sigmaloom.sources.archive import append_records, read_appended_records
from sigmaloom.sources.folder import Folder
from sigmaloom.sources.limit_files import read_limits, write_limits
from sigmaloom.sources.measurements import parse_lines
from sigmaloom.sources.tables import (
    BatchTable,
    append_batch,
    list_partition_folders,
    read_partitions,
    read_table,
)
from sigmaloom.streaming.detector import BatchHandler, Detector
from sigmaloom.streaming.notifier import read_alert_messages, start_alert_notifier
from sigmaloom.streaming.runner import CONTINUOUS, ONCE, ChainedQueries, RunConfig
from sigmaloom.streaming.sequencer import DEFAULT_LATENESS, LatenessPolicy

_READING_COUNTS_SCHEMA = (
    "date_key string, product_id string, reading_count bigint, batch_id bigint"
)


class Monitor:
    """Turns raw records into messages using a `Detector` and a notifier that streams from its alerts directory.

    They run as separate streaming queries, so a slow destination never blocks detection. Output is written to the
    `alerts`, `outbox` and `progress` subdirectories of `output_dir`.
    """

    def __init__(
        self,
        spark: SparkSession,
        limits_dir: str,
        output_dir: str,
        sender: MessageSender | None = None,
        lateness: LatenessPolicy = DEFAULT_LATENESS,
        chart: Chart = PRODUCT_CHART,
    ) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self.sender = sender
        self.detector = Detector(
            spark,
            limits_dir,
            f"{output_dir}/alerts",
            f"{output_dir}/progress",
            lateness,
            chart,
        )

    def start(
        self,
        records: DataFrame,
        run: RunConfig = CONTINUOUS,
        batch_handler: BatchHandler | None = None,
    ) -> ChainedQueries:
        """Start monitoring a raw record stream. A custom `batch_handler` must forward each batch to the detector."""
        notifier = self._start_notifier(RunConfig(interval=run.interval))
        try:
            return ChainedQueries(
                self.detector.follow(
                    records, batch_handler or self.detector.add_records, run
                ),
                notifier,
            )
        except BaseException:
            notifier.stop()
            raise

    def drain(self) -> None:
        """Evaluate buffered readings and send alerts at the end of a bounded stream. The job must be stopped first."""
        self.detector.drain()
        self._start_notifier(ONCE).awaitTermination()

    def messages(self) -> DataFrame:
        """Read the messages in the outbox."""
        return read_alert_messages(self.spark, f"{self.output_dir}/outbox")

    def _start_notifier(self, run: RunConfig) -> StreamingQuery:
        alerts_dir, outbox_dir, progress_dir = (
            f"{self.output_dir}/{name}"
            for name in ("alerts", "outbox", "progress/notifier")
        )
        return start_alert_notifier(
            self.spark, alerts_dir, outbox_dir, progress_dir, self.sender, run=run
        )


class DailyCycle:
    """Archives a raw stream, computes each day's limits from the archive, and runs a `Monitor` with them.

    The nightly run is triggered by the first record to arrive on a new plant day, so a replay or a restart after
    days of downtime backfills the limits that the missed runs would have produced. Each run reads only the records
    archived since the previous one, and adds its summaries to those already stored for upcoming days. It writes
    the `archive` and `limits` subdirectories of `output_dir`, in addition to the monitor's.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        sender: MessageSender | None = None,
        chart: Chart = PRODUCT_CHART,
    ) -> None:
        self.spark = spark
        self.chart = chart
        self.archive_dir = f"{output_dir}/archive"
        self.limits_dir = f"{output_dir}/limits"
        self.monitor = Monitor(spark, self.limits_dir, output_dir, sender, chart=chart)
        self._summaries_dir = f"{output_dir}/progress/summaries"
        self._counts = BatchTable(spark, f"{output_dir}/progress/counts")
        self._nights = Folder(spark, f"{output_dir}/progress/nights")

    def start(self, records: DataFrame, run: RunConfig = CONTINUOUS) -> ChainedQueries:
        return self.monitor.start(records, run, self._add_batch)

    def report(self) -> DataFrame:
        """Return total and late reading counts, limits and message counts per day and product."""
        late_dir = self.monitor.detector.sequencer.late.folder.path
        combined = self._reading_counts()
        for df in (
            read_table(
                self.spark,
                late_dir,
                "date_key string, product_id string, reason string",
            ),
            read_limits(
                self.spark, self.limits_dir, numbers=[*LIMIT_COLUMNS, "value_count"]
            ),
            self.monitor.messages().select(
                col("baseline_ref").alias("date_key"), "product_id", "anomaly_type"
            ),
        ):
            combined = combined.unionByName(df, allowMissingColumns=True)
        return combined.groupBy("date_key", "product_id").agg(
            zeroifnull(F.sum("reading_count")).alias("reading_count"),
            count("reason").alias("late_count"),
            zeroifnull(F.max("value_count")).cast("long").alias("baseline_count"),
            *(F.max(name).alias(name) for name in LIMIT_COLUMNS),
            *alert_counts(),
        )

    def _reading_counts(self) -> DataFrame:
        """Return partial counts covering all archived readings, parsing only lines not yet counted by a nightly run."""
        nightly_batch_ids = sorted(
            int(name.partition("_")[2]) for name in self._nights.names()
        )
        last_batch_id = max(takewhile(self._counts.has, nightly_batch_ids), default=-1)
        stored_counts = read_table(
            self.spark, self._counts.folder.path, _READING_COUNTS_SCHEMA
        )
        new_counts = self._archived_readings(last_batch_id).select(
            "date_key", "product_id", lit(1).alias("reading_count")
        )
        return (
            stored_counts.where(col("batch_id") <= last_batch_id)
            .drop("batch_id")
            .unionByName(new_counts)
        )

    def _add_batch(self, records: DataFrame, batch_id: int) -> None:
        append_records(records, self.archive_dir, batch_id)
        if last_arrival := records.agg(F.max("arrived_utc")).first()[0]:
            self._make_up_nights(
                (last_arrival + timedelta(hours=PLANT_UTC_OFFSET_HOURS))
                .date()
                .isoformat(),
                batch_id,
            )
        self.monitor.detector.add_records(records, batch_id)

    def _make_up_nights(self, today: str, batch_id: int) -> None:
        """Publish limits for the days after the last nightly run, up to and including `today`."""
        last_run_day, _, last_batch_id = max(
            self._nights.names(), default="_-1"
        ).partition("_")
        if today <= last_run_day:
            return
        arrival_day = day_key(
            utc_to_plant_time(hour_key_to_timestamp(col("datehour")))
        ).alias("arrival_day")
        keys = self.chart.series_keys
        value = col(self.chart.value)
        # Readings with a null value are summarised separately, so they are counted but excluded from baselines.
        readings = self._archived_readings(int(last_batch_id)).withColumn(
            "_value", zeroifnull(value)
        )
        group_columns = [
            *keys,
            baseline_day_range(self.chart),
            arrival_day,
            value.isNotNull().alias("has_value"),
        ]
        summaries = checkpoint(summarise(readings, group_columns, "_value"))
        self._counts.write(
            batch_id, summaries.select(*keys, col("value_count").alias("reading_count"))
        )
        partials = explode_baseline_days(
            summaries.where("has_value").drop("has_value", "date_key")
        )
        append_batch(
            partials.where("arrival_day < date_key"),
            self._summaries_dir,
            "date_key",
            batch_id,
        )

        summary_days = list_partition_folders(
            self.spark, self._summaries_dir, "date_key"
        )
        pending_days = [day for day in summary_days if last_run_day < day <= today]
        pending_partials = read_partitions(
            self.spark, self._summaries_dir, partials.schema, "date_key", pending_days
        )
        limits = with_limits(
            with_sigma(merge_summaries(pending_partials, self.chart.series_keys)),
            self.chart,
        )
        day_start_utc = col("date_key").cast("timestamp_ntz") - seconds_interval(
            PLANT_UTC_OFFSET_HOURS * HOUR_SECONDS
        )
        write_limits(
            limits.select(
                *self.chart.series_keys, *LIMIT_NUMERIC_COLUMNS, "value_count"
            ),
            self.limits_dir,
            day_start_utc,
        )
        (self._nights / f"{today}_{batch_id}").create()

    def _archived_readings(self, after_batch: int) -> DataFrame:
        lines = read_appended_records(self.spark, self.archive_dir, after_batch)
        return prepare_readings(
            parse_lines(lines, ["time_text", *self.chart.keys, self.chart.value]),
            self.chart.keys,
        )
