"""Detect machines that stop sending readings, since an inactive gauge raises no alerts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from sigmaloom.functions.times import (
    timestamp_literal,
    seconds_interval,
    seconds_between,
    slot_number,
)
from sigmaloom.session import cached
from sigmaloom.sources.tables import BatchTable, SnapshotStore, create_empty_df
from sigmaloom.streaming.runner import CONTINUOUS, RunConfig, start_foreach_batch

_SILENCES_SCHEMA = "machine_id string, last_seen_utc timestamp_ntz, resumed_utc timestamp_ntz, silent_seconds double"


class SilenceMonitor:
    """Tracks gaps longer than `gap_seconds` between a machine's arrivals. Every row counts as a heartbeat.

    The current time is the latest arrival time from any source, so job downtime does not produce false gaps.
    """

    def __init__(
        self, spark: SparkSession, table_dir: str, gap_seconds: int = 1800
    ) -> None:
        self.spark = spark
        self.gap_seconds = gap_seconds
        self._ended = BatchTable(spark, f"{table_dir}/ended")
        self._last_seen = SnapshotStore(spark, f"{table_dir}/last_seen")

    def start(
        self, readings: DataFrame, progress_dir: str, run: RunConfig = CONTINUOUS
    ) -> StreamingQuery:
        """Start the monitoring query. Readings must be in arrival order."""
        return start_foreach_batch(
            readings.select("machine_id", "arrived_utc"),
            self.add_batch,
            progress_dir,
            run,
        )

    def add_batch(self, readings: DataFrame, batch_id: int) -> None:
        """Append the gaps that end in this batch and save each machine's last-seen timestamp."""
        # A reportable gap cannot fit in a `gap_seconds` bucket, so only each bucket's first and last arrival matter.
        spans_df = (
            readings.groupBy(
                "machine_id", slot_number(col("arrived_utc"), self.gap_seconds)
            )
            .agg(
                F.min("arrived_utc").alias("first_utc"),
                F.max("arrived_utc").alias("last_utc"),
            )
            .select("machine_id", "first_utc", "last_utc")
        )
        if (previous_state_df := self._last_seen.before(batch_id)) is not None:
            spans_df = spans_df.union(
                previous_state_df.select("machine_id", "last_utc", "last_utc")
            )
        with cached(spans_df):
            machine_window = Window.partitionBy("machine_id").orderBy("first_utc")
            last_seen = F.max("last_utc").over(
                machine_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            candidate_gaps_df = spans_df.select(
                "machine_id", last_seen.alias("last_utc"), "first_utc"
            )
            self._ended.write(
                batch_id,
                self._gaps(candidate_gaps_df, until=col("first_utc"), resumed=True),
            )
            self._last_seen.save(
                batch_id,
                spans_df.groupBy("machine_id").agg(F.max("last_utc").alias("last_utc")),
            )

    def silences(self) -> DataFrame:
        """Return all gaps as of the latest batch. Ongoing gaps have a null `resumed_utc`."""
        batch_id = self._last_seen.latest()
        if batch_id is None:
            return create_empty_df(self.spark, _SILENCES_SCHEMA)
        ended_df = (
            self._ended.read(schema=_SILENCES_SCHEMA)
            .where(col("batch_id") <= batch_id)
            .drop("batch_id")
        )
        last_seen_df = self._last_seen.read(batch_id)
        (now,) = last_seen_df.agg(F.max("last_utc")).first()
        return (
            ended_df
            if now is None
            else ended_df.union(
                self._gaps(last_seen_df, until=timestamp_literal(now), resumed=False)
            )
        )

    def _gaps(self, df: DataFrame, until: Column, resumed: bool) -> DataFrame:
        last_seen = col("last_utc")
        is_silent = col("machine_id").isNotNull() & (
            until > last_seen + seconds_interval(self.gap_seconds)
        )
        return df.where(is_silent).select(
            "machine_id",
            last_seen.alias("last_seen_utc"),
            when(lit(resumed), until).alias("resumed_utc"),
            seconds_between(last_seen, until).alias("silent_seconds"),
        )
