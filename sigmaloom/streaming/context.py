"""Enrich each alert with statistics of its product's readings from the preceding minute.

A stream-stream join would pair every alert with every nearby reading and drop late data. Instead, both
streams are persisted on arrival, and each micro-batch recomputes only the contexts it may have affected.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from sigmaloom.functions.times import seconds_interval, slot_number
from sigmaloom.operators.prepare import prepare_readings, filter_not_null
from sigmaloom.operators.skew import lookup
from sigmaloom.session import cached, checkpoint
from sigmaloom.sources.envelopes import decode_alerts, explode_envelopes
from sigmaloom.sources.minute_log import MinutePartitionedLog
from sigmaloom.sources.tables import BatchTable
from sigmaloom.streaming.runner import CONTINUOUS, RunConfig, start_foreach_batch

CONTEXT_SECONDS = 60

_RECORD_KEYS = ["envelope_id", "record_no"]
_TARGET_KEYS = ["product_id", "target_time"]
_MINUTE_KEYS = ["product_id", "minute"]


class AlertContextTracker:
    """Maintains per-alert statistics of the product's readings in the one-minute window ending at the alert."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._rows = MinutePartitionedLog(spark, f"{table_dir}/rows")
        self._contexts = BatchTable(spark, f"{table_dir}/contexts")

    def start(
        self,
        envelopes: DataFrame,
        readings: DataFrame,
        progress_dir: str,
        run: RunConfig = CONTINUOUS,
    ) -> StreamingQuery:
        """Start a query over streams of alert envelopes and typed readings, which may arrive in any relative order."""
        alerts = filter_not_null(
            decode_alerts(explode_envelopes(envelopes)), *_TARGET_KEYS
        )
        valid_readings = prepare_readings(readings, require=["product_id", "thickness"])
        events = alerts.select(*_RECORD_KEYS, *_TARGET_KEYS).unionByName(
            valid_readings.select(
                "product_id", "machine_id", "event_time", "thickness"
            ),
            allowMissingColumns=True,
        )
        return start_foreach_batch(events, self._add_batch, progress_dir, run)

    def contexts(self) -> DataFrame:
        """Return the latest context for each alert."""
        versions = self._contexts.read()
        columns = [
            name for name in versions.columns if name not in (*_RECORD_KEYS, "batch_id")
        ]
        latest = versions.groupBy(*_RECORD_KEYS).agg(
            max_by(struct(*columns), "batch_id").alias("context")
        )
        return latest.select(*_RECORD_KEYS, "context.*")

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.withColumn(
                "minute", _minute_bucket(coalesce("target_time", "event_time"))
            )
        ) as events:
            # A reading can affect the contexts of alerts in its own minute bucket and the next.
            affected_keys = (
                _expand_to_adjacent_minute(filter_not_null(events, "event_time"), 1)
                .select(*_MINUTE_KEYS)
                .distinct()
            )
            alerts = filter_not_null(
                events.unionByName(self._stored(batch_id, affected_keys, events)),
                "target_time",
            )
            affected_alerts = checkpoint(
                alerts.select(*_RECORD_KEYS, *_TARGET_KEYS, "minute")
            )

            lookup_keys = (
                _expand_to_adjacent_minute(affected_alerts, -1)
                .select(*_MINUTE_KEYS)
                .distinct()
            )
            context_events = events.join(
                lookup_keys, _MINUTE_KEYS, "left_semi"
            ).unionByName(self._stored(batch_id, lookup_keys, events))
            self._contexts.write(
                batch_id,
                with_context(
                    affected_alerts.drop("minute"),
                    filter_not_null(context_events, "event_time"),
                ),
            )
            self._rows.append(events, batch_id)

    def _stored(
        self, batch_id: int, lookup_keys: DataFrame, schema_df: DataFrame
    ) -> DataFrame:
        """Return rows from earlier batches that match `lookup_keys` on product and minute."""
        return self._rows.before(batch_id, lookup_keys, schema_df.schema).join(
            lookup_keys, _MINUTE_KEYS, "left_semi"
        )


def with_context(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """Add each alert's reading count, machine count and thickness statistics, computed from prepared readings.

    Both sides are reduced to distinct seconds and joined on product and minute bucket, so each aggregate row matches
    at most two minutes of timestamps regardless of input volume. `alerts` is evaluated multiple times.
    """
    targets = (
        alerts.select(*_TARGET_KEYS)
        .distinct()
        .withColumn("minute", _minute_bucket(col("target_time")))
    )
    bucketed_readings = readings.withColumn("minute", _minute_bucket(col("event_time")))
    window_start = col("target_time") - seconds_interval(CONTEXT_SECONDS)
    window_end = col("target_time")
    thickness_stats = (
        bucketed_readings.groupBy(*_MINUTE_KEYS, "event_time")
        .agg(
            count("*").alias("readings"),
            F.sum("thickness").alias("total"),
            F.min("thickness").alias("least"),
            F.max("thickness").alias("most"),
        )
        .join(_expand_to_adjacent_minute(targets, -1), _MINUTE_KEYS)
        .where(col("event_time").between(window_start, window_end))
    )
    # A window spans two minute buckets, so a machine's last reading in the earlier bucket and first in the later one
    # determine whether it is included. Machines with the same pair of timestamps are pre-aggregated into one row.
    in_own_minute = col("minute") == _minute_bucket(col("event_time"))
    machine_counts = (
        _expand_to_adjacent_minute(filter_not_null(bucketed_readings, "machine_id"), 1)
        .groupBy(*_MINUTE_KEYS, "machine_id")
        .agg(
            F.max(when(~in_own_minute, col("event_time"))).alias("last"),
            F.min(when(in_own_minute, col("event_time"))).alias("first"),
        )
        .groupBy(*_MINUTE_KEYS, "last", "first")
        .agg(count("*").alias("machines"))
        .join(targets, _MINUTE_KEYS)
        .where((col("last") >= window_start) | (col("first") <= window_end))
    )
    contexts = (
        thickness_stats.unionByName(machine_counts, allowMissingColumns=True)
        .groupBy(*_TARGET_KEYS)
        .agg(
            F.sum("readings").alias("reading_count"),
            F.sum("machines").alias("machine_count"),
            (F.sum("total") / F.sum("readings")).alias("mean_thickness"),
            F.min("least").alias("min_thickness"),
            F.max("most").alias("max_thickness"),
        )
    )
    joined = lookup(alerts, checkpoint(contexts), _TARGET_KEYS, "left").fillna(
        0, ["reading_count", "machine_count"]
    )
    return joined.select(*alerts.columns, *contexts.drop(*_TARGET_KEYS).columns)


def _minute_bucket(timestamp: Column) -> Column:
    return slot_number(timestamp, CONTEXT_SECONDS)


def _expand_to_adjacent_minute(df: DataFrame, offset: int) -> DataFrame:
    """Emit each row twice: once for `minute` and once for `minute + offset`."""
    return df.withColumn("minute", explode(array("minute", col("minute") + offset)))
