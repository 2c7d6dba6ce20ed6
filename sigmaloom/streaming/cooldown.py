"""Rate-limit alerts to at most one message per cooldown period for each product and alert type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from sigmaloom.operators.notifications import render_messages
from sigmaloom.operators.prepare import filter_not_null
from sigmaloom.operators.skew import lookup
from sigmaloom.operators.throttle import throttle
from sigmaloom.sources.envelopes import decode_alerts, explode_envelopes
from sigmaloom.sources.tables import BatchTable, SnapshotStore
from sigmaloom.streaming.runner import CONTINUOUS, RunConfig, start_foreach_batch

_COOLDOWN_KEYS = ["product_id", "anomaly_type"]
_RECORD_KEYS = ["envelope_id", "record_no"]


class Cooldown:
    """Sends an alert only if `cooldown_seconds` have elapsed since the last one sent, and counts suppressed alerts."""

    def __init__(
        self,
        spark: SparkSession,
        outbox_dir: str,
        progress_dir: str,
        cooldown_seconds: int = 900,
    ) -> None:
        self.progress_dir = progress_dir
        self.pause_seconds = cooldown_seconds
        self.messages = BatchTable(spark, f"{outbox_dir}/messages")
        self._held = BatchTable(spark, f"{outbox_dir}/held")
        self._passed = SnapshotStore(spark, f"{progress_dir}/passed")

    def start(
        self, envelopes: DataFrame, run: RunConfig = CONTINUOUS
    ) -> StreamingQuery:
        """Start the streaming query. Envelopes are expected in order of their received time."""
        return start_foreach_batch(envelopes, self.add_batch, self.progress_dir, run)

    def add_batch(self, envelopes: DataFrame, batch_id: int) -> None:
        """Throttle a micro-batch, then write its messages and the number of alerts suppressed after each sent alert."""
        if not self._passed.has(batch_id):
            alerts_by_timestamp = _aggregate_alerts_by_timestamp(
                envelopes, self._passed.before(batch_id)
            )
            self._passed.save(
                batch_id,
                throttle(alerts_by_timestamp, _COOLDOWN_KEYS, self.pause_seconds),
            )
        emitted_alerts = self._passed.read(batch_id).select("alert.*", "held_count")
        new_alerts = decode_alerts(emitted_alerts.where("is_new")).drop(
            "is_new", "held_count", "data", "error"
        )
        self.messages.write(batch_id, render_messages(new_alerts, col("received_utc")))
        self._held.write(
            batch_id,
            emitted_alerts.where("held_count > 0").select(*_RECORD_KEYS, "held_count"),
        )

    def sent_alerts(self) -> DataFrame:
        """Return all sent messages with `held_count`, the number of alerts suppressed between each and the next."""
        suppressed_counts = (
            self._held.read()
            .groupBy(*_RECORD_KEYS)
            .agg(F.sum("held_count").alias("held_count"))
        )
        return (
            self.messages.read()
            .join(suppressed_counts, _RECORD_KEYS, "left")
            .fillna(0, ["held_count"])
        )


def _aggregate_alerts_by_timestamp(
    envelopes: DataFrame, previous_snapshot: DataFrame | None
) -> DataFrame:
    """Return the first alert and the alert count per key and timestamp, seeded with each key's last sent alert."""
    alert = struct(lit(True).alias("is_new"), "received_utc", *_RECORD_KEYS, "data")
    alerts = filter_not_null(
        decode_alerts(explode_envelopes(envelopes)), *_COOLDOWN_KEYS
    ).select(*_COOLDOWN_KEYS, col("received_utc").alias("at"), alert.alias("alert"))
    if previous_snapshot is not None:
        last_sent = previous_snapshot.groupBy(*_COOLDOWN_KEYS).agg(
            F.max("at").alias("at"),
            max_by("alert", "at").withField("is_new", lit(False)).alias("alert"),
        )
        # A late-arriving alert that predates the last sent alert is counted in that alert's cooldown period.
        alerts = (
            lookup(
                alerts,
                last_sent.select(*_COOLDOWN_KEYS, col("at").alias("paused_at")),
                _COOLDOWN_KEYS,
                "left",
            )
            .select(*_COOLDOWN_KEYS, greatest("at", "paused_at").alias("at"), "alert")
            .unionByName(last_sent)
        )
    return alerts.groupBy(*_COOLDOWN_KEYS, "at").agg(
        F.min("alert").alias("alert"), count("*").alias("events")
    )
