"""Jobs that send one message per alert, reading alerts from the detector's output or from encoded envelopes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from sigmaloom.functions.times import timestamp_literal, utc_now
from sigmaloom.operators.notifications import (
    DEFAULT_TEMPLATES,
    MessageSender,
    MessageTemplates,
    render_messages,
    send_messages,
)
from sigmaloom.session import cached
from sigmaloom.sources.alert_files import read_alerts, stream_alerts
from sigmaloom.sources.envelopes import decode_for_messages, explode_envelopes
from sigmaloom.sources.tables import BatchTable, read_table
from sigmaloom.streaming.runner import CONTINUOUS, RunConfig, start_foreach_batch

# Fields that the streaming detector adds to each alert to identify its reading.
_READING_ID_FIELDS = ("seq_no bigint", "row_num bigint")


class Outbox:
    """The notifier's output tables.

    Attributes:
        messages: One row per alert, with its subject, body and delivery `status`.
        skipped: Records that could not be rendered as a message, with their `error`.
        receipts: One row per envelope, with its `record_count`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.messages = BatchTable(spark, f"{path}/messages")
        self.skipped = BatchTable(spark, f"{path}/skipped")
        self.receipts = BatchTable(spark, f"{path}/receipts")

    def accounts(self) -> DataFrame:
        """Count each envelope's records by status. Messages count as `unsent` if no sender is configured."""
        statuses = ("unrenderable", "sent", "failed", "unsent")
        skipped = self.skipped.read().select(
            "envelope_id", lit("unrenderable").alias("status")
        )
        records = skipped.union(self.messages.read().select("envelope_id", "status"))
        return (
            records.unionByName(self.receipts.read(), allowMissingColumns=True)
            .groupBy("envelope_id")
            .agg(
                F.sum("record_count").cast("int").alias("record_count"),
                *(
                    count_if(col("status") == status)
                    .cast("int")
                    .alias(f"{status}_count")
                    for status in statuses
                ),
            )
        )


def start_notifier(
    envelopes: DataFrame,
    outbox_dir: str,
    progress_dir: str,
    sender: MessageSender | None = None,
    *,
    templates: MessageTemplates = DEFAULT_TEMPLATES,
    sent_utc: Column | None = None,
    run: RunConfig = CONTINUOUS,
) -> StreamingQuery:
    """Write one message per alert to the `Outbox`, making a single delivery attempt if `sender` is given.

    Invalid records and failed sends do not block other messages. `sent_utc` is the send time shown in the
    messages, and defaults to the batch's processing time.
    """
    outbox = Outbox(envelopes.sparkSession, outbox_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        record_count = coalesce(array_size("records"), lit(0)).alias("record_count")
        outbox.receipts.write(
            batch_id, batch.select("envelope_id", "received_utc", record_count)
        )

        encoded = explode_envelopes(batch)
        with cached(decode_for_messages(encoded)) as records:
            outbox.skipped.write(
                batch_id,
                records.where("error IS NOT NULL").select(*encoded.columns, "error"),
            )
            alerts = records.where("error IS NULL").drop("data", "error")
            messages = render_messages(
                alerts,
                timestamp_literal(utc_now()) if sent_utc is None else sent_utc,
                templates,
            )
            outbox.messages.write(batch_id, send_messages(messages, sender))

    return start_foreach_batch(envelopes, process_batch, progress_dir, run)


def start_alert_notifier(
    spark: SparkSession,
    alerts_dir: str,
    outbox_dir: str,
    progress_dir: str,
    sender: MessageSender | None = None,
    *,
    templates: MessageTemplates = DEFAULT_TEMPLATES,
    run: RunConfig = CONTINUOUS,
) -> StreamingQuery:
    """Like `start_notifier`, but read the detector's alerts directory. Alerts with one-sided limits are also sent."""
    outbox = Outbox(spark, outbox_dir)

    def process_batch(alerts: DataFrame, batch_id: int) -> None:
        messages = render_messages(
            alerts, timestamp_literal(utc_now()), templates, missing_number=None
        )
        outbox.messages.write(batch_id, send_messages(messages, sender))

    return start_foreach_batch(
        stream_alerts(spark, alerts_dir, _READING_ID_FIELDS),
        process_batch,
        progress_dir,
        run,
    )


def read_alert_messages(spark: SparkSession, outbox_dir: str) -> DataFrame:
    """Read the messages written by `start_alert_notifier`, with each alert's fields, `seq_no` and `row_num`."""
    empty_alerts = read_alerts(spark, outbox_dir, _READING_ID_FIELDS, days=())
    schema = send_messages(
        render_messages(
            empty_alerts, timestamp_literal(utc_now()), missing_number=None
        ),
        None,
    ).schema
    return read_table(spark, Outbox(spark, outbox_dir).messages.folder.path, schema)
