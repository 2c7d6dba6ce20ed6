"""End-to-end pipeline from CSV logs to the archive, control limits, alerts and outbox messages."""

import math
from collections.abc import Iterable
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from sigmaloom.functions.times import hour_key_to_day, timestamp_literal, utc_now
from sigmaloom.operators.detection import detect
from sigmaloom.operators.limits import daily_limits
from sigmaloom.operators.notifications import render_messages
from sigmaloom.operators.prepare import prepare_readings
from sigmaloom.settings import PRODUCT_CHART
from sigmaloom.sources.alert_files import read_alerts, write_alerts
from sigmaloom.sources.archive import read_typed_archive
from sigmaloom.sources.folder import Folder
from sigmaloom.sources.limit_files import read_limits, write_limits
from sigmaloom.sources.tables import overwrite_day_partitions
from sigmaloom.streaming.ingest import start_csv_archiver
from sigmaloom.streaming.log_feeds import FINISHED_LOG_FEED, LogFeed
from sigmaloom.streaming.runner import ONCE

# CSV rows have no sequence number, so timestamp ties are broken by row content.
CSV_CHART = replace(PRODUCT_CHART, tiebreak=("machine_id", "thickness", "row_id"))

_LOOKBACK_DAYS = math.ceil(CSV_CHART.lookback_hours / 24)


def run_csv_to_outbox(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    sent_utc: datetime | None = None,
    feed: LogFeed = FINISHED_LOG_FEED,
) -> DataFrame:
    """Archive new CSV records, compute limits, detect alerts and render messages. Return the full outbox.

    Each stage writes its own folder under `output_dir`: `archive`, `limits`, `alerts` and `outbox`. Only days
    affected by new records are recomputed. Records are marked as processed only when a run completes, so the
    job is safe to rerun after a failure at any stage.
    """
    sent_utc = sent_utc or utc_now()
    archive_dir = f"{output_dir}/archive"
    commit_log = Folder(spark, f"{output_dir}/progress/finished")
    start_csv_archiver(
        spark, csv_dir, archive_dir, f"{output_dir}/progress", feed=feed, run=ONCE
    ).awaitTermination()

    archive = read_typed_archive(spark, archive_dir).withColumn(
        "day", hour_key_to_day(col("event_hour"))
    )
    new_rows = archive.where(
        col("batch_id") > max(map(int, commit_log.names()), default=-1)
    )
    latest_batch_by_day = dict(new_rows.groupBy("day").max("batch_id").collect())
    if latest_batch_by_day:
        _recompute_affected_days(
            archive, list(latest_batch_by_day), output_dir, sent_utc
        )
        (commit_log / str(max(latest_batch_by_day.values()))).create()
    outbox = Folder(spark, f"{output_dir}/outbox")
    empty_df = _build_messages(spark, output_dir, [], sent_utc)
    return (
        spark.read.schema(empty_df.schema).json(outbox.path, recursiveFileLookup=True)
        if outbox.exists()
        else empty_df
    )


def _recompute_affected_days(
    archive: DataFrame, new_days: list[str], output_dir: str, sent_utc: datetime
) -> None:
    """Overwrite the limits, alerts and messages for `new_days` and for days whose baselines include them."""
    spark = archive.sparkSession
    limits_dir = f"{output_dir}/limits"
    days = _expand_days(new_days, before=0, after=_LOOKBACK_DAYS)

    baselines = _get_readings_for_days(
        archive, _expand_days(new_days, before=_LOOKBACK_DAYS, after=_LOOKBACK_DAYS)
    )
    write_limits(
        daily_limits(baselines, CSV_CHART).where(col("date_key").isin(days)), limits_dir
    )

    alerts = detect(
        _get_readings_for_days(archive, days),
        read_limits(spark, limits_dir, days=days),
        CSV_CHART,
    )
    evaluated_days = spark.range(1, numPartitions=1).select(explode(lit(days)))
    write_alerts(alerts, evaluated_days, f"{output_dir}/alerts", keep=["row_num"])
    messages = _build_messages(spark, output_dir, days, sent_utc)
    overwrite_day_partitions(
        messages, col("baseline_ref"), evaluated_days, f"{output_dir}/outbox"
    )


def _build_messages(
    spark: SparkSession, output_dir: str, days: list[str], sent_utc: datetime
) -> DataFrame:
    alerts = read_alerts(spark, f"{output_dir}/alerts", ["row_num bigint"], days)
    return render_messages(alerts, timestamp_literal(sent_utc))


def _expand_days(days: Iterable[str], before: int, after: int) -> list[str]:
    ordinals = {
        date.fromisoformat(day).toordinal() + offset
        for day in days
        for offset in range(-before, after + 1)
    }
    return [
        str(date.fromordinal(ordinal))
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= date.max.toordinal()
    ]


def _get_readings_for_days(archive: DataFrame, days: list[str]) -> DataFrame:
    return prepare_readings(archive.where(col("day").isin(days))).select(
        *CSV_CHART.columns
    )
