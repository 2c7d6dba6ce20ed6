"""Tests that streaming jobs produce the same tables regardless of batch boundaries, restarts and replays."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from sigmaloom import schemas
from sigmaloom.plans import common_sql, live_sql
from sigmaloom.plans.inputs import table
from sigmaloom.sources.limit_files import read_limits
from sigmaloom.sources.minute_log import MinutePartitionedLog
from sigmaloom.sources.tables import stream_table
from sigmaloom.streaming import live_tables, resends
from sigmaloom.streaming.context import AlertContextTracker
from sigmaloom.streaming.cooldown import Cooldown
from sigmaloom.streaming.runner import ONCE
from sigmaloom.streaming.silence import SilenceMonitor
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    encode_record_data,
    make_envelope,
    delete_last_commit,
    frame,
    make_limits_row,
    make_reading,
    run_sql,
    collect_tuples,
)

_ARRIVAL_ORDER = {
    "readings": ("arrived_utc", "seq_no"),
    "alert_envelopes": ("received_utc", "envelope_id"),
}
_SCHEMAS = {"readings": schemas.READINGS, "alert_envelopes": schemas.ALERT_ENVELOPES}


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


@pytest.fixture
def files_read(monkeypatch):
    """Record the number of input files for each `MinutePartitionedLog` lookup."""
    file_counts = []
    original_before = MinutePartitionedLog.before

    def spy_before(*args):
        df = original_before(*args)
        file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(MinutePartitionedLog, "before", spy_before)
    return file_counts


@pytest.fixture
def run_in_pieces(spark, skewed_dir, tmp_path):
    """Return a runner that feeds tables in three chunks, restarting the job for each and replaying the second."""

    def run(start_job, *table_names):
        for chunk in range(3):
            for name in table_names:
                rows = pq.read_table(f"{skewed_dir}/{name}.parquet").to_pylist()
                rows.sort(
                    key=lambda row: [row[column] for column in _ARRIVAL_ORDER[name]]
                )
                add_parquet_file(
                    tmp_path / name,
                    rows[chunk * len(rows) // 3 : (chunk + 1) * len(rows) // 3],
                    _SCHEMAS[name],
                )
            start_job(
                *(
                    stream_table(spark, str(tmp_path / name), _SCHEMAS[name])
                    for name in table_names
                )
            ).awaitTermination()
            if chunk == 1:
                delete_last_commit(tmp_path / "progress")

    return run


def test_deduplicates_resent_readings_across_restarts(
    spark, skewed_dir, run_in_pieces, output, progress
):
    run_in_pieces(
        lambda readings: resends.start_deduplicator(
            readings, output, progress, run=ONCE
        ),
        "readings",
    )
    assert_matches_sql(
        resends.read_deduplicated_readings(spark, output),
        live_sql.STREAM_DROP_RESENDS,
        skewed_dir,
    )


def test_late_readings_update_window_stats(
    spark, skewed_dir, run_in_pieces, output, progress
):
    run_in_pieces(
        lambda readings: live_tables.start_window_stats(
            readings, output, progress, run=ONCE
        ),
        "readings",
    )
    assert_matches_sql(
        live_tables.read_window_stats(spark, output),
        live_sql.STREAM_WINDOW_STATS,
        skewed_dir,
    )


def test_live_limits_count_every_reading_once(
    spark, skewed_dir, run_in_pieces, output, progress
):
    run_in_pieces(
        lambda readings: live_tables.start_live_limits(
            readings, output, progress, run=ONCE
        ),
        "readings",
    )
    limits = read_limits(
        spark, output, numbers=[*schemas.LIMIT_NUMERIC_COLUMNS, "value_count"]
    )
    limits = limits.withColumn("value_count", limits.value_count.cast("long"))
    assert_matches_sql(limits, live_sql.STREAM_LIMITS_UPSERT, skewed_dir)


def test_older_reading_does_not_overwrite_machine_status(
    spark, skewed_dir, run_in_pieces, output, progress
):
    def start_job(readings):
        limits = table(spark, skewed_dir, "day_limits")
        return live_tables.start_machine_status(
            readings, lambda days: limits, output, progress, run=ONCE
        )

    run_in_pieces(start_job, "readings")
    assert_matches_sql(
        live_tables.read_machine_status(spark, output),
        live_sql.STREAM_MACHINE_STATUS,
        skewed_dir,
    )


def test_newly_published_limits_update_idle_machine_status(
    spark, tmp_path, output, progress
):
    def run_status_job(row, *published_limits):
        def load_limits(days):
            assert days == ["2024-03-01"]
            return frame(spark, published_limits, schemas.LIMITS)

        add_parquet_file(tmp_path / "source", [row])
        readings = stream_table(spark, str(tmp_path / "source"), schemas.READINGS)
        live_tables.start_machine_status(
            readings, load_limits, output, progress, run=ONCE
        ).awaitTermination()
        return dict(
            collect_tuples(
                live_tables.read_machine_status(spark, output), "machine_id", "status"
            )
        )

    assert run_status_job(make_reading(1, 0, 52.0)) == {"M1": "unknown"}
    assert run_status_job(
        make_reading(2, 1, 50.0, machine_id="M2"), make_limits_row()
    ) == {"M1": "above", "M2": "within"}


def test_deduplication_and_window_io_does_not_grow_over_twenty_batches(
    spark, tmp_path, files_read
):
    for batch_id in range(20):
        add_parquet_file(
            tmp_path / "source",
            [
                make_reading(n, 600 * n - 43_200, 50.0)
                for n in range(6 * batch_id, 6 * batch_id + 7)
            ],
        )
    readings = stream_table(
        spark, str(tmp_path / "source"), schemas.READINGS, files_per_batch=1
    )
    jobs = {
        "clean": resends.start_deduplicator,
        "windows": live_tables.start_window_stats,
    }
    for query in [
        job(readings, f"{tmp_path}/{name}", f"{tmp_path}/_{name}", run=ONCE)
        for name, job in jobs.items()
    ]:
        query.awaitTermination()

    def count_windows_written(batch_id):
        return sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob(f"windows/*/batch_id={batch_id}/*.parquet")
        )

    assert len(files_read) == 20 and files_read[19] == files_read[1] == 1
    assert count_windows_written(19) == count_windows_written(1) > 0
    assert resends.read_deduplicated_readings(spark, f"{tmp_path}/clean").count() == 121


def test_context_and_status_io_does_not_grow_over_twenty_batches(
    spark, tmp_path, output, files_read, monkeypatch
):
    for hour in range(20):
        row = make_reading(hour, 3600 * hour - 43_170, 50.0, machine_id=f"M{hour}")
        alert = encode_record_data({"ProductId": "P1", "TargetTime": row["time_text"]})
        add_parquet_file(
            tmp_path / "readings",
            [
                row,
                make_reading(
                    100 + hour, 3600 * hour - 39_610, 50.0, machine_id=f"M{hour}"
                ),
            ],
        )
        add_parquet_file(
            tmp_path / "alert_envelopes",
            [make_envelope(hour, 0, alert)],
            schemas.ALERT_ENVELOPES,
        )
    readings, envelopes = (
        stream_table(spark, f"{tmp_path}/{name}", schema, 1)
        for name, schema in _SCHEMAS.items()
    )
    limits = frame(spark, [make_limits_row()], schemas.LIMITS)
    status_row_counts = []
    original_replace_partitions = live_tables.replace_partitions

    def spy_replace_partitions(df, *args):
        status_row_counts.append(df.count())
        original_replace_partitions(df, *args)

    monkeypatch.setattr(live_tables, "replace_partitions", spy_replace_partitions)
    tracker = AlertContextTracker(spark, f"{tmp_path}/contexts")
    for query in [
        tracker.start(envelopes, readings, f"{tmp_path}/_contexts", ONCE),
        live_tables.start_machine_status(
            readings, lambda days: limits, output, f"{output}_", buckets=4096, run=ONCE
        ),
    ]:
        query.awaitTermination()

    # Each batch performs two lookups: earlier alerts, then earlier readings.
    assert len(files_read) == 40 and files_read[38:] == files_read[2:4] == [0, 1]
    assert status_row_counts[19] == status_row_counts[1] == 1
    assert (
        sorted(collect_tuples(tracker.contexts(), "reading_count"))
        == [(1,)] + [(2,)] * 19
    )
    assert live_tables.read_machine_status(spark, output).count() == 20


def test_silences_are_recorded_exactly_once_across_restarts(
    spark, skewed_dir, run_in_pieces, output, progress
):
    run_in_pieces(
        lambda readings: SilenceMonitor(spark, output).start(readings, progress, ONCE),
        "readings",
    )
    assert_matches_sql(
        SilenceMonitor(spark, output).silences(),
        live_sql.STREAM_SILENT_MACHINES,
        skewed_dir,
    )


def test_ongoing_silence_is_reported_and_closed_when_machine_resumes(spark, output):
    monitor = SilenceMonitor(spark, output)

    def process_batch(batch_id, *rows):
        monitor.add_batch(frame(spark, rows), batch_id)
        return [
            (row.resumed_utc is not None, row.silent_seconds)
            for row in monitor.silences().collect()
        ]

    assert monitor.silences().isEmpty()
    assert (
        process_batch(
            0, make_reading(1, 0, None), make_reading(2, 1800, None, machine_id=None)
        )
        == []
    )
    assert process_batch(1, make_reading(3, 1800.000001, None, machine_id=None)) == [
        (False, 1800.000001)
    ]
    assert process_batch(2, make_reading(4, 2000, None)) == [(True, 2000.0)]


def test_alert_context_includes_readings_arriving_after_alert(
    spark, skewed_dir, run_in_pieces, output, progress
):
    def start_job(envelopes, readings):
        return AlertContextTracker(spark, output).start(
            envelopes, readings, progress, ONCE
        )

    run_in_pieces(start_job, "alert_envelopes", "readings")
    assert_matches_sql(
        AlertContextTracker(spark, output).contexts(),
        live_sql.STREAM_ALERT_CONTEXT,
        skewed_dir,
    )


@pytest.mark.parametrize("pause_seconds", [900, 3 * 86_400])
def test_cooldown_persists_across_restarts(
    spark, skewed_dir, run_in_pieces, output, progress, pause_seconds
):
    columns = ("envelope_id", "record_no", "product_id", "anomaly_type", "received_utc")
    query = f"""
        SELECT {", ".join(columns)} FROM {common_sql.ALERT_RECORDS}
        WHERE product_id IS NOT NULL AND anomaly_type IS NOT NULL ORDER BY received_utc, envelope_id, record_no"""
    expected, last_sent_by_key = [], {}
    for alert in run_sql(query, skewed_dir)[1]:
        last_sent = last_sent_by_key.get(alert[2:4])
        if last_sent and alert[4] < last_sent[4] + timedelta(seconds=pause_seconds):
            last_sent[5] += 1
        else:
            expected.append([*alert, 0])
            last_sent_by_key[alert[2:4]] = expected[-1]

    def start_job(envelopes):
        return Cooldown(spark, output, progress, pause_seconds).start(envelopes, ONCE)

    run_in_pieces(start_job, "alert_envelopes")
    assert_same_rows(
        collect_tuples(
            Cooldown(spark, output, progress).sent_alerts(), *columns, "held_count"
        ),
        expected,
    )
