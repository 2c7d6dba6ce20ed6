"""Tests for the sequencer and streaming detector across micro-batches, restarts and crashes."""

import json
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sigmaloom import prepare_readings, schemas
from sigmaloom.functions.times import timestamp_literal
from sigmaloom.plans import live_sql
from sigmaloom.plans.inputs import table
from sigmaloom.sources.alert_files import read_alerts, stream_alert_envelopes
from sigmaloom.sources.limit_files import read_limit_history, write_limits
from sigmaloom.sources.tables import BatchTable, stream_table
from sigmaloom.streaming.detector import Detector, start_detector
from sigmaloom.streaming.monitor import DailyCycle, Monitor
from sigmaloom.streaming.notifier import Outbox, start_notifier
from sigmaloom.streaming.runner import ONCE, RunConfig
from sigmaloom.streaming.sequencer import BacklogSequencer, LatenessPolicy, Sequencer
from tests.support import (
    NOON,
    add_parquet_file,
    assert_matches_sql,
    delete_last_commit,
    frame,
    make_limits_row,
    make_reading,
    make_readings,
    make_stream_record,
    collect_tuples,
    write_file,
)
from tests.test_detection import EXPECTED_ALERTS, DAY, THICKNESSES


def make_arrivals(first_seq_no, *event_seconds, **fields):
    """Build readings of 51.0 at the given event times, arriving in the given order one minute after noon."""
    arrived_utc = NOON + timedelta(hours=-9, minutes=1)
    numbered = enumerate(event_seconds, start=first_seq_no)
    return [
        make_reading(seq_no, second, 51.0, arrived_utc=arrived_utc) | fields
        for seq_no, second in numbered
    ]


class SequencerHarness:
    """Run each batch through a new sequencer instance and return the rows it emits."""

    def __init__(self, spark, folder, lateness):
        self.spark = spark
        self.folder = str(folder)
        self.lateness = lateness
        self.batches, self.released = 0, []

    def sequencer(self):
        def sink(points, step):
            self.released = [
                (row.event_time.second, row.row_num)
                for row in points.orderBy("row_num").collect()
            ]

        if self.lateness is None:
            return BacklogSequencer(self.spark, sink, self.folder)
        return Sequencer(self.spark, sink, self.folder, self.lateness)

    def add(self, rows):
        self.sequencer().add_batch(
            prepare_readings(frame(self.spark, rows)), self.batches
        )
        self.batches += 1
        return self.released

    def drain(self):
        self.sequencer().drain()
        return self.released

    def remembered_products(self):
        return {
            row.product_id
            for row in self.sequencer().carried_rows(2 * self.batches - 2).collect()
        }


def test_reorders_readings_up_to_five_seconds_late_and_drops_older_ones(
    spark, tmp_path
):
    harness = SequencerHarness(spark, tmp_path, LatenessPolicy(5, None))
    assert harness.add(make_arrivals(1, 20, 15, 14)) == []
    assert harness.add(make_arrivals(4, 10, 16, 25, 19)) == [(15, 1), (16, 2)]
    assert harness.add(make_arrivals(8, 20, 31)) == [(20, 3), (20, 4), (25, 5)]
    assert harness.drain() == [(31, 6)]
    assert harness.add(make_arrivals(10, 32, 50)) == [(32, 7)]


def make_reading_arriving_at(arrival_second, seq_no, second, **fields):
    """Build a reading with event time `second` and arrival time `arrival_second`, both in seconds after noon."""
    return (
        make_reading(
            seq_no,
            second,
            51.0,
            arrived_utc=NOON + timedelta(hours=-9, seconds=arrival_second),
        )
        | fields
    )


def test_flushes_idle_series_after_one_minute_and_stores_late_readings(spark, tmp_path):
    harness = SequencerHarness(spark, tmp_path, LatenessPolicy())
    assert (
        harness.add(
            [
                make_reading_arriving_at(20, 1, 20),
                make_reading_arriving_at(21, 2, 14),
                make_reading_arriving_at(80, 3, 19),
            ]
        )
        == []
    )
    assert harness.add(
        [make_reading_arriving_at(81, 4, 18), make_reading_arriving_at(81, 5, 20)]
    ) == [(19, 1), (20, 2)]
    assert sorted(
        collect_tuples(harness.sequencer().late.read(), "seq_no", "reason")
    ) == [(2, "out_of_order"), (4, "overdue")]


def test_evicts_closed_day_from_state_and_resumes_numbering_for_late_arrivals(
    spark, tmp_path
):
    harness = SequencerHarness(spark, tmp_path, LatenessPolicy())
    assert harness.add(
        [
            make_reading_arriving_at(20, 1, 20),
            make_reading_arriving_at(2 * DAY, 2, 2 * DAY, product_id="P2"),
        ]
    ) == [(20, 1)]
    assert harness.remembered_products() == {"P2"}
    assert harness.add(
        [
            make_reading_arriving_at(2 * DAY, 3, 19),
            make_reading_arriving_at(2 * DAY, 4, 30),
            make_reading_arriving_at(2 * DAY, 5, 40),
        ]
    ) == [(30, 2)]
    assert harness.drain() == [(0, 1), (40, 3)]
    assert collect_tuples(harness.sequencer().late.read(), "seq_no") == [(3,)]


def test_backlog_sequencer_numbers_rows_on_drain_and_stores_them_once(spark, tmp_path):
    harness = SequencerHarness(spark, tmp_path, None)
    assert harness.drain() == []
    assert (
        harness.add(make_arrivals(1, 50, 20)) == harness.add(make_arrivals(3, 10)) == []
    )
    assert harness.drain() == harness.drain() == [(10, 1), (20, 2), (50, 3)]
    harness.add(make_arrivals(4, 45))
    assert harness.drain() == [(45, 4)]
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        == 4
    )


def test_future_timestamp_does_not_mark_other_readings_late(spark, tmp_path):
    harness = SequencerHarness(spark, tmp_path, LatenessPolicy())
    harness.add(make_arrivals(1, 20 * DAY))
    assert harness.add(make_arrivals(2, 30, 40)) == [(30, 1)]


def test_row_numbers_are_stable_across_batch_boundaries_restarts_and_replays(
    spark, skewed_dir, tmp_path
):
    rows = pq.read_table(f"{skewed_dir}/readings.parquet").to_pylist()
    rows.sort(key=lambda row: (row["arrived_utc"], row["seq_no"]))
    source = tmp_path / "source"
    progress = tmp_path / "progress"
    points = BatchTable(spark, str(tmp_path / "points"))
    for start, end in ((0, 703), (703, 704), (704, 2000), (2000, None)):
        add_parquet_file(source, rows[start:end])
        sequencer = Sequencer(
            spark,
            lambda df, step: points.write(step, df),
            str(progress),
            LatenessPolicy(5, None),
        )
        sequencer.start(
            prepare_readings(stream_table(spark, str(source), schemas.READINGS)), ONCE
        ).awaitTermination()
        if end == 704:
            delete_last_commit(progress)
    sequencer.drain()
    result = points.read().select(
        "seq_no", "date_key", "product_id", "event_time", "row_num", "moving_avg"
    )
    assert_matches_sql(result, live_sql.STREAM_CHART_SERIES, skewed_dir)


class DetectorHarness:
    """Manage a detector's directories and restart it for each input file of readings."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.source = folder / "source"
        self.progress = folder / "progress"
        self.limits_dir = str(folder / "limits")
        self.alerts_dir = str(folder / "alerts")

    def publish(self, *limits, second=0):
        written_utc = timestamp_literal(NOON + timedelta(hours=-9, seconds=second))
        write_limits(
            frame(self.spark, limits, schemas.LIMITS), self.limits_dir, written_utc
        )

    def detector(self):
        return Detector(
            self.spark, self.limits_dir, self.alerts_dir, str(self.progress)
        )

    def detect(self, rows, run=ONCE):
        add_parquet_file(self.source, rows)
        detector = self.detector()
        detector.start(
            stream_table(self.spark, str(self.source), schemas.READINGS), run
        ).awaitTermination()
        return detector

    def alerts(self, *columns):
        return sorted(
            collect_tuples(
                read_alerts(self.spark, self.alerts_dir, ["seq_no bigint"]),
                "seq_no",
                *columns,
            )
        )


@pytest.fixture
def plant(spark, tmp_path):
    return DetectorHarness(spark, tmp_path)


def test_streaming_alerts_match_batch_alerts_without_duplicates(plant):
    rows = make_readings(THICKNESSES)
    plant.publish(make_limits_row())
    plant.detect(rows[:13])
    assert plant.alerts() == [(3,), (4,)]
    delete_last_commit(plant.progress)
    plant.detect(rows[13:]).drain()
    assert (
        plant.alerts("anomaly_type", *schemas.ALERT_NUMERIC_COLUMNS) == EXPECTED_ALERTS
    )


def test_readings_wait_for_limits_and_use_version_effective_at_arrival(plant):
    plant.detect([make_reading(1, 0, 52.0), make_reading(2, 10, 53.0)])
    assert plant.alerts() == []
    plant.publish(make_limits_row(), second=5)
    plant.publish(make_limits_row(ucl_i_d=60.0), second=15)
    plant.detector().judge_held()
    assert plant.alerts("upper_limit") == [(1, 51.5)]
    plant.detect([make_reading(3, 20, 59.0), make_reading(4, 30, 61.0)]).drain()
    assert plant.alerts("upper_limit") == [(1, 51.5), (2, 51.5), (4, 60.0)]


def test_drain_classifies_pending_readings_without_new_input(plant):
    plant.detect([make_reading(1, 0, 52.0), make_reading(2, 10, 53.0)]).drain()
    plant.publish(make_limits_row())
    for _ in range(2):
        plant.detector().drain()
        assert plant.alerts() == [(1,), (2,)]
    assert not list(plant.progress.glob("held/date_key=*"))


def test_alerts_for_resent_reading_get_distinct_envelope_ids(spark, plant, tmp_path):
    plant.publish(make_limits_row())
    plant.detect(
        [make_reading(1, 0, 52.0), make_reading(2, 0, 52.0), make_reading(3, 9, 50.0)]
    )
    envelopes = stream_alert_envelopes(spark, plant.alerts_dir)
    start_notifier(
        envelopes, str(tmp_path / "outbox"), str(tmp_path / "notifying"), run=ONCE
    ).awaitTermination()
    assert (
        len(
            set(
                collect_tuples(
                    Outbox(spark, str(tmp_path / "outbox")).messages.read(),
                    "envelope_id",
                )
            )
        )
        == 2
    )


def test_batching_loses_no_alerts_for_product_lagging_two_minutes(plant):
    plant.publish(make_limits_row(), make_limits_row(product_id="slow"))
    for seq_no in (0, 2):
        lagging_reading = make_reading_arriving_at(
            30 * seq_no,
            seq_no + 1,
            30 * seq_no - 120,
            product_id="slow",
            thickness=52.0,
        )
        detector = plant.detect(
            [
                make_reading_arriving_at(30 * seq_no, seq_no, 30 * seq_no),
                lagging_reading,
            ]
        )
    detector.drain()
    assert plant.alerts() == [(1,), (3,)]


def test_pending_readings_are_classified_once_when_limits_are_published_after_crash(
    plant, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr("sigmaloom.streaming.detector.classify", lambda *args: 1 / 0)
        with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
            plant.detect([make_reading(1, 0, 52.0), make_reading(2, 10, 53.0)])
    plant.publish(make_limits_row())
    plant.detect([make_reading(3, 20, 54.0)]).drain()
    assert plant.alerts() == [(1,), (2,), (3,)]


def test_detector_tolerates_limits_overwritten_during_read(plant, monkeypatch):
    pending_limits = [make_limits_row(ucl_i_d=51.75)]

    def read_then_overwrite_limits(*args):
        limit_history = read_limit_history(*args)
        if pending_limits:
            plant.publish(pending_limits.pop())
        return limit_history

    plant.publish(make_limits_row())
    monkeypatch.setattr(
        "sigmaloom.streaming.detector.read_limit_history", read_then_overwrite_limits
    )
    plant.detect([make_reading(1, 0, 52.0), make_reading(2, 10, 50.0)])
    assert plant.alerts("upper_limit") == [(1, 51.75)]


def test_from_latest_skips_existing_data_on_first_start_only(plant):
    run = RunConfig(once=True, from_latest=True)
    plant.publish(make_limits_row())
    plant.detect(make_readings([99.0] * 3), run)
    plant.detect(
        [make_reading(seq_no, seq_no, 51.0) for seq_no in range(4, 9)], run
    ).drain()
    assert plant.alerts("anomaly_type") == [(8, "Confirmed")]


def test_running_detector_loads_next_day_limits(spark, tmp_path):
    source = tmp_path / "source"
    limits_dir = tmp_path / "limits"
    alerts_dir = str(tmp_path / "alerts")
    write_file(limits_dir / "2024-03-01.json", json.dumps(make_limits_row()))
    corrupt_record = make_stream_record(make_reading(0, 0, 99.0)) | {"payload": b"\xff"}
    add_parquet_file(
        source,
        [corrupt_record, make_stream_record(make_reading(1, 0, 52.0))],
        schemas.STREAM_RECORDS,
    )

    records = stream_table(spark, str(source), schemas.STREAM_RECORDS)
    query = start_detector(
        records, str(limits_dir), alerts_dir, str(tmp_path / "progress")
    )
    try:
        query.processAllAvailable()
        write_file(
            limits_dir / "2024-03-02.json",
            json.dumps(make_limits_row(date_key="2024-03-02")),
        )
        next_day_rows = [make_reading(2, DAY, 47.0), make_reading(3, DAY + 6, 50.0)]
        add_parquet_file(
            source, list(map(make_stream_record, next_day_rows)), schemas.STREAM_RECORDS
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(
        collect_tuples(read_alerts(spark, alerts_dir), "baseline_ref", "measured_value")
    ) == [
        ("2024-03-01", 52.0),
        ("2024-03-02", 47.0),
    ]


def test_idle_monitor_sends_identical_alerts_when_limits_are_published(spark, tmp_path):
    rows = [
        make_reading(1, 0, 47.0),
        make_reading(2, 0, 47.0),
        make_reading(3, 9, 50.0),
    ]
    rows += [
        make_reading(4, 9, 1.0, time_text="noon"),
        make_reading(5, 9, 1.0, product_id=None),
    ]
    add_parquet_file(
        tmp_path / "source", list(map(make_stream_record, rows)), schemas.STREAM_RECORDS
    )
    monitor = Monitor(spark, str(tmp_path / "limits"), str(tmp_path / "output"))
    queries = monitor.start(
        stream_table(spark, str(tmp_path / "source"), schemas.STREAM_RECORDS)
    )
    try:
        queries.first.processAllAvailable()
        write_limits(
            frame(spark, [make_limits_row(ucl_i_d=None)], schemas.LIMITS),
            str(tmp_path / "limits"),
        )
        deadline = time.monotonic() + 120
        while monitor.messages().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.5)
        assert queries.first.isActive
    finally:
        queries.stop()
    messages = collect_tuples(monitor.messages(), "seq_no", "breach", "upper_limit")
    assert sorted(messages) == [(1, "below", None), (2, "below", None)]
    assert sorted(collect_tuples(monitor.detector.unusable.read(), "reason")) == [
        ("bad_time",),
        ("no_product_id",),
    ]


def run_with_restarts(spark, data_dir, folder, start_job):
    """Feed the raw stream in three chunks, restarting the job for each and forcing a replay of the second."""
    rows = pq.read_table(f"{data_dir}/stream_records.parquet").to_pylist()
    rows.sort(key=lambda row: (row["arrived_utc"], row["seq_no"]))
    for chunk in range(3):
        add_parquet_file(
            folder / "source",
            rows[chunk * len(rows) // 3 : (chunk + 1) * len(rows) // 3],
            schemas.STREAM_RECORDS,
        )
        start_job(
            stream_table(spark, str(folder / "source"), schemas.STREAM_RECORDS)
        ).wait()
        if chunk == 1:
            delete_last_commit(folder / "progress")


def test_monitor_messages_match_reference_sql_across_restarts(
    spark, small_dir, tmp_path
):
    def make_monitor():
        return Monitor(spark, str(tmp_path / "limits"), str(tmp_path))

    write_limits(table(spark, small_dir, "day_limits"), str(tmp_path / "limits"))
    run_with_restarts(
        spark, small_dir, tmp_path, lambda records: make_monitor().start(records, ONCE)
    )
    assert not make_monitor().messages().isEmpty()
    make_monitor().drain()
    messages = (
        make_monitor()
        .messages()
        .select("seq_no", "row_num", *schemas.ALERT_COLUMNS, "breach", "subject")
    )
    assert_matches_sql(messages, live_sql.LIVE_MESSAGES, small_dir)


def test_daily_cycle_backfills_nightly_runs_without_duplicates(
    spark, small_dir, tmp_path
):
    run_with_restarts(
        spark,
        small_dir,
        tmp_path,
        lambda records: DailyCycle(spark, str(tmp_path)).start(records, ONCE),
    )
    cycle = DailyCycle(spark, str(tmp_path))
    cycle.monitor.drain()
    assert_matches_sql(cycle.report(), live_sql.STREAM_DAILY_CYCLE, small_dir)
