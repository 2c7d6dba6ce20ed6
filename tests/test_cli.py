"""End-to-end tests that run the jobs through the CLI, feeding each job's output to downstream jobs."""

import pytest

from sigmaloom import schemas
from sigmaloom.cli import build_parser, run_job
from sigmaloom.sources.alert_files import read_alerts
from sigmaloom.sources.limit_files import read_limits
from sigmaloom.streaming.context import AlertContextTracker
from sigmaloom.streaming.live_tables import read_machine_status, read_window_stats
from sigmaloom.streaming.notifier import Outbox
from sigmaloom.streaming.silence import SilenceMonitor
from tests.support import (
    add_parquet_file,
    make_reading,
    make_readings,
    make_stream_record,
    collect_tuples,
)

ROWS = [
    *make_readings([49.5, 50.0, 50.5]),
    make_reading(4, 86_400, 52.0),
    make_reading(5, 86_410, 50.0),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_cli_job(job, *options, **dir_names):
        path_args = [
            arg
            for flag, name in dir_names.items()
            for arg in (f"--{flag}", str(tmp_path / name))
        ]
        run_job(spark, build_parser().parse_args([job, *options, *path_args]))

    return run_cli_job


def test_pipeline_from_raw_records_to_notifications(spark, run, tmp_path):
    add_parquet_file(
        tmp_path / "records",
        list(map(make_stream_record, ROWS)),
        schemas.STREAM_RECORDS,
    )
    run("archive", "--once", records="records", archive="archive", progress="archiving")
    run(
        "nightly",
        "--as-of",
        "2024-03-02",
        "--clock-lead-hours",
        "1",
        archive="archive",
        limits="limits",
    )
    run(
        "detect",
        "--once",
        records="records",
        limits="limits",
        alerts="alerts",
        progress="detecting",
    )
    run("notify", "--once", alerts="alerts", outbox="outbox", progress="notifying")
    run("cooldown", "--once", alerts="alerts", outbox="calm", progress="cooling")
    for outbox in ("outbox", "calm"):
        messages = Outbox(spark, str(tmp_path / outbox)).messages.read()
        message_fields = collect_tuples(
            messages, "target_text", "value_text", "upper_text"
        )
        assert message_fields == [("2024-03-02 12:00:00", "52.00", "51.50")]

    add_parquet_file(tmp_path / "readings", ROWS)
    run("backfill", readings="readings", limits="backfilled")
    run("replay", readings="readings", limits="backfilled", alerts="replayed")
    replayed, live = (
        collect_tuples(read_alerts(spark, str(tmp_path / name)))
        for name in ("replayed", "alerts")
    )
    assert replayed == live

    run(
        "contexts",
        "--once",
        alerts="alerts",
        readings="readings",
        table="contexts",
        progress="joining",
    )
    assert collect_tuples(
        AlertContextTracker(spark, str(tmp_path / "contexts")).contexts(),
        "max_thickness",
    ) == [(52.0,)]


def test_pipeline_from_raw_records_to_live_tables(spark, run, tmp_path):
    duplicate = ROWS[0] | {"seq_no": 6}
    add_parquet_file(
        tmp_path / "records",
        list(map(make_stream_record, [*ROWS, duplicate])),
        schemas.STREAM_RECORDS,
    )
    run("parse", "--once", records="records", table="parsed", progress="parsing")
    run("drop-resends", "--once", readings="parsed", table="clean", progress="dropping")
    run(
        "live-limits",
        "--once",
        "--sigmas",
        "2",
        readings="clean",
        limits="limits",
        progress="learning",
    )
    run(
        "status",
        "--once",
        readings="clean",
        limits="limits",
        table="status",
        progress="rating",
    )
    run(
        "window-stats",
        "--once",
        readings="clean",
        table="windows",
        progress="windowing",
    )
    run("silences", "--once", readings="clean", table="silences", progress="listening")

    assert set(
        collect_tuples(
            read_limits(spark, str(tmp_path / "limits"), days=["2024-03-02"]), "ucl_i_d"
        )
    ) == {(51.0,)}
    assert collect_tuples(
        read_machine_status(spark, str(tmp_path / "status")), "status", "reading_count"
    ) == [("within", 5)]
    assert sorted(
        collect_tuples(read_window_stats(spark, str(tmp_path / "windows")), "row_count")
    ) == [(2,), (2,), (3,), (3,)]
    assert collect_tuples(
        SilenceMonitor(spark, str(tmp_path / "silences")).silences(), "silent_seconds"
    ) == [(86_397.0,)]


def test_daily_cycle_output_is_queryable_with_sql(spark, run, tmp_path):
    add_parquet_file(
        tmp_path / "records",
        list(map(make_stream_record, ROWS)),
        schemas.STREAM_RECORDS,
    )
    run("cycle", "--once", records="records", output="plant")
    run(
        "sql",
        archive="plant/archive",
        limits="plant/limits",
        alerts="plant/alerts",
        output="answer",
    )
    actual = collect_tuples(
        spark.read.parquet(str(tmp_path / "answer")),
        "date_key",
        "breach_count",
        "alert_count",
    )
    assert sorted(actual) == [("2024-03-01", 0, 0), ("2024-03-02", 1, 1)]


def test_report_writes_builtin_query_and_rejects_unknown_query(
    spark, run, small_dir, tmp_path
):
    run("report", "limits.limit_drift", "--data", small_dir, output="drift")
    assert "step_sigmas" in spark.read.parquet(str(tmp_path / "drift")).columns
    with pytest.raises(SystemExit):
        run("report", "limits.no_such_query", "--data", small_dir, output="nothing")
