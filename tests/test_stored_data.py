"""Tests for raw record parsing, archive and limits storage, and the batch jobs that write the data."""

import json
from datetime import datetime, timedelta

import pytest

from sigmaloom import schemas
from sigmaloom.functions.times import plant_now
from sigmaloom.jobs import housekeeping
from sigmaloom.jobs.alerts import replay_alerts
from sigmaloom.jobs.limits import Restatement, backfill_limits, run_nightly_limits
from sigmaloom.plans.inputs import table
from sigmaloom.sources.alert_files import read_alerts
from sigmaloom.sources.archive import read_archive
from sigmaloom.sources.limit_files import read_limits, write_limit_lines, write_limits
from sigmaloom.sources.measurements import parse_records
from sigmaloom.sources.tables import BatchTable, SnapshotStore
from sigmaloom.sources.views import UNALERTED_BREACHES_SQL, query_folders
from tests.support import (
    NOON,
    assert_same_rows,
    frame,
    make_limits_row,
    make_reading,
    make_readings,
    collect_tuples,
    write_file,
)


def make_json_line(timestamp, thickness, product_id="P1"):
    return (
        json.dumps(
            {
                "timestamp": str(timestamp),
                "product_id": product_id,
                "thickness": thickness,
            }
        )
        + "\n"
    )


def make_limits_df(spark, *rows):
    return frame(spark, rows, schemas.LIMITS)


def test_parse_records_parses_each_field_permissively(spark):
    expected_by_json = {
        '{"thickness (µm)": 49.86, "thickness": 1}': (None, None, 49.86),
        '{"thickness (\\u00b5m)": "ERR", "thickness": "49.86"}': (None, None, 49.86),
        '{"thickness (μm)": 1, "Thickness": 1, "probe": {"thickness": 1}}': (
            None,
            None,
            None,
        ),
        '{"product_id": 7, "td_position (mm)": 100.0, "thickness": "41F"}': (
            "7",
            100,
            None,
        ),
        '{"product_id": "", "td_position (mm)": 0.5, "thickness": [1]}': (
            "",
            None,
            None,
        ),
        "{}\n": (None, None, None),
    }
    # Append synthetic, deliberately malformed payloads.
    payloads = [
        *(text.encode() for text in expected_by_json),
        b"",
        b"{bad",
        b"[1]",
        b'{"product_id": "\xff"}',
    ]
    raw_df = frame(
        spark, [{"payload": payload} for payload in payloads], "payload binary"
    )
    assert collect_tuples(
        parse_records(raw_df), "product_id", "td_position", "thickness"
    ) == list(expected_by_json.values())


def test_read_archive_prunes_partitions_outside_hour_range(spark, tmp_path):
    hours = [
        "2025/12/31/23",
        "2026/02/16/21",
        "2026/02/16/22",
        "2026/02/17/00",
        "2026/02/17/01",
    ]
    for hour in hours:
        write_file(tmp_path / hour / "part.json", f"{hour}\n")
    pruned_df = read_archive(spark, str(tmp_path), "2026/02/16/22", "2026/02/17/00")
    assert sorted(collect_tuples(pruned_df)) == [(hour, hour) for hour in hours[2:4]]
    assert len(pruned_df.inputFiles()) == 2
    assert read_archive(spark, str(tmp_path)).count() == len(hours)
    assert read_archive(
        spark, str(tmp_path), "2026/01/01/00", "2026/01/31/23"
    ).isEmpty()
    assert read_archive(spark, str(tmp_path / "absent")).isEmpty()


def test_write_limits_overwrites_only_dates_in_input(spark, tmp_path):
    limits_dir = str(tmp_path / "limits")
    day1_row = make_limits_row()
    day2_row = make_limits_row(date_key="2024-03-02")
    assert read_limits(spark, limits_dir).isEmpty()
    write_limits(make_limits_df(spark, day1_row, day2_row), limits_dir)
    updated_row = day2_row | {"product_id": "P2", "mean": None}
    write_limits(make_limits_df(spark, updated_row), limits_dir)
    write_limits(make_limits_df(spark), limits_dir)
    assert sorted(collect_tuples(read_limits(spark, limits_dir))) == [
        tuple(day1_row.values()),
        tuple(updated_row.values()),
    ]


def test_read_limits_tolerates_malformed_daily_files(spark, tmp_path):
    # Synthetic file with deliberately malformed lines.
    text = '{"product_id": "A", "date_key": "2024-03-01", "mean": NaN, "ucl_d": "2.5", "lcl_x": 1}\n'
    text += '\n{"product_id":\n{}'
    write_file(tmp_path / "2024-03-01.json", text)
    assert collect_tuples(read_limits(spark, str(tmp_path))) == [
        ("A", "2024-03-01", None, None, None, None, 2.5, None)
    ]


def test_write_limit_lines_keeps_latest_version_per_day_even_if_unparseable(
    spark, tmp_path
):
    def make_version(day, hour, text):
        return {
            "file_name": f"{day}.json",
            "written_utc": NOON.replace(hour=hour),
            "line_text": text,
        }

    latest_row = make_limits_row(product_id="new")
    versions = [
        make_version("2024-03-01", 2, json.dumps(latest_row)),
        make_version("2024-03-01", 1, json.dumps(make_limits_row(product_id="old"))),
        make_version(
            "2024-03-02", 1, json.dumps(make_limits_row(date_key="2024-03-02"))
        ),
        make_version("2024-03-02", 3, ""),
    ]
    for _ in range(2):
        write_limit_lines(frame(spark, versions, schemas.LIMIT_LINES), str(tmp_path))
        assert collect_tuples(read_limits(spark, str(tmp_path))) == [
            tuple(latest_row.values())
        ]


def test_nightly_job_finds_baseline_readings_in_any_partition(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    limits_dir = str(tmp_path / "limits")
    write_file(
        archive_dir / "2024/02/10/00/a", make_json_line("2024-03-01 08:00:00", 49.5)
    )
    write_file(
        archive_dir / "2024/02/27/15/a",
        make_json_line("2024-02-28 00:00:00", 50).replace("-", "\\u002d")
        + "{cut off\n",
    )
    write_file(
        archive_dir / "2024/03/05/00/a",
        make_json_line("2024-03-01 23:59:59", "50.5")
        + make_json_line("2024-03-02 00:00:00", 9),
    )

    run_nightly_limits(spark, str(archive_dir), limits_dir, datetime(2024, 3, 2))
    assert collect_tuples(read_limits(spark, limits_dir)) == [
        tuple(make_limits_row(date_key="2024-03-02").values())
    ]

    run_nightly_limits(
        spark, str(archive_dir), limits_dir, datetime(2024, 3, 2), clock_lead_hours=0
    )
    run_nightly_limits(
        spark, str(tmp_path / "absent"), limits_dir, datetime(2024, 3, 2)
    )
    assert collect_tuples(read_limits(spark, limits_dir), "mean") == [(50.25,)]


def test_nightly_job_defaults_to_current_plant_time(spark, tmp_path):
    now = plant_now().replace(microsecond=0)
    write_file(
        tmp_path / "2024/01/01/00/a",
        make_json_line(now - timedelta(hours=1), 7)
        + make_json_line(now + timedelta(hours=1), 9),
    )
    run_nightly_limits(spark, str(tmp_path), str(tmp_path / "limits"))
    assert collect_tuples(read_limits(spark, str(tmp_path / "limits")), "mean") == [
        (7.0,)
    ]


def test_restated_nightly_limits_match_backfill(spark, small_dir, tmp_path):
    readings_df = table(spark, small_dir, "readings")
    nightly_dir = str(tmp_path / "nightly")
    backfill_dir = str(tmp_path / "full")
    readings_df = readings_df.union(
        frame(spark, [make_reading(-1, 0, 5.0, arrived_utc=datetime(2024, 3, 2, 15))])
    )
    backfill_limits(readings_df, backfill_dir)
    expected = collect_tuples(read_limits(spark, backfill_dir))

    restatement = Restatement(readings_df)
    write_limits(restatement.known_at_midnight(), nightly_dir)
    assert collect_tuples(
        read_limits(spark, nightly_dir).where("product_id = 'P1'"), "date_key"
    ) == [("2024-03-04",)]
    for _ in range(2):
        restatement.merge_into(nightly_dir)
        assert_same_rows(collect_tuples(read_limits(spark, nightly_dir)), expected)


def test_replay_alerts_is_idempotent_and_writes_all_fields(spark, tmp_path):
    for _ in range(2):
        replay_alerts(
            frame(spark, make_readings([50.0, 52.0])),
            make_limits_df(spark, make_limits_row(lcl_i_d=None)),
            str(tmp_path),
        )
    lines = [
        line
        for path in tmp_path.glob("*/part-*")
        for line in path.read_text().splitlines()
    ]
    assert [json.loads(line) for line in lines if line] == [
        {
            "AnomalyType": "Provisional",
            "TargetTime": "2024-03-01 12:00:02",
            "MeasuredValue": 52.0,
            "UpperLimit": 51.5,
            "LowerLimit": None,
            "BaselineRef": "2024-03-01",
            "ProductId": "P1",
        }
    ]


def test_replay_with_wider_limits_clears_alerts_only_for_replayed_dates(
    spark, tmp_path
):
    daily_readings = [make_reading(1, 0, 52.0), make_reading(2, 86_400, 52.0)]
    replay_alerts(
        frame(spark, daily_readings),
        make_limits_df(
            spark, make_limits_row(), make_limits_row(date_key="2024-03-02")
        ),
        str(tmp_path),
    )
    replay_alerts(
        frame(spark, daily_readings[:1]),
        make_limits_df(spark, make_limits_row(ucl_i_d=60.0)),
        str(tmp_path),
    )
    assert collect_tuples(read_alerts(spark, str(tmp_path)), "baseline_ref") == [
        ("2024-03-02",)
    ]


def test_query_folders_refreshes_views_and_prunes_hour_partitions(spark, tmp_path):
    def run_query(sql):
        return query_folders(
            spark,
            *(str(tmp_path / name) for name in ("archive", "limits", "alerts")),
            sql,
        )

    assert run_query(UNALERTED_BREACHES_SQL).isEmpty()
    write_file(
        tmp_path / "archive/2024/03/01/03/a",
        make_json_line(NOON, 51.5) + make_json_line(NOON, 52) + "{cut off\n",
    )
    write_file(
        tmp_path / "archive/2024/03/01/09/a",
        make_json_line(NOON, 49) + make_json_line(NOON, None),
    )
    write_file(tmp_path / "limits/2024-03-01.json", json.dumps(make_limits_row()))
    assert collect_tuples(run_query(UNALERTED_BREACHES_SQL)) == [
        ("2024-03-01", "P1", 4, 2, 1, 1, 0, True)
    ]

    write_limits(
        make_limits_df(spark, make_limits_row(), make_limits_row(lcl_i_d=49.5)),
        str(tmp_path / "limits"),
    )
    write_file(
        tmp_path / "alerts/a.json",
        json.dumps({"ProductId": "P1", "TargetTime": str(NOON)}) + "\n[1]\n",
    )
    assert collect_tuples(run_query(UNALERTED_BREACHES_SQL)) == [
        ("2024-03-01", "P1", 4, 2, 2, 2, 1, False)
    ]

    pruned_df = run_query(
        "SELECT thickness FROM spc_archive WHERE datehour < '2024/03/01/04'"
    )
    (tmp_path / "archive/2024/03/01/09/a").unlink()
    assert sorted(collect_tuples(pruned_df)) == [(51.5,), (52.0,)]


def test_compaction_row_counts_reconcile_after_rerun(spark, small_dir, tmp_path):
    lines_df = table(spark, small_dir, "archive_lines")
    quarantine_dir = str(tmp_path / "quarantine")
    for _ in range(2):
        daily_counts = housekeeping.compact(
            lines_df, str(tmp_path / "table"), quarantine_dir
        ).collect()
    quarantined_df = spark.read.parquet(quarantine_dir)
    assert set(collect_tuples(quarantined_df, "reason")) == {
        ("bad_json",),
        ("bad_time",),
    }
    assert (
        sum(row.kept_count + row.copy_count for row in daily_counts)
        + quarantined_df.count()
        == lines_df.count()
    )


def test_validation_preserves_all_readings_after_rerun(spark, small_dir, tmp_path):
    readings_df = table(spark, small_dir, "readings")
    output_dirs = [str(tmp_path / "clean"), str(tmp_path / "bad")]
    for _ in range(2):
        housekeeping.validate(readings_df, *output_dirs)
    valid_df, invalid_df = map(spark.read.parquet, output_dirs)
    assert set(collect_tuples(valid_df, "status")) == {("ok",)} and (
        "ok",
    ) not in collect_tuples(invalid_df, "status")
    assert_same_rows(
        collect_tuples(valid_df.union(invalid_df), *readings_df.columns),
        collect_tuples(readings_df),
    )


def test_batch_table_write_is_atomic_and_idempotent(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path))
    with pytest.raises(Exception, match="half-way"):
        batch_table.write(
            0,
            spark.range(8).selectExpr("if(id < 7, id, raise_error('half-way')) AS id"),
        )
    assert batch_table.latest() is None
    batch_table.write(0, spark.range(2))
    batch_table.write(0, spark.range(5))
    assert sorted(collect_tuples(batch_table.read())) == [(0, 0), (1, 0)]


def test_snapshot_store_deletes_only_snapshots_written_by_same_instance(
    spark, tmp_path
):
    SnapshotStore(spark, str(tmp_path)).save(0, spark.range(1))
    restarted_store = SnapshotStore(spark, str(tmp_path))
    for batch_id in range(5):
        restarted_store.save(batch_id, spark.range(1))
    assert [batch_id for batch_id in range(5) if restarted_store.has(batch_id)] == [
        0,
        3,
        4,
    ]
