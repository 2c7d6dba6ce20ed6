"""Tests that data audits and control limit assumption checks detect injected faults."""

import json
import random
from datetime import UTC, datetime, timedelta

from sigmaloom import prepare_readings, schemas
from sigmaloom.analysis.assumptions import check_normality, check_stability
from sigmaloom.analysis.audits import profile_json_keys, audit_limit_file_versions
from sigmaloom.analysis.repairs import (
    compare_deduplicated_alert_counts,
    repair_faulty_timestamps,
)
from sigmaloom.sources.measurements import records_from_messages
from tests.support import (
    NOON,
    assert_same_rows,
    frame,
    make_limits_row,
    make_readings,
    collect_tuples,
)


def test_distinguishes_mean_drift_and_skewness_from_random_noise(spark):
    rng = random.Random(3)
    processes = {
        "scatter": [rng.gauss(50, 1) for _ in range(400)],
        "wandering": [rng.gauss(50 + n / 150, 1) for n in range(400)],
        "skewed": [50 + rng.expovariate(1) for _ in range(400)],
        "stuck": [50.1] * 400,
        "short": [49.0, None, 51.0],
    }
    rows = [
        row
        for name, values in processes.items()
        for row in make_readings(values, product_id=name)
    ]
    readings_df = prepare_readings(frame(spark, rows))
    drift_flags = dict(
        collect_tuples(check_stability(readings_df), "product_id", "wandering")
    )
    assert drift_flags == {
        "scatter": False,
        "wandering": True,
        "skewed": False,
        "stuck": None,
        "short": None,
    }
    normality_flags = dict(
        collect_tuples(check_normality(readings_df), "product_id", "looks_normal")
    )
    assert normality_flags == {
        "scatter": True,
        "wandering": True,
        "skewed": False,
        "stuck": None,
        "short": None,
    }


def test_misspelled_json_key_is_not_mapped_to_column(spark):
    # Synthetic data: the first payload uses a Greek mu instead of the micro sign, and the last is truncated.
    payloads = [
        '{"thickness (\u03bcm)": 1}',
        '{"thickness": "ERR"}',
        '{"thickness": null}',
        '{"thickness": 1',
    ]
    sent_at = datetime(2024, 3, 1, 15, tzinfo=UTC)
    messages = [
        {
            "key": b"key",
            "value": text.encode(),
            "partition": 1,
            "offset": offset,
            "timestamp": sent_at,
        }
        for offset, text in enumerate(payloads)
    ]
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    assert_same_rows(
        collect_tuples(
            profile_json_keys(records_from_messages(frame(spark, messages, schema)))
        ),
        [
            ("2024-03-02", "thickness (\u03bcm)", None, 1, 0, 0, 0),
            ("2024-03-02", "thickness", "thickness", 2, 1, 1, 0),
        ],
    )


def test_audit_compares_limits_file_with_previous_version(spark):
    def make_file_version(hour, *overrides):
        metadata = {
            "file_name": "2024-03-01.json",
            "written_utc": datetime(2024, 2, 29, hour),
        }
        return [
            metadata | {"line_text": json.dumps(make_limits_row(**fields))}
            for fields in overrides
        ]

    unchanged = {"product_id": "kept"}
    changed = {"product_id": "changed"}
    rows = make_file_version(
        15,
        unchanged,
        unchanged,
        changed,
        {"product_id": "removed"},
        {"date_key": "2024-03-02"},
    )
    rows += make_file_version(
        16, unchanged, changed, changed | {"ucl_d": None}, {"product_id": "added"}
    )
    history_df = audit_limit_file_versions(
        frame(spark, rows, schemas.LIMIT_LINES)
    ).drop("file_name", "written_utc")
    assert sorted(collect_tuples(history_df)) == [
        (4, 0, 3, 1, 1, 1, 1, 2, 3600.0),
        (5, 1, 3, 0, 3, 0, 0, 1, 0.0),
    ]


def test_repairs_faulty_timestamps_to_within_network_jitter(spark):
    rng = random.Random(5)
    faulty_timestamps = {0: "2000-01-01 00:00:07", 10: None, 20: "2024-04-01 12:00:00"}
    rows = make_readings([50.0] * 300)
    for row in rows:
        is_delayed = row["seq_no"] % 30 == 1
        row["arrived_utc"] += timedelta(
            seconds=7200 if is_delayed else rng.uniform(40, 42)
        )
        row["time_text"] = faulty_timestamps.get(row["seq_no"] % 30, row["time_text"])
    repaired = collect_tuples(
        repair_faulty_timestamps(frame(spark, rows)), "seq_no", "repaired_time"
    )
    assert len(repaired) == 30
    assert all(
        abs((time - NOON).total_seconds() - seq_no) <= 1 for seq_no, time in repaired
    )


def test_duplicate_reading_can_mask_spike(spark):
    rows = make_readings([50.0, 50.0, 50.0, 52.0])
    rows.append(rows[0] | {"seq_no": 9})
    alert_counts_df = compare_deduplicated_alert_counts(
        frame(spark, rows), frame(spark, [make_limits_row()], schemas.LIMITS)
    )
    assert collect_tuples(
        alert_counts_df, "provisional_count", "clean_provisional_count"
    ) == [(0, 1)]
