import math
import re

from sigmaloom import Chart, daily_limits, detect, prepare_readings, schemas
from sigmaloom.operators import series
from sigmaloom.operators.detection import backtest, chart_points, detect_with_fallback
from sigmaloom.plans.inputs import readings_and_limits
from tests.support import (
    frame,
    make_limits_row,
    make_reading,
    make_readings,
    collect_tuples,
)

SUBGROUPS = [
    [
        50.0,
        51.5,
        52.0,
        48.0,
        48.5,
    ],  # Limits are inclusive; one spike above and one below.
    [51.0] * 5,  # Upward drift without a spike.
    [
        49.5,
        49.5,
        49.5,
        49.5,
        52.0,
    ],  # A spike on the last reading is masked if the subgroup mean is within limits.
    [48.75] * 5,  # Downward drift.
    [
        None,
        math.nan,
        51.0,
        51.0,
        None,
    ],  # Nulls count towards the subgroup size, even as the last reading.
    [53.0],  # An incomplete subgroup is only checked against the individual limits.
]
THICKNESSES = [value for subgroup in SUBGROUPS for value in subgroup]
EXPECTED_ALERTS = [
    (3, "Provisional", 52.0, 51.5, 48.5),
    (4, "Provisional", 48.0, 51.5, 48.5),
    (10, "Confirmed", 51.0, 50.6708, 49.3292),
    (20, "Confirmed", 48.75, 50.6708, 49.3292),
    (25, "Confirmed", 51.0, 50.6708, 49.3292),
    (26, "Provisional", 53.0, 51.5, 48.5),
]
DAY = 86_400


def make_inputs(spark, rows, limits):
    return prepare_readings(frame(spark, rows)), frame(spark, limits, schemas.LIMITS)


def collect_alerts(spark, rows, limits):
    return sorted(
        collect_tuples(
            detect(*make_inputs(spark, rows, limits)),
            "seq_no",
            "anomaly_type",
            *schemas.ALERT_NUMERIC_COLUMNS,
        )
    )


def test_detects_individual_and_subgroup_mean_breaches(spark, either_path):
    assert (
        collect_alerts(spark, make_readings(THICKNESSES), [make_limits_row()])
        == EXPECTED_ALERTS
    )


def test_detection_pools_machines_and_ignores_input_order(spark):
    rows = [
        row | {"machine_id": f"M{row['seq_no'] % 2}"}
        for row in reversed(make_readings(THICKNESSES))
    ]
    assert collect_alerts(spark, rows, [make_limits_row()]) == EXPECTED_ALERTS


def test_timestamp_ties_are_ordered_by_sequence_number(spark, either_path):
    rows = make_readings(THICKNESSES, time_text="2024-03-01 12:00:00")
    assert collect_alerts(spark, rows[::-1], [make_limits_row()]) == EXPECTED_ALERTS


def test_nan_limit_is_treated_as_null(spark):
    assert collect_alerts(
        spark, make_readings([10.0, 90.0]), [make_limits_row(lcl_i_d=math.nan)]
    ) == [(2, "Provisional", 90.0, 51.5, None)]


def test_readings_without_limits_restart_row_numbers_and_are_not_evaluated(spark):
    rows = [
        make_reading(1, 0, 999.0),
        make_reading(2, DAY / 2, 999.0),
        make_reading(3, 1, 999.0, product_id="p1"),
    ]
    points = chart_points(*make_inputs(spark, rows, [make_limits_row()]))
    assert sorted(collect_tuples(points, "seq_no", "row_num", "verdict")) == [
        (1, 1, "Provisional"),
        (2, 1, "Unjudged"),
        (3, 1, "Unjudged"),
    ]


def test_subgroup_size_is_configurable(spark):
    alerts = detect(
        *make_inputs(spark, make_readings([51.0] * 7), [make_limits_row()]),
        Chart(subgroup_size=3),
    )
    assert sorted(collect_tuples(alerts, "seq_no", "anomaly_type")) == [
        (3, "Confirmed"),
        (6, "Confirmed"),
    ]


def test_fallback_skips_incomplete_and_future_limits(spark):
    limits = [
        make_limits_row(),
        make_limits_row(date_key="2024-03-02", ucl_d=None),
        make_limits_row(date_key="2024-03-04"),
    ]
    rows = [make_reading(days, days * DAY, 60.0) for days in range(-1, 3)]
    alerts = detect_with_fallback(*make_inputs(spark, rows, limits))
    assert sorted(collect_tuples(alerts, "seq_no", "baseline_ref", "stale")) == [
        (0, "2024-03-01", False),
        (1, "2024-03-01", True),
        (2, "2024-03-01", True),
    ]


def test_detection_shuffles_once_prunes_columns_and_avoids_python_udfs(
    spark, small_dir, capsys
):
    detect(*readings_and_limits(spark, small_dir)).select(
        "seq_no", *schemas.ALERT_COLUMNS
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert len(re.findall(r"^\(\d+\) Sort", plan, re.MULTILINE)) == 1
    assert (
        "struct<seq_no:bigint,time_text:string,product_id:string,thickness:double>"
        in plan
    )
    assert "IsNotNull(product_id)" in plan
    assert "Python" not in plan


def test_daily_limits_aggregate_before_explode(spark, small_dir, capsys):
    daily_limits(readings_and_limits(spark, small_dir)[0]).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1
    assert plan.index("Generate explode(sequence") < plan.rindex("HashAggregate")


def test_backtest_checks_for_skew_without_rescanning_readings(
    spark, small_dir, monkeypatch
):
    scanned_files = []
    monkeypatch.setattr(
        series, "find_hot_groups", lambda df, *_: scanned_files.append(df.inputFiles())
    )
    backtest(readings_and_limits(spark, small_dir)[0])
    assert scanned_files == [[]]
