import math
from dataclasses import replace
from datetime import datetime

import pytest

from sigmaloom import (
    Chart,
    control_limits,
    daily_limits,
    prepare_readings,
    process_stats,
)
from sigmaloom.operators.limits import hourly_limits
from sigmaloom.operators.prepare import filter_lookback_window
from sigmaloom.plans.inputs import product_readings
from sigmaloom.schemas import LIMIT_NUMERIC_COLUMNS
from tests.support import (
    assert_same_rows,
    frame,
    make_reading,
    make_readings,
    override_spark_conf,
    collect_tuples,
)

AS_OF = datetime(2026, 2, 17)
BASELINE = [
    ("2026-02-13 23:59:59", "P1", 999.0),
    ("2026-02-14 00:00:00", "P1", 49.5),
    ("2026-02-15 12:00:00", "P1", 50.0),
    ("2026-02-16 23:59:59", "P1", 50.5),
    ("2026-02-17 00:00:00", "P1", 999.0),
    ("not-a-time", "P1", 999.0),
    ("2026-02-16 08:00:00", "ONE", 42.0),
    ("2026-02-16 08:00:00", "FLAT", 7.0),
    ("2026-02-16 08:00:01", "FLAT", 7.0),
    ("2026-02-16 08:00:00", "GAP", 10.0),
    ("2026-02-16 08:00:01", "GAP", math.nan),
    ("2026-02-16 08:00:02", "GAP", 12.0),
    ("2026-02-16 08:00:00", "VOID", None),
    ("2026-02-16 08:00:00", None, 5.0),
]


@pytest.fixture
def baseline(spark):
    rows = [
        make_reading(n, 0, value, time_text=time, product_id=product)
        for n, (time, product, value) in enumerate(BASELINE)
    ]
    return prepare_readings(frame(spark, rows), require=())


def test_limits_use_72_hour_lookback_window(baseline):
    assert sorted(collect_tuples(control_limits(baseline, AS_OF))) == [
        ("FLAT", "2026-02-17", 7.0, 0.0, 7.0, 7.0, 7.0, 7.0),
        ("GAP", "2026-02-17", 11.0, 1.4142, 15.2426, 6.7574, 12.8974, 9.1026),
        ("ONE", "2026-02-17", 42.0, 0.0, 42.0, 42.0, 42.0, 42.0),
        ("P1", "2026-02-17", 50.0, 0.5, 51.5, 48.5, 50.6708, 49.3292),
    ]


def test_process_stats_preserves_null_groups_and_null_stddev(baseline):
    assert_same_rows(
        collect_tuples(process_stats(filter_lookback_window(baseline, AS_OF))),
        [
            ("P1", 50.0, 0.5, 3, 3),
            ("ONE", 42.0, None, 1, 1),
            ("FLAT", 7.0, 0.0, 2, 2),
            ("GAP", 11.0, math.sqrt(2), 3, 2),
            ("VOID", None, None, 1, 0),
            (None, 5.0, None, 1, 1),
        ],
    )


def test_sigma_floor_applies_only_to_zero_stddev(spark):
    rows = make_readings([1.0, 1.1, 1.2], product_id="narrow") + make_readings(
        [1.1, 1.1, 1.1], product_id="flat"
    )
    limits = control_limits(
        prepare_readings(frame(spark, rows)),
        datetime(2024, 3, 2),
        Chart(sigma_floor=1.0),
    )
    assert dict(collect_tuples(limits, "product_id", "ucl_i_d")) == {
        "narrow": 1.4,
        "flat": 4.1,
    }


@pytest.mark.parametrize("lookback_hours", [6, 30, 72])
def test_daily_and_hourly_limits_match_midnight_run(spark, small_dir, lookback_hours):
    chart = replace(Chart(), lookback_hours=lookback_hours)
    readings = product_readings(spark, small_dir)
    nightly = control_limits(readings, datetime(2024, 3, 1), chart)
    assert not nightly.isEmpty()
    assert_same_rows(
        collect_tuples(daily_limits(readings, chart).where("date_key = '2024-03-01'")),
        collect_tuples(nightly),
    )
    hourly = hourly_limits(readings, chart).where(
        "as_of = TIMESTAMP_NTZ '2024-03-01 00:00:00'"
    )
    assert_same_rows(
        collect_tuples(hourly, "product_id", *LIMIT_NUMERIC_COLUMNS),
        collect_tuples(nightly.drop("date_key")),
    )


def test_limits_are_nested_around_the_mean(spark, small_dir):
    for row in daily_limits(product_readings(spark, small_dir)).collect():
        assert row.lcl_i_d <= row.lcl_d <= row.mean <= row.ucl_d <= row.ucl_i_d


def test_chart_rejects_invalid_subgroup_size():
    with pytest.raises(ValueError, match="subgroup_size"):
        Chart(subgroup_size=0)


def test_both_lookback_bounds_are_pushed_down_to_file_scan(spark, small_dir, capsys):
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        control_limits(product_readings(spark, small_dir), AS_OF).explain("formatted")
    (pushed_filters,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    assert (
        "GreaterThanOrEqual(time_text,2026-02-14 00:00:00), LessThanOrEqual(time_text,2026-02-17 00:00:00)"
        in pushed_filters
    )
