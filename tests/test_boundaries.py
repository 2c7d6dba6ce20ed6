"""Boundary-condition tests for the reports, using small tables with hand-computed results."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from sigmaloom.plans import alerts, detection, intake, learning, limits, production
from sigmaloom.plans.inputs import TABLES
from tests.support import (
    NOON,
    make_arrow_table,
    assert_same_rows,
    encode_record_data,
    make_envelope,
    make_limits_row,
    make_reading,
    make_readings,
    collect_tuples,
)

DAY = 86_400
TODAY = "2024-03-01"


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query over the given tables; `day_limits` defaults to `make_limits_row()`."""

    def run_query(query, *columns, **tables):
        for name, rows in {"day_limits": [make_limits_row()], **tables}.items():
            pq.write_table(
                make_arrow_table(rows, TABLES[name]), tmp_path / f"{name}.parquet"
            )
        return collect_tuples(query(spark, str(tmp_path)), *columns)

    return run_query


def archived(**fields):
    text = json.dumps(
        {"timestamp": str(NOON), "machine_id": "M1", "product_id": "P1", **fields}
    )
    return {"datehour": "2024/03/01/03", "line_text": text}


def test_alert_rates_count_only_evaluated_readings_and_limits_are_inclusive(run):
    rows = make_readings([51.5, 51.6, 51.0, None, 51.0]) + [
        make_reading(9, 0, 99.0, product_id="no limits")
    ]
    levels = [
        ("day_product", TODAY, "P1"),
        ("day", TODAY, "ALL"),
        ("product", "ALL", "P1"),
        ("all", "ALL", "ALL"),
    ]
    assert_same_rows(
        run(alerts.alert_rates_rollup, readings=rows),
        [(*level, 5, 1, 1, 0.4) for level in levels],
    )


def test_spike_is_masked_only_on_fifth_reading_with_subgroup_mean_within_limits(run):
    rows = make_readings(
        [50.0] * 4 + [52.0] + [50.0] * 4 + [54.0] + [52.0] + [49.0] * 3 + [51.5]
    )
    assert_same_rows(
        run(alerts.masked_spikes, "seq_no", "subgroup_mean", readings=rows), [(5, 50.4)]
    )


def test_escalation_matches_confirmations_up_to_ten_minutes_later(run):
    rows = [
        make_reading(n, second, 52.0)
        for n, second in enumerate([0, 1, 500, 601, 601, 601])
    ]
    actual = run(
        alerts.provisional_escalation,
        "seq_no",
        "confirmed_seq_no",
        "lead_seconds",
        readings=rows,
    )
    assert_same_rows(
        actual, [(0, None, None), (1, 4, 600), (2, 4, 101), (3, 4, 0), (5, None, None)]
    )


def test_top_alerting_machines_returns_ten_and_breaks_ties_by_name(run):
    rows = [
        make_reading(n, n, 60.0, machine_id=machine)
        for n, machine in enumerate([*"KJIHGFEDCBAz", "z", None])
    ]
    actual = run(
        alerts.top_alerting_machines, "place", "machine_id", "share", readings=rows
    )
    assert_same_rows(
        actual,
        [
            (1, "z", 2 / 13),
            *((rank, name, 1 / 13) for rank, name in enumerate("ABCDEFGHI", 2)),
        ],
    )


def test_parameter_sweep_includes_start_of_each_lookback_window(run):
    # The baseline has mean 50 and standard deviation 1, and is exactly 72 hours before the start of the day.
    rows = [make_reading(-n, -3.5 * DAY, 48.0 + n) for n in (1, 2, 3)] + make_readings(
        [53.0, 50.0, 52.0]
    )
    actual = {
        row[:3]: row[3:] for row in run(detection.chart_parameter_sweep, readings=rows)
    }
    assert (
        actual[24, 2, 3],
        actual[72, 2, 3],
        actual[72, 3, 3],
        actual[168, 2, 5],
    ) == (
        (0, 0, 0),
        (3, 1, 1),
        (3, 0, 0),
        (3, 1, 0),
    )


def test_run_rules_require_full_count_and_strict_breaches(run):
    series = {
        "two": [51.1, 51.1, 51.0, 51.1],
        "four": [49.4, 49.4, 49.5, 49.4, 49.4],
        "eight": [50.1] * 8 + [50.0],
        "trend": [49.7, 49.8, 49.9, 50.0, 50.1, 50.2, 50.2],
    }
    rows = [
        row
        for name, values in series.items()
        for row in make_readings(values, product_id=name)
    ]
    day_limits = [make_limits_row(product_id=name) for name in series]
    actual = run(
        detection.run_rule_violations,
        "rule_name",
        "seq_no",
        readings=rows,
        day_limits=day_limits,
    )
    assert_same_rows(
        actual,
        [
            ("two_of_three", 4),
            ("four_of_five", 5),
            ("eight_one_side", 8),
            ("six_trend", 6),
        ],
    )


def test_range_chart_limit_is_inclusive_and_subgroups_with_nulls_are_skipped(run):
    rows = [make_reading(-n, -3 * DAY + n, 50.0 + (n == 1)) for n in range(1, 6)]
    rows += make_readings([50.0] * 4 + [52.114, None] + [50.0] * 8 + [52.115])
    actual = run(
        detection.subgroup_range_chart,
        "date_key",
        "subgroup_no",
        "range_limit",
        "too_wide",
        readings=rows,
    )
    assert_same_rows(
        actual,
        [
            ("2024-02-27", 1, None, False),
            (TODAY, 1, 2.114, False),
            (TODAY, 3, 2.114, True),
        ],
    )


def test_drift_skips_unusable_days_and_is_scaled_by_previous_std_dev(run):
    days = [
        ("01", 50.0, 0.5),
        ("02", 99.0, 0.0),
        ("03", 51.0, 1.0),
        ("04", 50.5, 2.0),
        ("32", 1.0, 1.0),
    ]
    rows = [
        make_limits_row(date_key=f"2024-03-{day}", mean=mean, std_dev=std_dev)
        for day, mean, std_dev in days
    ]
    assert_same_rows(
        run(limits.limit_drift, day_limits=rows),
        [
            ("P1", "2024-03-03", TODAY, 2, 2.0, 2.0, 2.0),
            ("P1", "2024-03-04", "2024-03-03", 1, -0.5, 2.0, 1.0),
        ],
    )


def test_coverage_gaps_report_reason_and_last_usable_day(run):
    rows = [make_reading(day, day * DAY, None) for day in range(-1, 3)]
    invalid = [
        make_limits_row(date_key="2024-03-02", ucl_d=float("nan")),
        make_limits_row(date_key="2024-03-03", lcl_i_d=51.5),
    ]
    tables = {"readings": rows, "day_limits": [make_limits_row(), *invalid]}
    actual = run(limits.limits_coverage_gaps, "reason", "last_usable_day", **tables)
    assert_same_rows(
        actual, [("missing", None), ("incomplete", TODAY), ("collapsed", TODAY)]
    )


def test_reading_at_watermark_is_not_late_and_clock_skew_increases_loss(run):
    arrival = NOON + timedelta(hours=-9, seconds=100)
    rows = [
        make_reading(n, second, 50.0, arrived_utc=arrival)
        for n, second in enumerate([100, 95, 94, 400, 100])
    ]
    actual = run(
        intake.watermark_loss,
        "delay_seconds",
        "late_count",
        "guarded_late_count",
        readings=rows,
    )
    assert_same_rows(
        actual, [(0, 3, 2), (5, 2, 1), (30, 1, 0), (300, 0, 0), (3600, 0, 0)]
    )


def test_stuck_gauge_requires_eight_equal_values_ignoring_nulls(run):
    rows = make_readings([50.0] * 7 + [51.0] * 4 + [None] + [51.0] * 4)
    assert run(
        intake.stuck_gauge_runs, "first_seq_no", "reading_count", readings=rows
    ) == [(8, 8)]


def test_latency_uses_first_delivery_and_sixty_seconds_is_not_slow(run):
    alert_a, alert_b = (
        encode_record_data(
            {"AnomalyType": "Confirmed", "TargetTime": str(NOON), "ProductId": name}
        )
        for name in "ab"
    )
    rows = [
        make_envelope(1, 60, alert_a),
        make_envelope(2, 61, alert_b, alert_a),
        make_envelope(3, 999, alert_b),
    ]
    assert run(intake.notification_latency, alert_envelopes=rows) == [
        (TODAY, "Confirmed", 2, 2, 60.5, 61.0, 1)
    ]


def test_reconciliation_matches_duplicate_lines_one_to_one(run):
    text = "timestamp,machine_id,product_id,thickness\n" + "".join(
        f"{NOON},M1,P1,{v}\n" for v in (5, 5, 5, "NA")
    )
    lines = [archived(thickness="5.0"), archived(), archived()]
    actual = run(
        intake.reconcile_files_with_archive,
        gauge_files=[{"csv_text": text}],
        archive_lines=lines,
    )
    assert actual == [(TODAY, "M1", 2, 2, 1)]


def test_capability_uses_nearest_spec_limit_and_spec_limits_are_inclusive(run):
    specs = [
        {"product_id": "P1", "lower_spec": 49.0, "upper_spec": 55.0},
        {"product_id": "P2", "upper_spec": 47.0},
    ]
    rows = make_readings([49.0, 50.0, 51.0]) + make_readings(
        [49.0, 50.0, 51.0], product_id="P2"
    )
    actual = run(
        production.process_capability,
        "out_of_spec_count",
        "pp",
        "ppk",
        readings=rows,
        product_specs=specs,
    )
    assert_same_rows(actual, [(0, 1.0, 1 / 3), (3, None, -1.0)])


def test_cross_web_profile_compares_each_lane_with_overall_median(run):
    lanes = [
        (100, 40.0),
        (100, 44.0),
        (100, 0.0),
        (200, 56.0),
        (200, 100.0),
        (None, 1.0),
    ]
    rows = [
        make_reading(n, n, value, td_position=lane)
        for n, (lane, value) in enumerate(lanes)
    ]
    actual = run(
        production.cross_web_profile,
        "td_position",
        "median_thickness",
        "profile_percent",
        readings=rows,
    )
    assert_same_rows(actual, [(100, 42.0, 84.0), (200, 78.0, 156.0)])


def test_variance_decomposition_is_shift_invariant_and_requires_two_machines(run):
    rows = make_readings([1e4 + 1, 1e4 + 3]) + make_readings(
        [1e4 + 5, 1e4 + 7], machine_id="M2"
    )
    actual = run(
        production.machine_variance_split,
        readings=rows + make_readings([1.0, 2.0], product_id="one machine"),
    )
    assert_same_rows(actual, [("P1", 2, 4, 16.0, 4.0, 8.0)])


def test_joint_outliers_require_thirty_baseline_readings(run):
    # Uncorrelated, with means 50 and 60 and variances 28/29.
    points = [(50.0 + a, 60.0 + b) for a in (-1, 1) for b in (-1, 1)] * 7 + [
        (50.0, 60.0)
    ] * 2
    rows = [
        make_reading(n, second, thickness, line_speed=speed, product_id=product)
        for product, baseline in (("P1", points), ("thin", points[:29]))
        for second, values in ((-DAY, baseline), (0, [(52.3, 62.3), (52.4, 62.4)]))
        for n, (thickness, speed) in enumerate(values)
    ]
    actual = run(
        learning.joint_outliers, "product_id", "thickness", "t_squared", readings=rows
    )
    assert_same_rows(actual, [("P1", 52.4, 2 * 2.4**2 * 29 / 28)])


def make_readings_by_length(*values):
    return [
        make_reading(n, n, thickness, md_length=float(metres))
        for n, (metres, thickness) in enumerate(values)
    ]


def test_out_of_limit_stretch_ends_at_limit_side_change_or_new_roll(run):
    rows = make_readings_by_length(
        (1, 52.0), (2, None), (3, 53.0), (4, 51.5), (5, 52.0), (6, 48.0), (0, 48.0)
    )
    actual = run(
        production.out_of_limit_stretches, "side", "from_m", "to_m", readings=rows
    )
    assert_same_rows(
        actual,
        [
            ("above", 1.0, 3.0),
            ("above", 5.0, 5.0),
            ("below", 6.0, 6.0),
            ("below", 0.0, 0.0),
        ],
    )


def test_roll_continues_at_equal_length_and_ends_on_product_change(run):
    rows = make_readings_by_length((5, 49.0), (5, 51.0), (9, None), (2, None)) + [
        make_reading(9, 9, 20.0, product_id="P2")
    ]
    actual = run(
        production.roll_summaries,
        "roll_no",
        "length_m",
        "reading_count",
        "mean_thickness",
        readings=rows,
    )
    assert_same_rows(actual, [(1, 4.0, 3, 50.0), (2, 0.0, 1, None), (3, 0.0, 1, 20.0)])


def test_registering_views_again_replaces_them(run):
    alert = make_envelope(
        1,
        0,
        encode_record_data({"TargetTime": str(NOON), "ProductId": "7"}),
        "not base64",
    )
    tables = {
        "archive_lines": [archived(product_id=7), archived(timestamp="noon")],
        "alert_envelopes": [alert],
    }
    for count in (1, 2):
        actual = run(
            intake.sql_views_daily_overview,
            readings=make_readings([None] * count),
            **tables,
        )
        assert_same_rows(
            actual, [(TODAY, "7", 1, 0, 0, 1), (TODAY, "P1", 0, count, 1, 0)]
        )
