"""Test sketches, sampling and bootstrap estimates against exact results and their statistical guarantees."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from sigmaloom import daily_limits, prepare_readings
from sigmaloom.analysis.bootstrap import bootstrap_limits
from sigmaloom.analysis.coverage import (
    estimate_activity_between,
    sample_subgroups_for_audit,
    estimate_baseline_activity,
    summarise_daily_activity,
)
from sigmaloom.plans import common_sql as sql
from sigmaloom.plans import intake, limits, production
from sigmaloom.plans.inputs import product_readings
from sigmaloom.schemas import LIMIT_NUMERIC_COLUMNS
from tests.support import (
    assert_same_rows,
    frame,
    make_readings,
    run_sql,
    collect_tuples,
)


@pytest.fixture(scope="module")
def baselines(large_dir):
    query = f"SELECT product_id, date_key, list(thickness) FROM {sql.baseline_rows(sql.PRODUCT_VALUES)} GROUP BY 1, 2"
    return {
        (product, day): sorted(values)
        for product, day, values in run_sql(query, large_dir)[1]
    }


def is_near_rank(value, sorted_values, quantile, relative_error):
    """Return whether `value` occurs in `sorted_values` within `relative_error` * n + 1 ranks of the quantile."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = relative_error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_percentile_limits_are_within_rank_tolerance(spark, large_dir, baselines):
    rows = limits.percentile_limits(spark, large_dir).collect()
    assert len(rows) == len(baselines)
    for row in rows:
        values = baselines[row.product_id, row.date_key]
        assert row.value_count == len(values)
        for estimate, quantile in (
            (row.lower_limit, 0.00135),
            (row.centre, 0.5),
            (row.upper_limit, 0.99865),
        ):
            assert is_near_rank(estimate, values, quantile, 0.0005)


def test_robust_limits_use_median_and_mad(spark, large_dir, baselines):
    rows = limits.robust_limits(spark, large_dir).collect()
    assert len(rows) == len(baselines)
    for row in rows:
        values, centre = baselines[row.product_id, row.date_key], row.centre
        assert row.value_count == len(values)
        assert is_near_rank(centre, values, 0.5, 0.001)
        assert is_near_rank(
            row.mad, sorted(abs(value - centre) for value in values), 0.5, 0.001
        )
        margin = 3 * (1.4826 * row.mad or 1e-6)
        assert row.ucl_i_d == pytest.approx(centre + margin, abs=1e-9)
        assert row.lcl_d == pytest.approx(centre - margin / math.sqrt(5), abs=1e-9)


def test_delay_percentiles_are_within_rank_tolerance(spark, skewed_dir):
    delay_sql = sql.seconds_between("event_time", sql.PLANT_ARRIVAL)
    query = f"SELECT machine_id, list({delay_sql}) FROM {sql.TIMED_READINGS} WHERE machine_id IS NOT NULL GROUP BY 1"
    exact = {
        machine: sorted(delays) for machine, delays in run_sql(query, skewed_dir)[1]
    }
    rows = intake.arrival_delay_percentiles(spark, skewed_dir).collect()
    assert len(rows) == len(exact)
    for machine, *stats, p50, p95, p99 in rows:
        delays = exact[machine]
        assert stats == [
            len(delays),
            delays[0],
            delays[-1],
            sum(delay > 5 for delay in delays),
        ]
        assert all(
            is_near_rank(value, delays, q, 0.001)
            for value, q in ((p50, 0.5), (p95, 0.95), (p99, 0.99))
        )


def test_distinct_activity_approximates_exact_counts(spark, large_dir):
    query = f"""
        SELECT date_key, count(*), count(DISTINCT product_id), count(DISTINCT machine_id),
               count(DISTINCT (machine_id, event_time))
        FROM {sql.baseline_rows(sql.PRODUCT_READINGS)} WHERE machine_id IS NOT NULL GROUP BY 1"""
    exact = sorted(run_sql(query, large_dir)[1])
    estimated = sorted(collect_tuples(production.distinct_activity(spark, large_dir)))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert [row[4] for row in estimated] == pytest.approx(
        [row[4] for row in exact], rel=0.03
    )


def test_duplicate_rows_do_not_change_distinct_estimates(spark, large_dir):
    readings = product_readings(spark, large_dir)
    original = estimate_baseline_activity(summarise_daily_activity(readings))
    duplicated = estimate_baseline_activity(
        summarise_daily_activity(readings.union(readings).repartition(5))
    )
    assert_same_rows(
        collect_tuples(duplicated.drop("reading_count")),
        collect_tuples(original.drop("reading_count")),
    )


def test_daily_summaries_merge_over_any_date_range(spark):
    rows = make_readings([1.0] * 3, product_id="") + make_readings(
        [1.0] * 2, time_text="2024-03-09 00:00:00"
    )
    summaries = summarise_daily_activity(
        prepare_readings(frame(spark, rows + make_readings([1.0], machine_id=None)))
    )
    assert collect_tuples(
        estimate_activity_between(summaries, date(2024, 3, 1), date(2024, 3, 9))
    ) == [(5, 2, 1, 4)]


def test_audit_samples_complete_subgroups_uniformly_and_deterministically(
    spark, large_dir
):
    query = f"""
        SELECT date_key, product_id, count(*) OVER (PARTITION BY date_key, product_id), row_num // 5, seq_no, moving_avg
        FROM {sql.chart_series(sql.PRODUCT_READINGS)} WHERE row_num % 5 = 0"""
    subgroups = {row[4]: row for row in run_sql(query, large_dir)[1]}
    sample = sorted(production.subgroup_audit_sample(spark, large_dir).collect())

    assert_same_rows(
        [row[:2] + row[3:] for row in sample],
        [subgroups[row.closing_seq_no] for row in sample],
    )
    assert [row[:3] for row in sample] == sorted(
        (*row[:2], row[3]) for row in subgroups.values() if row[3] <= 3
    )
    sampled_keys = [(*row[:2], row.subgroup_no) for row in sample]
    assert sampled_keys == sorted(set(sampled_keys))
    relative_positions = [
        (row.subgroup_no - 0.5) / row.subgroup_count for row in sample
    ]
    assert abs(statistics.fmean(relative_positions) - 0.5) < 1.5 / math.sqrt(
        len(relative_positions)
    )

    repartitioned_sample = sample_subgroups_for_audit(
        product_readings(spark, large_dir).repartition(3)
    )
    assert (
        sorted(
            collect_tuples(
                repartitioned_sample, "date_key", "product_id", "subgroup_no"
            )
        )
        == sampled_keys
    )


def test_bootstrap_point_estimates_match_daily_limits(spark, skewed_dir):
    intervals = limits.limit_confidence_intervals(spark, skewed_dir).collect()
    expected = {
        row[:2]: row
        for row in daily_limits(product_readings(spark, skewed_dir)).collect()
    }
    assert len(intervals) == len(expected)
    for row in intervals:
        for name in LIMIT_NUMERIC_COLUMNS:
            assert row[name] == pytest.approx(expected[row[:2]][name], abs=1.01e-4)
            assert row.too_thin or row[f"{name}_low"] <= row[f"{name}_high"]
        assert row.too_thin == (row.subgroup_count == 1)


def test_single_subgroup_has_no_confidence_interval(spark):
    rows = make_readings([49.0, 50.0, 51.0]) + make_readings(
        [49.0] * 5 + [51.0] * 5, product_id="two"
    )
    intervals = bootstrap_limits(prepare_readings(frame(spark, rows))).where(
        "date_key = '2024-03-02'"
    )
    actual = collect_tuples(
        intervals, "product_id", "too_thin", "mean", "mean_low", "mean_high"
    )
    assert sorted(actual) == [
        ("P1", True, 50.0, None, None),
        ("two", False, 50.0, 49.0, 51.0),
    ]


def test_bootstrap_intervals_cover_true_value_and_widen_with_autocorrelation(spark):
    rng, rows = random.Random(4), []
    for trial in range(100):
        independent = [rng.gauss(50, 1) for _ in range(300)]
        rows += make_readings([*independent, None], product_id=f"independent-{trial}")
        rows += make_readings(
            [value for value in independent[:60] for _ in range(5)],
            product_id=f"repeating-{trial}",
        )
    intervals = (
        bootstrap_limits(prepare_readings(frame(spark, rows)))
        .where("date_key = '2024-03-02'")
        .collect()
    )

    for scenario, effective_size in (("independent", 300), ("repeating", 60)):
        scenario_rows = [
            row for row in intervals if row.product_id.startswith(scenario)
        ]
        width = statistics.fmean(row.mean_high - row.mean_low for row in scenario_rows)
        assert width == pytest.approx(2 * 1.96 / math.sqrt(effective_size), rel=0.1)
        assert (
            sum(row.ucl_i_d_low <= 53 <= row.ucl_i_d_high for row in scenario_rows)
            >= 85
        )
