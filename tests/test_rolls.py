"""Tests for film roll reports, using inputs small enough to verify by hand."""

import numpy as np

from sigmaloom import prepare_readings, schemas
from sigmaloom.analysis.repairs import with_repaired_timestamps
from sigmaloom.analysis.rolls import (
    summarise_changeovers,
    compute_film_yield,
    decompose_variance_by_direction,
)
from sigmaloom.analysis.waves import detect_trace_waves, match_rollers
from sigmaloom.plans import production
from sigmaloom.plans.inputs import table
from tests.support import assert_same_rows, frame, make_reading, collect_tuples

SPECS = [
    {"product_id": "P1", "nominal": 50.0, "lower_spec": 48.0, "upper_spec": 52.0},
    {"product_id": "P2", "nominal": None, "lower_spec": None, "upper_spec": 20.0},
    {"product_id": "swapped", "nominal": 50.0, "lower_spec": 52.0, "upper_spec": 48.0},
]


def test_variance_is_decomposed_by_direction(spark):
    def make_roll(machine_id, thickness_fn):
        return [
            make_reading(
                n, n, thickness_fn(n), machine_id=machine_id, td_position=100 * (n % 2)
            )
            for n in range(20)
        ]

    rows = [
        *make_roll("wedge", lambda n: 50.0 + 2 * (n % 2)),
        *make_roll("surge", lambda n: 50.0 + 2 * (n // 10)),
        *make_roll("flat", lambda n: 50.1 if n else float("nan")),
    ]
    components = decompose_variance_by_direction(prepare_readings(frame(spark, rows)))
    assert_same_rows(
        collect_tuples(
            components, "machine_id", "value_count", "across_ss", "along_ss", "noise_ss"
        ),
        [
            ("wedge", 20, 20.0, 0.0, 0.0),
            ("surge", 20, 0.0, 20.0, 0.0),
            ("flat", 19, 0.0, 0.0, 0.0),
        ],
    )


def compute_changeovers(spark, rows):
    readings = prepare_readings(with_repaired_timestamps(frame(spark, rows)))
    return summarise_changeovers(
        readings, frame(spark, SPECS, schemas.PRODUCT_SPECS), steady_readings=3
    )


def test_clock_reset_does_not_inflate_idle_time_and_single_reading_run_is_flagged(
    spark,
):
    rows = [make_reading(n, n, 50.0) for n in range(3)] + [
        make_reading(n, 60 + n, 19.0, product_id="P2") for n in range(3, 6)
    ]
    rows[4]["time_text"] = "2000-01-01 00:00:04"
    result = compute_changeovers(spark, [*rows, make_reading(6, 70, 50.0)])
    actual = collect_tuples(
        result, "product_id", "idle_seconds", "reading_count", "retimed_count", "stray"
    )
    assert sorted(actual) == [("P1", 5.0, 1, 0, True), ("P2", 61.0, 3, 1, False)]


def test_changeover_settles_only_after_consecutive_in_spec_readings_of_new_product(
    spark,
):
    rows = [make_reading(n, n, 50.0) for n in range(4)]
    rows += [
        make_reading(n, 100 + n, value, product_id="P2")
        for n, value in enumerate([19, 25, 19, None, 20, 19], 10)
    ]
    rows += [
        make_reading(n, 200 + n, 50.0, product_id="swapped") for n in range(20, 24)
    ]
    result = compute_changeovers(spark, rows)
    assert_same_rows(
        collect_tuples(
            result,
            "from_product",
            "product_id",
            "idle_seconds",
            "settle_readings",
            "settle_seconds",
        ),
        [("P1", "P2", 107.0, 5, 5.0), ("P2", "swapped", 105.0, None, None)],
    )


def test_yield_is_weighted_by_length_not_reading_count(spark):
    measurements = [
        (0, 50.0),
        (10, 51.0),
        (10, 51.0),
        (20, None),
        (40, 60.0),
        (0, 50.0),
        (10, 50.0),
    ]
    rows = [
        make_reading(n, n, thickness, md_length=float(metres))
        for n, (metres, thickness) in enumerate(measurements)
    ]
    rows += [make_reading(n, n, 50.0, product_id="unlisted") for n in (50, 51)]
    result = compute_film_yield(
        prepare_readings(frame(spark, rows)), frame(spark, SPECS, schemas.PRODUCT_SPECS)
    )
    assert_same_rows(
        collect_tuples(result),
        [
            ("2024-03-01", "P1", "M1", 50.0, 20.0, 0.4, 1.0),
            ("2024-03-01", "unlisted", "M1", 1.0, None, None, None),
        ],
    )


def test_wave_matches_rollers_within_one_cycle_tolerance(spark):
    indices = np.arange(200)
    signal = (
        50 + indices / 100 + 0.3 * np.cos(2 * np.pi * 20 * (indices + 0.5) / 200)
    ).tolist()
    cases = [
        ("M1", 0.05, signal),
        (None, 0.05, signal),
        ("M1", 0.0, signal),
        ("M1", 0.05, None),
    ]
    cases += [("M1", 0.05, [50.0] * 200), ("M1", 0.05, signal[:31] + [None] * 169)]
    traces = [
        dict(zip(("trace_id", "machine_id", "step_m", "thickness"), (n, *case)))
        for n, case in enumerate(cases)
    ]
    circumferences = {"exact": 0.5, "edge": 10 / 21, "beyond": 10 / 21.01, "flat": 0.0}
    rollers = [
        {"machine_id": "M1", "roller": name, "circumference_m": metres}
        for name, metres in circumferences.items()
    ]
    waves = detect_trace_waves(frame(spark, traces, schemas.ROLL_TRACES))
    matched = match_rollers(waves, frame(spark, rollers, schemas.MACHINE_ROLLERS))
    expected = [
        (trace_id, roller, 20, 0.5, 0.3)
        for trace_id, roller in [(0, "exact"), (0, "edge"), (1, None)]
    ]
    assert_same_rows(
        collect_tuples(
            matched, "trace_id", "roller", "cycles", "wavelength_m", "amplitude"
        ),
        expected,
    )


def test_waves_match_naive_dft(spark, small_dir):
    # The naive DFT takes quadratic time, so exclude the few very long traces.
    expected = []
    traces = table(spark, small_dir, "roll_traces").where(
        "array_size(thickness) BETWEEN 1 AND 2000"
    )
    for trace in traces.where("step_m > 0").collect():
        values = np.array(trace.thickness, float)
        indices, size = np.flatnonzero(np.isfinite(values)), len(values)
        if len(indices) >= 32:
            residuals = values[indices] - np.polyval(
                np.polyfit(indices, values[indices], 1), indices
            )
            power = [
                abs(residuals @ np.exp(-2j * np.pi * indices * k / size)) ** 2
                for k in range(size // 2 + 1)
            ]
            noise_threshold = (
                residuals @ residuals * np.log(size / 0.0054)
                if residuals @ residuals >= 1e-9
                else np.inf
            )
            peaks = [
                k
                for k in range(5, size // 2)
                if power[k] > max(power[k - 1], power[k + 1], noise_threshold)
            ]
            expected += [
                (trace.trace_id, k, float(2 * power[k] ** 0.5 / len(indices)))
                for k in peaks
            ]
    waves = production.roll_periodicity(spark, small_dir).join(
        traces, "trace_id", "left_semi"
    )
    actual = set(collect_tuples(waves, "trace_id", "cycles", "amplitude"))
    assert expected
    assert_same_rows(actual, expected)
