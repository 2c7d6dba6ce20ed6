"""Check charts and fits that cannot be expressed in SQL against Python reference implementations."""

import math
import random
import statistics
from collections import defaultdict

import pytest

from sigmaloom import detect, prepare_readings, schemas
from sigmaloom.analysis import cuts
from sigmaloom.analysis.alerts import assign_incidents
from sigmaloom.analysis.charts import compute_ewma
from sigmaloom.analysis.cusum import detect_cusum_signals
from sigmaloom.analysis.production import fit_machine_gains
from sigmaloom.analysis.segments import find_steady_segments
from sigmaloom.analysis.trimming import compute_trimmed_limits
from sigmaloom.operators.series import Series
from sigmaloom.plans.inputs import readings_and_limits
from tests.support import (
    SPLIT_SETTINGS,
    assert_same_rows,
    frame,
    make_limits_row,
    make_reading,
    make_readings,
    override_spark_conf,
    collect_tuples,
)

UNUSABLE_READINGS = [
    make_reading(-1, 3, None),
    make_reading(-2, 4, math.inf),
    make_reading(-3, 5, 99.0, time_text="noon"),
    make_reading(-4, 6, 99.0, product_id=None),
]


def make_noisy_values(*levels, seed=1):
    """Generate `count` Gaussian samples around `level` for each (level, count) pair, in order."""
    rng = random.Random(seed)
    return [
        round(rng.gauss(level, 0.5), 2) for level, count in levels for _ in range(count)
    ]


def make_series_with_baseline(spark, values):
    """Return readings and limits (mean 50, std dev 0.5) for `values`, plus rows and series that must be ignored."""
    rows = (
        make_readings(values)
        + UNUSABLE_READINGS
        + make_readings([70.0] * 3, product_id="flat")
    )
    limits = [make_limits_row(), make_limits_row(product_id="flat", std_dev=0.0)]
    return prepare_readings(frame(spark, rows[::-1])), frame(
        spark, limits, schemas.LIMITS
    )


@pytest.mark.parametrize("weight", [0.2, 0.999])
def test_ewma_matches_recurrence(spark, either_path, weight):
    values = [*make_noisy_values((50, 1020)), 1e6, *make_noisy_values((51, 1300))]
    expected, ewma = [], 50.0
    for point_no, value in enumerate(values, start=1):
        ewma = weight * value + (1 - weight) * ewma
        expected.append((point_no, ewma))
    assert_same_rows(
        collect_tuples(
            compute_ewma(*make_series_with_baseline(spark, values), weight),
            "point_no",
            "ewma",
        ),
        expected,
    )


def reference_cusum(values):
    signals = []
    sums = {"high": 0.0, "low": 0.0}
    last_reset = {"high": 0, "low": 0}
    for seq_no, value in enumerate(values, start=1):
        for side, sign in (("high", 1), ("low", -1)):
            sums[side] = max(0.0, sums[side] + sign * (value - 50) / 0.5 - 0.5)
            if sums[side] < 1e-9:
                last_reset[side] = seq_no
        if sums[side := max(sums, key=sums.get)] > 5 + 1e-9:
            signals.append((seq_no, side, sums[side], seq_no - last_reset[side]))
            sums, last_reset = dict.fromkeys(sums, 0.0), dict.fromkeys(sums, seq_no)
    return signals


@pytest.mark.parametrize(
    "values",
    [
        make_noisy_values((50, 200), (50.4, 200), (49.3, 200)),
        [50.9] * 130,
        [50.27] * 200,
    ],
    ids=["shifts", "stuck off centre", "slow climb"],
)
def test_cusum_matches_reference(spark, either_path, values):
    signals = collect_tuples(
        detect_cusum_signals(*make_series_with_baseline(spark, values)),
        "seq_no",
        "side",
        "cusum",
        "run_length",
    )
    assert signals
    assert_same_rows(signals, reference_cusum(values))


def test_cusum_processes_many_blocks_of_periodic_readings_in_two_passes(
    spark, splitting, monkeypatch
):
    values = [
        *make_noisy_values((50, 150)),
        *[50.9] * 3000,
        *[49.6, 49.5, 50.0] * 1000,
        *make_noisy_values((50, 150)),
    ]
    passes = []
    original_blocks = Series.blocks
    monkeypatch.setattr(
        Series,
        "blocks",
        lambda series: passes.append(series) or original_blocks(series),
    )
    signals = collect_tuples(
        detect_cusum_signals(*make_series_with_baseline(spark, values)),
        "seq_no",
        "side",
        "cusum",
        "run_length",
    )
    assert_same_rows(signals, reference_cusum(values))
    assert passes[0].hot.block_count == 32 and len(passes) == 2


def reference_segments(values, first=1):
    size = len(values)
    scores = {
        split: abs(statistics.fmean(values[:split]) - statistics.fmean(values[split:]))
        * math.sqrt(split * (size - split) / size)
        for split in range(5, size - 4)
    }
    best_score = max(scores.values(), default=0) / 0.5
    if best_score <= 4 + 1e-9:
        return [(first, size, statistics.fmean(values))]
    split = min(
        split for split, score in scores.items() if score / 0.5 >= best_score - 1e-9
    )
    return reference_segments(values[:split], first) + reference_segments(
        values[split:], first + split
    )


@pytest.mark.parametrize(
    "values",
    [
        make_noisy_values((50, 150), (53, 8), (48, 7), (50, 100), (51, 60)),
        [50.0] * 20 + [53.0] * 3 + [50.0] * 20,
        [1.0] * 4,
    ],
    ids=["shifts", "tied cuts", "too short"],
)
def test_segments_match_reference(spark, either_path, values):
    segments = find_steady_segments(*make_series_with_baseline(spark, values))
    expected = [
        (segment_no, *segment)
        for segment_no, segment in enumerate(reference_segments(values), start=1)
    ]
    assert_same_rows(
        collect_tuples(
            segments, "segment_no", "first_seq_no", "value_count", "mean_thickness"
        ),
        expected,
    )


@pytest.mark.parametrize("scatter", [False, True])
def test_hot_series_with_many_alternating_levels_is_segmented_in_few_passes(
    spark, monkeypatch, scatter
):
    levels = [(50 + 3 * (i % 2), 20) for i in range(100)]
    values = (
        make_noisy_values(*levels)
        if scatter
        else [float(level) for level, count in levels for _ in range(count)]
    )
    expected = collect_tuples(
        find_steady_segments(*make_series_with_baseline(spark, values))
    )
    passes = []
    original_fn = cuts._challengers
    monkeypatch.setattr(
        cuts, "_challengers", lambda *args: passes.append(1) or original_fn(*args)
    )
    with override_spark_conf(spark, SPLIT_SETTINGS):
        assert_same_rows(
            collect_tuples(
                find_steady_segments(*make_series_with_baseline(spark, values))
            ),
            expected,
        )
    assert len(expected) >= 100 and 1 <= len(passes) <= 5


def test_segmentation_finds_change_points_without_initial_candidates(
    spark, splitting, monkeypatch
):
    monkeypatch.setattr(cuts, "_FIRST_GUESSES", 0)
    values = make_noisy_values((50, 517), (50.4, 433), (49.8, 650))
    segments = find_steady_segments(*make_series_with_baseline(spark, values))
    assert_same_rows(
        collect_tuples(segments, "first_seq_no", "value_count", "mean_thickness"),
        reference_segments(values),
    )


def reference_trim(values, max_trims):
    retained, rounds = values, 0
    while rounds < max_trims and len(retained) > 1:
        mean, sigma = statistics.fmean(retained), statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * sigma + 1e-9]
        if inliers == retained:
            break
        retained, rounds = inliers, rounds + 1
    sigma = statistics.stdev(retained) if len(retained) > 1 else 0.0
    return (
        round(statistics.fmean(retained), 4),
        round(sigma, 4),
        rounds,
        len(values) - len(retained),
        len(retained),
    )


@pytest.mark.parametrize("max_trims", [2, 20])
def test_trimming_matches_reference(spark, either_path, max_trims):
    baselines = {
        "P1": [*make_noisy_values((50, 300)), 0.0, 58.0, 999.99, 1e5],
        "lone": [4.0],
        "flat": [0.1] * 7,
    }
    rows = [
        row
        for product, values in baselines.items()
        for row in make_readings(values, product_id=product)
    ]
    limits = compute_trimmed_limits(
        prepare_readings(frame(spark, rows + UNUSABLE_READINGS)), max_trims
    )
    trimmed = {
        product: reference_trim(values, max_trims)
        for product, values in baselines.items()
    }
    assert_same_rows(
        collect_tuples(
            limits,
            "product_id",
            "date_key",
            "mean",
            "std_dev",
            "rounds",
            "dropped_count",
            "kept_count",
        ),
        [
            (product, f"2024-03-0{day}", *trimmed[product])
            for product in baselines
            for day in "234"
        ],
    )


def test_series_in_same_partition_are_processed_independently(spark, either_path):
    rng = random.Random(9)
    levels = [(50, 12), (51, 20), (49, 7), (50.3, 30), (50, 1), (999.99, 1)]
    series = {
        f"P{n}": make_noisy_values(*rng.choices(levels, k=n % 4 + 1), seed=n)
        for n in range(60)
    }
    series |= {
        f"hot-{n}": make_noisy_values((50, 400), (50.6, 300), (49.5, 300), seed=n)
        for n in range(2)
    }
    rows = [
        row
        for product, values in series.items()
        for row in make_readings(values, product_id=product)
    ]
    readings = prepare_readings(frame(spark, rows + UNUSABLE_READINGS))
    limits = frame(
        spark,
        [make_limits_row(product_id=product) for product in series],
        schemas.LIMITS,
    )

    def build_expected_rows(reference_fn):
        return [
            (product, *row)
            for product, values in series.items()
            for row in reference_fn(values)
        ]

    signals = collect_tuples(
        detect_cusum_signals(readings, limits),
        "product_id",
        "seq_no",
        "side",
        "cusum",
        "run_length",
    )
    assert_same_rows(signals, build_expected_rows(reference_cusum))
    segments = collect_tuples(
        find_steady_segments(readings, limits),
        "product_id",
        "first_seq_no",
        "value_count",
        "mean_thickness",
    )
    assert_same_rows(segments, build_expected_rows(reference_segments))
    trimmed = compute_trimmed_limits(readings).where("date_key = '2024-03-02'")
    counts = collect_tuples(
        trimmed, "product_id", "rounds", "dropped_count", "kept_count"
    )
    assert_same_rows(
        counts, build_expected_rows(lambda values: [reference_trim(values, 20)[2:]])
    )


def test_machine_gains_match_reference(spark, either_path):
    rng = random.Random(2)
    samples = [
        (f"M{rng.randrange(4)}", f"P{rng.randrange(6)}", rng.uniform(20, 90))
        for _ in range(30)
    ]
    gains = dict.fromkeys((machine for machine, _, _ in samples), 1.0)
    for _ in range(20):
        levels = {
            product: sum(t for _, p, t in samples if p == product)
            / sum(gains[m] for m, p, _ in samples if p == product)
            for _, product, _ in samples
        }
        gains = {
            machine: sum(t for m, _, t in samples if m == machine)
            / sum(levels[p] for m, p, _ in samples if m == machine)
            for machine in gains
        }
    invalid_samples = [
        (None, "P1", 50.0),
        ("M1", None, 50.0),
        ("M1", "P1", 0.0),
        ("M9", "P1", math.nan),
    ]
    rows = [
        make_reading(n, 0, t, machine_id=m, product_id=p, time_text=None)
        for n, (m, p, t) in enumerate(samples + invalid_samples)
    ]
    assert_same_rows(
        collect_tuples(fit_machine_gains(frame(spark, rows))),
        [
            (
                machine,
                gain,
                sum(m == machine for m, _, _ in samples),
                len({p for m, p, _ in samples if m == machine}),
            )
            for machine, gain in gains.items()
        ],
    )


def test_incidents_match_brute_force_connected_components(spark, skewed_dir):
    alerts_df = detect(*readings_and_limits(spark, skewed_dir))
    alerts = alerts_df.collect()
    neighbours = defaultdict(list)
    for a in alerts:
        for b in alerts:
            related = a.product_id == b.product_id or (
                a.machine_id is not None and a.machine_id == b.machine_id
            )
            if related and abs((a.event_time - b.event_time).total_seconds()) <= 1800:
                neighbours[a.seq_no].append(b)

    expected = {}
    for alert in alerts:
        members, frontier = {}, [] if alert.seq_no in expected else [alert]
        while frontier:
            if (member := frontier.pop()).seq_no not in members:
                members[member.seq_no] = member.product_id
                frontier += neighbours[member.seq_no]
        expected |= {
            n: (n, min(members), len(members), len(set(members.values())))
            for n in members
        }
    assert_same_rows(collect_tuples(assign_incidents(alerts_df)), expected.values())
