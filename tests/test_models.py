import math
import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from sigmaloom import prepare_readings, schemas
from sigmaloom.models.classifier import train_classifier, with_probability
from sigmaloom.models.early_warning import build_subgroup_features
from sigmaloom.models.profiles import PROFILE_COLUMNS, cluster_profiles
from sigmaloom.models.regression import explain_thickness, fit_thickness_models
from sigmaloom.models.traces import NormalTraces, rank_traces, build_trace_features
from sigmaloom.operators.detection import chart_points
from sigmaloom.plans import learning, learning_sql
from sigmaloom.session import checkpoint
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    make_limits_row,
    make_reading,
    make_readings,
    run_sql,
    collect_tuples,
)


def area_under_curve(scored):
    """Compute ROC AUC, the probability that a positive outranks a negative, from (score, label) pairs."""
    negatives = sorted(score for score, label in scored if label is False)
    positives = [score for score, label in scored if label]
    assert min(len(negatives), len(positives)) >= 50
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / (len(negatives) * len(positives))


def reference_ridge(train_rows, holdout_rows):
    def build_features(rows):
        return np.array(
            [
                [row["line_speed"], row["td_position"], row["td_position"] ** 2]
                for row in rows
            ],
            float,
        )

    x = build_features(train_rows)
    y = np.array([row["thickness"] for row in train_rows])
    non_constant = np.ptp(x, axis=0) > 0

    def standardise(rows):
        return (build_features(rows) - x.mean(axis=0))[:, non_constant] / x.std(axis=0)[
            non_constant
        ]

    z = standardise(train_rows)
    weights = np.linalg.solve(
        z.T @ z + np.eye(non_constant.sum()), z.T @ (y - y.mean())
    )
    rmse = float(np.sqrt(np.mean((y - y.mean() - z @ weights) ** 2)))
    predicted = (y.mean() + standardise(holdout_rows) @ weights).tolist()
    return [
        (row["seq_no"], p, rmse, abs(row["thickness"] - p) > 3 * rmse + 1e-9)
        for row, p in zip(holdout_rows, predicted)
    ]


@pytest.mark.parametrize(
    ("speeds", "positions", "noise"),
    [
        ((55, 65), range(50, 900, 150), 0.2),
        ((60.1, 60.1), (100, 700), 0.2),
        ((60.1, 60.1), (300,), 0.0),
    ],
    ids=["all vary", "constant speed and collinear positions", "all constant"],
)
def test_regression_matches_closed_form_ridge(spark, speeds, positions, noise):
    rng, rows = random.Random(6), []
    for seq_no in range(120):
        speed = rng.uniform(*speeds)
        position = rng.choice(positions)
        thickness = (
            80.1
            - 0.4 * speed
            + 2e-6 * (position - 400) ** 2
            + rng.gauss(0, noise)
            + 5 * (seq_no == 110)
        )
        rows.append(
            make_reading(
                seq_no, seq_no, thickness, line_speed=speed, td_position=position
            )
        )
    train_rows, holdout_rows = rows[:100], rows[100:]
    unusable_rows = [
        make_reading(-1, 0, 9.0, line_speed=math.nan),
        make_reading(-2, 0, 9.0, td_position=None),
        make_reading(-3, 0, None),
    ]
    unusable_rows += make_readings([9.0] * 29, product_id="too few")

    models = fit_thickness_models(
        prepare_readings(frame(spark, train_rows + unusable_rows))
    )
    explained = explain_thickness(
        prepare_readings(frame(spark, holdout_rows + unusable_rows)), models
    )
    expected = reference_ridge(train_rows, holdout_rows)
    assert_same_rows(
        collect_tuples(explained, "seq_no", "predicted", "train_rmse", "unexplained"),
        expected,
    )


def test_reject_model_reaches_variation_baseline_auc_on_holdout(spark, large_dir):
    rolls = {row[0]: row for row in run_sql(learning_sql.HOLDOUT_ROLLS, large_dir)[1]}
    scores = learning.roll_reject_model(spark, large_dir).collect()
    assert sorted(row[:2] for row in scores) == sorted(
        row[:2] for row in rolls.values()
    )
    model_auc = area_under_curve(
        [(row.reject_probability, rolls[row.inspection_id][3]) for row in scores]
    )
    assert model_auc >= area_under_curve([row[2:] for row in rolls.values()]) - 0.01


def test_early_warning_exceeds_distance_baseline_auc_on_holdout(spark, large_dir):
    subgroups = {
        row[:3]: row[3:]
        for row in run_sql(learning_sql.HOLDOUT_SUBGROUPS, large_dir)[1]
    }
    scores = learning.drift_early_warning(spark, large_dir).collect()
    assert sorted(row[:3] for row in scores) == sorted(subgroups)
    model_auc = area_under_curve([(row.risk, subgroups[row[:3]][1]) for row in scores])
    assert model_auc > area_under_curve(subgroups.values())


def test_early_warning_features_do_not_leak_future_readings(spark):
    values = [50.0, 51.0, None, 49.0, None] * 3
    limits = frame(spark, [make_limits_row()], schemas.LIMITS)
    base_df, extended_df = (
        prepare_readings(frame(spark, make_readings(rows)))
        for rows in (values, values + [99.0] * 9)
    )
    assert (
        sorted(collect_tuples(build_subgroup_features(base_df, limits)))
        == sorted(collect_tuples(build_subgroup_features(extended_df, limits)))[:3]
    )


@pytest.mark.parametrize(
    ("labels", "bounds"),
    [([None], (0.49, 0.51)), ([False] * 9, (0, 0.1)), ([True] * 9, (0.9, 1))],
)
def test_classifier_trains_with_fewer_than_two_classes(spark, tmp_path, labels, bounds):
    train_df = frame(
        spark,
        [{"x": 1.0, "outcome": label} for label in labels],
        "x double, outcome boolean",
    )
    train_classifier(train_df, ["x"], "outcome", str(tmp_path / "model"))
    assert (
        bounds[0]
        <= with_probability(train_df, str(tmp_path / "model"), "chance").first().chance
        <= bounds[1]
    )


def test_profiles_are_assigned_to_nearest_centroid(spark, large_dir):
    clustered = learning.profile_clusters(spark, large_dir)
    assert_matches_sql(
        clustered.drop("cluster_no"), learning_sql.MACHINE_PROFILES, large_dir
    )
    rows = clustered.collect()
    profiles = np.array([row[1:4] for row in rows])
    clusters = np.array([row.cluster_no for row in rows])
    assert set(clusters) == {1, 2, 3, 4}
    centroids = np.array(
        [profiles[clusters == cluster_no].mean(axis=0) for cluster_no in range(1, 5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (
        distances[np.arange(len(rows)), clusters - 1] <= distances.min(axis=1) + 1e-6
    ).all()


@pytest.mark.parametrize(
    "levels",
    [[], [100.0] * 3, [99.0, 101.0, 101.0], [100.0] * 50 + [100.001, 98.0, 103.0]],
)
def test_few_distinct_profiles_each_get_a_cluster(spark, levels):
    profiles = frame(
        spark,
        [dict.fromkeys(PROFILE_COLUMNS, level) for level in levels],
        ", ".join(f"{n} double" for n in PROFILE_COLUMNS),
    )
    assignments = set(
        collect_tuples(cluster_profiles(profiles), "cluster_no", "left_percent")
    )
    assert sorted(cluster_no for cluster_no, _ in assignments) == list(
        range(1, len(set(levels)) + 1)
    )


def test_faults_within_control_limits_rank_first(spark):
    rng, rows = random.Random(8), []
    faults = {
        20: lambda step: {"thickness": 50.1},
        50: lambda step: {"thickness": 49.2 + step * 0.05},
        70: lambda step: {"td_position": 200},
        90: lambda step: {"line_speed": 60.0 + 20 * (step % 2)},
    }
    for seq_no in range(3010):
        normal_fields = {
            "line_speed": rng.gauss(60, 0.3),
            "td_position": 100 * (seq_no % 7),
        }
        fault_fields = faults.get(seq_no // 30, lambda step: {})(seq_no % 30)
        rows.append(
            make_reading(seq_no, seq_no, round(rng.gauss(50, 0.3), 2), **normal_fields)
            | fault_fields
        )
    rows[5]["thickness"] = 99.0
    rows += [
        make_reading(-1, 0, 50.0, machine_id="M2", line_speed=None, td_position=None),
        make_reading(-2, 0, None),
    ]
    limits = frame(spark, [make_limits_row(ucl_d=51.5, lcl_d=48.5)], schemas.LIMITS)

    traces = checkpoint(
        build_trace_features(chart_points(prepare_readings(frame(spark, rows)), limits))
    )
    ranked = rank_traces(traces, NormalTraces.fit(traces)).orderBy("place").collect()
    assert sum(trace.reading_count for trace in ranked) == 3011
    assert {trace.first_seq_no // 30 for trace in ranked[:4]} == set(faults)
    assert (ranked[-1].first_seq_no, ranked[-1].alert_count) == (0, 2)
