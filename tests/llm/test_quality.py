import numpy as np
import pytest

from sigmaloom.llm import queries
from sigmaloom.llm.quality import (
    drop_low_quality,
    dual_coordinate_descent,
    fit_quality_model,
    compute_log_count_ratios,
    extract_ngram_features,
    score_quality,
)
from sigmaloom.llm.ragged import Ragged
from sigmaloom.llm.training import SampleLimits, sample_labelled_features
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_labels,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_tuples


def to_noisy_uppercase(text):
    return "!! ".join(text.upper().split())


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            generate_text(doc_id, 60)
            if doc_id % 3
            else to_noisy_uppercase(generate_text(doc_id, 60))
        )
        for doc_id in range(60)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)]
    return fit_quality_model(
        make_documents(spark, texts),
        make_labels(spark, "quality", [*labels, (None, 0), (1, None), (99, 0)]),
    )


def test_log_count_ratios_use_smoothed_frequencies():
    features = Ragged.of_lengths(np.array([0, 1, 0, 1, 2]), [2, 1, 2])
    ratios = compute_log_count_ratios(features, np.array([True, True, False]))
    assert ratios[:4] == pytest.approx(np.log([2 / 1, 1.5 / 2, 1 / 2, 1]))


def test_coordinate_descent_hinge_loss_is_no_worse_than_grid_search():
    rng = np.random.default_rng(1)
    signs = rng.choice([-1.0, 1.0], 40)
    points = rng.normal(size=(40, 2)) + np.outer(signs, [1, -0.5])
    columns = Ragged.of_lengths(np.tile([0, 1], 40), [2] * 40)
    weights, bias = dual_coordinate_descent(
        columns, columns.holding(points.ravel()), signs, 1.0, 1e-4, 20_000
    )

    def compute_loss(candidates):
        margins = signs * (candidates[:, :2] @ points.T + candidates[:, 2:])
        return (candidates**2).sum(axis=1) / 2 + np.maximum(1 - margins, 0).sum(axis=1)

    grid = np.stack(np.meshgrid(*[np.linspace(-2, 2, 41)] * 3), axis=-1).reshape(-1, 3)
    assert (
        compute_loss(np.array([[*weights[:2], bias]]))[0]
        <= compute_loss(grid).min() + 1e-3
    )


def test_held_out_recall_meets_threshold_for_each_class(spark, medium_dir):
    scored_df = queries.quality_scores(spark, medium_dir)
    held_out_df = scored_df.where("held_out").join(
        queries.read_labels(spark, medium_dir), "doc_id"
    )
    predictions = collect_tuples(held_out_df, "quality", "predicted")
    assert scored_df.count() == queries.read_documents(spark, medium_dir).count()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in predictions
                    if true_label == label
                ]
            )
            >= 0.9
        )


def test_quality_filter_considers_full_text(spark, model):
    texts = [
        generate_text(100, 20),
        f"{generate_text(100, 20)} {to_noisy_uppercase(generate_text(101, 3000))}",
    ]
    assert collect_tuples(
        drop_low_quality(make_documents(spark, texts), model), "doc_id"
    ) == [(0,)]


def test_scores_all_edge_case_rows(spark, model):
    edge_case_df = make_edge_case_documents(spark)
    rows = score_quality(edge_case_df, model).collect()
    assert [row.doc_id for row in rows] == [row[0] for row in EDGE_CASE_ROWS]
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert rows[0].score == rows[1].score == rows[2].score
    assert set(collect_tuples(drop_low_quality(edge_case_df, model), "score")) == {
        ("other",)
    }
    assert score_quality(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("known", "predicted"), [([], 1), ([(4, 1)], 1), ([(4, 0), (1, 0)], 0)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, known, predicted):
    edge_case_df = make_edge_case_documents(spark)
    scored_df = score_quality(
        edge_case_df,
        fit_quality_model(edge_case_df, make_labels(spark, "quality", known)),
    )
    assert set(collect_tuples(scored_df, "predicted")) == {(predicted,)}


def test_sampling_respects_limits_and_deduplicates(spark):
    corpus_df = make_documents(
        spark, [generate_text(doc_id % 30, 50) for doc_id in range(90)]
    )
    labels_df = make_labels(spark, "quality", [(doc_id, 1) for doc_id in range(90)])

    def sample_features(**limits):
        return sample_labelled_features(
            corpus_df,
            labels_df,
            "quality",
            extract_ngram_features,
            SampleLimits(**limits),
        )[0]

    assert len(sample_features()) == 30
    assert 0 < len(sample_features(examples=5)) <= 5
    offsets = sample_features(entries=500).offsets
    assert offsets[-2] < 500 <= offsets[-1]
