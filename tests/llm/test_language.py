import numpy as np
import pytest

from sigmaloom.llm import queries
from sigmaloom.llm.language import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
    spherical_k_means,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_tuples

# Synthetic languages. The second language is written in two scripts.
SYLLABLES = (
    ("one", "ka lo mi ru ten"),
    ("two", "zweg bich quox fyd"),
    ("two", "жу бы щэ фя цю"),
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 80, SYLLABLES[i % 3][1]), SYLLABLES[i % 3][0])
        for i in range(240)
    ]
    return fit_language_model(
        make_documents(spark, rows), centroids_per_language=2, examples_per_language=50
    )


def test_fits_separate_centroid_per_script(spark, model):
    assert model.languages == ("one", "one", "two", "two")
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)
    texts = [generate_text(999, 80, syllables).upper() for _, syllables in SYLLABLES]
    rows = identify_languages(make_documents(spark, texts), model).collect()
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        (language, False) for language, _ in SYLLABLES
    ]
    assert min(row.score for row in rows) > 0.9


def test_rejects_text_far_from_all_centroids(spark, model):
    texts = [
        generate_text(1, 80, "ast upp ehe joj wic"),
        "12 345 ?! €",
        f"1 2 3 {'. ' * 50_000} zwegbich",
    ]
    unknown_language, no_letters, trailing_letters = identify_languages(
        make_documents(spark, texts), model
    ).collect()
    assert unknown_language.rejected and unknown_language.lang_pred in model.languages
    assert (no_letters.lang_pred, no_letters.score, no_letters.rejected) == (
        UNDETERMINED,
        0,
        True,
    )
    assert trailing_letters.lang_pred == "two"


def test_k_means_caps_centroid_count_at_vector_count():
    vector = (np.array([3, 7]), np.array([0.6, 0.8], np.float32))
    (centroid,) = spherical_k_means([vector], 4)
    assert centroid[[3, 7]] == pytest.approx([0.6, 0.8])


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    labeled_df = queries.read_documents(spark, medium_dir)
    rows = (
        queries.document_languages(spark, medium_dir)
        .join(labeled_df, "doc_id")
        .collect()
    )
    assert len(rows) == labeled_df.count()
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) >= 0.98
    assert np.mean([row.rejected for row in rows if row.held_out]) <= 0.05


def test_fits_and_predicts_on_edge_case_rows(spark):
    edge_case_df = make_edge_case_documents(spark)
    rows = identify_languages(edge_case_df, fit_language_model(edge_case_df)).collect()
    assert [row.doc_id for row in rows] == [row[0] for row in EDGE_CASE_ROWS]
    assert [row.lang_pred for row in rows] == [
        row[2] if (row[1] or "").strip() else UNDETERMINED for row in EDGE_CASE_ROWS
    ]


def test_predicts_undetermined_with_empty_training_set(spark):
    model = fit_language_model(make_documents(spark, []))
    assert collect_tuples(
        identify_languages(make_documents(spark, ["kalo"]), model), "lang_pred", "score"
    ) == [(UNDETERMINED, 0)]
    assert identify_languages(make_documents(spark, []), model).isEmpty()
