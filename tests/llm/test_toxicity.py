import random

import numpy as np
import pytest

from sigmaloom.llm import queries
from sigmaloom.llm.toxicity import fit_severity, score_severity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_labels,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_tuples

# Synthetic data: nonsense words stand in for insults, and their count determines a text's grade.
INSULTS = ("zzgrub", "qqwort", "xxblat", "jjnork")
GRADES = (0, 1, 2, 5)


def make_toxic_text(seed):
    return " ".join(
        [generate_text(seed, 40), *random.Random(seed).sample(INSULTS, seed % 4)]
    )


@pytest.fixture(scope="module")
def model(spark):
    labels_df = make_labels(
        spark, "toxic", [(doc_id, GRADES[doc_id % 4]) for doc_id in range(400)]
    )
    return fit_severity(
        make_documents(spark, [make_toxic_text(doc_id) for doc_id in range(400)]),
        labels_df,
    )


def test_ordinal_model_has_increasing_thresholds_and_grades_unseen_texts(spark, model):
    assert model.grades.tolist() == list(GRADES)
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    unseen_docs = [
        (doc_id, make_toxic_text(doc_id).upper()) for doc_id in range(1000, 1100)
    ]
    rows = score_severity(make_documents(spark, unseen_docs), model).collect()
    assert np.mean([row.grade == GRADES[row.doc_id % 4] for row in rows]) >= 0.95
    assert np.mean([abs(row.severity - GRADES[row.doc_id % 4]) for row in rows]) < 0.15
    assert all(row.toxic == (row.grade > 0) for row in rows)


def test_severity_equals_mean_grade_without_informative_features(spark):
    corpus_df = make_documents(spark, [f"w{doc_id}" for doc_id in range(10)])
    labels_df = make_labels(
        spark, "toxic", list(enumerate([0, 0, 0, 0, 0, 0, 1, 1, 1, 3]))
    )
    for (severity,) in collect_tuples(
        score_severity(corpus_df, fit_severity(corpus_df, labels_df)), "severity"
    ):
        assert severity == pytest.approx(0.6, abs=1e-3)


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_dir):
    corpus_df = queries.read_documents(spark, large_dir)
    labels_df = queries.read_labels(spark, large_dir)
    model = fit_severity(corpus_df, labels_df.where("doc_id % 4 > 0"))
    held_out_df = corpus_df.join(
        labels_df.where("doc_id % 4 = 0").withColumnRenamed("toxic", "known"), "doc_id"
    )
    predictions = collect_tuples(score_severity(held_out_df, model), "known", "toxic")
    assert np.mean([toxic for label, toxic in predictions if label]) >= 0.85
    assert np.mean([toxic for label, toxic in predictions if not label]) <= 0.01


def test_grades_all_edge_case_rows(spark, model):
    rows = score_severity(make_edge_case_documents(spark), model).collect()
    assert [(row.doc_id, row.grade, row.toxic) for row in rows] == [
        (row[0], 0, False) for row in EDGE_CASE_ROWS
    ]
    assert [row.severity for row in rows[:3]] == [0, 0, 0]
    assert score_severity(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("known", "grade"), [([], 0), ([(None, 1), (4, None)], 0), ([(4, 2), (1, 2)], 2)]
)
def test_prediction_is_constant_with_fewer_than_two_grades(spark, known, grade):
    edge_case_df = make_edge_case_documents(spark)
    scored_df = score_severity(
        edge_case_df, fit_severity(edge_case_df, make_labels(spark, "toxic", known))
    )
    assert set(collect_tuples(scored_df, "severity", "grade")) == {(grade, grade)}


def test_toxicity_severity_query_grades_every_document(spark, small_dir):
    assert (
        queries.toxicity_severity(spark, small_dir).count()
        == queries.read_documents(spark, small_dir).count()
    )
