import pytest
from pyspark.sql.functions import array

from sigmaloom.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    parse,
    fingerprint_versions,
    with_fingerprints,
    with_similarity_to_next,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import frame, override_spark_conf, collect_tuples


def compute_similarities(spark, pairs, size):
    df = frame(
        spark,
        [{"one": left, "other": right} for left, right in pairs],
        "one string, other string",
    )
    fingerprints = array(fingerprint("one", size), fingerprint("other", size))
    results = collect_tuples(
        df.select(
            estimate_similarity(fingerprints[0], fingerprints[1], size),
            fingerprints,
            fingerprint_versions(["one", "other"], size),
        )
    )
    assert all(individual == batched for _, individual, batched in results)
    return [similarity for similarity, *_ in results]


def extract_phrases(text):
    parse(text, phrases := set())
    return phrases


def jaccard(left, right):
    return len(extract_phrases(left) & extract_phrases(right)) / len(
        extract_phrases(left) | extract_phrases(right)
    )


def test_parse_extracts_shortest_unseen_phrases():
    assert extract_phrases("aababcé製é製a") == {"a", "ab", "abc", "é", "製", "é製"}
    assert extract_phrases("") == set()


def test_similarity_is_exact_for_small_phrase_sets(spark):
    pairs = [
        ("aababc", "aababd"),
        ("abc", "xyz"),
        ("same", "same"),
        ("", "a"),
        (generate_text(1, 15), generate_text(2, 15)),
    ]
    assert compute_similarities(spark, pairs, 128) == pytest.approx(
        [jaccard(*pair) for pair in pairs]
    )
    assert compute_similarities(spark, [("", None)], 128) == [1]


def test_similarity_is_estimated_from_full_text_for_large_phrase_sets(spark):
    unrelated_text = generate_text(7, 200_000, "zweg bich quox fyd ho ux")
    pairs = [
        (LONG_TEXT, LONG_TEXT[:offset] + unrelated_text[offset : len(LONG_TEXT)])
        for offset in (0, 400_000, 1_000_000)
    ]
    assert compute_similarities(spark, pairs, 1024) == pytest.approx(
        [jaccard(*pair) for pair in pairs], abs=0.06
    )


def test_compares_adjacent_rows_across_arrow_batches(spark):
    df = (
        with_fingerprints(make_documents(spark, ["ab", "ab", "ac", None, ""]))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        assert [row.near for row in with_similarity_to_next(df, "near").collect()] == [
            1,
            1 / 3,
            0,
            1,
            None,
        ]


def test_fingerprints_edge_case_rows_by_text(spark):
    rows = with_fingerprints(make_edge_case_documents(spark)).collect()
    assert [row.doc_id for row in rows] == [row[0] for row in EDGE_CASE_ROWS]
    assert rows[0].fingerprint == rows[1].fingerprint == ""
    assert len({row.fingerprint for row in rows}) == len(
        {row[1] or "" for row in EDGE_CASE_ROWS}
    )
    assert with_fingerprints(make_documents(spark, [])).isEmpty()
