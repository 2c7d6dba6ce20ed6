from collections import Counter

import pytest

import corpus_pipeline
from sigmaloom.operators.skew import MAX_BROADCAST_BYTES_SETTING
from tests.llm.support import (
    make_documents,
    make_labels,
    make_edge_case_documents,
    generate_text,
)
from tests.support import override_spark_conf, collect_tuples


def write_data_folder(spark, data_dir, corpus_df, labels):
    corpus_df.write.parquet(f"{data_dir}/documents.parquet")
    make_labels(spark, "quality", labels).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean = [
        (doc_id, generate_text(doc_id, 100), "xx", "ab"[doc_id % 2])
        for doc_id in range(40)
    ]
    low_quality = [
        (doc_id, generate_text(doc_id, 100).replace(" ", " | "), "xx", "a")
        for doc_id in range(40, 60)
    ]
    duplicates = [
        (60, clean[0][1].replace(" ", "  "), "xx", "b"),
        (61, f"{clean[1][1]} kalo", "xx", "a"),
    ]
    corpus_df = make_documents(spark, clean + low_quality + duplicates)
    data_dir = write_data_folder(
        spark,
        tmp_path,
        corpus_df,
        [(doc_id, int(doc_id < 40)) for doc_id in range(10, 50)],
    )
    monkeypatch.setattr(
        corpus_pipeline, "scratch_folder", lambda *_: f"{data_dir}/stages"
    )
    # Simulate a large corpus, where no table is small enough to broadcast.
    with override_spark_conf(
        spark,
        {
            MAX_BROADCAST_BYTES_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        chunks_df = corpus_pipeline.run(spark, data_dir)

    stage_dfs = [
        spark.read.parquet(f"{data_dir}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.schema == corpus_df.schema for df in stage_dfs)
    filtered, exact_deduped, fuzzy_deduped, mixed = (
        sorted(collect_tuples(df)) for df in stage_dfs
    )
    assert (filtered, exact_deduped, fuzzy_deduped) == (
        clean + duplicates,
        clean + duplicates[1:],
        clean,
    )
    assert mixed == sorted(clean + clean[::2])
    assert Counter(collect_tuples(chunks_df, "doc_id")) == Counter(
        row[:1] for row in mixed
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, is_empty):
    corpus_df = make_edge_case_documents(spark).where(f"NOT {is_empty}")
    chunks_df = corpus_pipeline.run(
        spark,
        write_data_folder(spark, tmp_path, corpus_df, [(4, 1), (None, 0), (5, None)]),
    )
    doc_ids_with_words = set() if is_empty else {4, 5, None, -(2**63), 2**63 - 1}
    assert {
        doc_id for (doc_id,) in collect_tuples(chunks_df, "doc_id")
    } == doc_ids_with_words
