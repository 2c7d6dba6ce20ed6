import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from sigmaloom.llm import exact_duplicates, queries, queries_sql
from sigmaloom.llm.exact_duplicates import (
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
    group_exact_duplicates,
)
from sigmaloom.llm.fuse_filter import BinaryFuseFilter
from sigmaloom.operators.skew import MAX_BROADCAST_BYTES_SETTING
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_documents,
    make_edge_case_documents,
)
from tests.support import SPLIT_SETTINGS, override_spark_conf, collect_tuples


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(0, 2**64, size + 100_000, np.uint64)
    fuse_filter = BinaryFuseFilter.build(np.tile(keys[:size], 2))
    assert fuse_filter.may_contain(keys[:size]).all()
    assert fuse_filter.may_contain(keys[size:]).mean() == pytest.approx(
        1 / 256, rel=0.3
    )
    assert size < 100_000 or 8 * fuse_filter.cells.nbytes / size < 9.6


def test_finds_duplicates_within_batch_and_against_snapshots(spark, tmp_path):
    older = Snapshot.seal(
        make_documents(spark, [(50, "old text"), (40, "old\ttext")]),
        str(tmp_path / "older"),
    )
    newer = Snapshot.seal(
        make_documents(spark, [(30, "old text"), (60, "newer")]),
        str(tmp_path / "newer"),
    )
    batch_df = make_documents(
        spark,
        list(
            enumerate(
                ["old \n text", "newer", "twice", "twice", "Twice", " twice"], start=1
            )
        ),
    )
    actual = collect_tuples(
        find_exact_duplicates(batch_df, [Snapshot(spark, older.path), newer]),
        "_row_key.doc_id",
        "keep_id",
        "kept",
    )
    assert sorted(actual) == [
        (1, 40, False),
        (2, 60, False),
        (3, 3, True),
        (4, 3, False),
        (5, 5, True),
        (6, 6, True),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        Snapshot.seal(batch_df, older.path)


def test_snapshot_filters_reject_most_unseen_digests(spark, tmp_path):
    snapshot = Snapshot.seal(
        make_documents(spark, [str(i) for i in range(3000)]), str(tmp_path)
    )
    assert snapshot.screen(snapshot.buckets()).count() == 3000
    assert (
        snapshot.screen(
            spark.range(20_000).select(F.abs(xxhash64("id")).alias("digest"))
        ).count()
        < 200
    )


def test_groups_by_content_despite_digest_collisions_and_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(
        exact_duplicates,
        "short_digest",
        lambda sha256: F.ascii(sha256).cast("long") % 3,
    )
    texts = ["hot" if i % 3 == 1 else f"text {i % 40}" for i in range(150)]
    with override_spark_conf(
        spark,
        {
            **SPLIT_SETTINGS,
            "spark.sql.shuffle.partitions": "8",
            MAX_BROADCAST_BYTES_SETTING: "-1",
        },
    ):
        actual = sorted(
            collect_tuples(
                group_exact_duplicates(make_documents(spark, texts), batches=3),
                "doc_id",
                "keep_id",
                "group_size",
            )
        )
    assert actual == [
        (doc_id, texts.index(text), texts.count(text))
        for doc_id, text in enumerate(texts)
    ]


def test_groups_and_deduplicates_edge_case_rows(spark):
    edge_case_df = make_edge_case_documents(spark)
    grouped = group_exact_duplicates(edge_case_df).collect()
    assert Counter(row[:4] for row in grouped) == Counter(
        [
            (1, 1, 3, True),
            (2, 1, 3, False),
            (None, 1, 3, False),
            (4, 4, 2, True),
            (4, 4, 2, True),
        ]
        + [(doc_id, doc_id, 1, True) for doc_id in (3, 5, 5, None, -(2**63), 2**63 - 1)]
    )
    assert {row.text_sha256 for row in grouped if row.doc_id == 3} == {
        hashlib.sha256(b" ").hexdigest()
    }
    deduplicated_df = drop_exact_duplicates(edge_case_df)
    assert deduplicated_df.columns == edge_case_df.columns
    assert Counter(row[:4] for row in collect_tuples(deduplicated_df)) == Counter(
        set(EDGE_CASE_ROWS) - {EDGE_CASE_ROWS[1], EDGE_CASE_ROWS[8]}
    )
    assert group_exact_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_dir):
    groups_df = queries.exact_duplicate_groups(spark, medium_dir)
    assert_matches_sql(groups_df, queries_sql.EXACT_DUPLICATE_GROUPS, medium_dir)
