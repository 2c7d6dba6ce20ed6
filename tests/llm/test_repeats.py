import hashlib
import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sigmaloom.llm import bwt, queries, repeats
from sigmaloom.llm.ragged import Ragged
from sigmaloom.llm.repeats import anchored_segments, remove_repeated_substrings
from sigmaloom.operators.skew import MAX_BROADCAST_BYTES_SETTING
from tests import support
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

STRINGS = st.lists(st.text("ab\x00", max_size=25), min_size=1, max_size=4)


def brute_force_remove_repeats(texts, window):
    """Yield the removed spans and remaining bytes of each text, finding repeats by counting every window."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + window]
        for data in encoded_texts
        for start in range(len(data) - window + 1)
    )
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if window_counts[data[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        runs = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if is_removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(corpus_df, window, **options):
    rows = remove_repeated_substrings(corpus_df, window, **options).collect()
    assert len(rows) == corpus_df.count()
    actual = [([tuple(span) for span in row.spans], bytes(row.kept)) for row in rows]
    assert actual == list(
        brute_force_remove_repeats([row.text for row in rows], window)
    )


@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 30))
@settings(deadline=None, database=None, max_examples=300)
def test_bwt_merge_matches_global_suffix_order_and_lcp(shards, depth):
    transforms, strings = [], []
    for shard in shards:
        symbols, order = bwt.transform(Ragged.of_binary(pa.array(shard)))
        transforms.append(symbols)
        strings += [shard[i] for i in order]
    merged = bwt.merge(transforms, depth)

    source_texts = [strings[i] for i in merged.strings]
    actual = [
        text[len(text) - length :][:depth]
        for text, length in zip(source_texts, merged.lengths, strict=True)
    ]
    expected = sorted(
        text[start : start + depth]
        for text in strings
        for start in range(len(text) + 1)
    )
    assert [prefix for _, prefix in sorted(zip(merged.places, actual))] == expected
    assert merged.common_prefixes.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(expected)),
        0,
    ]
    assert merged.in_repeated_interval().tolist() == [
        len(prefix) == depth and actual.count(prefix) > 1 for prefix in actual
    ]


@given(STRINGS, st.integers(1, 14), st.integers(0, 13))
@settings(deadline=None, database=None, max_examples=300)
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, window, slack
):
    anchors = {}
    segments_per_text = anchored_segments(
        Ragged.of_binary(pa.array(texts)), window, slack % window
    ).to_pylist()
    for text, segments in zip(texts, segments_per_text, strict=True):
        start_ranges = [
            range(segment["first"], segment["first"] + segment["count"])
            for segment in segments
        ]
        assert [start for starts in start_ranges for start in starts] == list(
            range(len(text) - window + 1)
        )
        for segment, starts in zip(segments, start_ranges, strict=True):
            windows = {text[start : start + window] for start in starts}
            assert segment["recurs"] or len(windows) == len(starts)
            assert all(
                anchors.setdefault(substring, segment["anchor"]) == segment["anchor"]
                for substring in windows
            )


def test_repeats_require_full_window_within_document_boundaries(spark):
    rng = random.Random(0)
    exact, short, halved, self_repeated = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399, 400, 450)
    )
    texts = [
        f"1{exact}2",
        f"3{exact}4",
        f"5{short}6",
        f"7{short}8",
        halved,
        halved[:200],
        halved[200:],
        f"{self_repeated}é{self_repeated}",
    ]
    texts += ["x" * 400, "y" * 401, "é" * 300 + "è", f"{exact}{self_repeated}"]
    rows = (
        remove_repeated_substrings(make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.kept) for row in rows] == [
        2,
        2,
        401,
        401,
        400,
        200,
        200,
        2,
        400,
        0,
        1,
        0,
    ]
    assert [len(row.spans) for row in rows] == [1, 1, 0, 0, 0, 0, 0, 2, 0, 1, 1, 1]


@pytest.mark.parametrize("window", [1, 12])
def test_random_texts_match_brute_force_with_broadcast_disabled(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("abé", k=rng.randrange(120))) for _ in range(60)] + [
        "z"
    ]
    with support.override_spark_conf(
        spark,
        {
            MAX_BROADCAST_BYTES_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert_matches_brute_force(
            make_documents(spark, texts), window, merge_bytes=2000
        )


def test_frequent_passage_boundaries_are_split_with_longer_anchors(spark, monkeypatch):
    slacks, original_fn = [], repeats._shared_segments
    monkeypatch.setattr(
        repeats,
        "_shared_segments",
        lambda *args: slacks.append(args[2]) or original_fn(*args),
    )
    texts = [
        f"{generate_text(i, 30)} {generate_text(0, 60) * (i % 3 == 0)} {generate_text(-i, 30)}"
        for i in range(1, 300)
    ]
    assert_matches_brute_force(make_documents(spark, texts), 80, merge_bytes=1000)
    assert slacks == [60, 3, 0]


def test_edge_case_rows_match_brute_force(spark):
    assert_matches_brute_force(make_edge_case_documents(spark), 30)
    assert [
        span
        for spans, _ in brute_force_remove_repeats(
            [row[1] for row in EDGE_CASE_ROWS[3:5]], 30
        )
        for span in spans
    ]
    assert remove_repeated_substrings(make_documents(spark, [])).isEmpty()


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    ids, texts = zip(
        *support.collect_tuples(
            queries.read_documents(spark, small_dir), "doc_id", "text"
        ),
        strict=True,
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, text, (spans, remaining) in zip(
            ids, texts, brute_force_remove_repeats(texts, 400), strict=True
        )
    ]
    support.assert_same_rows(
        support.collect_tuples(queries.repeated_passages(spark, small_dir)), expected
    )
