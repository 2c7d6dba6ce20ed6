import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from sigmaloom.llm import hyperminhash, near_duplicates, queries, queries_sql
from sigmaloom.llm.linking import find_spanning_edges
from sigmaloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from sigmaloom.llm.ragged import Ragged
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_tuples


def sketches(*hash_sets):
    return hyperminhash.build_sketches(
        Ragged.of_lengths(
            np.concatenate(hash_sets), [len(hashes) for hashes in hash_sets]
        ).distinct()
    )


def random_hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def brute_force_clusters(texts, threshold):
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    components = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if 100 * len(shingles[left] & shingles[right]) >= round(100 * threshold) * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((components[left], components[right]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (doc_id, len(shingles[doc_id]), component, doc_id == component)
        for doc_id, component in enumerate(components)
    ]


def test_register_encodes_leading_zeros_and_next_ten_bits():
    min_hash = 3 << 56 | 0b0001_1010101011_1 << 41
    (registers,) = sketches(np.array([min_hash, min_hash + 2**55], np.uint64))
    assert registers[3] == (3 + 1) << 10 | 0b1010101011
    assert np.count_nonzero(registers) == 1


@pytest.mark.parametrize("size", [20, 300, 20_000])
def test_pairs_at_threshold_share_band_and_are_estimated_within_margin(size):
    estimates, offset = [], size // 10
    for seed in range(200):
        hashes = random_hashes(seed, size)
        pair = sketches(hashes[offset:], hashes[:-offset])
        estimates += [
            *hyperminhash.estimate_jaccard(
                pair[0], size - offset, pair[1:], np.array([size - offset])
            )
        ]
        band_keys = hyperminhash.compute_band_keys(
            pair, hyperminhash.choose_band_width(0.8, 1e-5)
        )
        assert (band_keys[0] == band_keys[1]).any()
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert min(estimates) > 0.8 - hyperminhash.estimate_margin(0.8)


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = sketches(*(random_hashes(seed, 2000) for seed in range(400)))
    collisions = [
        (registers[row] == registers[:row]).sum(axis=1, where=registers[row] > 0)
        for row in range(1, 400)
    ]
    (expected,) = hyperminhash.expected_collisions(2000, np.array([2000]))
    assert np.concatenate(collisions).mean() == pytest.approx(expected, rel=0.1)


def test_links_duplicate_group_with_single_predicate_call():
    calls = []
    edges = list(
        find_spanning_edges(
            np.arange(1000),
            lambda row, candidates: calls.append(row) or np.ones(len(candidates), bool),
        )
    )
    assert (len(edges), len(calls)) == (999, 1)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    # The first four texts have nested sets of 85, 100, 117 and 138 shingles.
    # The Jaccard similarities of consecutive pairs are 0.85, 0.855 and 0.848.
    texts = [numbered_words(0, end + 4) for end in (85, 100, 117, 138)] + [
        "A b",
        "a\tB\n",
        "a b c",
        "É",
        "é",
    ]
    actual = sorted(
        collect_tuples(
            group_near_duplicates(
                make_documents(spark, texts), SimilarityConfig(threshold=0.85)
            )
        )
    )
    assert [row[2] for row in actual] == [0, 0, 0, 3, 4, 4, 6, 7, 8]
    assert actual == brute_force_clusters(texts, 0.85)


def test_groups_larger_than_tile_size_match_brute_force(spark):
    rng = random.Random(0)
    base_words = numbered_words(0, 100).split()

    def replace_random_words(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"x{rng.random()}"
        return words

    variants = [replace_random_words(base_words, i % 4) for i in range(90)]
    derived_variants = [replace_random_words(words, 1) for words in variants[3::8]]
    boilerplate = [
        f"{numbered_words(200, 280)} {generate_text(seed, 22)}" for seed in range(30)
    ]
    texts = [
        *map(" ".join, variants + derived_variants),
        *boilerplate,
        f"{boilerplate[0]} more",
    ]
    rng.shuffle(texts)
    actual = collect_tuples(
        group_near_duplicates(
            make_documents(spark, texts), SimilarityConfig(0.85, tile_documents=8)
        )
    )
    assert sorted(actual) == brute_force_clusters(texts, 0.85)


def test_finds_isolated_nodes_with_single_python_eval(spark, capsys):
    corpus = make_documents(
        spark, [numbered_words(0, 100), numbered_words(1, 101), numbered_words(50, 150)]
    )
    shingles_df = corpus.select(
        corpus.doc_id.alias("node"),
        near_duplicates._make_shingler(SimilarityConfig())("text").alias("shingles"),
    )
    isolated_df = near_duplicates._find_isolated_nodes(shingles_df, SimilarityConfig())
    isolated_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert collect_tuples(isolated_df) == [(2,)]


def test_retains_edge_case_rows_unless_duplicated(spark):
    edge_case_df = make_edge_case_documents(spark)
    duplicates_df = make_documents(
        spark, [(9, EDGE_CASE_ROWS[6][1] + " end"), (10, EDGE_CASE_ROWS[7][1])]
    )
    grouped = collect_tuples(
        group_near_duplicates(edge_case_df.unionByName(duplicates_df, True)),
        "doc_id",
        "component_id",
        "kept",
    )
    assert Counter(grouped) == Counter(
        [
            (9, 5, False),
            (10, 10, True),
            *((row[0], row[0], True) for row in EDGE_CASE_ROWS),
        ]
    )
    deduplicated_df = drop_near_duplicates(edge_case_df)
    assert deduplicated_df.columns == edge_case_df.columns
    assert Counter(row[:4] for row in collect_tuples(deduplicated_df)) == Counter(
        set(EDGE_CASE_ROWS)
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, medium_dir),
        queries_sql.NEAR_DUPLICATE_GROUPS,
        medium_dir,
    )
