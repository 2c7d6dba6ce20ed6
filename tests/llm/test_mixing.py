from collections import Counter

import pytest

from sigmaloom.llm import queries
from sigmaloom.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.support import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support import collect_tuples


def make_corpus(spark, **words_per_source):
    """Build a corpus of ten-word documents with the given total word count for each source."""
    sources = [
        source
        for source, num_words in words_per_source.items()
        for _ in range(num_words // 10)
    ]
    return make_documents(
        spark,
        [(doc_id, "word " * 10, None, source) for doc_id, source in enumerate(sources)],
    )


def totals(allocations):
    tokens_by_source = Counter()
    for row in allocations:
        tokens_by_source[row.source] += row.taken
    return tokens_by_source


def test_block_quotas_match_sequential_sainte_lague_allocation(spark):
    weights = {"a": 53, "b": 24, "c": 23}
    mix = plan_mix(
        make_corpus(spark, a=100, b=50, c=50, unnamed=200),
        MixConfig(weights, budget=0.25, blocks_per_shard=7),
    )
    allocated, expected = Counter(), Counter()
    for block_index in range(100):
        selected_source = max(
            weights, key=lambda source: weights[source] / (2 * allocated[source] + 1)
        )
        allocated[selected_source] += 1
        expected[block_index // 7, selected_source] += 1
    quotas = {
        (shard, source): blocks
        for shard, source, blocks in collect_tuples(mix.quotas())
    }
    assert quotas == expected
    assert [quotas[0, source] for source in "abc"] == [3, 2, 2]
    assert totals(mix.takings().collect()) == {**weights, "unnamed": 0}


def test_redistributes_shortfall_from_exhausted_sources(spark):
    # Of the 1500-word budget, a is capped at 200. b's two thirds of the other 1300 is capped at 600, leaving 700 for c.
    rows = (
        plan_mix(make_corpus(spark, a=100, b=300, c=600), queries.TRAINING_MIX)
        .takings()
        .collect()
    )
    assert (
        {row.source: row.target for row in rows}
        == totals(rows)
        == {"a": 200, "b": 600, "c": 700}
    )
    assert Counter(row.taken for row in rows if row.source == "c") == {10: 50, 20: 10}


def test_blocks_are_equal_sized_and_sampling_depends_only_on_seed(spark):
    corpus = make_documents(
        spark, [(n, "w " * (n % 97), None, "hot" if n % 3 else "b") for n in range(900)]
    )

    def sample_spans(df, seed):
        mix = plan_mix(df, MixConfig((1, 1), budget=0.5, block_tokens=8, seed=seed))
        return sorted(
            collect_tuples(
                mix.spans, "seat", "_row_key.doc_id", "epoch", "skipped", "tokens"
            )
        )

    spans = sample_spans(corpus, 0)
    tokens_per_block = Counter()
    for block_index, *_, tokens in spans:
        tokens_per_block[block_index] += tokens
    assert sorted(tokens_per_block) == list(range(len(tokens_per_block)))
    assert sum(tokens != 8 for tokens in tokens_per_block.values()) <= 2
    assert len({span[1:4] for span in spans}) == len(spans)
    assert sample_spans(corpus.repartition(5), 0) == spans != sample_spans(corpus, 1)


def test_query_meets_targets_without_python_udfs(spark, small_dir):
    result = queries.source_mix(spark, small_dir)
    rows = result.collect()
    texts = dict(
        collect_tuples(queries.read_documents(spark, small_dir), "doc_id", "text")
    )
    assert {row.doc_id: row.size for row in rows} == {
        key: len(text.encode().split()) for key, text in texts.items()
    }
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert totals(rows) == pytest.approx(targets, rel=0.01)
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    assert not any(
        keyword in result._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_document_level_mix_approximates_targets(spark, medium_dir):
    corpus = queries.read_documents(spark, medium_dir)
    word_counts = Counter()
    for source, text in collect_tuples(
        mix_documents(corpus, queries.TRAINING_MIX), "source", "text"
    ):
        word_counts[source] += len(text.encode().split())
    targets = dict(
        collect_tuples(
            plan_mix(corpus, queries.TRAINING_MIX).sources, "source", "target"
        )
    )
    max_doc_words = max(
        len(text.encode().split()) for (text,) in collect_tuples(corpus, "text")
    )
    assert word_counts == pytest.approx(targets, abs=max_doc_words / 2)
    assert word_counts.total() == pytest.approx(sum(targets.values()), rel=0.02)


def test_treats_each_edge_case_row_as_separate_document(spark):
    edge_case_df = make_edge_case_documents(spark)
    two_epoch_config = MixConfig((5, 2, 1), budget=3, max_epochs=2)
    sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    allocations = collect_tuples(
        plan_mix(edge_case_df, two_epoch_config).takings(), "doc_id", "taken"
    )
    assert Counter(allocations) == Counter((doc_id, 2 * size) for doc_id, size in sizes)
    mixed_df = mix_documents(edge_case_df, two_epoch_config)
    assert mixed_df.columns == edge_case_df.columns
    assert Counter(collect_tuples(mixed_df)) == Counter(
        2 * [row for row in collect_tuples(edge_case_df) if (row[1] or "").split()]
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    corpus = make_documents(spark, texts)
    assert collect_tuples(
        plan_mix(corpus, queries.TRAINING_MIX).takings(), "target", "taken"
    ) == [(0, 0)] * len(texts)


@pytest.mark.parametrize(
    "fields",
    [{"weights": ()}, {"weights": (1, -1)}, {"weights": (1,), "max_epochs": 0}],
)
def test_rejects_invalid_mix_config(fields):
    with pytest.raises(ValueError):
        MixConfig(**fields)
