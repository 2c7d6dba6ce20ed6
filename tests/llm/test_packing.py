import zlib
from collections import Counter, defaultdict
from dataclasses import astuple

import numpy as np
import pytest
from tokenizers import Tokenizer

from sigmaloom.llm import queries
from sigmaloom.llm.packing import (
    SequenceLimits,
    tokenize_and_chunk,
    pack_by_dot_product,
    pack_examples,
)
from sigmaloom.llm.tokens import read_tokenizer_json
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import frame


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer_json("word_bpe_49k.json")


@pytest.fixture(scope="module")
def encode(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_by_sequence(chunks):
    """Group chunks by sequence ID, asserting that offsets are contiguous within each sequence."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    return list(sequences.values())


def test_packs_complementary_examples_together():
    # Largest-first packing would put both long answers in one sequence, exceeding the loss token limit.
    demands = np.array([[5, 5, 5, 5], [1, 1, 1, 1], [5, 5, 1, 1]])
    sequences, offsets = pack_by_dot_product(
        demands, SequenceLimits(tokens=10, segments=4, loss_tokens=6)
    )
    assert (sequences.tolist(), offsets.tolist()) == ([0, 1, 0, 1], [0, 0, 5, 5])


def test_packing_selects_largest_dot_product_that_fits():
    rng = np.random.default_rng(3)
    limits = SequenceLimits(tokens=1009, segments=5, loss_tokens=499)
    lengths = rng.integers(1, 490, 80)
    demands = np.stack([lengths, np.ones(80, int), rng.integers(0, lengths + 1)])
    capacity = np.array(astuple(limits))
    weights = demands.sum(axis=1) / capacity
    pending = list(range(80))
    expected = {}
    while pending:
        remaining, sequence_id = capacity, len(set(expected.values()))
        while candidates := [i for i in pending if (demands[:, i] <= remaining).all()]:
            best = max(
                candidates,
                key=lambda i: sum(
                    weights * demands[:, i] / capacity * remaining / capacity
                ),
            )
            expected[best], remaining = sequence_id, remaining - demands[:, best]
            pending.remove(best)
    assert dict(enumerate(pack_by_dot_product(demands, limits)[0])) == expected
    with pytest.raises(ValueError, match="does not fit"):
        pack_by_dot_product(demands, SequenceLimits(tokens=100))


def test_instruction_packing_respects_limits_and_preserves_tokens(
    spark, definition, encode
):
    # Synthetic data: prompts and answers made of nonsense words.
    rows = [
        {
            "doc_id": n,
            "question": generate_text(n, n % 45) or None,
            "text": generate_text(-n, n % 31),
        }
        for n in range(150)
    ]
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=24)
    examples_df = frame(spark, rows, "doc_id bigint, question string, text string")
    chunks = pack_examples(
        tokenize_and_chunk(examples_df, definition, 2, limits, prompt="question"),
        limits,
        pool_size=100,
    ).collect()
    for sequence in group_by_sequence(chunks):
        assert len(sequence) <= 3
        assert (
            sum(chunk.length for chunk in sequence) <= 64
            and sum(chunk.loss_tokens for chunk in sequence) <= 24
        )
    for row in rows:
        doc_chunks = sorted(
            (chunk for chunk in chunks if chunk.doc_id == row["doc_id"]),
            key=lambda chunk: chunk.start,
        )
        ids = np.frombuffer(b"".join(chunk.ids for chunk in doc_chunks), "<u4").tolist()
        assert ids == [*encode(row["question"]), *encode(row["text"]), 2]
        assert (
            sum(chunk.loss_tokens for chunk in doc_chunks)
            == len(encode(row["text"])) + 1
        )


def test_packing_spreads_duplicates_across_pools_and_ignores_input_order(spark):
    rows = [{"length": 10, "loss_tokens": None}] * 300 + [
        {"length": n, "loss_tokens": 1} for n in range(1, 100)
    ]
    examples_df = frame(spark, rows, "length bigint, loss_tokens bigint")
    limits = SequenceLimits(tokens=10**6, segments=999)
    packed = pack_examples(examples_df, limits, pool_size=50).collect()
    assert len(packed) == 399 and max(map(len, group_by_sequence(packed))) < 100
    assert Counter(
        pack_examples(examples_df.repartition(7), limits, pool_size=50).collect()
    ) == Counter(packed)


def test_edge_case_tokens_are_packed_exactly_once(spark, encode):
    chunks = queries.build_sequence_layout(make_edge_case_documents(spark)).collect()
    expected = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = np.array([*encode(text), 2], "<u4")
        expected.update(
            (doc_id, start, zlib.crc32(ids[start : start + 4096]), len(ids))
            for start in range(0, len(ids), 4096)
        )
    assert (
        Counter(
            (chunk.doc_id, chunk.start, chunk.ids_crc32, chunk.doc_tokens)
            for chunk in chunks
        )
        == expected
    )
    assert (
        max(
            sum(chunk.length for chunk in sequence)
            for sequence in group_by_sequence(chunks)
        )
        == 4096
    )
    assert queries.build_sequence_layout(make_documents(spark, [])).isEmpty()


def test_packed_sequences_have_under_one_percent_padding(spark, medium_dir):
    sequences = group_by_sequence(queries.packed_sequences(spark, medium_dir).collect())
    token_counts = [sum(chunk.length for chunk in sequence) for sequence in sequences]
    assert max(token_counts) <= 4096 and np.mean(token_counts) > 0.99 * 4096
