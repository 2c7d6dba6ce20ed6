"""Test the array helpers against pure Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sigmaloom.llm.hashing import NOT_SPACE, count_hash_buckets, find_runs, hash_ngrams
from sigmaloom.llm.ragged import Ragged

TEXTS = st.lists(st.none() | st.text("ab\x00é \n", max_size=40), max_size=6)


@given(TEXTS, st.integers(1, 30))
@settings(deadline=None, database=None)
def test_slices_and_blocks_preserve_row_boundaries(texts, size):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    blocks = list(Ragged.of_binary(column).blocks(size))
    assert Ragged.stack(blocks).to_binary().to_pylist() == [
        (text or "").encode() for text in texts
    ]


@given(TEXTS, st.integers(1, 3))
@settings(deadline=None, database=None)
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, size):
    hashes = hash_ngrams(
        find_runs(Ragged.of_binary(pa.array(texts, pa.string())), NOT_SPACE).hashes(),
        size,
    )
    tokenized = [(text or "").split() for text in texts]
    ngrams = [
        [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        for words in tokenized
    ]
    assert hashes.lengths.tolist() == [len(row) for row in ngrams]
    all_ngrams = [ngram for row in ngrams for ngram in row]
    assert (
        len(set(zip(all_ngrams, hashes.values, strict=True)))
        == len(set(all_ngrams))
        == len(set(hashes.values))
    )


def test_counts_buckets_per_row_for_small_and_large_inputs():
    for num_rows in (3, 5000):
        values = np.random.default_rng(0).integers(0, 4, 3 * num_rows).astype(
            np.uint64
        ) << np.uint64(62)
        hashes = Ragged.of_lengths(values, [3] * num_rows)
        buckets, counts = count_hash_buckets([hashes, hashes], 22)
        for row_hashes, row_buckets, row_counts in zip(
            hashes, buckets, buckets.holding(counts), strict=True
        ):
            assert dict(zip(row_buckets, row_counts, strict=True)) == Counter(
                2 * (row_hashes >> 42).tolist()
            )
