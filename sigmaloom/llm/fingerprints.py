"""Lempel-Ziv phrase fingerprints for approximating compression-based similarity (Raff and Nicholas, 2017).

A text is parsed from left to right into the shortest phrases not seen before. Its fingerprint is a bottom-k
MinHash signature of that phrase set, so two fingerprints estimate the Jaccard similarity of their sets.
"""

import base64
from bisect import bisect
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, make_valid_utf8

from sigmaloom.llm.corpus import text_or_empty
from sigmaloom.llm.hashing import hash_spans
from sigmaloom.llm.ragged import Ragged
from sigmaloom.operators.arrow import extend_schema, append_arrays

SIGNATURE_SIZE = 128

_HASH_BATCH_ROWS = 16


def fingerprint(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the `size` smallest 32-bit phrase hashes of the full text as base64, or '' for null or empty text."""
    return fingerprint_versions([text], size)[0]


def fingerprint_versions(
    versions: Sequence[Column | str], size: int = SIGNATURE_SIZE
) -> Column:
    """Return an array with the `fingerprint` of each version of a text, parsing their common prefix only once."""
    sets_per_row = 1 + len(versions)

    def fingerprint_batch(rows: Sequence[list[str]]) -> Iterator[list[bytes]]:
        hashes = _hash_phrase_sets(
            [
                phrases
                for texts in rows
                for phrases in _iter_prefix_and_suffix_phrases(texts)
            ]
        )
        for prefix, *suffixes in batched(hashes, sets_per_row):
            yield [
                base64.b64encode(_sorted_union(prefix[:size], suffix[:size])[:size])
                for suffix in suffixes
            ]

    @arrow_udf("array<string>")
    def phrase_fingerprints(rows: pa.Array) -> pa.Array:
        batches = batched(rows.to_pylist(), _HASH_BATCH_ROWS)
        return pa.array(
            [result for batch in batches for result in fingerprint_batch(batch)],
            pa.list_(pa.string()),
        )

    return phrase_fingerprints(
        array(*(make_valid_utf8(text_or_empty(text)) for text in versions))
    )


def estimate_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from fingerprints of the given `size`.

    The result is 1 for identical texts, including empty ones, and is exact when the union has at most `size`
    phrases. A null fingerprint is treated as the fingerprint of an empty text.
    """

    @arrow_udf("double")
    def fingerprint_similarity(
        left_values: pa.Array, right_values: pa.Array
    ) -> pa.Array:
        return _estimate_pair_similarities(
            zip(left_values.to_pylist(), right_values.to_pylist(), strict=True), size
        )

    return fingerprint_similarity(left, right)


def with_fingerprints(documents: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Add a `fingerprint` column. It depends only on the text, so null and duplicate ids are allowed."""
    return documents.withColumn("fingerprint", fingerprint("text", size))


def with_similarity_to_next(
    df: DataFrame, output_col: str, size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add the estimated similarity between each `fingerprint` and the next in its partition, without a shuffle.

    Adjacent rows are compared in their existing sort order. The last row of each partition gets null.
    """
    new_fields = pa.struct({output_col: pa.float64()})
    df = df.drop(output_col)

    def compare_adjacent_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_row = None
        for batch in batches:
            combined = (
                batch if last_row is None else pa.concat_batches([last_row, batch])
            )
            yield append_arrays(
                combined[:-1],
                [
                    _estimate_pair_similarities(
                        pairwise(combined["fingerprint"].to_pylist()), size
                    )
                ],
                new_fields,
            )
            last_row = combined[-1:]
        if last_row is not None:
            yield append_arrays(last_row, [[None]], new_fields)

    return df.mapInArrow(compare_adjacent_rows, extend_schema(df, new_fields))


def parse(text: str, seen: set[str]) -> str:
    """Add the Lempel-Ziv phrases of `text` to `seen` in place, and return any trailing phrase already in `seen`."""
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in seen:
            seen.add(phrase)
            phrase = ""
    return phrase


def _iter_prefix_and_suffix_phrases(texts: Sequence[str]) -> Iterator[set[str]]:
    """Yield the phrases of the texts' common prefix, followed by the additional phrases of each text."""
    min_text, max_text = min(texts), max(texts)
    prefix_length = bisect(
        range(len(min_text)),
        False,
        key=lambda i: not max_text.startswith(min_text[: i + 1]),
    )
    prefix_phrases: set[str] = set()
    prefix_length -= len(parse(min_text[:prefix_length], prefix_phrases))
    yield prefix_phrases
    for text in texts:
        parse(text[prefix_length:], seen := prefix_phrases.copy())
        yield seen - prefix_phrases


def _hash_phrase_sets(phrase_sets: Sequence[set[str]]) -> Ragged:
    phrase_bytes = Ragged.of_binary(
        pa.array(list(chain.from_iterable(phrase_sets)), pa.large_binary())
    )
    hashes = hash_spans(
        phrase_bytes.values, phrase_bytes.offsets[:-1], phrase_bytes.lengths
    ).astype("<u4")
    return Ragged.of_lengths(
        hashes, [len(phrases) for phrases in phrase_sets]
    ).distinct()


def _sorted_union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    merged = np.sort(np.concatenate([left, right]))
    return np.concatenate([merged[:1], merged[1:][merged[1:] != merged[:-1]]])


def _estimate_pair_similarities(
    pairs: Iterable[tuple[str | None, str | None]], size: int
) -> pa.Array:
    return pa.array(
        [
            _estimate_bottom_k_jaccard(left or "", right or "", size)
            for left, right in pairs
        ],
        pa.float64(),
    )


def _estimate_bottom_k_jaccard(left: str, right: str, size: int) -> float:
    """Estimate Jaccard similarity from the `size` smallest hashes of the union.

    These hashes are a random sample of the union, and both signatures are complete up to the largest of them.
    """
    merged = np.sort(
        np.frombuffer(base64.b64decode(left) + base64.b64decode(right), "<u4")
    )
    if not len(merged):
        return 1.0
    match_indices = np.flatnonzero(merged[1:] == merged[:-1])
    union_ranks = match_indices - np.arange(len(match_indices))
    return np.count_nonzero(union_ranks < size) / min(
        len(merged) - len(match_indices), size
    )
