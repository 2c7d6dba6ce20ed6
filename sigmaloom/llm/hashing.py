"""Stable 64-bit hashes of words and n-grams, vectorised over batches of texts."""

from dataclasses import dataclass

import numpy as np

from sigmaloom.llm.ragged import Ragged, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Mask n selects the first n bytes of a little-endian word.
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Byte class lookup tables for `find_runs`. Bytes of non-ASCII characters are treated as letters.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)], np.uint8)
LETTER_OR_DIGIT = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class ByteRuns:
    """Contiguous spans of `texts.values`. The spans of text i are at indices `offsets[i]:offsets[i + 1]`."""

    texts: Ragged
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        return Ragged(
            hash_spans(self.texts.values, self.starts, self.lengths), self.offsets
        )


def find_runs(texts: Ragged, class_table: np.ndarray) -> ByteRuns:
    """Find the maximal runs of bytes of the same class in each text, excluding class 0."""
    byte_classes = class_table.take(texts.values)
    starts = np.flatnonzero(texts.holding(byte_classes).run_starts())
    lengths = np.diff(starts, append=len(byte_classes))
    nonzero_runs = np.flatnonzero(byte_classes[starts])
    starts = starts[nonzero_runs]
    return ByteRuns(
        texts, starts, lengths[nonzero_runs], np.searchsorted(starts, texts.offsets)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    values = values + GOLDEN_GAMMA
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset, including `len(data)`, as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span in full, regardless of its length."""
    chunks = sliding_uint64_windows(data)
    hashes = mix64(
        chunks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    byte_offsets = 8 * concat_ranges(np.ones_like(long_spans), tail_counts)
    tail_chunks = (
        chunks[starts[span_ids] + byte_offsets]
        & _BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    np.add.at(
        hashes, span_ids, mix64(mix64(tail_chunks) + byte_offsets.astype(np.uint64))
    )
    return mix64(hashes)


def hash_ngrams(tokens: Ragged, size: int) -> Ragged:
    """Hash every n-gram of `size` consecutive token hashes in each row."""
    count = max(len(tokens.values) - size + 1, 0)
    hashes = tokens.values[:count].copy()
    for offset in range(1, size):
        hashes *= GOLDEN_GAMMA
        hashes += tokens.values[offset : offset + count]
    lengths = np.maximum(tokens.lengths - size + 1, 0)
    return Ragged.of_lengths(
        mix64(hashes[concat_ranges(tokens.offsets[:-1], lengths)]), lengths
    )


def count_hash_buckets(
    hash_arrays: list[Ragged], bits: int
) -> tuple[Ragged, np.ndarray]:
    """Bucket each row's hashes from all `hash_arrays` by their top `bits` bits.

    Returns each row's non-empty buckets in ascending order, and their counts.
    """
    num_rows = len(hash_arrays[0])
    key_type = np.uint32 if num_rows < 2 ** (32 - bits) else np.uint64
    row_keys = np.arange(num_rows + 1, dtype=key_type) << bits

    def pack_keys(hashes: Ragged) -> np.ndarray:
        buckets = (hashes.values >> (8 * hashes.values.itemsize - bits)).astype(
            key_type, copy=False
        )
        return buckets | np.repeat(row_keys[:-1], hashes.lengths)

    keys = np.concatenate([pack_keys(hashes) for hashes in hash_arrays])
    keys.sort()
    run_starts = np.flatnonzero(Ragged.of_lengths(keys, [len(keys)]).run_starts())
    unique_keys = keys[run_starts]
    buckets = Ragged(
        (unique_keys & (2**bits - 1)).astype(np.int32),
        np.searchsorted(unique_keys, row_keys),
    )
    return buckets, np.diff(run_starts, append=len(keys))
