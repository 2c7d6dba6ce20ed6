"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

A BWT has one row per suffix, in sorted order, storing the symbol that precedes the suffix. Symbols are byte values
plus one, which cannot overflow for UTF-8; 0 is the string terminator and matches nothing, not even another 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from sigmaloom.llm.hashing import sliding_uint64_windows
from sigmaloom.llm.ragged import Ragged

# Two ranks and a position are packed into a single 64-bit sort key.
_POSITION_BITS = 21
_INITIAL_PREFIX_LENGTH = 5
MAX_SHARD_SYMBOLS = 2**_POSITION_BITS - _INITIAL_PREFIX_LENGTH


@dataclass(frozen=True)
class MergedBwt:
    """Multiple BWTs merged, with suffixes ordered by their first `depth` symbols.

    Rows are indexed consecutively across the input transforms.

    Attributes:
        places: Each row's suffix rank in the merged order. Suffixes tied on `depth` symbols share the lowest rank.
        common_prefixes: Longest common prefix (LCP) length of each rank with the previous one, capped at `depth`,
            plus a trailing sentinel.
        strings: Index of the string containing each row's suffix, also consecutive across the transforms.
        lengths: Length of each row's suffix.
    """

    depth: int
    places: np.ndarray
    common_prefixes: np.ndarray
    strings: np.ndarray
    lengths: np.ndarray

    def in_repeated_interval(self) -> np.ndarray:
        """Return a mask of the rows whose suffix shares its first `depth` symbols with another suffix."""
        return self.common_prefixes[self.places + 1] >= self.depth


def transform(strings: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT of one shard of strings, and the input string indices in BWT order."""
    symbols = np.insert(strings.values + np.uint8(1), strings.offsets[1:], 0)
    suffix_array = _build_suffix_array(symbols)
    terminator_positions = strings.offsets[1:] + np.arange(len(strings))
    return symbols[suffix_array - 1], np.searchsorted(
        terminator_positions, suffix_array[: len(strings)]
    )


def merge(transforms: Sequence[np.ndarray], depth: int) -> MergedBwt:
    """Merge BWTs without reading the original texts or comparing suffixes directly.

    After pass h, the interleave is sorted by the first h symbols. The next pass stably sorts the rows by their
    preceding symbol, extending this to h + 1 (Holt and McMillan, 2014). The pass that separates two adjacent rows
    gives their LCP length (Egidi and Manzini, 2017). Each pass processes only the rows in newly split blocks, so
    the cost does not grow with the length of repeated substrings.
    """
    symbols = np.concatenate(transforms)
    lf_mapping = np.empty(len(symbols), np.int32)
    first_symbols = np.empty_like(symbols)
    offset = 0
    for shard in transforms:
        # LF mapping: the k-th occurrence of a symbol maps to the k-th suffix that starts with it.
        order = np.argsort(shard, kind="stable")
        lf_mapping[offset + order] = np.arange(offset, offset + len(shard))
        first_symbols[offset : offset + len(shard)] = shard[order]
        offset += len(shard)

    interleave = _Interleave(len(symbols), depth)
    rows = np.argsort(first_symbols, kind="stable")
    group_offsets = np.flatnonzero(
        _mark_value_changes(first_symbols[rows]) | (first_symbols[rows] == 0)
    )
    sorts_after = np.zeros(len(group_offsets), bool)
    for lcp_length in range(depth):
        rows, group_ids, sorts_after = interleave.split(
            rows, group_offsets, sorts_after, lcp_length
        )
        prev_symbols = symbols[rows]
        symbol_order = np.argsort(prev_symbols, kind="stable")[
            len(rows) - np.count_nonzero(prev_symbols) :
        ]
        if not len(symbol_order):
            break
        rows = lf_mapping[rows[symbol_order]]
        group_ids = group_ids[symbol_order]
        group_offsets = np.flatnonzero(
            _mark_value_changes(group_ids)
            | _mark_value_changes(prev_symbols[symbol_order])
        )
        sorts_after = sorts_after[group_ids[group_offsets]]
    string_ids, lengths = _traverse_backward(
        symbols, lf_mapping, np.flatnonzero(first_symbols == 0)
    )
    return MergedBwt(
        depth,
        interleave.starts[interleave.blocks],
        interleave.common_prefixes,
        string_ids,
        lengths,
    )


class _Interleave:
    """Partition refinement state. Each block is an interval of the merged order whose rows are still tied."""

    def __init__(self, size: int, depth: int) -> None:
        self.blocks = np.zeros(size, np.int32)
        self.starts, self.sizes = np.zeros((2, size), np.int32)
        self.sizes[0], self.count = size, 1
        self.common_prefixes = np.full(size + 1, depth, np.int32)
        self.common_prefixes[[0, size]] = 0

    def split(
        self,
        rows: np.ndarray,
        group_offsets: np.ndarray,
        sorts_after: np.ndarray,
        lcp_length: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split groups of `rows` off their parent blocks, whose suffixes share `lcp_length` leading symbols.

        Groups start at `group_offsets`, and those with the same parent must be adjacent and sorted. Each is placed
        before the parent's remaining rows, or after them if `sorts_after` is set. The remaining rows keep the
        parent's block id; if there are none, the largest group does. Returns the rows in the new blocks, each
        row's zero-based index among those blocks, and whether each new block sorts after the retained one.
        """
        sizes = np.append(group_offsets[1:], len(rows)) - group_offsets
        parents = self.blocks[rows[group_offsets]]
        is_first_group = _mark_value_changes(parents)
        first_groups = np.flatnonzero(is_first_group)
        parent_idx = np.cumsum(is_first_group) - 1
        parents = parents[first_groups]
        remaining = self.sizes[parents] - np.add.reduceat(sizes, first_groups)
        starts = (
            (self.starts[parents] - group_offsets[first_groups])[parent_idx]
            + group_offsets
            + remaining[parent_idx] * sorts_after
        )

        largest = (
            np.maximum.reduceat(sizes << 32 | np.arange(len(sizes)), first_groups)
            & 0xFFFFFFFF
        )
        remaining_starts = self.starts[parents] + np.add.reduceat(
            sizes * ~sorts_after, first_groups
        )
        self.starts[parents] = retained_starts = np.where(
            remaining > 0, remaining_starts, starts[largest]
        )
        self.sizes[parents] = np.where(remaining > 0, remaining, sizes[largest])

        distance = starts - retained_starts[parent_idx]
        rows = rows[np.repeat(distance != 0, sizes)]
        split_groups = np.flatnonzero(distance)
        starts = starts[split_groups]
        sizes = sizes[split_groups]
        sorts_after = distance[split_groups] > 0
        group_ids = np.repeat(np.arange(len(split_groups), dtype=np.int32), sizes)
        new_blocks = slice(self.count, self.count + len(split_groups))
        self.blocks[rows], self.starts[new_blocks], self.sizes[new_blocks] = (
            self.count + group_ids,
            starts,
            sizes,
        )
        self.common_prefixes[np.where(sorts_after, starts, starts + sizes)] = lcp_length
        self.count = new_blocks.stop
        return rows, group_ids, sorts_after


def _traverse_backward(
    symbols: np.ndarray, lf_mapping: np.ndarray, end_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Follow the LF mapping from the end of every string to compute each row's string index and suffix length."""
    string_ids, lengths = np.empty((2, len(symbols)), np.int32)
    rows = end_rows
    active_ids = np.arange(len(end_rows))
    length = 0
    while len(rows):
        string_ids[rows], lengths[rows] = active_ids, length
        is_active = symbols[rows] != 0
        rows = lf_mapping[rows[is_active]]
        active_ids = active_ids[is_active]
        length = length + 1
    return string_ids, lengths


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    if size > MAX_SHARD_SYMBOLS:
        raise ValueError(
            f"A shard holds at most {MAX_SHARD_SYMBOLS} symbols, not {size}"
        )
    # Positions past the end get the lowest ranks so that the shorter of two tied suffixes sorts first.
    suffix_array = np.arange(size)
    ranks = np.arange(size + _INITIAL_PREFIX_LENGTH - 1, -1, -1)
    slots = np.arange(size)
    tied = np.arange(size)
    prefix_length = _INITIAL_PREFIX_LENGTH
    keys = (
        sliding_uint64_windows(symbols)[:-1].byteswap()
        >> 8 * (8 - _INITIAL_PREFIX_LENGTH)
    ).view(np.int64)
    while len(tied):
        sorted_keys = np.sort(keys << _POSITION_BITS | tied)
        is_group_start = _mark_value_changes(sorted_keys >> _POSITION_BITS)
        suffix_array[slots] = tied = sorted_keys & (2**_POSITION_BITS - 1)
        ranks[tied] = (
            np.maximum.accumulate(slots * is_group_start) + _INITIAL_PREFIX_LENGTH
        )
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots, tied = slots[unresolved], tied[unresolved]
        keys = ranks[tied] << _POSITION_BITS | ranks.take(
            tied + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffix_array


def _mark_value_changes(values: np.ndarray) -> np.ndarray:
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed
