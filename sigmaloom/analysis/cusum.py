"""Two-sided CUSUM (cumulative sum) chart that resets after each signal.

Resets make the sums depend on every earlier reading, but the computation is still vectorised. Each sum equals
the prefix sum minus its minimum since the last reset. The prefix sums therefore give, for every position at once,
the next signal after a reset at that position, and following these pointers from the start yields all signals.

A hot (skewed) series takes two passes over its blocks, regardless of its values. The first summarises each block's
final state as a function of its initial state. The actual state is then propagated using one row per block, and the
second pass processes every block from its initial state.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sigmaloom.analysis.charts import build_series_with_baseline
from sigmaloom.operators.arrow import (
    map_groups,
    extend_schema,
    append_arrays,
    append_fields,
)
from sigmaloom.operators.series import Series
from sigmaloom.operators.skew import broadcast_join_null_safe
from sigmaloom.session import checkpoint
from sigmaloom.settings import PRODUCT_CHART, TOLERANCE, Chart

_SIDES = np.array(["high", "low"])
_SIGNAL_SCHEMA = pa.struct(
    {"side": pa.string(), "cusum": pa.float64(), "run_length": pa.int64()}
)

# A state has four values: the high and low sums, then their run lengths (consecutive readings with the sum above zero).
_FLOAT_LIST_TYPE = pa.list_(pa.float64())
_ENTRY_STATE_SCHEMA = pa.struct({"entry": _FLOAT_LIST_TYPE})

# `size` is the block's reading count. Starting from zero, `plain` is its final state and `signals` is whether it
# signals. `gains` and `dips` hold each side's final and minimum prefix sum. `peaks` has one flattened record per new
# running maximum of a side's prefix sum: the side, position, value, and final state if a signal occurs there.
_BLOCK_SUMMARY_SCHEMA = pa.struct(
    {
        "size": pa.int64(),
        "signals": pa.bool_(),
        **dict.fromkeys(("plain", "gains", "dips", "peaks"), _FLOAT_LIST_TYPE),
    }
)


@dataclass(frozen=True)
class _CusumRule:
    slack: float
    limit: float

    def steps(self, z_scores: np.ndarray) -> np.ndarray:
        """Return each reading's increment to the high and low sums."""
        return np.stack([z_scores, -z_scores]) - self.slack


def detect_cusum_signals(
    readings: DataFrame,
    limits: DataFrame,
    slack: float = 0.5,
    threshold: float = 5.0,
    chart: Chart = PRODUCT_CHART,
) -> DataFrame:
    """Return the readings where a sum exceeds `threshold`, with its `side`, `cusum` value and `run_length`.

    `slack` and `threshold` are in baseline standard deviations.
    """
    rule = _CusumRule(slack, threshold + TOLERANCE)
    series = build_series_with_baseline(readings, limits, chart).with_columns(
        {"z": (col(chart.value) - col("mean")) / col("std_dev")}
    )
    output_columns = [*chart.tiebreak, *chart.keys, chart.time, *_SIGNAL_SCHEMA.names]
    signals = _detect_signals(series.whole, series.keys, chart.order, rule).select(
        *output_columns
    )
    if series.split is None:
        return signals
    join_keys = [*series.keys, "_block"]
    rows_with_state = broadcast_join_null_safe(
        series.split.withColumn("_block", series.block()),
        _entries(series, rule),
        join_keys,
    )
    blocks = replace(series, split=rows_with_state).blocks()
    return signals.union(
        _detect_signals(blocks, series.block_keys, chart.order, rule).select(
            *output_columns
        )
    )


class _PrefixSums:
    """Prefix sums of both sides at positions 0 to n, as integer multiples of `unit` so that differences are exact.

    Attributes:
        following: For each position, the next signal after a reset there, or the position itself if there is none.
    """

    def __init__(self, increments: np.ndarray, limit: float) -> None:
        positions = np.arange(increments.shape[1] + 1)
        # Clipping is safe: an increment of twice the limit signals, or zeroes its sum, just as any larger one does.
        self.unit = 2.0 ** math.ceil(math.log2(2 * limit * len(positions)) - 61)
        quantised_increments = np.rint(
            increments.clip(-2 * limit, 2 * limit) / self.unit
        ).astype(np.int64)
        self.sides = np.pad(quantised_increments.cumsum(axis=1), [(0, 0), (1, 0)])

        # A position signals after any reset up to the last position whose prefix sum is more than the limit below its own.
        quantised_limit = int(limit / self.unit)
        latest_reset = np.full(len(positions), -1)
        for totals in self.sides:
            ends = np.flatnonzero(
                totals - np.minimum.accumulate(totals) > quantised_limit
            )
            latest_reset[ends] = np.maximum(
                latest_reset[ends],
                _find_last_below(totals, ends, totals[ends] - quantised_limit),
            )
        next_signals = np.searchsorted(np.maximum.accumulate(latest_reset), positions)
        self.following = np.where(
            next_signals < len(positions), next_signals, positions
        )

    def restarts(self) -> np.ndarray:
        """Return position 0 and every signal reachable from it, using pointer doubling."""
        visited = np.zeros(1, np.int64)
        jump_table = self.following
        while self.following[visited[-1]] != visited[-1]:
            visited = np.concatenate([visited, jump_table[visited]])
            jump_table = jump_table[jump_table]
        return np.unique(visited)

    def final_states(self, resets: np.ndarray) -> np.ndarray:
        """Return the state at the last position, with one row per starting position in `resets`."""
        jump_table = self.following
        sums = []
        run_lengths = []
        while not np.array_equal(jump_table[resets], resets):
            resets = jump_table[resets]
            jump_table = jump_table[jump_table]
        for totals in self.sides:
            minima = np.minimum.accumulate(totals[::-1])[::-1][resets]
            sums.append((totals[-1] - minima) * self.unit)
            run_lengths.append(
                self.run_lengths(totals, np.full(len(minima), len(totals) - 1), minima)
            )
        return np.column_stack([*sums, *run_lengths])

    def run_lengths(
        self, totals: np.ndarray, positions: np.ndarray, minima: np.ndarray
    ) -> np.ndarray:
        """Return the number of readings since a side's prefix sum was last at its minimum."""
        return positions - _find_last_below(
            totals, positions + 1, minima + math.ceil(TOLERANCE / self.unit)
        )


def _find_last_below(
    values: np.ndarray, ends: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """For each end, return the last earlier index whose value is below its threshold. Such an index must exist.

    The search skips backwards over aligned power-of-two ranges with no match, in increasing then decreasing size.
    """
    min_tree, ends = [values], ends.copy()
    while len(min_tree[-1]) > 1:
        min_tree.append(
            np.minimum.reduceat(min_tree[-1], np.arange(0, len(min_tree[-1]), 2))
        )
    for level, minima in enumerate(min_tree):
        ends -= (
            (ends & -ends == 2**level) & (minima[(ends >> level) - 1] >= thresholds)
        ) * 2**level
    for level, minima in reversed(list(enumerate(min_tree))):
        ends -= (
            (ends & -ends >= 2**level) & (minima[(ends >> level) - 1] >= thresholds)
        ) * 2**level
    return ends - 1


def _detect_signals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rule: _CusumRule
) -> DataFrame:
    """Detect signals per group, starting from its `entry` state, or from zero if that column is absent."""
    passthrough_columns = [*keys, *order_by]
    has_initial_state = "entry" in df.columns

    def detect_in_groups(groups: pa.Table, starts: np.ndarray) -> pa.Table:
        initial_states = (
            np.stack(groups["entry"].take(starts).to_numpy())
            if has_initial_state
            else np.zeros((len(starts), 4))
        )
        # Prepend two increments to each group: one to force a reset and one to load the initial state.
        seed_increments = np.stack(
            [np.full((2, len(starts)), np.inf), initial_states[:, :2].T], axis=2
        ).reshape(2, -1)
        increments = np.insert(
            rule.steps(groups["z"].to_numpy()),
            np.repeat(starts, 2),
            seed_increments,
            axis=1,
        )
        forced_resets = starts + 2 * np.arange(len(starts)) + 1
        prefix_sums = _PrefixSums(increments, rule.limit)
        resets = prefix_sums.restarts()
        signal_indices = np.flatnonzero(~np.isin(resets[1:], forced_resets))
        positions = resets[signal_indices + 1]
        group_ids = np.searchsorted(forced_resets, positions) - 1

        sums, run_lengths = np.zeros((2, 2, len(positions)))
        for side, totals in enumerate(prefix_sums.sides):
            minima = np.minimum.reduceat(totals, resets)[signal_indices]
            sums[side] = (
                totals[positions - 1] - minima
            ) * prefix_sums.unit + increments[side, positions - 1]
            run_lengths[side] = prefix_sums.run_lengths(totals, positions, minima)
            run_lengths[side] += (
                positions - run_lengths[side] == forced_resets[group_ids]
            ) * (initial_states[group_ids, 2 + side] - 1)
        sides = sums.argmax(axis=0)
        signal_arrays = [
            _SIDES[sides],
            sums.max(axis=0),
            np.choose(sides, run_lengths).astype(np.int64),
        ]
        return append_arrays(
            groups.select(passthrough_columns).take(positions - 2 * group_ids - 3),
            signal_arrays,
            _SIGNAL_SCHEMA,
        )

    input_df = df.select(
        *passthrough_columns, "z", *(["entry"] if has_initial_state else [])
    )
    return map_groups(
        input_df,
        keys,
        order_by,
        detect_in_groups,
        extend_schema(df.select(*passthrough_columns), _SIGNAL_SCHEMA),
    )


def _entries(series: Series, rule: _CusumRule) -> DataFrame:
    """Compute the initial state of each block of the hot series."""
    block_id_columns = [*series.keys, "_block"]

    def summarise_blocks(blocks: pa.Table, starts: np.ndarray) -> pa.Table:
        summaries = [
            _summarise_block(z_scores, rule)
            for z_scores in np.split(blocks["z"].to_numpy(), starts[1:])
        ]
        return append_fields(
            blocks.select(block_id_columns).take(starts),
            summaries,
            _BLOCK_SUMMARY_SCHEMA,
        )

    def propagate_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = np.zeros(4)
        for batch in batches:
            initial_states = []
            for summary in batch.to_pylist():
                initial_states.append(state if summary["_block"] else np.zeros(4))
                state = _compute_final_state(initial_states[-1], summary, rule)
            yield append_arrays(
                batch.select(block_id_columns), [initial_states], _ENTRY_STATE_SCHEMA
            )

    blocks = series.blocks().select(*series.block_keys, "row_num", "z")
    block_ids = blocks.select(*block_id_columns)
    summaries = map_groups(
        blocks,
        series.block_keys,
        ["row_num"],
        summarise_blocks,
        extend_schema(block_ids, _BLOCK_SUMMARY_SCHEMA),
    )
    sorted_summaries = summaries.repartition(*series.keys).sortWithinPartitions(
        *block_id_columns
    )
    return checkpoint(
        sorted_summaries.mapInArrow(
            propagate_state, extend_schema(block_ids, _ENTRY_STATE_SCHEMA)
        )
    )


def _summarise_block(z_scores: np.ndarray, rule: _CusumRule) -> tuple:
    """Return a `_BLOCK_SUMMARY_SCHEMA` record. Nonzero initial sums can only move the first signal earlier, to a peak."""
    prefix_sums = _PrefixSums(rule.steps(z_scores), rule.limit)
    peaks = []
    first_signal = int(prefix_sums.following[0])
    for side, totals in enumerate(prefix_sums.sides[:, : first_signal or None]):
        positions = np.flatnonzero(np.diff(np.maximum.accumulate(totals))) + 1
        peak_fields = [
            np.full(len(positions), side),
            positions,
            totals[positions] * prefix_sums.unit,
            prefix_sums.final_states(positions),
        ]
        peaks.append(np.column_stack(peak_fields).ravel())
    final_totals = prefix_sums.sides[:, -1] * prefix_sums.unit
    min_totals = prefix_sums.sides.min(axis=1) * prefix_sums.unit
    return (
        len(z_scores),
        first_signal > 0,
        prefix_sums.final_states(np.zeros(1, int))[0],
        final_totals,
        min_totals,
        np.concatenate(peaks),
    )


def _compute_final_state(
    initial_state: np.ndarray, summary: dict, rule: _CusumRule
) -> np.ndarray:
    peaks = np.reshape(summary["peaks"], (-1, 7))
    state_from_zero = np.array(summary["plain"])
    signal_peaks = peaks[
        initial_state[peaks[:, 0].astype(int)] + peaks[:, 2] > rule.limit
    ]
    if len(signal_peaks):
        return signal_peaks[signal_peaks[:, 1].argmin(), 3:]
    stays_positive = (initial_state[:2] + summary["dips"] >= TOLERANCE) & (
        not summary["signals"]
    )
    return np.where(
        np.tile(stays_positive, 2),
        initial_state + [*summary["gains"], summary["size"], summary["size"]],
        state_from_zero,
    )
