"""Change point detection by binary segmentation, including for series too large for a single task.

A *point* is a position (`place`, the number of readings so far) and its running `total` in standard deviations.
A split's score depends only on its own point and the endpoints of its segment. The whole split tree is therefore
planned from a few candidate points, and one distributed pass checks the entire plan against every *stretch*
(contiguous chunk of rows). Better candidates are added until none remain. The result matches splitting level by level.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    get,
    inline,
    sequence,
    sort_array,
    struct,
    transform,
)

from sigmaloom.functions.numbers import integer_divide
from sigmaloom.operators.arrow import (
    group_indices,
    map_groups,
    extend_schema,
    append_fields,
)
from sigmaloom.session import checkpoint, get_shuffle_partitions
from sigmaloom.settings import TOLERANCE

# Approximate cap on the local splits that seed the first plan. It affects only the number of passes, not the result.
_FIRST_GUESSES = 500_000

# A segment covers the positions in (`start`, `end`]. `best` is the highest split score that the plan found in it.
_SEGMENT_SCHEMA = pa.struct(
    {
        **dict.fromkeys(("start", "end"), pa.int64()),
        **dict.fromkeys(("opening", "closing", "best"), pa.float64()),
        "is_cut": pa.bool_(),
    }
)


@dataclass(frozen=True)
class SplitRule:
    """Split where the two sides' means differ by the most standard errors, breaking ties by earliest position.

    Attributes:
        min_readings: Minimum number of readings on each side of a split.
        threshold: The score that the best split must exceed.
    """

    min_readings: int = 5
    threshold: float = 4.0

    def segment_starts(
        self, z_scores: np.ndarray, group_starts: np.ndarray
    ) -> np.ndarray:
        """Return the final segments' start indices. Each iteration scores every split of the newly created segments."""
        # Accumulate per group so that outliers in one group do not reduce floating-point precision in the others.
        totals = np.concatenate(
            [np.cumsum(group) for group in np.split(z_scores, group_starts[1:])]
        )
        boundaries = [group_starts]
        starts = group_starts
        ends = np.append(group_starts[1:], len(z_scores))
        while (long_enough := ends - starts >= 2 * self.min_readings).any():
            starts = starts[long_enough]
            ends = ends[long_enough]
            candidate_counts = ends - starts - 2 * self.min_readings + 1
            offsets = np.cumsum(candidate_counts) - candidate_counts
            segment_ids = group_indices(offsets, candidate_counts.sum())

            left_counts = (
                np.arange(len(segment_ids)) - offsets[segment_ids] + self.min_readings
            )
            candidates = starts[segment_ids] + left_counts
            start_totals = (totals[starts] - z_scores[starts])[segment_ids]
            end_totals = totals[ends - 1][segment_ids]
            scores = _score_splits(
                left_counts,
                ends[segment_ids] - candidates,
                totals[candidates - 1] - start_totals,
                end_totals - totals[candidates - 1],
            )

            best_scores = np.maximum.reduceat(scores, offsets)
            best_candidates = np.where(
                scores >= best_scores[segment_ids] - TOLERANCE,
                candidates,
                len(z_scores),
            )
            should_split = best_scores > self.threshold + TOLERANCE
            splits = np.minimum.reduceat(best_candidates, offsets)[should_split]
            boundaries.append(splits)
            starts = np.append(starts[should_split], splits)
            ends = np.append(splits, ends[should_split])
        return np.sort(np.concatenate(boundaries))

    def rate(
        self, positions: np.ndarray, totals: np.ndarray, piece: Sequence[float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the points that can split segment `piece`. `positions` must be ascending."""
        start, end, start_total, end_total = piece
        indices = np.arange(
            *np.searchsorted(
                positions, [start + self.min_readings, end - self.min_readings + 1]
            )
        )
        positions = positions[indices]
        totals = totals[indices]
        return indices, _score_splits(
            positions - start, end - positions, totals - start_total, end_total - totals
        )


def split_series(
    df: DataFrame,
    keys: Sequence[str],
    rule: SplitRule,
    rows_per_stretch: int,
    max_segment_rows: int,
) -> DataFrame:
    """Split each series until every segment has at most `max_segment_rows` rows or cannot be split further.

    `df` must have `row_num`, the running `total` and a `stretch` ID for each chunk of `rows_per_stretch` rows.
    The result has each segment's `start` and `end`, repeated for every stretch that the segment overlaps.
    """
    totals = sort_array(collect_list(struct("row_num", "total")))["total"].alias(
        "totals"
    )
    repartitioned = df.repartition(
        get_shuffle_partitions(df.sparkSession), *keys, "stretch"
    )
    stretches = checkpoint(
        repartitioned.groupBy(*keys, "stretch").agg(
            F.min("row_num").alias("first"), totals
        )
    )
    candidates = checkpoint(_find_initial_candidates(stretches, keys, rule))
    stretch_ids = sequence(
        integer_divide(col("start"), rows_per_stretch),
        integer_divide(col("end") - 1, rows_per_stretch),
    )
    while True:
        segments = checkpoint(
            _plan_splits(candidates, keys, rule, max_segment_rows)
        ).withColumn("stretch", explode(stretch_ids))
        oversized = segments.where(col("end") - col("start") > max_segment_rows)
        new_candidates = checkpoint(
            _challengers(stretches, oversized, keys, rule).join(
                candidates, [*keys, "place"], "left_anti"
            )
        )
        if new_candidates.isEmpty():
            return segments.where("NOT is_cut").select(*keys, "stretch", "start", "end")
        candidates = checkpoint(candidates.unionByName(new_candidates))


def _score_splits(
    before: np.ndarray, after: np.ndarray, sum_before: np.ndarray, sum_after: np.ndarray
) -> np.ndarray:
    return np.abs(sum_before / before - sum_after / after) * np.sqrt(
        before / (before + after) * after
    )


def _find_initial_candidates(
    stretches: DataFrame, keys: Sequence[str], rule: SplitRule
) -> DataFrame:
    """Return the points around each stretch's local splits and boundaries, including the end of the series."""
    max_splits_per_stretch = max(_FIRST_GUESSES // stretches.count(), 1)

    def find_candidate_indices(totals: np.ndarray) -> list[int]:
        splits = rule.segment_starts(
            np.diff(totals, prepend=totals[0]), np.zeros(1, int)
        )[:max_splits_per_stretch]
        neighbours = np.append(splits, len(totals))[:, None] + np.arange(
            -rule.min_readings, rule.min_readings
        )
        return np.unique(neighbours.clip(0, len(totals) - 1)).tolist()

    @arrow_udf("array<int>")
    def find_candidates_udf(totals_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_candidate_indices(totals.values.to_numpy())
                for totals in totals_batch
            ],
            pa.list_(pa.int32()),
        )

    return _select_chosen_points(
        stretches.withColumn("chosen", find_candidates_udf("totals")), keys
    )


def _plan_splits(
    candidates: DataFrame, keys: Sequence[str], rule: SplitRule, max_segment_rows: int
) -> DataFrame:
    """Return a `_SEGMENT_SCHEMA` row for every segment in the tree built by splitting only at `candidates`."""

    def generate_segments(positions: np.ndarray, totals: np.ndarray) -> Iterator[tuple]:
        stack = [(0, positions[-1], 0.0, totals[-1])]
        while stack:
            start, end, start_total, end_total = segment = stack.pop()
            indices, scores = rule.rate(positions, totals, segment)
            best_score = scores.max(initial=0.0)
            should_split = bool(
                end - start > max_segment_rows
                and best_score > rule.threshold + TOLERANCE
            )
            yield *segment, best_score, should_split
            if should_split:
                split = indices[np.argmax(scores >= best_score - TOLERANCE)]
                stack += [
                    (start, positions[split], start_total, totals[split]),
                    (positions[split], end, totals[split], end_total),
                ]

    def plan_groups(series: pa.Table, starts: np.ndarray) -> pa.Table:
        positions = series["place"].to_numpy()
        totals = series["total"].to_numpy()
        segments_by_group = [
            list(generate_segments(positions[a:b], totals[a:b]))
            for a, b in pairwise([*starts, series.num_rows])
        ]
        key_rows = series.select(keys).take(
            np.repeat(starts, [len(segments) for segments in segments_by_group])
        )
        return append_fields(
            key_rows,
            [segment for segments in segments_by_group for segment in segments],
            _SEGMENT_SCHEMA,
        )

    return map_groups(
        candidates,
        keys,
        ["place"],
        plan_groups,
        extend_schema(candidates.select(*keys), _SEGMENT_SCHEMA),
    )


def _challengers(
    stretches: DataFrame, pieces: DataFrame, keys: Sequence[str], rule: SplitRule
) -> DataFrame:
    """Return the top-scoring point and its earliest tie per stretch and segment, unless the plan has better ones."""

    def find_candidate_indices(
        first_position: int, totals: np.ndarray, segments: pa.StructArray
    ) -> list[int]:
        positions = np.arange(first_position, first_position + len(totals))
        selected = set()
        *endpoints, best_scores = (field.to_numpy() for field in segments.flatten())
        min_scores = np.maximum(best_scores, rule.threshold) - TOLERANCE
        for i in np.flatnonzero(
            _compute_score_upper_bounds(positions, totals, endpoints, rule)
            >= min_scores - TOLERANCE
        ):
            indices, scores = rule.rate(
                positions, totals, [field[i] for field in endpoints]
            )
            if (top_score := scores.max(initial=-1.0)) >= min_scores[i]:
                selected |= {
                    indices[scores.argmax()],
                    indices[
                        np.argmax(scores >= max(min_scores[i], top_score - TOLERANCE))
                    ],
                }
        return sorted(selected)

    @arrow_udf("array<int>")
    def find_candidates_udf(
        first_positions: pa.Array, totals_batch: pa.Array, plans: pa.Array
    ) -> pa.Array:
        rows = zip(first_positions.to_pylist(), totals_batch, plans, strict=True)
        indices = [
            find_candidate_indices(
                first_position, totals.values.to_numpy(), plan.values
            )
            for first_position, totals, plan in rows
        ]
        return pa.array(indices, pa.list_(pa.int32()))

    segment_struct = struct("start", "end", "opening", "closing", "best")
    plans = pieces.groupBy(*keys, "stretch").agg(
        collect_list(segment_struct).alias("plan")
    )
    joined = stretches.join(plans, [*keys, "stretch"])
    return _select_chosen_points(
        joined.withColumn("chosen", find_candidates_udf("first", "totals", "plan")),
        keys,
    )


def _compute_score_upper_bounds(
    positions: np.ndarray,
    totals: np.ndarray,
    pieces: Sequence[np.ndarray],
    rule: SplitRule,
) -> np.ndarray:
    """Return an upper bound on a stretch's split scores within each segment.

    A score is a point's distance from the segment's chord, divided by a factor that is smallest at an end of the stretch.
    """
    start, end, start_total, end_total = pieces
    edges = np.maximum(positions[0], start + rule.min_readings), np.minimum(
        positions[-1], end - rule.min_readings
    )
    edges = np.clip(edges, start + 1, end - 1)
    stretch_chord = positions[[0, -1]], totals[[0, -1]]
    chord_gaps = np.abs(
        np.interp(edges, *stretch_chord)
        - start_total
        - (end_total - start_total) * ((edges - start) / (end - start))
    )
    max_distance = (
        chord_gaps.max(axis=0)
        + np.abs(totals - np.interp(positions, *stretch_chord)).max()
    )
    rounding_margin = 8 * np.spacing(
        np.abs(totals).max() + np.abs(start_total) + np.abs(end_total)
    )
    return (max_distance + rounding_margin) / np.sqrt(
        (edges - start) / (end - start) * (end - edges)
    ).min(axis=0)


def _select_chosen_points(stretches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each stretch's `chosen` indices into one row per point."""
    points = transform(
        "chosen",
        lambda index: struct(
            (col("first") + index).alias("place"), get("totals", index).alias("total")
        ),
    )
    return stretches.select(*keys, inline(points))
