"""Skew-aware window functions over ordered series, any of which may be far too large for one task.

A standard window sorts each series in one task, and salting would break the ordering. `Series` therefore
counts rows first. Normal-sized series use standard windows, which share one shuffle and one sort, with the
partition count scaled to the row count. Hot series are range-partitioned, numbered using partition offsets, and
then windowed in blocks of consecutive row numbers. Both paths are equivalent to one window over the whole series.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from sigmaloom.functions.numbers import integer_divide
from sigmaloom.operators.skew import (
    HotGroups,
    count_groups,
    find_hot_groups,
    broadcast_join_null_safe,
    repartition_by_group,
)
from sigmaloom.session import checkpoint

# Returns the ordered window spec of a series. Any columns passed to it are added to the partition keys.
WindowFactory = Callable[..., WindowSpec]


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate and the function that combines its partial results across blocks."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column


def running_sum(value: Column) -> RunningAggregate:
    """Return an aggregate for the cumulative sum of non-null values."""
    return RunningAggregate(F.sum, lambda acc, x: coalesce(acc + x, acc, x), value)


def running_max(value: Column) -> RunningAggregate:
    """Return an aggregate for the cumulative maximum of non-null values."""
    return RunningAggregate(F.max, greatest, value)


def running_min(value: Column) -> RunningAggregate:
    """Return an aggregate for the cumulative minimum of non-null values."""
    return RunningAggregate(F.min, least, value)


@dataclass(frozen=True)
class Series:
    """Rows grouped into ordered series with a 1-based `row_num`. Create instances with `Series.of`.

    Attributes:
        whole: Rows of the normal-sized series, each of which fits in one task.
        split: Rows of the hot series, or None if there are none.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    whole: DataFrame
    split: DataFrame | None = None
    hot: HotGroups | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        counts: DataFrame | None = None,
    ) -> Self:
        """Number the rows of `df`. This triggers a count, so checkpoint an input that is expensive to recompute.

        Pass `counts`, a summary with the keys and a `row_count`, to skip that scan of `df`.
        Hot series are checkpointed with all their columns, so select only the required ones first.
        Rows that tie in `order` stay in one partition; end it with a unique tiebreaker if many rows can tie.
        """
        if counts is None:
            row_count, hot_groups = count_groups(df, keys)
        else:
            (row_count,) = counts.agg(zeroifnull(F.sum("row_count"))).first()
            hot_groups = find_hot_groups(counts, keys, "row_count")
        whole, split = (
            (df, None)
            if hot_groups is None
            else (hot_groups.outside(df), hot_groups.inside(df))
        )
        return cls(
            keys, order, repartition_by_group(whole, keys, row_count), split, hot_groups
        ).renumbered(order)

    def renumbered(
        self, order: Sequence[Column | str], keep: Column | str = "true"
    ) -> Self:
        """Filter rows by `keep` and renumber them by `order`. Normal-sized series are re-sorted without a shuffle."""
        row_num = (
            row_number()
            .over(Window.partitionBy(*self.keys).orderBy(*order))
            .cast("long")
        )
        return replace(self, order=order)._derive(
            self.whole.where(keep).withColumn("row_num", row_num),
            lambda: _number_by_range(
                self.split.where(keep), self.keys, order, self.hot.block_count
            ),
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, including any derived columns."""
        return self.whole if self.split is None else self.whole.unionByName(self.split)

    def block(self, offset: int = 0) -> Column:
        """Return the 0-based block index of a row in `split`, or of the row `offset` rows after it."""
        return integer_divide(col("row_num") + (offset - 1), self.hot.block_rows)

    def blocks(self, lend: int = 0) -> DataFrame:
        """Partition `split` by `block_keys`, giving each block a copy of the preceding `lend` rows as overlap.

        Partition IDs are assigned explicitly. Otherwise Spark would coalesce the blocks, since they compress well.
        """
        partition_id = pmod(
            F.hash(*self.keys) + col("_block"), self.hot.block_count
        ).cast("int")
        exploded_df = self.split.withColumn(
            "_block", explode(sequence(self.block(), self.block(lend)))
        )
        return exploded_df.withColumn("_task", partition_id).repartitionById(
            self.hot.block_count, "_task"
        )

    @property
    def block_keys(self) -> list[str]:
        """The columns that identify a block in the output of `blocks`."""
        return [*self.keys, "_block", "_task"]

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        """Add columns that depend only on the current row."""
        return self._derive(
            self.whole.withColumns(columns), lambda: self.split.withColumns(columns)
        )

    def lookup(self, table: DataFrame, how: str = "inner") -> Self:
        """Join a table on the series keys. Normal-sized series are not reshuffled, and hot ones stay distributed."""
        join_keys = list(self.keys)
        if self.split is not None:
            table = checkpoint(table)
        return self._derive(
            self.whole.join(table, join_keys, how),
            lambda: self.hot.join(self.split, table, join_keys, how),
        )

    def trailing(
        self,
        lookback_rows: int,
        build_columns: Callable[[WindowFactory], Mapping[str, Column]],
    ) -> Self:
        """Add window expressions that read at most `lookback_rows` preceding rows."""
        return self.transform_trailing(
            lookback_rows, lambda df, window: df.withColumns(build_columns(window))
        )

    def transform_trailing(
        self, lookback_rows: int, step: Callable[[DataFrame, WindowFactory], DataFrame]
    ) -> Self:
        """Apply a chain of window operations that together read at most `lookback_rows` preceding rows.

        Each block gets a copy of that many preceding rows as overlap, which is dropped from the result.
        """

        def apply_to_hot_series() -> DataFrame:
            return step(self.blocks(lend=lookback_rows), self._block_window).where(
                col("_block") == self.block()
            )

        return self._derive(step(self.whole, self._whole_window), apply_to_hot_series)

    def running(self, **aggregates: RunningAggregate) -> Self:
        """Add cumulative aggregates from the start of the series to the current row."""

        def build_running_columns(window: WindowSpec) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return {
                name: spec.aggregate(spec.value).over(frame)
                for name, spec in aggregates.items()
            }

        def apply_to_hot_series() -> DataFrame:
            group_keys = [*self.keys, "_block"]
            preceding_window = Window.partitionBy(*self.keys).orderBy("_block")
            preceding_window = preceding_window.rowsBetween(
                Window.unboundedPreceding, -1
            )
            prefix_aggs = [
                spec.aggregate(spec.aggregate(spec.value))
                .over(preceding_window)
                .alias(name)
                for name, spec in aggregates.items()
            ]
            by_block = self.split.withColumn("_block", self.block()).groupBy(
                *group_keys
            )
            prefix_df = by_block.agg(struct(*prefix_aggs).alias("_before"))
            combined = {
                name: aggregates[name].combine(col("_before")[name], block_agg)
                for name, block_agg in build_running_columns(
                    self._block_window()
                ).items()
            }
            return (
                broadcast_join_null_safe(self.blocks(), prefix_df, group_keys)
                .withColumns(combined)
                .drop("_before")
            )

        return self._derive(
            self.whole.withColumns(build_running_columns(self._whole_window())),
            apply_to_hot_series,
        )

    def totals(self, **aggregates: Column) -> Self:
        """Add aggregates over the entire series to each of its rows."""
        frame = self._whole_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        def apply_to_hot_series() -> DataFrame:
            totals = self.split.groupBy(*self.keys).agg(
                *(agg.alias(name) for name, agg in aggregates.items())
            )
            return broadcast_join_null_safe(
                self.split.drop(*aggregates), totals, self.keys
            )

        whole = self.whole.withColumns(
            {name: agg.over(frame) for name, agg in aggregates.items()}
        )
        return self._derive(whole, apply_to_hot_series)

    def runs(
        self,
        continues_run: Callable[[Callable[[str], Column]], Column],
        output_col: str = "run_no",
    ) -> Self:
        """Assign a 1-based number to each run of consecutive rows, in `output_col`.

        `continues_run` returns whether a row belongs to the previous row's run. It receives a lag function
        that returns a column's value in the previous row. A null result starts a new run.
        """

        def flag_run_starts(window: WindowFactory) -> dict[str, Column]:
            is_same_run = (col("row_num") > 1) & continues_run(
                lambda column: lag(column).over(window())
            )
            return {output_col: when(is_same_run, 0).otherwise(1)}

        return self.trailing(1, flag_run_starts).running(
            **{output_col: running_sum(col(output_col))}
        )

    def _derive(self, whole: DataFrame, split: Callable[[], DataFrame]) -> Self:
        """Return a copy with new DataFrames; `split` is called only if there are hot series."""
        return replace(
            self,
            whole=whole,
            split=None if self.split is None else split().drop("_block", "_task"),
        )

    def _whole_window(self, *extra_keys: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _block_window(self, *extra_keys: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.block_keys, *extra_keys).orderBy("row_num")


def _number_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    num_partitions: int,
) -> DataFrame:
    """Add `row_num` via a parallel sort: the position in a partition plus the series' row count in earlier ones."""
    # Range boundaries are resampled in every job; checkpoint so that both uses below see the same partitioning.
    sorted_df = checkpoint(
        df.repartitionByRange(num_partitions, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    preceding_count = F.sum(count("*")).over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - count("*")
    offsets = sorted_df.groupBy(*keys, "_range").agg(
        (preceding_count + 1 - F.min("_place")).alias("_shift")
    )
    return (
        broadcast_join_null_safe(sorted_df, offsets, [*keys, "_range"])
        .withColumn("row_num", col("_place") + col("_shift"))
        .drop("_range", "_place", "_shift")
    )
