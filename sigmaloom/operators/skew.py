"""Detect hot groups that are too large for one task, and join them without creating skewed partitions."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from sigmaloom.session import get_shuffle_partitions

_log = logging.getLogger(__name__)

# Spark config key for the minimum number of rows in a block that justifies a separate task.
MIN_BLOCK_ROWS_SETTING = "spark.sigmaloom.minBlockRows"
DEFAULT_MIN_BLOCK_ROWS = 50_000

# Sized so that two blocks fit in a task's memory, regardless of the number of shuffle partitions.
MAX_BLOCK_ROWS = 2_500_000

# Spark config key for the maximum in-memory size of a broadcast lookup table.
MAX_BROADCAST_BYTES_SETTING = "spark.sigmaloom.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20

_FIELD_BYTES = 8

# Per-row overhead in a join's hash table, excluding the fields. It dominates the size of a key-only table.
_ENTRY_BYTES = 96


@dataclass(frozen=True)
class HotGroups:
    """The groups of a DataFrame that are too large for one task.

    Attributes:
        keys: One row per hot group. Each exceeds one task's share of rows, so there are fewer of them than tasks.
        block_rows: Target number of rows per block, the unit of work for one task.
        block_count: Number of blocks needed for all hot rows.
    """

    keys: DataFrame
    block_rows: int
    block_count: int

    def inside(self, df: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return the rows that belong to a hot group, matching on all key columns or only those in `on`."""
        return broadcast_join_null_safe(
            df, self.keys, on or self.keys.columns, "left_semi"
        )

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to a hot group."""
        return broadcast_join_null_safe(df, self.keys, self.keys.columns, "left_anti")

    def join(
        self, hot_df: DataFrame, table: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        """Broadcast join hot rows to the matching rows of `table`, or use a salted join if those are too large."""
        matched_df = self.inside(table, on)
        if fits_broadcast(matched_df):
            return hot_df.join(broadcast(matched_df), on, how)
        salted_df = hot_df.withColumn(
            "_salt", pmod(F.hash(*hot_df.columns), self.block_count)
        )
        replicated_df = matched_df.withColumn(
            "_salt", explode(sequence(lit(0), lit(self.block_count - 1)))
        )
        return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> HotGroups | None:
    """Eagerly count rows per group and return the groups that exceed one task's share, or None if none do.

    If `weight` is given, that column is summed instead, so a pre-aggregated summary can replace the full table.
    """
    return count_groups(df, keys, weight)[1]


def count_groups(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> tuple[int, HotGroups | None]:
    """Return the total row count and the result of `find_hot_groups`, in one pass over `df`."""
    spark = df.sparkSession
    group_size = col("_size")
    shuffle_partitions = get_shuffle_partitions(spark)
    sizes = df.groupBy(*keys).agg(
        (F.sum(weight) if weight else count("*")).alias("_size")
    )
    min_block_rows = int(
        spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(DEFAULT_MIN_BLOCK_ROWS))
    )
    rows_per_task = F.sum(group_size) / shuffle_partitions
    hot_threshold = sizes.agg(
        least(greatest(rows_per_task, lit(2 * min_block_rows)), lit(2 * MAX_BLOCK_ROWS))
    ).scalar()
    total_df = sizes.agg(zeroifnull(F.sum(group_size)).alias("_total"))
    counts = (
        sizes.where(group_size > hot_threshold)
        .unionByName(total_df, allowMissingColumns=True)
        .toArrow()
    )
    (row_count,) = counts["_total"].drop_null().to_pylist()
    hot_counts = counts.filter(counts["_total"].is_null())
    if not hot_counts.num_rows:
        return row_count, None
    hot_row_count = sum(hot_counts["_size"].to_pylist())
    block_rows = min(
        max(math.ceil(hot_row_count / shuffle_partitions), min_block_rows),
        MAX_BLOCK_ROWS,
    )
    block_count = math.ceil(hot_row_count / block_rows)
    _log.info(
        "Splitting %d hot groups of %s into %d blocks",
        hot_counts.num_rows,
        ", ".join(keys),
        block_count,
    )
    hot_keys = spark.createDataFrame(hot_counts.select(keys), df.select(*keys).schema)
    return row_count, HotGroups(hot_keys, block_rows, block_count)


def repartition_by_group(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition `row_count` rows by `keys` so that each partition holds at most about `MAX_BLOCK_ROWS`.

    A window's shuffle never exceeds the configured partition count, and Spark may coalesce it to one per core.
    If even that is enough, `df` is returned unchanged. Otherwise this shuffle replaces the window's.
    """
    spark = df.sparkSession
    shuffle_partitions = get_shuffle_partitions(spark)
    required_partitions = math.ceil(row_count / MAX_BLOCK_ROWS)
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return df
    return df.repartition(
        shuffle_partitions * math.ceil(required_partitions / shuffle_partitions), *keys
    )


def broadcast_join_null_safe(
    df: DataFrame, small_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join with null-safe equality. `small_df` should have at most one row per hot group or block."""
    aliases = {name: f"_bounded_{name}" for name in on}
    conditions: list[Column] = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return df.join(
        broadcast(small_df.withColumnsRenamed(aliases)), conditions, how
    ).drop(*aliases.values())


def lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join `df`, whose join keys may be skewed, to a lookup `table` with few rows per key.

    The table is sized eagerly, so checkpoint it if it is expensive to recompute. A small table is broadcast.
    For a large one, only the rows for hot keys are broadcast (or salted), and all other keys use a shuffle join.
    """
    on = list(on)
    if fits_broadcast(table):
        return df.join(broadcast(table), on, how)
    hot_groups = find_hot_groups(df, on)
    if hot_groups is None:
        return df.join(table, on, how)
    return (
        hot_groups.outside(df)
        .join(table, on, how)
        .unionByName(hot_groups.join(hot_groups.inside(df), table, on, how))
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Eagerly check the estimated hash table size, with strings at full length, against `get_broadcast_limit`."""
    string_cols = (
        table[field.name].cast("string")
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    )
    row_bytes = octet_length(concat_ws("", lit(""), *string_cols)) + _FIELD_BYTES * len(
        table.columns
    )
    (estimated_bytes,) = table.agg(zeroifnull(F.sum(row_bytes + _ENTRY_BYTES))).first()
    return estimated_bytes <= get_broadcast_limit(table.sparkSession)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's maximum broadcast size in bytes."""
    return int(
        spark.conf.get(MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES))
    )
