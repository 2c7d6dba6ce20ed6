"""Throttle events to at most one per cooldown period, without processing a whole key in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    desc,
    inline,
    lit,
    struct,
    when,
)

from sigmaloom.functions.times import seconds_interval
from sigmaloom.operators.series import Series, running_min, running_sum
from sigmaloom.session import checkpoint


def throttle(
    event_counts_df: DataFrame, keys: Sequence[str], cooldown_seconds: int
) -> DataFrame:
    """Return the rows emitted after throttling, with the number of suppressed events in `held_count`.

    `event_counts_df` has one row per key and timestamp `at`, with the event count in `events`. Each key's
    first row is emitted, as is the first row at least `cooldown_seconds` after any emitted row. Every row is
    linked to that successor and the chains are resolved by pointer jumping, so a chain of length n takes
    O(log n) iterations.
    """
    links_df = checkpoint(
        _with_successors(checkpoint(event_counts_df), keys, cooldown_seconds)
    )
    while not links_df.where(col("opens") & col("link").isNotNull()).isEmpty():
        links_df = checkpoint(_pointer_jump(links_df, keys))
    return links_df.where("passes").select(*event_counts_df.columns, "held_count")


def _pointer_jump(links_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mark the link target of each emitted row as emitted, then advance every link to its target's link."""
    linked_df = links_df.where("link IS NOT NULL")
    chain_ends_df = links_df.where("link IS NULL")
    reached_df = linked_df.where("passes").select(
        *keys, col("link").alias("at"), lit(True).alias("reached")
    )
    next_hop_df = linked_df.select(
        *keys, col("at").alias("link"), col("link").alias("onward")
    )
    return (
        linked_df.join(next_hop_df, [*keys, "link"], "left")
        .unionByName(chain_ends_df, allowMissingColumns=True)
        .join(reached_df, [*keys, "at"], "left")
        .withColumns({"passes": coalesce("reached", "passes"), "link": col("onward")})
        .drop("reached", "onward")
    )


def _with_successors(
    event_counts_df: DataFrame, keys: Sequence[str], cooldown_seconds: int
) -> DataFrame:
    """Add each row's successor timestamp (`link`) and the number of events it would suppress (`held_count`).

    A row that follows a full cooldown of inactivity is always emitted. It starts a new chain (`opens`) and
    needs no incoming link, so a chain never extends beyond a single burst of events.
    """
    event_time = col("at")
    cooldown = seconds_interval(cooldown_seconds)
    is_event = col("is_instant")
    boundaries = array(
        struct(event_time.alias("mark"), lit(True).alias("is_instant")),
        struct((event_time + cooldown).alias("mark"), lit(False).alias("is_instant")),
    )
    # Scan event times and cooldown ends in descending order, so running aggregates cover rows at or after each one.
    is_chain_start = is_event & (col("pauses_across") == 0)
    reverse_scan = (
        Series.of(
            event_counts_df.select("*", inline(boundaries)),
            keys,
            [desc("mark"), desc("is_instant")],
        )
        .running(
            remaining=running_sum(when(is_event, col("events")).otherwise(0)),
            pauses_across=running_sum(when(is_event, -1).otherwise(1)),
        )
        .running(
            following=running_min(
                when(is_event, struct(event_time, is_chain_start.alias("opens")))
            )
        )
    )
    return (
        reverse_scan.rows.groupBy(*event_counts_df.columns)
        .agg(
            bool_or(is_chain_start).alias("opens"),
            F.max(when(~is_event & ~col("following.opens"), col("following.at"))).alias(
                "link"
            ),
            (F.max("remaining") - F.min("remaining") - 1).alias("held_count"),
        )
        .withColumn("passes", col("opens"))
    )
