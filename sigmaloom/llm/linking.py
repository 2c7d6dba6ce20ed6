"""Connected components within candidate groups, without materialising all pairs in a group.

Members are partitioned into tiles of bounded size. Each tile evaluates a vectorised link predicate and emits only
a spanning forest. Most groups fit in one tile. Larger groups are first hash-partitioned into tiles with two
different seeds, which connects a large cluster of near-duplicates in linear time. Members outside the largest
component are then compared with all other members, one block pair at a time, so no link is missed.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from sigmaloom.operators.arrow import map_groups
from sigmaloom.operators.components import connected_components
from sigmaloom.operators.skew import lookup
from sigmaloom.session import checkpoint, get_shuffle_partitions

# Takes a row index and candidate row indices within a tile, and returns a mask of the candidates linked to that row.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]


def find_group_components(
    members: DataFrame,
    payloads: DataFrame,
    make_predicate: Callable[[pa.Table], LinkPredicate],
    find_isolated: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each `node` that has a link within one of its groups, with its `component` (the minimum node id).

    Args:
        members: `group`, `node` and `load`, the fraction of a tile that the node occupies. Read several times.
        payloads: `node` and the columns that the predicate needs.
        make_predicate: Builds the link predicate from the payloads of one tile.
        find_isolated: Given a set of nodes, returns those guaranteed to have no link within that set.
    """
    large_groups = checkpoint(
        members.groupBy("group")
        .agg(ceil(F.sum("load")).alias("blocks"))
        .where("blocks > 1")
    )
    labelled = members.withColumn("label", col("node"))
    if large_groups.isEmpty():
        return connected_components(
            _find_tile_edges(
                labelled.withColumn("tile", lit(0)), payloads, make_predicate
            )
        )

    with_block_counts = lookup(labelled, large_groups, ["group"], "left")
    num_blocks = col("blocks")
    tile_ids = when(num_blocks.isNull(), array(lit(0))).otherwise(
        array(_assign_block(0, num_blocks), num_blocks + _assign_block(1, num_blocks))
    )
    edges = _find_tile_edges(
        with_block_counts.withColumn("tile", explode(tile_ids)),
        payloads,
        make_predicate,
    )
    components = checkpoint(connected_components(edges))

    unresolved = with_block_counts.where(num_blocks.isNotNull()).join(
        components, "node", "left"
    )
    unresolved = _plan_group_blocks(
        unresolved.select(
            "group", "node", "load", coalesce("component", "node").alias("label")
        )
    )
    if not unresolved.isEmpty():
        isolated = find_isolated(unresolved.select("node").distinct())
        unresolved = _plan_group_blocks(
            unresolved.join(isolated, "node", "left_anti").select(
                "group", "node", "load", "label"
            )
        )
    if unresolved.isEmpty():
        return components
    return connected_components(
        _find_tile_edges(_assign_tiles(unresolved), payloads, make_predicate).union(
            components
        )
    )


def find_spanning_edges(
    labels: np.ndarray, is_linked: LinkPredicate
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between labels under `is_linked`. Rows sharing a label count as connected."""
    unvisited = np.arange(len(labels))
    while len(unvisited) > 1:
        root_label = labels[unvisited[0]]
        reached = labels[unvisited] == root_label
        frontier = unvisited[reached].tolist()
        unvisited = unvisited[~reached]
        while frontier and len(unvisited):
            linked_labels = labels[unvisited[is_linked(frontier.pop(), unvisited)]]
            if len(linked_labels):
                yield from ((root_label, label) for label in set(linked_labels))
                reached = np.isin(labels[unvisited], linked_labels, kind="sort")
                frontier += unvisited[reached].tolist()
                unvisited = unvisited[~reached]


def _plan_group_blocks(members: DataFrame) -> DataFrame:
    """Return members of groups with multiple labels, adding each group's largest (`main`) label and block counts."""
    members = checkpoint(members)
    label_loads = members.groupBy("group", "label").agg(F.sum("load").alias("load"))
    group_stats = label_loads.groupBy("group").agg(
        F.max(struct("load", "label"))["label"].alias("main"),
        ceil(F.max("load")).alias("main_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("other_blocks"),
    )
    return lookup(members, checkpoint(group_stats.where("other_blocks > 0")), ["group"])


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to the tiles that pair its block with another, skipping pairs within the main label."""
    in_main = col("label") == col("main")
    num_other_blocks = col("other_blocks")
    num_blocks = num_other_blocks + col("main_blocks")
    block_id = when(
        in_main, num_other_blocks + _assign_block(2, col("main_blocks"))
    ).otherwise(_assign_block(2, num_other_blocks))
    partner_blocks = sequence(
        lit(0), when(in_main, num_other_blocks).otherwise(num_blocks) - 1
    )
    paired = members.withColumn("partner", explode(partner_blocks)).where(
        col("partner") != block_id
    )
    return paired.withColumn(
        "tile", least(block_id, "partner") * num_blocks + greatest(block_id, "partner")
    )


def _assign_block(seed: int, num_blocks: Column) -> Column:
    return pmod(xxhash64(lit(seed), "group", "node"), num_blocks)


def _find_tile_edges(
    members: DataFrame,
    payloads: DataFrame,
    make_predicate: Callable[[pa.Table], LinkPredicate],
) -> DataFrame:
    def find_edges(tiles: pa.Table, tile_starts: np.ndarray) -> pa.Table:
        tiles, labels = tiles.combine_chunks(), tiles["label"].to_numpy()
        edges = [
            edge
            for start, end in pairwise([*tile_starts, tiles.num_rows])
            for edge in find_spanning_edges(
                labels[start:end], make_predicate(tiles[start:end])
            )
        ]
        sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"source": sources, "target": targets})

    # Force a sort-merge join: Spark cannot estimate the tiles per member and might broadcast the exploded rows.
    with_payloads = (
        members.select("group", "tile", "node", "label")
        .hint("merge")
        .join(payloads, "node")
    )
    with_payloads = with_payloads.repartition(
        get_shuffle_partitions(members.sparkSession), "group", "tile"
    )
    return map_groups(
        with_payloads,
        ["group", "tile"],
        ["label"],
        find_edges,
        StructType.fromDDL("source bigint, target bigint"),
    )
