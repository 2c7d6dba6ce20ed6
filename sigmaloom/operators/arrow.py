"""Helpers for the few steps that run in Python, on Arrow tables."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

# Takes a sorted table of complete groups and the start offset of each group.
GroupsFunction = Callable[[pa.Table, np.ndarray], pa.Table]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: GroupsFunction,
    schema: StructType,
) -> DataFrame:
    """Apply `func` to batches of complete groups. Each group must fit in a task's memory.

    `applyInArrow` adds about a millisecond of overhead per group, far more than processing a day's series takes.
    Here each call receives about one Arrow batch of groups. Input that is already partitioned by `keys` and
    sorted by `order_by` is not shuffled again.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in _align_batches_to_groups(batches):
            yield from func(groups, np.flatnonzero(groups["_opens"])).to_batches()

    is_first = row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1
    return (
        df.withColumn("_opens", is_first)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def _align_batches_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield tables of complete groups, buffering each batch's last group because it may continue in the next batch."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        group_starts = np.flatnonzero(batch["_opens"])
        if group_starts.size and (buffer or group_starts[-1]):
            yield pa.Table.from_batches([*buffer, batch.slice(0, group_starts[-1])])
            buffer = [batch.slice(group_starts[-1])]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def group_indices(group_starts: np.ndarray, row_count: int) -> np.ndarray:
    """Return each row's group index, given the start offset of each group."""
    return np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=row_count)
    )


def append_arrays[Rows: (pa.Table, pa.RecordBatch)](
    table: Rows, arrays: Sequence, fields: pa.StructType
) -> Rows:
    """Append `arrays` as columns, one per field."""
    for field, values in zip(fields, arrays, strict=True):
        table = table.append_column(field, pa.array(values, field.type))
    return table


def append_fields[Rows: (pa.Table, pa.RecordBatch)](
    table: Rows, rows: Sequence[tuple], fields: pa.StructType
) -> Rows:
    """Append one column per field, taking the values from `rows`, which has one tuple per table row."""
    return append_arrays(table, pa.array(rows, fields).flatten(), fields)


def extend_schema(df: DataFrame, fields: pa.StructType) -> StructType:
    """Return the Spark schema of `df` plus `fields`, matching the output of `append_arrays` or `append_fields`."""
    return StructType([*df.schema, *from_arrow_type(fields)])
