"""Change point detection on each machine's thickness series using binary segmentation.

A series that fits in one task is segmented within that task. A hot series is first split by the same rule
in a few distributed passes, until each piece fits in a task or cannot be split further.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, min_by

from sigmaloom.analysis.charts import get_valid_baselines
from sigmaloom.analysis.cuts import SplitRule, split_series
from sigmaloom.functions.numbers import integer_divide
from sigmaloom.operators.arrow import (
    group_indices,
    map_groups,
    extend_schema,
    append_arrays,
)
from sigmaloom.operators.detection import number_readings
from sigmaloom.operators.prepare import filter_not_null
from sigmaloom.operators.series import Series, running_sum
from sigmaloom.operators.skew import lookup
from sigmaloom.session import checkpoint
from sigmaloom.settings import MACHINE_CHART, PRODUCT_CHART

_SERIES_KEYS = MACHINE_CHART.series_keys
_PIECE_KEYS = [*_SERIES_KEYS, "piece"]
_FIRST_READING_COLUMNS = ["row_num", "seq_no", "event_time"]
_SEGMENT_STATS_SCHEMA = pa.struct(
    {
        "segment_no": pa.int64(),
        "value_count": pa.int64(),
        "mean_thickness": pa.float64(),
    }
)

# The cumulative sums of a hot series are stored in chunks of this size, one chunk per row.
_ROWS_PER_CHUNK = 16_384

DEFAULT_SPLIT_RULE = SplitRule()


def find_steady_segments(
    readings: DataFrame, limits: DataFrame, rule: SplitRule = DEFAULT_SPLIT_RULE
) -> DataFrame:
    """Return the segments of steady thickness per day, product and machine, numbered by `segment_no`."""
    valid_readings = filter_not_null(readings, "machine_id", "thickness")
    with_baseline = lookup(
        valid_readings, get_valid_baselines(limits), PRODUCT_CHART.series_keys
    )
    series = number_readings(with_baseline, MACHINE_CHART, keep=["mean", "std_dev"])
    segments = _segment_groups(series.whole, _SERIES_KEYS, rule)
    if series.split is not None:
        hot_segments = checkpoint(
            _segment_hot_series(series, rule).withColumnRenamed("row_num", "first_row")
        )
        renumbered = Series.of(
            hot_segments, _SERIES_KEYS, ["first_row"]
        ).rows.withColumn("segment_no", col("row_num"))
        segments = segments.unionByName(renumbered.drop("first_row"))
    return segments.select(
        "date_key",
        "product_id",
        "machine_id",
        col("segment_no").cast("int"),
        col("seq_no").alias("first_seq_no"),
        col("event_time").alias("started_at"),
        "value_count",
        "mean_thickness",
    )


def _segment_groups(df: DataFrame, keys: Sequence[str], rule: SplitRule) -> DataFrame:
    """Segment groups that each fit in a task. Return one row per segment, identified by its first reading."""
    passthrough_columns = [*_SERIES_KEYS, *_FIRST_READING_COLUMNS]

    def segment_batch(batch: pa.Table, group_starts: np.ndarray) -> pa.Table:
        values = batch["thickness"].to_numpy()
        group_ids = group_indices(group_starts, batch.num_rows)
        scores = (values - values[group_starts][group_ids]) / batch[
            "std_dev"
        ].to_numpy()
        starts = rule.segment_starts(scores, group_starts)
        segment_numbers = (
            np.arange(1, len(starts) + 1)
            - np.searchsorted(starts, group_starts)[group_ids[starts]]
        )
        counts = np.diff(starts, append=len(values))
        segment_stats = [
            segment_numbers,
            counts,
            np.add.reduceat(values, starts) / counts,
        ]
        return append_arrays(
            batch.select(passthrough_columns).take(starts),
            segment_stats,
            _SEGMENT_STATS_SCHEMA,
        )

    input_df = df.select(*keys, *_FIRST_READING_COLUMNS, "thickness", "std_dev")
    return map_groups(
        input_df,
        keys,
        MACHINE_CHART.order,
        segment_batch,
        extend_schema(df.select(*passthrough_columns), _SEGMENT_STATS_SCHEMA),
    )


def _segment_hot_series(series: Series, rule: SplitRule) -> DataFrame:
    """Split hot series into pieces keyed by start offset, then segment the pieces that fit in a task."""
    chunk_size = min(series.hot.block_rows, _ROWS_PER_CHUNK)
    max_task_rows = 2 * series.hot.block_rows
    cumulative_sum = running_sum((col("thickness") - col("mean")) / col("std_dev"))
    chunk_id = integer_divide(col("row_num") - 1, chunk_size).alias("stretch")
    df = series.running(total=cumulative_sum).split.select(
        *_SERIES_KEYS,
        *_FIRST_READING_COLUMNS,
        "thickness",
        "std_dev",
        "total",
        chunk_id,
    )
    df = checkpoint(df)

    # Within a chunk, each piece sorts just before its first reading so its bounds can be forward-filled.
    pieces = split_series(df, _SERIES_KEYS, rule, chunk_size, max_task_rows)
    chunk_window = Window.partitionBy(*_SERIES_KEYS, "stretch").orderBy(
        coalesce("row_num", "start"), "start"
    )
    labelled = (
        df.unionByName(pieces, allowMissingColumns=True)
        .withColumns(
            {
                "piece": F.max("start").over(chunk_window),
                "end": F.max("end").over(chunk_window),
            }
        )
        .where(col("row_num").isNotNull())
    )
    fits_in_task = col("end") - col("piece") <= max_task_rows
    large_segments = (
        labelled.where(~fits_in_task)
        .groupBy(*_PIECE_KEYS)
        .agg(
            *(min_by(name, "row_num").alias(name) for name in _FIRST_READING_COLUMNS),
            count("*").alias("value_count"),
            avg("thickness").alias("mean_thickness"),
        )
    )
    return (
        _segment_groups(labelled.where(fits_in_task), _PIECE_KEYS, rule)
        .drop("segment_no")
        .unionByName(large_segments.drop("piece"))
    )
