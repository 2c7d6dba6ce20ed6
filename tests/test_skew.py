"""Check that lookups and grouped Python transforms return the same rows regardless of skew or batching."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, xxhash64

from sigmaloom.operators.arrow import map_groups, extend_schema, append_arrays
from sigmaloom.operators.skew import (
    MAX_BROADCAST_BYTES_SETTING,
    find_hot_groups,
    fits_broadcast,
    lookup,
)
from tests.support import frame, override_spark_conf, collect_tuples

NO_BROADCAST_SETTINGS = {
    MAX_BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def rows(spark):
    keys = ["hot"] * 400 + [None] * 200 + [f"small-{i % 40}" for i in range(200)]
    return frame(
        spark,
        [{"key": key, "id": i} for i, key in enumerate(keys)],
        "key string, id int",
    )


def test_hot_group_threshold_scales_with_table_size(spark, rows, splitting):
    unique_keys_df = spark.range(10_000).select(col("id").cast("string").alias("key"))
    assert collect_tuples(
        find_hot_groups(rows.select("key").union(unique_keys_df), ["key"]).keys
    ) == [("hot",)]


def test_broadcast_size_estimate_includes_string_length(spark):
    with override_spark_conf(spark, {MAX_BROADCAST_BYTES_SETTING: "12000"}):
        assert fits_broadcast(spark.range(100))
        assert fits_broadcast(spark.range(0))
        assert not fits_broadcast(spark.range(2).select(lit("x" * 6000).alias("text")))


def test_broadcast_size_estimate_includes_hash_table_overhead(spark):
    # These keys are 61 MiB of raw values but take 512 MiB in a broadcast hash table.
    assert not fits_broadcast(
        spark.range(8_000_000).select(xxhash64("id").alias("key"))
    )


@pytest.mark.parametrize(
    "values", [{}, NO_BROADCAST_SETTINGS], ids=["broadcast", "salted"]
)
def test_lookup_returns_same_rows_without_partition_skew(
    spark, rows, splitting, values
):
    lookup_df = frame(
        spark,
        [{"key": "hot", "label": "a"}, {"key": "small-1", "label": "b"}],
        "key string, label string",
    )
    with override_spark_conf(spark, values):
        joined = collect_tuples(
            lookup(rows.repartition(8), lookup_df, ["key"], "left").select(
                "label", spark_partition_id()
            )
        )
    assert Counter(label for label, _ in joined) == {"a": 400, "b": 5, None: 395}
    assert max(Counter(partition_id for _, partition_id in joined).values()) < 200


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_map_groups_passes_complete_sorted_groups(spark, rows, batch_rows):
    fields = pa.struct({"ids": pa.list_(pa.int32())})

    def collect_ids(groups, offsets):
        return append_arrays(
            groups.select(["key"]).take(offsets),
            [np.split(groups["id"].to_numpy(), offsets[1:])],
            fields,
        )

    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        schema = extend_schema(rows.select("key"), fields)
        grouped_ids = collect_tuples(
            map_groups(rows, ["key"], [desc("id")], collect_ids, schema)
        )
    input_rows = collect_tuples(rows)
    assert len(grouped_ids) == 42
    assert all(
        ids == [row_id for row_key, row_id in reversed(input_rows) if row_key == key]
        for key, ids in grouped_ids
    )
