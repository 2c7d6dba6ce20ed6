import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, count, desc, floor, lag, spark_partition_id

from sigmaloom.operators import skew
from sigmaloom.operators.series import Series, running_max, running_min, running_sum
from sigmaloom.operators.skew import find_hot_groups
from tests.support import assert_same_rows, frame, override_spark_conf, collect_tuples

SCHEMA = "key string, time int, id int, value int"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows with two hot keys (one null), many small groups and heavily tied timestamps."""
    rng = random.Random(7)
    keys = ["hot"] * 400 + [None] * 200 + [f"small-{i % 40}" for i in range(200)]
    times, values = [1, 5, 5, 5, 9], [None, 1, 1, 7]
    return [
        {"key": key, "time": rng.choice(times), "id": -i, "value": rng.choice(values)}
        for i, key in enumerate(keys)
    ]


def group_into_series(rows):
    ordered = sorted(rows, key=lambda row: (str(row["key"]), row["time"], row["id"]))
    return [list(series) for _, series in groupby(ordered, key=lambda row: row["key"])]


def test_only_oversized_groups_are_hot(spark, rows, splitting):
    hot_groups = find_hot_groups(frame(spark, rows, SCHEMA), ["key"])
    assert set(collect_tuples(hot_groups.keys)) == {("hot",), (None,)}
    assert hot_groups.block_count <= 32
    assert find_hot_groups(frame(spark, rows[600:], SCHEMA), ["key"]) is None
    assert find_hot_groups(frame(spark, [], SCHEMA), ["key"]) is None


def test_small_tables_are_never_split(spark, rows):
    assert Series.of(frame(spark, rows, SCHEMA), ["key"], ["time", "id"]).split is None


@pytest.mark.parametrize("summarised", [False, True])
@pytest.mark.parametrize("row_count", [1000, 4000])
def test_partition_count_scales_with_unskewed_series_without_extra_shuffle(
    spark, monkeypatch, capsys, row_count, summarised
):
    monkeypatch.setattr(skew, "MAX_BLOCK_ROWS", 200)
    df = spark.range(row_count).withColumn("key", floor(col("id") / 4))
    counts = (
        df.groupBy("key").agg(count("*").alias("row_count")) if summarised else None
    )
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        numbered = Series.of(df, ["key"], ["id"], counts).rows.select(
            "id", "row_num", spark_partition_id()
        )
        numbered.explain()
        actual = collect_tuples(numbered)
    assert max(Counter(partition_id for *_, partition_id in actual).values()) <= 300
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(
        [row[:2] for row in actual], [(i, i % 4 + 1) for i in range(row_count)]
    )


def test_hot_series_are_split_across_partitions(spark, rows, splitting):
    series = Series.of(frame(spark, rows, SCHEMA), ["key"], ["time", "id"])
    assert (
        max(Counter(collect_tuples(series.split.select(spark_partition_id()))).values())
        < 100
    )
    assert (
        max(
            Counter(collect_tuples(series.split.select("key", series.block()))).values()
        )
        == series.hot.block_rows
    )


def test_aqe_does_not_coalesce_split_blocks(spark, rows, splitting):
    series = Series.of(frame(spark, rows, SCHEMA), ["key"], ["time", "id"])
    lagged = series.trailing(1, lambda window: {"result": lag("id").over(window())})
    for windowed in (lagged, series.running(result=running_sum(col("id")))):
        partition_sizes = Counter(
            partition_id
            for _, partition_id in collect_tuples(
                windowed.split.select("result", spark_partition_id())
            )
        )
        assert max(partition_sizes.values()) <= 2 * series.hot.block_rows


@pytest.mark.parametrize("reach", [1, 60])
def test_row_numbers_and_trailing_windows_match_reference(
    spark, rows, either_path, reach
):
    series = Series.of(frame(spark, rows, SCHEMA), ["key"], ["time", "id"])
    result = series.trailing(
        reach, lambda window: {"back": lag("id", reach).over(window())}
    ).rows
    expected = [
        (row["id"], i + 1, series_rows[i - reach]["id"] if i >= reach else None)
        for series_rows in group_into_series(rows)
        for i, row in enumerate(series_rows)
    ]
    assert_same_rows(collect_tuples(result, "id", "row_num", "back"), expected)


def test_running_aggregates_and_totals_match_reference(spark, rows, either_path):
    result = (
        Series.of(frame(spark, rows, SCHEMA), ["key"], [desc("time"), desc("id")])
        .running(
            total=running_sum(col("value")),
            most=running_max(col("id")),
            least=running_min(col("id")),
        )
        .totals(size=count("*"))
        .rows
    )
    expected = []
    for series_rows in group_into_series(rows):
        for i, row in enumerate(series_rows):
            ids = [window_row["id"] for window_row in series_rows[i:]]
            total = (
                sum(window_row["value"] or 0 for window_row in series_rows[i:]) or None
            )
            expected.append((row["id"], total, max(ids), min(ids), len(series_rows)))
    assert_same_rows(
        collect_tuples(result, "id", "total", "most", "least", "size"), expected
    )


def test_totals_replace_a_column_of_the_same_name(spark, rows, either_path):
    result = (
        Series.of(frame(spark, rows, SCHEMA), ["key"], ["time", "id"])
        .totals(value=count("*"))
        .rows
    )
    expected = [
        (row["id"], len(series_rows))
        for series_rows in group_into_series(rows)
        for row in series_rows
    ]
    assert_same_rows(collect_tuples(result, "id", "value"), expected)


def test_runs_match_reference(spark, rows, either_path):
    series = Series.of(frame(spark, rows, SCHEMA), ["key"], ["time", "id"])
    result = series.runs(lambda previous: col("value") == previous("value")).rows
    expected = []
    for series_rows in group_into_series(rows):
        values = [row["value"] for row in series_rows]
        run_starts = [
            int(value is None or value != prev_value)
            for prev_value, value in zip([None, *values], values)
        ]
        expected += zip((row["id"] for row in series_rows), accumulate(run_starts))
    assert_same_rows(collect_tuples(result, "id", "run_no"), expected)


def test_lookup_joins_hot_and_unskewed_series(spark, rows, either_path):
    lookup_df = frame(
        spark,
        [{"key": "hot", "label": "a"}, {"key": "small-1", "label": "b"}],
        "key string, label string",
    )
    joined = (
        Series.of(frame(spark, rows, SCHEMA), ["key"], ["time", "id"])
        .lookup(lookup_df, how="left")
        .rows
    )
    assert Counter(collect_tuples(joined, "label")) == {
        ("a",): 400,
        ("b",): 5,
        (None,): 395,
    }
