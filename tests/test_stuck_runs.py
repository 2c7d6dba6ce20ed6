from datetime import timedelta
from itertools import groupby

import pytest

from sigmaloom.analysis.data_quality import find_stuck_runs
from sigmaloom.operators.prepare import prepare_readings
from tests.support import NOON, assert_same_rows, frame, make_readings, collect_tuples


def test_short_runs_are_filtered_before_aggregation(spark, monkeypatch):
    readings_df = prepare_readings(
        frame(spark, make_readings([50.0, 51.0] * 100 + [52.0] * 9 + [53.0] * 7))
    )
    group_counts = []
    original_group_by = type(readings_df).groupBy

    def group_by_spy(df, *keys):
        group_counts.append(df.select(*keys).distinct().count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(readings_df), "groupBy", group_by_spy)
    assert collect_tuples(
        find_stuck_runs(readings_df), "first_seq_no", "reading_count"
    ) == [(201, 9)]
    assert max(group_counts) == 1


@pytest.mark.parametrize("min_readings", [1, 8])
def test_runs_of_varying_length_match_python_reference(
    spark, either_path, min_readings
):
    run_lengths = [8, 1, 7, 9, 2, 60, 1, 1, 16, 8]
    rows = make_readings(
        50.0 + run_index % 2
        for run_index, length in enumerate(run_lengths)
        for _ in range(length)
    )
    expected = []
    for thickness, run in groupby(rows, key=lambda row: row["thickness"]):
        seq_nos = [row["seq_no"] for row in run]
        if len(seq_nos) >= min_readings:
            time_bounds = (
                NOON + timedelta(seconds=seq_nos[index]) for index in (0, -1)
            )
            expected.append(("M1", seq_nos[0], *time_bounds, thickness, len(seq_nos)))
    assert_same_rows(
        collect_tuples(
            find_stuck_runs(prepare_readings(frame(spark, rows[::-1])), min_readings)
        ),
        expected,
    )
