"""Tests that streaming jobs do not rescan data they have already processed. All readings are synthetic."""

import shutil
from collections import Counter

from sigmaloom import prepare_readings, schemas
from sigmaloom.sources.limit_files import read_limit_history
from sigmaloom.sources.tables import BatchTable, stream_table
from sigmaloom.streaming.detector import Detector, attach_limit_versions
from sigmaloom.streaming.monitor import DailyCycle
from sigmaloom.streaming.runner import ONCE
from sigmaloom.streaming.sequencer import LatenessPolicy, Sequencer
from tests.support import (
    add_parquet_file,
    frame,
    make_limits_row,
    make_reading,
    make_readings,
    count_scanned_rows,
    make_stream_record,
    collect_tuples,
)
from tests.test_detection import DAY
from tests.test_live_detection import (
    SequencerHarness,
    DetectorHarness,
    make_reading_arriving_at,
    make_arrivals,
)

LARGE_ROW_COUNT = 2000


def test_sequencer_does_not_rescan_batch_for_carryover_rows(spark, tmp_path):
    points = BatchTable(spark, str(tmp_path / "points"))
    sequencer = Sequencer(
        spark,
        lambda df, step: points.write(step, df),
        str(tmp_path),
        LatenessPolicy(5, None),
    )
    rows = [
        *make_readings([50.0] * LARGE_ROW_COUNT),
        make_reading(LARGE_ROW_COUNT + 1, 2 * DAY, 50.0),
    ]
    # Allow one scan each for the sink, the unnumbered rows and the last numbered rows.
    assert (
        count_scanned_rows(
            spark, lambda: sequencer.add_batch(prepare_readings(frame(spark, rows)), 0)
        )
        // LARGE_ROW_COUNT
        <= 3
    )
    assert 0 < count_scanned_rows(spark, sequencer.drain) < LARGE_ROW_COUNT / 2
    assert sorted(
        row_num for (row_num,) in collect_tuples(points.read(), "row_num")
    ) == [1, *range(1, LARGE_ROW_COUNT + 1)]


def test_retains_late_and_buffered_duplicates_beyond_subgroup_size(
    spark, tmp_path, either_path
):
    harness = SequencerHarness(spark, tmp_path, LatenessPolicy(5, None))
    buffered_rows = make_arrivals(8, 30, thickness=None) * 7
    late_rows = make_arrivals(9, 10) * 7
    invalid_rows = [
        make_reading_arriving_at(60, 10, 30, product_id=None),
        make_reading_arriving_at(60, 11, 30, time_text=None),
    ]
    assert harness.add(
        [*make_arrivals(1, *range(1, 8)), *buffered_rows, *late_rows, *invalid_rows]
    ) == [(n, n) for n in range(1, 8)]
    assert (
        collect_tuples(harness.sequencer().late.read(), "seq_no", "reason")
        == [(9, "out_of_order")] * 7
    )
    carryover_counts = Counter(
        row.seq_no for row in harness.sequencer().carried_rows(0).collect()
    )
    assert carryover_counts == {3: 1, 4: 1, 5: 1, 6: 1, 7: 1, 8: 7}


def test_empty_batch_recovers_state_after_stop_right_after_snapshot(
    spark, tmp_path, monkeypatch
):
    harness = SequencerHarness(spark, tmp_path, LatenessPolicy(5, None))
    with monkeypatch.context() as patch:
        patch.setattr(
            "sigmaloom.streaming.sequencer.Sequencer._emit", lambda *args: None
        )
        harness.add(make_arrivals(1, 10, 20))
    assert harness.add([]) == []
    assert harness.drain() == [(20, 2)]


def run_backlog_detector(harness, batch_id, rows):
    """Create a detector with no lateness policy, add one batch and return the detector."""
    detector = Detector(
        harness.spark,
        harness.limits_dir,
        harness.alerts_dir,
        str(harness.progress),
        lateness=None,
    )
    detector.sequencer.add_batch(prepare_readings(frame(harness.spark, rows)), batch_id)
    return detector


def test_backlog_is_scanned_once_to_count_and_once_to_classify(spark, tmp_path):
    harness = DetectorHarness(spark, tmp_path)
    harness.publish(make_limits_row())
    detector = run_backlog_detector(
        harness, 0, make_readings([52.0, *[50.0] * LARGE_ROW_COUNT])
    )
    assert count_scanned_rows(spark, detector.drain) // LARGE_ROW_COUNT == 2
    assert harness.alerts() == [(1,)]


def test_limits_parsed_for_size_check_are_not_reread_for_join(spark, tmp_path):
    harness = DetectorHarness(spark, tmp_path)
    harness.publish(make_limits_row())
    points = prepare_readings(frame(spark, make_readings([50.0])))
    joined = attach_limit_versions(
        points, read_limit_history(spark, harness.limits_dir)
    )
    assert joined.inputFiles() == []
    assert collect_tuples(joined, "ucl_i_d") == [(51.5,)]


def test_later_backlog_drains_do_not_reprocess_edge_case_rows(spark, tmp_path):
    harness = DetectorHarness(spark, tmp_path)
    harness.publish(
        make_limits_row(), make_limits_row(), make_limits_row(product_id=None)
    )
    edge_case_rows = [
        *[make_reading(1, 0, 52.0)] * 2,
        make_reading(2, 1, None),
        make_reading(3, 2, 99.0, product_id=None),
        make_reading(4, DAY, 99.0),
    ]
    for batch_id, rows in enumerate([edge_case_rows, [], [make_reading(5, 3, 47.0)]]):
        run_backlog_detector(harness, batch_id, rows).drain()
    assert harness.alerts() == [(1,)] * 4 + [(5,)] * 2
    assert sorted(path.name for path in (tmp_path / "alerts").iterdir()) == [
        "batch_id=0",
        "batch_id=2",
    ]
    assert collect_tuples(
        spark.read.parquet(str(harness.progress / "held")), "seq_no"
    ) == [(4,)]


def run_cycle(spark, base_dir, rows):
    """Add one file of records to the source and run a new daily cycle instance."""
    add_parquet_file(
        base_dir / "source", list(map(make_stream_record, rows)), schemas.STREAM_RECORDS
    )
    cycle = DailyCycle(spark, str(base_dir))
    cycle.start(
        stream_table(spark, str(base_dir / "source"), schemas.STREAM_RECORDS), ONCE
    ).wait()
    return cycle


def collect_report(cycle):
    return sorted(
        collect_tuples(
            cycle.report(),
            "date_key",
            "product_id",
            "reading_count",
            "baseline_count",
            "ucl_d",
        )
    )


def test_report_does_not_rescan_lines_processed_by_nightly_run(spark, tmp_path):
    cycle = run_cycle(spark, tmp_path, make_readings([50.0] * LARGE_ROW_COUNT))
    assert (
        0
        < count_scanned_rows(spark, lambda: collect_report(cycle))
        < LARGE_ROW_COUNT / 2
    )
    assert collect_report(cycle) == [("2024-03-01", "P1", LARGE_ROW_COUNT, 0, None)]


def test_report_counts_edge_case_rows_around_last_nightly_run_even_without_saved_counts(
    spark, tmp_path
):
    def make_edge_case_rows(first_seq_no, second):
        duplicate_rows = [make_reading(first_seq_no, second, 50.0)] * 2
        null_value_rows = [
            make_reading(first_seq_no + 1, second, None),
            make_reading(first_seq_no + 2, second, None, product_id="P2"),
        ]
        invalid_rows = [
            make_reading(first_seq_no + 3, second, 1.0, product_id=None),
            make_reading(first_seq_no + 4, second, 1.0, time_text=None),
        ]
        return duplicate_rows + null_value_rows + invalid_rows

    for rows in (
        [],
        make_edge_case_rows(10, 0),
        make_edge_case_rows(20, DAY),
        make_edge_case_rows(30, DAY + 1),
    ):
        cycle = run_cycle(spark, tmp_path, rows)
    expected = [
        ("2024-03-01", "P1", 3, 0, None),
        ("2024-03-01", "P2", 1, 0, None),
        ("2024-03-02", "P1", 6, 2, 50.0),
        ("2024-03-02", "P2", 2, 0, None),
    ]
    assert collect_report(cycle) == expected
    shutil.rmtree(tmp_path / "progress" / "counts" / "batch_id=1", ignore_errors=True)
    assert collect_report(cycle) == expected
