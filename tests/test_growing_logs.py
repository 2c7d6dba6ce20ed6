"""Tests for tailing CSV logs that are still being written."""

import os

import pytest

from sigmaloom.sources.archive import read_typed_archive
from sigmaloom.sources.csv_logs import parse_csv_measurements, lines_from_files
from sigmaloom.sources.growing_logs import read_ranges, find_unread_ranges
from sigmaloom.streaming.ingest import start_csv_archiver
from sigmaloom.streaming.log_feeds import GrowingLogFeed
from sigmaloom.streaming.runner import RunConfig
from tests.support import delete_last_commit, collect_tuples, write_file

TIME = "2024-03-01 12:00:00"


class GrowingLogHarness:
    """Test harness that appends to a CSV log and restarts the archiver before each read of the archive."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.text = ""
        self.path = folder / "logs" / "line 1" / "gauge20240301.csv"

    def append(self, text):
        self.text += text
        write_file(self.path, self.text)

    def archived(self, from_latest=False):
        logs_dir, archive_dir, checkpoint_dir = (
            str(self.folder / name) for name in ("logs", "archive", "progress")
        )
        options = {
            "feed": GrowingLogFeed(),
            "run": RunConfig(once=True, from_latest=from_latest),
        }
        start_csv_archiver(
            self.spark, logs_dir, archive_dir, checkpoint_dir, **options
        ).awaitTermination()
        return sorted(
            value
            for (value,) in collect_tuples(
                read_typed_archive(self.spark, archive_dir), "thickness"
            )
        )


@pytest.fixture
def logger(spark, tmp_path):
    return GrowingLogHarness(spark, tmp_path)


def test_line_is_ingested_exactly_once_and_only_when_complete(logger):
    logger.append("timestamp,thick")
    assert logger.archived() == []
    logger.append(f"ness\r\n{TIME},1\r\n{TIME},2")
    assert logger.archived() == [1]
    delete_last_commit(logger.folder / "progress")
    logger.append(f".5\r\n{TIME},3")
    logger.archived()
    assert logger.archived() == [1, 2.5]
    write_file(logger.path.with_suffix(".csv.closed"), "closed")
    assert logger.archived() == logger.archived() == [1, 2.5, 3]


def test_partial_line_waits_for_line_feed_regardless_of_file_age(logger):
    for text, expected in (
        (f"timestamp,thickness\r\n{TIME},4", []),
        ("9.86\r", []),
        ("\n", [49.86]),
    ):
        logger.append(text)
        os.utime(logger.path, (0, 0))
        assert logger.archived() == expected


def test_replaced_log_is_read_from_the_beginning(logger):
    for values, expected in (
        ([10, 20], [10, 20]),
        ([3], [3, 10, 20]),
        ([4, 5, 6], [3, 4, 5, 6, 10, 20]),
    ):
        write_file(
            logger.path,
            "timestamp,thickness\n" + "".join(f"{TIME},{value}\n" for value in values),
        )
        assert logger.archived() == expected


def test_from_latest_skips_only_lines_completed_before_first_start(logger):
    logger.append(f"timestamp,thickness\n{TIME},1\n{TIME}")
    assert logger.archived(from_latest=True) == []
    logger.append(",2\n")
    assert logger.archived(from_latest=True) == [2]


@pytest.mark.parametrize("piece_bytes", [7, 1000, 10**6])
def test_ranges_can_be_split_at_any_byte_offset(spark, tmp_path, piece_bytes):
    products = ["製品", "long" * 1500, *map(str, range(50))]
    write_file(
        tmp_path / "工場 a+%41" / "1.csv",
        "\ufeff\n\nproduct_id,thickness\n" + ",1\n".join(products) + ",1",
    )
    write_file(tmp_path / "工場 a+%41" / "empty.csv", "")
    chunks = read_ranges(
        find_unread_ranges(spark, str(tmp_path), None, all_closed=True), piece_bytes
    )
    actual = collect_tuples(
        parse_csv_measurements(lines_from_files(chunks)),
        "folder",
        "product_id",
        "thickness",
    )
    assert sorted(actual) == sorted(
        ("工場 a+%41", product, 1.0) for product in products
    )
