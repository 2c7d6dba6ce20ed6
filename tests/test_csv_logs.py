import json
import uuid
from datetime import date

import pytest

from sigmaloom.jobs.housekeeping import convert_csv_logs
from sigmaloom.sources.csv_logs import (
    parse_csv_measurements,
    encode_records,
    lines_from_files,
    read_csv_lines,
)
from tests.support import (
    assert_same_rows,
    frame,
    override_spark_conf,
    collect_tuples,
    write_file,
)

# Synthetic logs with deliberately malformed lines.
LOGS = {
    ("line 1+2", "gauge20260217.csv"): (
        "\ufefftimestamp,machine_id,product_id,td_position (mm),thickness (µm),lot\r\n"
        "2026-02-17 12:00:01,M-1,007,100,49.86,12\r\n"
        "\r\n"
        "2026-02-17 12:00:02,M-1,007,200,,12F\r\n"
        "timestamp,machine_id,product_id,td_position (mm),thickness (µm),lot\r\n"
        "2026-02-17 12:00:03,M-2,008,300,NaN,13,surplus\r\n"
        "2026-02-17 12:00:04, M-2 "
    ),
    ("line 3", "gauge20260218.csv"): (
        "note,thickness,product_id,timestamp,lot,thickness\n"
        '"点検, ""ok""","50.5",N/A,later,14,1\n'
        '"点検, ""ok""","50.5",N/A,later,14,1\n'
    ),
    ("line 3", "gauge20260219.csv"): "timestamp,lot\n",
    ("line 3", "gauge20260220.csv"): "",
}
COLUMNS = (
    "time_text",
    "machine_id",
    "product_id",
    "td_position",
    "thickness",
    "lot",
    "note",
)
FIRST_DAY_ROWS = [
    ("2026-02-17 12:00:01", "M-1", "007", 100, 49.86, "12", None),
    ("2026-02-17 12:00:02", "M-1", "007", 200, None, "12F", None),
    ("2026-02-17 12:00:04", " M-2 ", None, None, None, None, None),
]
SECOND_DAY_ROWS = [("later", None, None, None, 50.5, "14", '点検, "ok"')] * 2


@pytest.fixture
def csv_dir(tmp_path):
    for (folder, name), text in LOGS.items():
        write_file(tmp_path / "logs" / folder / name, text)
    return str(tmp_path / "logs")


@pytest.fixture(params=["files", "large and small files", "table"])
def lines(request, spark, csv_dir, monkeypatch):
    if request.param == "large and small files":
        monkeypatch.setattr("sigmaloom.sources.csv_logs.WHOLE_FILE_BYTES", 200)
    if request.param != "table":
        return read_csv_lines(spark, csv_dir)
    rows = [
        {"folder": folder, "file_name": name, "csv_text": text}
        for (folder, name), text in LOGS.items()
    ]
    return lines_from_files(
        frame(spark, rows, "folder string, file_name string, csv_text string")
    )


def test_each_log_is_parsed_with_its_own_header(lines):
    first_file, second_file, *_ = LOGS
    assert_same_rows(
        collect_tuples(
            parse_csv_measurements(lines, extra=["lot", "note"]),
            "folder",
            "file_name",
            *COLUMNS,
        ),
        [first_file + row for row in FIRST_DAY_ROWS]
        + [second_file + row for row in SECOND_DAY_ROWS],
    )


def test_logs_can_be_filtered_by_date(spark, csv_dir):
    for day, expected in ((18, SECOND_DAY_ROWS), (19, []), (25, [])):
        day_lines = read_csv_lines(spark, csv_dir, date(2026, 2, day))
        assert (
            collect_tuples(
                parse_csv_measurements(day_lines, extra=["lot", "note"]), *COLUMNS
            )
            == expected
        )


def test_large_log_is_split_across_partitions_and_keeps_its_header(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("sigmaloom.sources.csv_logs.WHOLE_FILE_BYTES", 4096)
    write_file(
        tmp_path / "a" / "big.csv",
        "thickness,product_id\n" + "".join(f"{n},P\n" for n in range(5000)),
    )
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        measurements = parse_csv_measurements(read_csv_lines(spark, str(tmp_path)))
        assert measurements.selectExpr("spark_partition_id()").distinct().count() > 4
        assert sorted(collect_tuples(measurements, "thickness", "product_id")) == [
            (n, "P") for n in range(5000)
        ]


def test_encoded_records_preserve_all_columns_nulls_and_unescaped_unicode(lines):
    records = encode_records(lines).collect()
    payloads = sorted(record.payload.decode() for record in records)
    assert len({uuid.UUID(record.routing_key) for record in records}) == 5
    assert all(payload.endswith("}\n") and "\\u" not in payload for payload in payloads)
    assert json.loads(payloads[0]) == {
        "note": '点検, "ok"',
        "thickness": 50.5,
        "product_id": None,
        "timestamp": "later",
        "lot": "14",
    }
    assert json.loads(payloads[3]) == {
        "timestamp": "2026-02-17 12:00:02",
        "machine_id": "M-1",
        "product_id": "007",
        "td_position (mm)": 200,
        "thickness (µm)": None,
        "lot": "12F",
    }


def test_types_are_inferred_per_file_and_merged_into_one_schema(spark, lines, tmp_path):
    types = convert_csv_logs(lines, str(tmp_path / "typed"))
    assert sorted(
        collect_tuples(types.where("column_name = 'lot'").drop("folder", "column_name"))
    ) == [
        ("gauge20260217.csv", 2, 1, 1, "string", "string"),
        ("gauge20260218.csv", 2, 0, 0, "bigint", "string"),
        ("gauge20260219.csv", 0, 0, 0, "double", "string"),
    ]
    typed_df = spark.read.parquet(str(tmp_path / "typed")).select(
        "product_id", "td_position (mm)", "thickness (µm)"
    )
    assert [dtype for _, dtype in typed_df.dtypes] == ["string", "bigint", "double"]
    assert ("007", 100, 49.86) in collect_tuples(typed_df)


def test_colliding_headers_get_unique_column_names(spark, tmp_path):
    write_file(tmp_path / "logs" / "a" / "1.csv", "Lot,lot,,folder\n1,2,3,4\n")
    convert_csv_logs(
        read_csv_lines(spark, str(tmp_path / "logs")), str(tmp_path / "typed")
    )
    row = spark.read.parquet(str(tmp_path / "typed")).drop("file_name").first()
    assert row.asDict() == {"folder": "a", "Lot": 1, "lot_": 2, "_": 3, "folder_": 4}


def test_measurements_are_encoded_as_numbers_with_or_without_unit_suffix(
    spark, tmp_path
):
    write_file(tmp_path / "a" / "1.csv", "md_length,td_position,lot\n1.5,ERR,7\n")
    (record,) = encode_records(read_csv_lines(spark, str(tmp_path))).collect()
    assert json.loads(record.payload) == {
        "md_length": 1.5,
        "td_position": None,
        "lot": "7",
    }


def test_file_extension_is_case_insensitive_and_hidden_logs_are_reported(
    spark, tmp_path, caplog
):
    write_file(tmp_path / "plant" / "a" / "1.CSV", "thickness\n1\n")
    write_file(tmp_path / "plant" / "_b" / "2.csv", "thickness\n2\n")
    assert collect_tuples(
        parse_csv_measurements(read_csv_lines(spark, str(tmp_path))), "thickness"
    ) == [(1.0,)]
    assert "_b/2.csv" in caplog.text
