"""Helpers for building small inputs and comparing results."""

import base64
import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sigmaloom import schemas
from sigmaloom.operators.skew import MIN_BLOCK_ROWS_SETTING
from sigmaloom.plans.inputs import TABLES

NOON = datetime(2024, 3, 1, 12)

# Force skew handling: even in a tiny table, the largest groups are treated as hot keys and split into blocks.
SPLIT_SETTINGS = {MIN_BLOCK_ROWS_SETTING: "2", "spark.sql.shuffle.partitions": "32"}


@contextmanager
def override_spark_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def count_scanned_rows(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Return the total number of rows scanned by the jobs that `action` starts in this thread."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def make_reading(
    seq_no: int, second: float, thickness: float | None, **fields: Any
) -> dict[str, Any]:
    """Build a reading taken `second` seconds after noon with no arrival delay. `fields` overrides the defaults."""
    event_time = NOON + timedelta(seconds=second)
    return {
        "seq_no": seq_no,
        "arrived_utc": event_time - timedelta(hours=9),
        "time_text": f"{event_time:%Y-%m-%d %H:%M:%S}",
        "machine_id": "M1",
        "product_id": "P1",
        "md_length": float(seq_no),
        "td_position": 100,
        "thickness": thickness,
        "line_speed": 60.0,
        **fields,
    }


def make_readings(
    thicknesses: Iterable[float | None], **fields: Any
) -> list[dict[str, Any]]:
    """Build readings one second apart, with sequence numbers starting at 1."""
    return [
        make_reading(seq_no, seq_no, value, **fields)
        for seq_no, value in enumerate(thicknesses, start=1)
    ]


def make_limits_row(**fields: Any) -> dict[str, Any]:
    """Build a control limits row for a product with mean 50 and standard deviation 0.5 on the date of `NOON`."""
    return {
        "product_id": "P1",
        "date_key": "2024-03-01",
        "mean": 50.0,
        "std_dev": 0.5,
        "ucl_i_d": 51.5,
        "lcl_i_d": 48.5,
        "ucl_d": 50.6708,
        "lcl_d": 49.3292,
        **fields,
    }


def make_stream_record(row: dict[str, Any]) -> dict[str, Any]:
    """Serialize a `make_reading` row as a raw stream record."""
    fields = {
        aliases[0]: row[column]
        for column, aliases in schemas.SOURCE_FIELD_ALIASES.items()
    }
    payload = json.dumps(fields, ensure_ascii=False).encode() + b"\n"
    return {
        "seq_no": row["seq_no"],
        "arrived_utc": row["arrived_utc"],
        "routing_key": "key",
        "payload": payload,
    }


def encode_record_data(content: dict[str, Any] | bytes) -> str:
    """Base64-encode an alert or raw bytes for the `data` field of an envelope record."""
    return base64.b64encode(
        content if isinstance(content, bytes) else json.dumps(content).encode()
    ).decode()


def make_envelope(
    envelope_id: int, second: float, *payloads: str | None
) -> dict[str, Any]:
    """Build a Kinesis envelope received `second` seconds after noon in the plant's time zone."""
    return {
        "envelope_id": envelope_id,
        "received_utc": NOON + timedelta(seconds=second, hours=-9),
        "records": [{"kinesis": {"data": payload}} for payload in payloads],
    }


def make_arrow_table(rows: Sequence[dict[str, Any]], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def frame(
    spark: SparkSession, rows: Sequence[dict[str, Any]], schema: str = schemas.READINGS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def add_parquet_file(
    source_dir: Path, rows: Sequence[dict[str, Any]], schema: str = schemas.READINGS
) -> None:
    """Add a Parquet file to a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    name = f"{len(list(source_dir.iterdir())):04d}.parquet"
    pq.write_table(make_arrow_table(rows, schema), source_dir / f"_{name}")
    (source_dir / f"_{name}").rename(source_dir / name)


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def delete_last_commit(progress_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between the sink writes and the batch commit."""
    commits_dir = progress_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (
        f"{last_batch_id}",
        f"{last_batch_id}.crc",
        f".{last_batch_id}.crc",
        f".{last_batch_id}.crc.crc",
    ):
        (commits_dir / name).unlink(missing_ok=True)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within `tolerance`."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = actual_row == expected_row or all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    columns, expected = run_sql(query, data_dir)
    assert result_df.columns == columns, f"{result_df.columns} != {columns}"
    assert_same_rows(collect_tuples(result_df), expected)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    null_mask = [value is None for value in row]
    rounded_floats = [f"{value:.7g}" for value in row if isinstance(value, float)]
    return null_mask, exact_values, rounded_floats


def _values_match(first: Any, second: Any, tolerance: float) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        both_nan = math.isnan(first) and math.isnan(second)
        return both_nan or math.isclose(
            first, second, rel_tol=tolerance, abs_tol=tolerance
        )
    return first == second
