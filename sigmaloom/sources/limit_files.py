"""Read and write control limits as JSON Lines, versioned by day.

Each write creates a new version of a day in `day=yyyy-MM-dd/written=<UTC time>`. The latest version is current, and
earlier versions record which limits were in effect at a given time. A single file named `yyyy-MM-dd.json` is also
supported, with its modification time as the version timestamp.
"""

import json
import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    translate,
)

from sigmaloom import schemas
from sigmaloom.functions.json_text import with_json_object
from sigmaloom.functions.numbers import parse_decimal
from sigmaloom.functions.times import timestamp_literal, utc_now
from sigmaloom.operators.prepare import filter_not_null
from sigmaloom.settings import PRODUCT_CHART, Chart
from sigmaloom.sources.folder import Folder
from sigmaloom.sources.tables import (
    collect_distinct_values,
    create_empty_df,
    list_partition_folders,
    replace_partitions,
)

_DAY_PATTERN = r"\d{4}-\d\d-\d\d"
_DAY_ENTRY_PATTERN = re.compile(rf"day=({_DAY_PATTERN})|({_DAY_PATTERN})\.json")
_VERSION_PATH_PATTERN = (
    rf"/({_DAY_PATTERN}\.json$|day={_DAY_PATTERN}/written=[^/]+(?=/[^/]+$))"
)
_VERSION_VALIDITY_SCHEMA = "struct<file_name: string, written_utc: string, is_first: boolean, replaced_utc: string>"
_HISTORY_SCHEMA = f"{schemas.LIMIT_LINES}, is_first boolean, replaced_utc timestamp_ntz"


def file_day() -> Column:
    """Extract the day from the `file_name` column."""
    return regexp_replace("file_name", r"\.json\z", "")


def write_limits(
    limits: DataFrame, path: str, written_utc: Column | None = None
) -> None:
    """Write a version of each day in `limits`, as of `written_utc` (default: now). Empty input is a no-op."""
    write_limit_lines(
        _serialize_limits(
            limits, timestamp_literal(utc_now()) if written_utc is None else written_utc
        ),
        path,
    )


def write_limit_lines(lines: DataFrame, path: str) -> None:
    """Write serialized `line_text`, with one version per `file_name` (`yyyy-MM-dd.json`) and `written_utc`.

    An existing version with the same day and timestamp is overwritten.
    """
    version = translate(col("written_utc").cast("string"), " :", "T_")
    output_df = lines.select(
        file_day().alias("day"), version.alias("written"), "line_text"
    )
    replace_partitions(output_df, path, "day", "written", file_format="text")


def _serialize_limits(limits: DataFrame, written_utc: Column) -> DataFrame:
    return limits.select(
        concat("date_key", lit(".json")).alias("file_name"),
        written_utc.alias("written_utc"),
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("line_text"),
    )


def list_limit_versions(
    spark: SparkSession, path: str, days: Collection[str] | None = None
) -> dict[str, list[tuple[datetime, str]]]:
    """Map each day to its versions as (timestamp, relative path), oldest first, optionally filtered to `days`."""
    folder = Folder(spark, path)
    versions = defaultdict(list)
    for name, millis in folder.modification_times().items():
        match = _DAY_ENTRY_PATTERN.fullmatch(name)
        if not match or (days is not None and match[match.lastindex] not in days):
            continue
        if match[2]:
            versions[match[2]].append(
                (datetime(1970, 1, 1) + timedelta(milliseconds=millis), name)
            )
            continue
        for written in list_partition_folders(spark, (folder / name).path, "written"):
            versions[match[1]].append(
                (
                    datetime.fromisoformat(written.replace("_", ":")),
                    f"{name}/written={written}",
                )
            )
    return {day: sorted(day_versions) for day, day_versions in versions.items()}


def read_limit_lines(
    spark: SparkSession, path: str, days: Collection[str] | None = None
) -> DataFrame:
    """Read each day's latest version as lines with `file_name` and `written_utc`, optionally filtered to `days`."""
    latest_versions = {
        day: versions[-1:]
        for day, versions in list_limit_versions(spark, path, days).items()
    }
    return _read_versions(spark, path, latest_versions).drop("is_first", "replaced_utc")


def read_limit_history(
    spark: SparkSession, path: str, days: Collection[str] | None = None
) -> DataFrame:
    """Read all versions, returning the columns of `read_limit_lines` plus `is_first` and `replaced_utc`."""
    return _read_versions(spark, path, list_limit_versions(spark, path, days))


def _read_versions(
    spark: SparkSession,
    path: str,
    versions_by_day: dict[str, list[tuple[datetime, str]]],
) -> DataFrame:
    validity_by_path = {}
    for day, versions in versions_by_day.items():
        timestamps = [*(written.isoformat() for written, _ in versions), None]
        for i, (_, relative_path) in enumerate(versions):
            validity = {
                "written_utc": timestamps[i],
                "is_first": i == 0,
                "replaced_utc": timestamps[i + 1],
            }
            validity_by_path[relative_path] = {"file_name": f"{day}.json", **validity}
    if not validity_by_path:
        return create_empty_df(spark, _HISTORY_SCHEMA)
    version_path = regexp_extract("_metadata.file_path", _VERSION_PATH_PATTERN, 1)
    validity = from_json(
        lit(json.dumps(validity_by_path)), f"map<string, {_VERSION_VALIDITY_SCHEMA}>"
    )[version_path]
    return spark.read.text(
        [
            (Folder(spark, path) / relative_path).path
            for relative_path in validity_by_path
        ]
    ).select(
        validity["file_name"].alias("file_name"),
        validity["written_utc"].cast("timestamp_ntz").alias("written_utc"),
        col("value").alias("line_text"),
        validity["is_first"].alias("is_first"),
        validity["replaced_utc"].cast("timestamp_ntz").alias("replaced_utc"),
    )


def with_limit_fields(
    lines: DataFrame,
    chart: Chart = PRODUCT_CHART,
    numbers: Sequence[str] = schemas.LIMIT_NUMERIC_COLUMNS,
) -> DataFrame:
    """Add the series keys and `numbers` columns parsed from each line. All are null if it is not a JSON object."""
    parsed = with_json_object(
        lines, col("line_text"), [*chart.series_keys, *numbers], allow_nan=True
    )
    key_columns = {name: col("json")[name] for name in chart.series_keys}
    numeric_columns = {name: parse_decimal(col("json")[name]) for name in numbers}
    return parsed.withColumns(key_columns | numeric_columns).drop("json")


def parse_limit_lines(
    lines: DataFrame,
    chart: Chart = PRODUCT_CHART,
    numbers: Sequence[str] = schemas.LIMIT_NUMERIC_COLUMNS,
) -> DataFrame:
    """Replace `line_text` with typed columns, dropping lines with a missing process or day key."""
    return filter_not_null(
        with_limit_fields(lines, chart, numbers), *chart.series_keys
    ).drop("line_text")


def read_limits(
    spark: SparkSession,
    path: str,
    chart: Chart = PRODUCT_CHART,
    numbers: Sequence[str] = schemas.LIMIT_NUMERIC_COLUMNS,
    days: Collection[str] | None = None,
) -> DataFrame:
    """Read the current limits into a typed DataFrame, optionally filtered to `days`."""
    return parse_limit_lines(read_limit_lines(spark, path, days), chart, numbers).drop(
        "file_name", "written_utc"
    )


def merge_limit_lines(
    updates: DataFrame, path: str, chart: Chart = PRODUCT_CHART
) -> DataFrame:
    """Return all lines for the affected days after upserting `updates` by process and day.

    Lines keep the `written_utc` of their day's current version, so writing them updates that version in place.
    """
    spark = updates.sparkSession
    days = collect_distinct_values(updates, "date_key")
    latest_timestamps = {
        day: versions[-1][0].isoformat()
        for day, versions in list_limit_versions(spark, path, days).items()
    }
    written_utc = from_json(lit(json.dumps(latest_timestamps)), "map<string, string>")[
        col("date_key")
    ].cast("timestamp_ntz")
    updated_lines = _serialize_limits(
        updates, coalesce(written_utc, timestamp_literal(utc_now()))
    )
    current_lines = with_limit_fields(read_limit_lines(spark, path, days), chart, ())
    return (
        current_lines.join(updates, chart.series_keys, "left_anti")
        .select(*updated_lines.columns)
        .union(updated_lines)
    )


def merge_limits(updates: DataFrame, path: str, chart: Chart = PRODUCT_CHART) -> None:
    """Upsert `updates` and write the result as new versions. Only the affected days are read."""
    write_limit_lines(
        merge_limit_lines(updates, path, chart).withColumn(
            "written_utc", timestamp_literal(utc_now())
        ),
        path,
    )
