"""Table maintenance jobs: compaction, validation, CSV conversion and daily summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, when

from sigmaloom.analysis.coverage import summarise_daily_activity
from sigmaloom.analysis.data_quality import STATUS_OK, with_status
from sigmaloom.functions.times import hour_key_to_day
from sigmaloom.operators.prepare import prepare_readings, with_event_time
from sigmaloom.sources.csv_types import infer_column_types, cast_records
from sigmaloom.sources.measurements import parse_lines, with_measurement
from sigmaloom.sources.tables import read_table, replace_partitions


def compact(lines: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Compact raw archive lines into a typed table partitioned by event day, and return daily statistics.

    Identical lines are deduplicated, keeping the earliest and recording the duplicate count in `copies`. Lines
    that are not JSON objects or have no valid timestamp are quarantined by arrival day. Each partition written
    is fully overwritten, so `lines` must contain all lines for those days, including late arrivals.
    """
    deduplicated = lines.groupBy("line_text").agg(
        F.min("datehour").alias("datehour"), (count("*") - 1).alias("copies")
    )
    valid_readings = prepare_readings(parse_lines(deduplicated), require=())
    replace_partitions(valid_readings, table_dir, "date_key")

    parsed_lines = with_event_time(
        with_measurement(lines, col("line_text"), ["time_text"])
    )
    invalid_lines = parsed_lines.where(col("event_time").isNull()).select(
        "datehour",
        "line_text",
        when(col("readable"), "bad_time").otherwise("bad_json").alias("reason"),
        hour_key_to_day(col("datehour")).alias("arrival_day"),
    )
    replace_partitions(invalid_lines, quarantine_dir, "arrival_day")

    return (
        read_table(lines.sparkSession, table_dir, valid_readings.schema)
        .groupBy("date_key")
        .agg(
            count("*").alias("kept_count"),
            F.sum("copies").alias("copy_count"),
            count_distinct("datehour").alias("folder_count"),
            count("thickness").alias("value_count"),
            avg("thickness").alias("mean_thickness"),
        )
    )


def validate(readings: DataFrame, clean_dir: str, quarantine_dir: str) -> DataFrame:
    """Split typed readings into clean and quarantine tables, and return counts by day, machine and status.

    Both tables are partitioned by `arrival_day`. Partitions for the days in `readings` are overwritten.
    """
    spark = readings.sparkSession
    validated = with_status(readings)
    replace_partitions(
        validated.where(col("status") == STATUS_OK),
        clean_dir,
        "arrival_day",
        rebalance=False,
    )
    replace_partitions(
        validated.where(col("status") != STATUS_OK), quarantine_dir, "arrival_day"
    )
    stored = read_table(spark, clean_dir, validated.schema).unionByName(
        read_table(spark, quarantine_dir, validated.schema)
    )
    return stored.groupBy("arrival_day", "machine_id", "status").agg(
        count("*").alias("row_count")
    )


def convert_csv_logs(
    lines: DataFrame, table_dir: str, file_keys: Sequence[str] = ("folder", "file_name")
) -> DataFrame:
    """Write CSV lines to a new Parquet table with inferred column types, and return those types."""
    column_types = infer_column_types(lines, file_keys)
    cast_records(lines, column_types, file_keys).write.parquet(table_dir)
    return column_types


def store_daily_activity(readings: DataFrame, table_dir: str) -> DataFrame:
    """Overwrite the activity summaries for the days in the typed `readings`, and return the full table."""
    summaries = summarise_daily_activity(prepare_readings(readings))
    replace_partitions(summaries, table_dir, "day", rebalance=False)
    return read_table(readings.sparkSession, table_dir, summaries.schema)
