"""Read and write alerts as JSON Lines."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    base64,
    col,
    struct,
    translate,
    unix_millis,
    xxhash64,
)

from sigmaloom.functions.times import (
    format_timestamp,
    from_epoch_millis,
    parse_timestamp,
)
from sigmaloom.schemas import ALERT_FIELDS, ALERT_NUMERIC_COLUMNS
from sigmaloom.sources.folder import Folder
from sigmaloom.sources.tables import (
    create_file_stream_reader,
    create_empty_df,
    list_partition_folders,
    overwrite_day_partitions,
)


def to_alert_fields(alerts_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the seven alert columns under their JSON field names, followed by the columns in `keep`."""
    formatted_df = alerts_df.withColumn(
        "target_time", format_timestamp(col("target_time"))
    )
    return formatted_df.select(
        *(col(column).alias(name) for column, name in ALERT_FIELDS.items()), *keep
    )


def write_alerts(
    alerts_df: DataFrame, days: DataFrame, path: str, keep: Sequence[str] = ()
) -> None:
    """Overwrite the partitions of the evaluated `days`, so that a rerun leaves no duplicate or stale alerts."""
    overwrite_day_partitions(
        to_alert_fields(alerts_df, keep), col(ALERT_FIELDS["baseline_ref"]), days, path
    )


def read_alerts(
    spark: SparkSession,
    path: str,
    kept: Sequence[str] = (),
    days: Collection[str] | None = None,
) -> DataFrame:
    """Read the alerts written by a batch run or the streaming detector.

    `kept` declares extra fields as `name type`. `days` selects which day partitions of a batch run to read.
    """
    schema = _schema(kept)
    if days is None:
        folders = [path] if Folder(spark, path).exists() else []
    else:
        folders = [
            folder
            for day, folder in list_partition_folders(spark, path, "day").items()
            if day in days
        ]
    raw_df = (
        spark.read.schema(schema).json(folders, recursiveFileLookup=True)
        if folders
        else create_empty_df(spark, schema)
    )
    return _parse_alert_fields(raw_df)


def stream_alerts(
    spark: SparkSession, path: str, kept: Sequence[str] = ()
) -> DataFrame:
    """Read the streaming detector's alert directory as a stream, with the same columns as `read_alerts`."""
    Folder(spark, path).create()
    return _parse_alert_fields(
        create_file_stream_reader(spark)
        .schema(_schema(kept))
        .json(path, recursiveFileLookup=True)
    )


def _schema(kept: Sequence[str]) -> str:
    ddl_fields = (
        f"{name} {'double' if column in ALERT_NUMERIC_COLUMNS else 'string'}"
        for column, name in ALERT_FIELDS.items()
    )
    return ", ".join([*kept, *ddl_fields])


def _parse_alert_fields(raw_df: DataFrame) -> DataFrame:
    alerts_df = raw_df.withColumnsRenamed(
        {name: column for column, name in ALERT_FIELDS.items()}
    )
    return alerts_df.withColumn("target_time", parse_timestamp(col("target_time")))


def stream_alert_envelopes(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the detector's alert directory, wrapping each alert in its own envelope for the notifier."""
    data = translate(base64(col("value").cast("binary")), "\r\n", "")
    return (
        create_file_stream_reader(spark, files_per_batch)
        .text(path, recursiveFileLookup=True)
        .select(
            xxhash64("_metadata.file_path", "value").alias("envelope_id"),
            from_epoch_millis(unix_millis("_metadata.file_modification_time")).alias(
                "received_utc"
            ),
            array(struct(struct(data.alias("data")).alias("kinesis"))).alias("records"),
        )
    )
