"""Readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sigmaloom import schemas
from sigmaloom.operators.prepare import prepare_readings
from sigmaloom.session import apply_performance_defaults
from sigmaloom.settings import MACHINE_CHART
from sigmaloom.sources.tables import stream_table

TABLES = {
    "readings": schemas.READINGS,
    "stream_records": schemas.STREAM_RECORDS,
    "gauge_files": schemas.GAUGE_FILES,
    "archive_lines": schemas.ARCHIVE_LINES,
    "day_limits": schemas.LIMITS,
    "limit_lines": schemas.LIMIT_LINES,
    "alert_envelopes": schemas.ALERT_ENVELOPES,
    "product_specs": schemas.PRODUCT_SPECS,
    "roll_inspections": schemas.ROLL_INSPECTIONS,
    "roll_traces": schemas.ROLL_TRACES,
    "machine_rollers": schemas.MACHINE_ROLLERS,
    "gauge_file_appends": schemas.GAUGE_FILE_APPENDS,
    "events": schemas.EVENTS,
}

# Text compresses so well that a file too small to split can still take seconds to parse. These expressions
# repartition such a file across the cores while colocating rows that a job writes to the same directory.
_REPARTITION_KEYS = {
    "gauge_files": "file_id",
    "alert_envelopes": "envelope_id",
    "stream_records": "hour(arrived_utc) + 24 * dayofyear(arrived_utc)",
    "archive_lines": "datehour",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    df = _stored(spark, data_dir, name)
    return _repartition_if_needed(df, df, name)


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. The braces make the path a glob pattern, which can also match a single file."""
    batch_df = _stored(spark, data_dir, name)
    return _repartition_if_needed(
        stream_table(spark, f"{data_dir}/{{{name}.parquet}}", TABLES[name]),
        batch_df,
        name,
    )


def _stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        apply_performance_defaults(spark)
        .read.schema(TABLES[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def _repartition_if_needed(df: DataFrame, batch_df: DataFrame, name: str) -> DataFrame:
    """Repartition by the table's configured key if the scan has fewer partitions than cores.

    Large tables already have enough partitions, so they are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if name in _REPARTITION_KEYS and batch_df.rdd.getNumPartitions() < num_cores:
        return df.repartition(num_cores, expr(_REPARTITION_KEYS[name]))
    return df


def product_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prepared readings that have a product ID and a valid timestamp."""
    return prepare_readings(table(spark, data_dir, "readings"))


def thickness_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `product_readings` with only the columns required for thickness charts."""
    return product_readings(spark, data_dir).select(*MACHINE_CHART.columns)


def readings_and_limits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return `thickness_readings` and the published control limits."""
    return thickness_readings(spark, data_dir), table(spark, data_dir, "day_limits")
