"""Temporary views that expose the system's four tables to SQL users under fixed names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sigmaloom.functions.times import day_key
from sigmaloom.operators.prepare import with_event_time
from sigmaloom.sources.archive import read_archive
from sigmaloom.sources.envelopes import parse_alert_lines
from sigmaloom.sources.folder import Folder
from sigmaloom.sources.limit_files import read_limits
from sigmaloom.sources.measurements import parse_lines
from sigmaloom.sources.tables import create_empty_df

_DAILY_VOLUMES_SQL = """
    SELECT date_key, product_id,
           count_if(source = 'archive') AS archive_rows,
           count_if(source = 'stream') AS stream_rows,
           count_if(source = 'limits') AS limit_rows,
           count_if(source = 'alerts') AS alert_rows
    FROM (
        SELECT date_key, product_id, 'archive' AS source FROM spc_archive
        UNION ALL SELECT date_key, product_id, 'stream' FROM spc_stream
        UNION ALL SELECT date_key, product_id, 'limits' FROM spc_limits
        UNION ALL SELECT date_key, product_id, 'alerts' FROM spc_alerts
    )
    WHERE date_key IS NOT NULL AND product_id IS NOT NULL
    GROUP BY date_key, product_id
"""

# Count archived readings outside their limits per day and product, and flag groups with breaches but no alerts.
# Readings are pre-aggregated by value before the join to reduce skew from high-volume products.
UNALERTED_BREACHES_SQL = """
    WITH counted AS (
        SELECT date_key, product_id, datehour, thickness, count(*) AS frequency
        FROM spc_archive WHERE date_key IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
    ), bounds AS (
        SELECT date_key, product_id, count(*) AS line_count, min(ucl_i_d) AS upper_limit, max(lcl_i_d) AS lower_limit
        FROM spc_limits GROUP BY ALL
    ), alerted AS (
        SELECT date_key, product_id, count(*) AS raised FROM spc_alerts GROUP BY ALL
    ), judged AS (
        SELECT date_key, product_id, sum(frequency) AS reading_count, count(DISTINCT datehour) AS folder_count,
               coalesce(max(line_count), 0) AS limit_count,
               sum(if(thickness > upper_limit OR thickness < lower_limit, frequency, 0)) AS breach_count
        FROM counted LEFT JOIN bounds USING (date_key, product_id) GROUP BY date_key, product_id
    )
    SELECT date_key, product_id, reading_count, folder_count, limit_count, breach_count,
           coalesce(raised, 0) AS alert_count, breach_count > 0 AND raised IS NULL AS unalerted
    FROM judged LEFT JOIN alerted USING (date_key, product_id)
"""


def register_views(
    *,
    archive: DataFrame,
    limits: DataFrame,
    alerts: DataFrame,
    stream: DataFrame | None = None
) -> None:
    """Register typed DataFrames as `spc_archive`, `spc_stream`, `spc_limits` and `spc_alerts`, each with a `date_key`.

    Existing views are replaced.
    """
    with_event_time(archive).createOrReplaceTempView("spc_archive")
    if stream is not None:
        with_event_time(stream).createOrReplaceTempView("spc_stream")
    limits.createOrReplaceTempView("spc_limits")
    alerts.withColumn("date_key", day_key(col("target_time"))).createOrReplaceTempView(
        "spc_alerts"
    )


def register_folder_views(
    spark: SparkSession, archive_dir: str, limits_dir: str, alerts_dir: str
) -> None:
    """Register the `spc_archive`, `spc_limits` and `spc_alerts` views directly over a deployment's files.

    Malformed lines are skipped, and a missing folder yields an empty view. Filtering the archive on `datehour`
    prunes other hours' partitions. The views reflect the files as of this call, so call it again to refresh them.
    """
    if Folder(spark, alerts_dir).exists():
        alert_lines = spark.read.text(
            alerts_dir, lineSep="\n", recursiveFileLookup=True
        ).toDF("line_text")
    else:
        alert_lines = create_empty_df(spark, "line_text string")
    register_views(
        archive=parse_lines(
            read_archive(spark, archive_dir), ["time_text", "product_id", "thickness"]
        ),
        limits=read_limits(spark, limits_dir),
        alerts=parse_alert_lines(alert_lines),
    )


def query_folders(
    spark: SparkSession, archive_dir: str, limits_dir: str, alerts_dir: str, sql: str
) -> DataFrame:
    """Run a SQL query against the views created by `register_folder_views`."""
    register_folder_views(spark, archive_dir, limits_dir, alerts_dir)
    return spark.sql(sql)


def daily_volumes(spark: SparkSession) -> DataFrame:
    """Count the rows in each registered view per day and product, to help locate data loss."""
    return spark.sql(_DAILY_VOLUMES_SQL)
