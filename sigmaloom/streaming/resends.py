"""Streaming deduplication of readings resent by producer retries.

A duplicate can arrive arbitrarily late, so `dropDuplicates` would keep every reading in executor state
indefinitely. The output table serves as that state instead. Duplicates share the same event time, so each batch
is compared against only the minutes it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from sigmaloom.functions.times import parse_timestamp, slot_number
from sigmaloom.operators.prepare import deduplicate_readings
from sigmaloom.schemas import MEASUREMENT_COLUMNS, READINGS
from sigmaloom.sources.minute_log import MinutePartitionedLog
from sigmaloom.sources.tables import read_table
from sigmaloom.streaming.runner import CONTINUOUS, RunConfig, start_foreach_batch

# Number of hash buckets for readings without a valid timestamp. Buckets are encoded as negative minutes.
_UNDATED_BUCKETS = 960


def start_deduplicator(
    readings: DataFrame,
    table_dir: str,
    progress_dir: str,
    *,
    run: RunConfig = CONTINUOUS
) -> StreamingQuery:
    """Append the first occurrence of each distinct reading to a table partitioned by event hour."""
    minute_log = MinutePartitionedLog(readings.sparkSession, table_dir)
    hash_bucket = -1 - pmod(
        xxhash64("time_text", "machine_id", "product_id", "td_position"),
        _UNDATED_BUCKETS,
    )
    minute = coalesce(slot_number(parse_timestamp(col("time_text")), 60), hash_bucket)

    def append_new_readings(batch: DataFrame, batch_id: int) -> None:
        incoming = deduplicate_readings(batch).withColumn("minute", minute)
        existing = minute_log.before(
            batch_id, batch.withColumn("minute", minute), incoming.schema
        )
        join_conditions = [
            incoming[name].eqNullSafe(existing[name]) for name in MEASUREMENT_COLUMNS
        ]
        minute_log.append(incoming.join(existing, join_conditions, "anti"), batch_id)

    return start_foreach_batch(readings, append_new_readings, progress_dir, run)


def read_deduplicated_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the table maintained by `start_deduplicator`."""
    return read_table(spark, table_dir, READINGS).drop("hour", "batch_id")
