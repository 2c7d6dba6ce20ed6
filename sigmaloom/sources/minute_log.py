"""A table that lets a streaming job look up rows from earlier micro-batches by minute."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructType

from sigmaloom.sources.folder import Folder
from sigmaloom.sources.tables import (
    append_batch,
    collect_distinct_values,
    create_empty_df,
    read_partitions,
)


@dataclass(frozen=True)
class MinutePartitionedLog:
    """A Parquet table with a `minute` bucket column, partitioned by `hour` and `batch_id`.

    Lookups read only the requested hour partitions, and predicate pushdown skips row groups for other minutes.
    Lookup cost therefore scales with the batch rather than the table's history.
    """

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        append_batch(
            df.withColumn("hour", floor(col("minute") / 60)),
            self.path,
            "hour",
            batch_id,
        )

    def before(
        self, batch_id: int, lookup_keys: DataFrame, schema: StructType
    ) -> DataFrame:
        """Return rows from batches before `batch_id` whose `minute` appears in `lookup_keys`."""
        minutes = (
            collect_distinct_values(lookup_keys, "minute")
            if Folder(self.spark, self.path).exists()
            else []
        )
        if not minutes:
            return create_empty_df(self.spark, schema)
        table_schema = f"{schema.toNullable().toDDL()}, hour bigint, batch_id bigint"
        stored_df = read_partitions(
            self.spark,
            self.path,
            table_schema,
            "hour",
            {minute // 60 for minute in minutes},
        )
        minutes_sql = ", ".join(map(str, minutes))
        return stored_df.where(
            f"batch_id < {batch_id} AND minute IN ({minutes_sql})"
        ).select(*schema.names)
