"""Data quality audits of producer output. These reports expose bad input that the readers silently tolerate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from sigmaloom.functions.json_text import decode_utf8, with_json_map
from sigmaloom.functions.numbers import parse_decimal, parse_integer
from sigmaloom.functions.times import (
    day_key,
    parse_date,
    utc_to_plant_time,
    seconds_between,
)
from sigmaloom.operators.skew import lookup
from sigmaloom.schemas import (
    DOUBLE_COLUMNS,
    LIMIT_COLUMNS,
    INTEGER_COLUMNS,
    SOURCE_FIELD_ALIASES,
)
from sigmaloom.session import checkpoint
from sigmaloom.sources.limit_files import file_day, with_limit_fields

_VERSION_KEYS = ["file_name", "written_utc"]


def profile_json_keys(records: DataFrame) -> DataFrame:
    """Profile the raw stream's top-level JSON keys per `arrival_day` (plant time), with the target column in `feeds`.

    The parser ignores unmapped keys, such as a misspelt thickness field. `unusable_count` counts
    the non-null values of numeric fields that cannot be parsed.
    """
    key = col("json_key")
    raw_value = col("text")
    target_column = col("feeds")
    entries = with_json_map(records, decode_utf8(col("payload"))).select(
        day_key(utc_to_plant_time(col("arrived_utc"))).alias("arrival_day"),
        col("json")["machine_id"].alias("machine_id"),
        explode("json").alias("json_key", "text"),
    )
    is_unparseable = (
        target_column.isin(*DOUBLE_COLUMNS) & parse_decimal(raw_value).isNull()
    ) | (target_column.isin(*INTEGER_COLUMNS) & parse_integer(raw_value).isNull())
    return (
        entries.withColumn(
            "feeds",
            coalesce(
                *(
                    when(key.isin(*aliases), name)
                    for name, aliases in SOURCE_FIELD_ALIASES.items()
                )
            ),
        )
        .groupBy("arrival_day", key, target_column)
        .agg(
            count("*").alias("record_count"),
            count_if(raw_value.isNull()).alias("null_count"),
            count_if(raw_value.isNotNull() & is_unparseable).alias("unusable_count"),
            count_distinct("machine_id").alias("machine_count"),
        )
    )


def audit_limit_file_versions(write_log: DataFrame) -> DataFrame:
    """Report the lateness, data quality and changes of each limits file version in the write log.

    A line is unusable unless it has a product id and its date matches the file's. A product is in conflict if its
    lines have different limits, in which case the detector classifies its readings more than once. Added, removed
    and changed counts are relative to the previous version; every product in a first version counts as added.
    """
    valid_product_id = when(col("date_key") == file_day(), col("product_id")).alias(
        "product_id"
    )
    limits = struct(*LIMIT_COLUMNS)
    min_max_limits = struct(F.min(limits).alias("low"), F.max(limits).alias("high"))
    entries = checkpoint(
        with_limit_fields(write_log)
        .groupBy(*_VERSION_KEYS, valid_product_id)
        .agg(count("*").alias("lines"), min_max_limits.alias("now"))
    )
    version_window = Window.partitionBy("file_name").orderBy("written_utc")
    next_versions = (
        entries.select(*_VERSION_KEYS)
        .distinct()
        .withColumn("next_utc", lead("written_utc").over(version_window))
    )
    previous_entries = lookup(
        entries, next_versions.where("next_utc IS NOT NULL"), _VERSION_KEYS
    ).select(
        "file_name",
        col("next_utc").alias("written_utc"),
        "product_id",
        col("now").alias("before"),
    )

    current_limits = col("now")
    previous_limits = col("before")
    has_product_id = col("product_id").isNotNull()
    midnight = parse_date(file_day()).cast("timestamp_ntz")
    return (
        entries.join(previous_entries, [*_VERSION_KEYS, "product_id"], "full")
        .groupBy(*_VERSION_KEYS)
        .agg(
            F.sum("lines").alias("line_count"),
            coalesce(F.sum(when(~has_product_id, col("lines"))), lit(0)).alias(
                "unusable_count"
            ),
            count_if(has_product_id & current_limits.isNotNull()).alias(
                "product_count"
            ),
            count_if(
                has_product_id & (current_limits["low"] != current_limits["high"])
            ).alias("conflict_count"),
            count_if(has_product_id & previous_limits.isNull()).alias("added_count"),
            count_if(has_product_id & current_limits.isNull()).alias("removed_count"),
            count_if(current_limits != previous_limits).alias("changed_count"),
        )
        .withColumn("version_no", row_number().over(version_window))
        .withColumn(
            "seconds_late",
            seconds_between(midnight, utc_to_plant_time(col("written_utc"))),
        )
    )
