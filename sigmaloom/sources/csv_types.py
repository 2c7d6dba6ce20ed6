"""Infer CSV column types from all of their values, and cast records to the inferred schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, count_if, explode, when

from sigmaloom.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from sigmaloom.operators.skew import lookup
from sigmaloom.schemas import ID_COLUMNS
from sigmaloom.session import checkpoint
from sigmaloom.sources.csv_logs import RECORD, filter_record_lines, with_field_columns


def infer_column_types(
    lines_df: DataFrame,
    file_keys: Sequence[str] = ("folder", "file_name"),
    string_columns: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Return one row per file and `column_name` of a line table, with counts, `file_type` and `table_type`.

    A column is `bigint` or `double` only if all its values are, so the two types differ when the type
    inferred from one file does not match the type inferred from all files.
    """
    is_record = col("kind") == RECORD
    value = col("value")
    is_integer = value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()
    cells_df = lines_df.withColumn("column_name", explode(array_distinct("names")))
    file_stats_df = checkpoint(
        with_field_columns(cells_df, {"value": when(is_record, col("column_name"))})
        .groupBy(*file_keys, "column_name")
        .agg(
            count(value).alias("value_count"),
            count_if(is_record & value.isNull()).alias("null_count"),
            count_if(~value.rlike(DECIMAL_PATTERN)).alias("text_count"),
            count_if(is_integer).alias("integer_count"),
        )
    )

    def infer_narrowest_type(
        value_count: Column, text_count: Column, integer_count: Column
    ) -> Column:
        return (
            when(col("column_name").isin(*string_columns) | (text_count > 0), "string")
            .when((value_count > 0) & (integer_count == value_count), "bigint")
            .otherwise("double")
        )

    count_columns = ("value_count", "text_count", "integer_count")
    table_types_df = file_stats_df.groupBy("column_name").agg(
        infer_narrowest_type(*map(F.sum, count_columns)).alias("table_type")
    )
    return lookup(file_stats_df, table_types_df, ["column_name"]).select(
        *file_keys,
        "column_name",
        "value_count",
        "null_count",
        "text_count",
        infer_narrowest_type(*map(col, count_columns)).alias("file_type"),
        "table_type",
    )


def cast_records(
    lines_df: DataFrame,
    column_types_df: DataFrame,
    file_keys: Sequence[str] = ("folder", "file_name"),
) -> DataFrame:
    """Return the records with one column per header name, each cast to its `table_type`.

    Spark column names are case-insensitive, so name collisions are resolved by appending underscores.
    """
    used_names = {key.lower() for key in file_keys}
    headers_by_column = {}
    columns = []
    for header, data_type in sorted(
        column_types_df.select("column_name", "table_type").distinct().collect()
    ):
        name = header
        temp_column = f"_text_{len(columns)}"
        while not name or name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        headers_by_column[temp_column] = header
        columns.append(col(temp_column).cast(data_type).alias(name))
    return with_field_columns(filter_record_lines(lines_df), headers_by_column).select(
        *file_keys, *columns
    )
