"""Parse JSON measurements from the stream and the raw archive."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, shiftleft, unix_millis

from sigmaloom.functions.json_text import decode_utf8, with_json_object
from sigmaloom.functions.numbers import parse_decimal, parse_integer
from sigmaloom.functions.times import from_epoch_millis
from sigmaloom.schemas import (
    DOUBLE_COLUMNS,
    MEASUREMENT_COLUMNS,
    INTEGER_COLUMNS,
    SOURCE_FIELD_ALIASES,
)

_PARSERS = {
    **dict.fromkeys(DOUBLE_COLUMNS, parse_decimal),
    **dict.fromkeys(INTEGER_COLUMNS, parse_integer),
}


def records_from_messages(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to raw stream records. Supports topics with up to 65,536 partitions."""
    return messages.select(
        (shiftleft("offset", 16) + col("partition")).alias("seq_no"),
        from_epoch_millis(unix_millis("timestamp")).alias("arrived_utc"),
        col("key").cast("string").alias("routing_key"),
        col("value").alias("payload"),
    )


def measurement_columns(
    get_field: Callable[[str], Column], columns: Sequence[str] = MEASUREMENT_COLUMNS
) -> dict[str, Column]:
    """Build typed `columns` from the text `get_field` returns for each source alias, using the first valid value."""
    typed_columns = {}
    for column in columns:
        parse = _PARSERS.get(column, lambda text: text)
        typed_columns[column] = coalesce(
            *(parse(get_field(name)) for name in SOURCE_FIELD_ALIASES[column])
        )
    return typed_columns


def with_measurement(
    df: DataFrame, text: Column, columns: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Add the `columns` parsed from JSON `text`, plus a `readable` flag that is true for valid JSON objects."""
    parsed = with_json_object(
        df, text, [name for column in columns for name in SOURCE_FIELD_ALIASES[column]]
    )
    typed_columns = measurement_columns(col("json").getField, columns)
    return parsed.withColumns(
        {**typed_columns, "readable": col("json").isNotNull()}
    ).drop("json")


def parse_records(
    records: DataFrame, columns: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Replace the binary `payload` with typed columns, dropping malformed messages. Supports streaming input."""
    parsed = with_measurement(records, decode_utf8(col("payload")), columns)
    return parsed.where("readable").drop("readable", "payload")


def parse_lines(
    lines: DataFrame, columns: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Replace `line_text` with typed columns, dropping lines that are not valid UTF-8 JSON objects."""
    parsed = with_measurement(lines, decode_utf8(col("line_text")), columns)
    return parsed.where("readable").drop("readable", "line_text")
