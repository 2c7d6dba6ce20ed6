"""Decode the batches of base64-encoded JSON alerts that a streaming service delivers to the notifier."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, posexplode, unbase64, when
from pyspark.sql.types import VariantType

from sigmaloom.functions.json_text import (
    json_number,
    json_string,
    decode_utf8,
    with_json_object,
)
from sigmaloom.functions.reuse import with_columns_no_pushdown
from sigmaloom.functions.times import parse_timestamp
from sigmaloom.schemas import ALERT_FIELDS, ALERT_NUMERIC_COLUMNS

# Validate base64 explicitly, because Spark's decoder also accepts whitespace and missing padding.
_BASE64_PATTERN = r"\A[\p{Alnum}+/]*+={0,2}\z"

_TEXT_COLUMNS = ("anomaly_type", "baseline_ref", "product_id")


def explode_envelopes(envelopes_df: DataFrame) -> DataFrame:
    """Return one row per record: the envelope's other columns, a 1-based `record_no`, and the encoded `data`."""
    return (
        envelopes_df.select("*", posexplode("records").alias("record_no", "record"))
        .withColumns(
            {"record_no": col("record_no") + 1, "data": col("record.kinesis.data")}
        )
        .drop("records", "record")
    )


def decode_alerts(records_df: DataFrame) -> DataFrame:
    """Decode records, adding the seven typed alert columns and `error`.

    `error` names the first decoding step that failed (`missing`, `base64`, `utf8` or `json`) and is null for
    a valid record. A field that is absent or has the wrong type becomes null without setting `error`.
    """
    return _cast_alert_columns(_decode_payload(records_df))


def parse_alert_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `line_text` that is a JSON object into alert columns, with the same types as `decode_alerts`."""
    parsed_df = with_json_object(
        lines_df,
        decode_utf8(col("line_text")),
        ALERT_FIELDS.values(),
        field_type=VariantType(),
    )
    return _cast_alert_columns(parsed_df.where(col("json").isNotNull())).select(
        *ALERT_FIELDS
    )


def _cast_alert_columns(parsed_df: DataFrame) -> DataFrame:
    columns = {
        **{name: json_string(_get_alert_field(name)) for name in _TEXT_COLUMNS},
        **{name: json_number(_get_alert_field(name)) for name in ALERT_NUMERIC_COLUMNS},
        "target_time": parse_timestamp(col("_time_text")),
    }
    with_time_text_df = with_columns_no_pushdown(
        parsed_df, {"_time_text": json_string(_get_alert_field("target_time"))}
    )
    return with_time_text_df.withColumns(columns).drop("json", "_time_text")


def decode_for_messages(records_df: DataFrame) -> DataFrame:
    """Decode records like `decode_alerts`, but only for display in notification messages.

    Text fields are cast to strings without validation, with the time in `target_text`. A missing number uses
    the message's default, but an invalid one would be misleading, so it sets `error` to `number`.
    """
    invalid_number_conditions = (
        _get_alert_field(name).isNotNull() & col(name).isNull()
        for name in ALERT_NUMERIC_COLUMNS
    )
    columns = {
        **{name: _get_alert_field(name).cast("string") for name in _TEXT_COLUMNS},
        **{name: json_number(_get_alert_field(name)) for name in ALERT_NUMERIC_COLUMNS},
        "target_text": _get_alert_field("target_time").cast("string"),
    }
    error = coalesce("error", when(reduce(or_, invalid_number_conditions), "number"))
    return (
        _decode_payload(records_df)
        .withColumns(columns)
        .withColumn("error", error)
        .drop("json")
    )


def _get_alert_field(column: str) -> Column:
    return col("json")[ALERT_FIELDS[column]]


def _decode_payload(records_df: DataFrame) -> DataFrame:
    """Decode `data` into a `json` column with each alert field as a variant, and add `error`."""
    data = col("data")
    is_base64 = data.rlike(_BASE64_PATTERN) & (length(data) % 4 == 0)
    text = when(is_base64, decode_utf8(unbase64(data)))
    error = (
        when(col("json").isNotNull(), None)
        .when(data.isNull(), "missing")
        .when(~is_base64, "base64")
        .when(text.isNull(), "utf8")
        .otherwise("json")
    )
    parsed_df = with_json_object(
        records_df, text, ALERT_FIELDS.values(), field_type=VariantType()
    )
    return parsed_df.withColumn("error", error)
