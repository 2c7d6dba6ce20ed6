"""Strict parsing of JSON objects."""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    schema_of_variant,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from sigmaloom.functions.numbers import parse_decimal

# The key is random so that input data cannot spoof it.
_END_SENTINEL = f"_{secrets.token_hex(8)}"


def with_json_object(
    df: DataFrame,
    text: Column,
    keys: Iterable[str],
    *,
    field_type: DataType | None = None,
    allow_nan: bool = False,
) -> DataFrame:
    """Add a `json` struct column with the given top-level keys; it is null unless `text` is exactly one object.

    Fields are parsed as strings unless `field_type` is set, so a type mismatch in one field does not
    invalidate the others.
    """
    schema = StructType(
        [StructField(key, field_type or StringType()) for key in [*keys, _END_SENTINEL]]
    )
    return _with_json(df, text, schema, allow_nan)


def with_json_map(df: DataFrame, text: Column) -> DataFrame:
    """Like `with_json_object`, but `json` is a map of all top-level keys to their values as strings."""
    return _with_json(df, text, MapType(StringType(), StringType()), allow_nan=False)


def _with_json(
    df: DataFrame, text: Column, schema: DataType, allow_nan: bool
) -> DataFrame:
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
    }
    # `from_json` stops after the first value. Wrapping the input in an array makes trailing content a parse
    # error, and if the input closes the array early, the parser never reaches the sentinel.
    items = from_json(
        concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":""}}]')),
        ArrayType(schema),
        options,
    )
    has_sentinel = get("_items", 1)[_END_SENTINEL].isNotNull()
    # The generator blocks predicate pushdown, so the text is parsed once however many fields are filtered on.
    parsed_object = explode_outer(when(has_sentinel, F.slice("_items", 1, 1)))
    return (
        df.withColumn("_items", items).withColumn("json", parsed_object).drop("_items")
    )


def json_string(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def json_number(variant: Column) -> Column:
    """Return the variant's value if it is an unquoted finite number, otherwise null."""
    return parse_decimal(to_json(variant))


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))
