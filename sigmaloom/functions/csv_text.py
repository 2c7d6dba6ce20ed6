"""Parse CSV lines whose column count and order are unknown at planning time."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Placeholders that data loggers write for missing values.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "null")

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Lines without quotes, the common case, use a plain split."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(field)


def null_if_missing(field: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~field.isin(*MISSING_MARKERS), field)


def get_field_by_name(headers: Column, fields: Column, name: Column | str) -> Column:
    """Return the field for the first header matching `name`, or null if the header or the field is absent."""
    return get(fields, array_position(headers, name).cast("int") - 1)
