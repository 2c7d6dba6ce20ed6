"""Read daily CSV logs, each with its own header.

Spark's CSV reader matches columns by position across files, so logs are read as text instead. Small files
are read whole, which avoids a shuffle. Large files are split across tasks, and their headers are joined
back to their lines. Both produce a *line table* with one row per non-blank line: the file-level columns,
the header `names`, the `line`, its `fields`, and its `kind`.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from itertools import chain, count

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    btrim,
    col,
    concat,
    concat_ws,
    element_at,
    explode_outer,
    get,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    replace,
    size,
    split,
    to_json,
    transform,
    trim,
    url_decode,
    uuid,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from sigmaloom.functions.csv_text import (
    get_field_by_name,
    null_if_missing,
    split_fields,
)
from sigmaloom.functions.numbers import parse_decimal
from sigmaloom.functions.reuse import with_columns_no_pushdown
from sigmaloom.operators.skew import lookup
from sigmaloom.schemas import DOUBLE_COLUMNS, INTEGER_COLUMNS, SOURCE_FIELD_ALIASES
from sigmaloom.session import checkpoint
from sigmaloom.sources.folder import Folder
from sigmaloom.sources.measurements import measurement_columns
from sigmaloom.sources.tables import create_file_stream_reader

_log = logging.getLogger(__name__)

RECORD = "record"
HEADER = "header"
SURPLUS_FIELDS = "surplus_fields"

WHOLE_FILE_BYTES = 8 * 2**20

# Case-insensitive glob for the `.csv` extension.
LOG_SUFFIX = ".[cC][sS][vV]"

_BYTE_ORDER_MARK = "\ufeff"
_LINE_COLUMNS = ("names", "line", "fields", "kind")


def read_csv_lines(
    spark: SparkSession, path: str, day: date | None = None
) -> DataFrame:
    """Read the logs under `path` into a line table, optionally only those whose name ends in `day` as yyyyMMdd."""
    warn_of_hidden_logs(spark, path)
    return lines_from_text(
        _scan_logs(
            spark.read, path, f"*{day:%Y%m%d}{LOG_SUFFIX}" if day else f"*{LOG_SUFFIX}"
        )
    )


def stream_csv_text(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the completed logs under `path`. Callers should pass each micro-batch to `lines_from_text`."""
    warn_of_hidden_logs(spark, path)
    return _scan_logs(
        create_file_stream_reader(spark, files_per_batch), path, f"*{LOG_SUFFIX}"
    )


def warn_of_hidden_logs(spark: SparkSession, path: str) -> None:
    """Warn about hidden logs. Spark skips names starting with `_` or `.`, which writers use for in-progress files."""
    for depth in count():
        level = Folder(spark, path + "/*" * depth)
        if (
            hidden_path := (level / f"[_.]*{LOG_SUFFIX}").first_match()
            or (level / "[_.]*/*").first_match()
        ):
            _log.warning("Hidden files are not read, such as %s", hidden_path)
        if not (level / "*/*").first_match():
            return


def _scan_logs(
    reader: DataFrameReader | DataStreamReader, path: str, glob_pattern: str
) -> DataFrame:
    """Read small files as one row each, and large files as one row per line with the `block_start` of its split."""
    reader = reader.options(
        recursiveFileLookup=True, pathGlobFilter=glob_pattern, lineSep="\n"
    )
    is_large = col("_metadata.file_size") > WHOLE_FILE_BYTES
    columns = [col("value").alias("csv_text"), col("_metadata.file_path")]
    small_files_df = (
        reader.text(path, wholetext=True)
        .where(~is_large)
        .select(*columns, lit(None).alias("block_start"))
    )
    return small_files_df.union(
        reader.text(path, wholetext=False)
        .where(is_large)
        .select(*columns, "_metadata.file_block_start")
    )


def file_origin_columns() -> list[Column]:
    """Extract `folder` and `file_name` from the last two segments of the `file_path` URI."""
    path_parts = split(url_decode(replace("file_path", lit("+"), lit("%2B"))), "/")
    return [
        element_at(path_parts, -2).alias("folder"),
        element_at(path_parts, -1).alias("file_name"),
    ]


def lines_from_text(text_df: DataFrame) -> DataFrame:
    """Build a line table directly from a file scan, adding each file's `folder` and `file_name`."""
    origin_columns = file_origin_columns()
    small_file_lines_df = lines_from_files(
        text_df.where(col("block_start").isNull()).select(*origin_columns, "csv_text")
    )

    large_file_lines_df = text_df.where(col("block_start").isNotNull()).withColumn(
        "line", _strip_bom_and_cr(col("csv_text"))
    )
    large_file_lines_df = large_file_lines_df.where(_has_content(col("line")))
    if large_file_lines_df.isEmpty():
        return small_file_lines_df
    headers_df = checkpoint(
        large_file_lines_df.where(col("block_start") == 0)
        .withColumn("place", monotonically_increasing_id())
        .groupBy("file_path")
        .agg(min_by("line", "place").alias("header"))
        .select(
            "file_path", *origin_columns, split_fields(col("header")).alias("names")
        )
    )
    joined_df = lookup(
        large_file_lines_df.select("file_path", "line"), headers_df, ["file_path"]
    ).drop("file_path")
    return small_file_lines_df.unionByName(_parse_csv_lines(joined_df))


def lines_from_files(files_df: DataFrame) -> DataFrame:
    """Build a line table from rows that each hold a whole log in `csv_text`. Other columns are preserved."""
    lines = F.filter(split(_strip_bom_and_cr(col("csv_text")), "\n"), _has_content)
    return _parse_csv_lines(
        files_df.withColumn("lines", lines)
        .withColumn("names", split_fields(get("lines", 0)))
        .withColumn("line", explode_outer("lines"))
        .where(col("line").isNotNull())
        .drop("csv_text", "lines")
    )


def _strip_bom_and_cr(text: Column) -> Column:
    return replace(replace(text, lit(_BYTE_ORDER_MARK)), lit("\r"))


def _has_content(line: Column) -> Column:
    return trim(line) != ""


def _parse_csv_lines(lines_df: DataFrame) -> DataFrame:
    kind = (
        when(col("fields") == col("names"), HEADER)
        .when(size("fields") > size("names"), SURPLUS_FIELDS)
        .otherwise(RECORD)
    )
    return with_columns_no_pushdown(
        lines_df, {"fields": split_fields(col("line"))}
    ).withColumn("kind", kind)


def get_field(name: Column | str) -> Column:
    """Return the raw value of a line table row for the given header name, or null if it is absent."""
    return get_field_by_name(col("names"), col("fields"), name)


def with_field_columns(
    lines_df: DataFrame, headers_by_column: Mapping[str, Column | str]
) -> DataFrame:
    """Add a column for each header name, with missing values as null.

    Use these columns instead of `get_field` in expressions that reference a value several times.
    """
    raw_df = lines_df.withColumns(
        {f"_raw{column}": get_field(name) for column, name in headers_by_column.items()}
    )
    normalized_df = with_columns_no_pushdown(
        raw_df,
        {column: null_if_missing(col(f"_raw{column}")) for column in headers_by_column},
    )
    return normalized_df.select(*lines_df.columns, *headers_by_column)


def filter_record_lines(lines_df: DataFrame) -> DataFrame:
    """Keep only data records, dropping headers and lines with too many fields."""
    return lines_df.where(col("kind") == RECORD)


def parse_csv_measurements(lines_df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Parse each record into a typed measurement, with its file-level columns and the `extra` fields as strings."""
    temp_columns = {
        name: f"_text_{index}"
        for index, name in enumerate(chain(*SOURCE_FIELD_ALIASES.values(), extra))
    }
    fields_df = with_field_columns(
        filter_record_lines(lines_df),
        {column: name for name, column in temp_columns.items()},
    )
    output_columns = measurement_columns(lambda name: col(temp_columns[name])) | {
        name: col(temp_columns[name]) for name in extra
    }
    return fields_df.withColumns(output_columns).drop(
        *_LINE_COLUMNS, *temp_columns.values()
    )


def encode_records(lines_df: DataFrame) -> DataFrame:
    """Encode each CSV record as a stream record: a random `routing_key` and a newline-terminated UTF-8 JSON `payload`.

    The payload has a key for every header, including null values. Only measurement fields are converted
    to numbers, so IDs keep their leading zeros.
    """
    numeric_columns = (*DOUBLE_COLUMNS, *INTEGER_COLUMNS)
    numeric_headers = lit(
        sorted(
            {
                name
                for column in numeric_columns
                for name in (column, *SOURCE_FIELD_ALIASES[column])
            }
        )
    )

    # A map has a single value type, so serialize strings and numbers separately and merge them into one JSON object.
    def to_json_members(keys: Column, convert: Callable[[Column], Column]) -> Column:
        json_object = to_json(
            map_from_arrays(keys, transform(transform(keys, get_field), convert))
        )
        return when(size(keys) > 0, btrim(json_object, lit("{}")))

    string_members = to_json_members(col("_text_keys"), null_if_missing)
    numeric_members = to_json_members(col("_number_keys"), parse_decimal)
    payload = concat(
        lit("{"), concat_ws(",", string_members, numeric_members), lit("}\n")
    ).cast("binary")
    key_columns = {
        "_text_keys": array_except("names", numeric_headers),
        "_number_keys": array_intersect("names", numeric_headers),
    }
    encoded_df = (
        filter_record_lines(lines_df)
        .withColumns(key_columns)
        .withColumns({"routing_key": uuid(), "payload": payload})
    )
    return encoded_df.drop(*_LINE_COLUMNS, *key_columns)
