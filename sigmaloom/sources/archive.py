"""The raw JSON Lines archive, partitioned by UTC arrival hour, and the typed archive, partitioned by event hour."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    decode,
    encode,
    explode,
    lit,
    replace,
    split,
    substring,
    substring_index,
    when,
    xxhash64,
)

from sigmaloom import schemas
from sigmaloom.functions.times import hour_key
from sigmaloom.sources.folder import Folder
from sigmaloom.sources.tables import (
    create_empty_df,
    list_partition_folders,
    replace_partitions,
)

FIRST_HOUR = "0000/00/00/00"
LAST_HOUR = "9999/99/99/99"

TYPED_ARCHIVE_SCHEMA = f"{schemas.MEASUREMENT}, event_hour string, batch_id bigint"

# This charset maps bytes to characters one to one, so string functions can process any payload losslessly.
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"
_BYTE_ORDER_MARK = "\xef\xbb\xbf"


def archive_lines(records_df: DataFrame) -> DataFrame:
    """Split raw records into non-empty lines, preserving their bytes, and add the arrival `datehour`."""
    line = col("line")
    # Line readers strip a byte-order mark at the start of a file; prepending an empty line preserves it.
    bom_safe_line = when(
        line.startswith(_BYTE_ORDER_MARK), concat(lit("\n"), line)
    ).otherwise(line)
    return (
        records_df.withColumn(
            "line", explode(split(decode("payload", _BYTE_PRESERVING_CHARSET), "\n"))
        )
        .where(line != "")
        .select(
            hour_key(col("arrived_utc")).alias("datehour"),
            encode(bom_safe_line, _BYTE_PRESERVING_CHARSET)
            .cast("string")
            .alias("line_text"),
        )
    )


def append_records(records_df: DataFrame, path: str, batch_id: int) -> None:
    """Archive a micro-batch with exactly one line per record, partitioned by hour and batch ID.

    Line feeds inside a payload become tabs, which JSON allows and forbids in the same places.
    """
    single_line = replace(
        btrim(decode("payload", _BYTE_PRESERVING_CHARSET), lit("\n")),
        lit("\n"),
        lit("\t"),
    )
    lines_df = archive_lines(
        records_df.withColumn("payload", encode(single_line, _BYTE_PRESERVING_CHARSET))
    )
    lines_df = lines_df.withColumn("batch_id", lit(batch_id))
    replace_partitions(
        lines_df, path, "datehour", "batch_id", file_format="text", rebalance=False
    )


def read_appended_records(
    spark: SparkSession, path: str, after_batch_id: int
) -> DataFrame:
    """Read the `datehour` and `line_text` written by `append_records` for batches after `after_batch_id`."""
    if not list_partition_folders(spark, path, "datehour"):
        return create_empty_df(spark, schemas.ARCHIVE_LINES)
    archive_df = spark.read.schema(
        "value string, datehour string, batch_id bigint"
    ).text(path, lineSep="\n")
    return archive_df.where(col("batch_id") > after_batch_id).select(
        "datehour", col("value").alias("line_text")
    )


def read_archive(
    spark: SparkSession,
    path: str,
    first_hour: str = FIRST_HOUR,
    last_hour: str = LAST_HOUR,
) -> DataFrame:
    """Read `datehour` and `line_text` for an inclusive range of `yyyy/MM/dd/HH` hours.

    Supports plain `yyyy/MM/dd/HH` directories and the archive job's Hive-style `datehour=` partitions.
    Partitions outside the range are pruned, and missing hours are ignored.
    """
    root = Folder(spark, path)
    lines_df = create_empty_df(spark, schemas.ARCHIVE_LINES)
    if any(name.startswith("datehour=") for name in root.names()):
        partitioned_df = spark.read.schema("value string, datehour string").text(
            path, lineSep="\n"
        )
        in_range_df = partitioned_df.where(
            col("datehour").between(first_hour, last_hour)
        )
        lines_df = lines_df.union(in_range_df.select("datehour", "value"))
    if plain_folders := list(_hour_folders(root, "", first_hour, last_hour)):
        # Filtering on a column derived only from the file path lets Spark skip non-matching files.
        datehour = substring(
            substring_index("_metadata.file_path", "/", -5), 1, len(FIRST_HOUR)
        )
        text_df = spark.read.text(plain_folders, lineSep="\n", recursiveFileLookup=True)
        lines_df = lines_df.union(
            text_df.where(datehour.rlike(r"\d{4}(/\d\d){3}")).select(datehour, "value")
        )
    return lines_df


def _hour_folders(
    folder: Folder, prefix: str, first_hour: str, last_hour: str
) -> Iterator[str]:
    """Yield the highest-level directories fully within the range, recursing only at the range boundaries."""
    for name in filter(str.isdigit, folder.names()):
        key = prefix + name
        if not first_hour[: len(key)] <= key <= last_hour[: len(key)]:
            continue
        if (
            first_hour <= key + FIRST_HOUR[len(key) :]
            and key + LAST_HOUR[len(key) :] <= last_hour
        ):
            yield (folder / name).path
        elif len(key) < len(FIRST_HOUR):
            yield from _hour_folders(folder / name, f"{key}/", first_hour, last_hour)


def read_typed_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the measurements archived by CSV ingestion, adding `row_id`. Filters on `event_hour` prune partitions."""
    if not Folder(spark, path).exists():
        return create_empty_df(spark, f"{TYPED_ARCHIVE_SCHEMA}, row_id bigint")
    return (
        spark.read.schema(TYPED_ARCHIVE_SCHEMA)
        .parquet(path)
        .withColumn("row_id", row_id())
    )


def row_id() -> Column:
    """Return a deterministic Parquet row ID: a final tiebreaker that allows large groups of duplicates to be split."""
    return xxhash64("_metadata.file_path", "_metadata.row_index")
