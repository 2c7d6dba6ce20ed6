"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    xxhash64,
)

from sigmaloom.llm.key_filter import KeyFilter
from sigmaloom.operators.skew import fits_broadcast, lookup
from sigmaloom.session import checkpoint, apply_performance_defaults

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

ROW_KEY = "_row_key"

# Number of ids sampled per range when choosing boundaries. Larger samples give more balanced ranges.
_SAMPLES_PER_RANGE = 64


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Set default batch sizes for multi-kilobyte rows without overriding existing session settings."""
    defaults = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
        "spark.sql.parquet.columnarReaderBatchSize": "256",
    }
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return apply_performance_defaults(spark)


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(column, lit(""))


def row_key() -> Column:
    """Build a non-null document join key that distinguishes different texts with the same id."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(ROW_KEY)


def size_aware_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, left_semi or left_anti join, shuffling as little of `df` as possible.

    The size of `lookup_df` is checked eagerly, and it is broadcast if small enough. Otherwise a filter of its join
    keys is broadcast, and only rows that pass the filter are shuffled. If the filter would also be too large, all
    rows are shuffled. Both inputs may be evaluated more than once.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    key_filter = KeyFilter.of(lookup_df.select(on))
    if key_filter is None:
        return df.join(lookup_df, on, how)
    joined = key_filter.passed(df).join(lookup_df, on, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(key_filter.refused(df), allowMissingColumns=True)


def sparse_lookup(df: DataFrame, lookup_df: DataFrame, on: list[str]) -> DataFrame:
    """Perform a selective inner `lookup` on possibly skewed keys, dropping most unmatched rows before the shuffle."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on)
    key_filter = KeyFilter.of(lookup_df.select(on))
    return lookup(key_filter.passed(df) if key_filter else df, lookup_df, on)


def filter_kept_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents marked `kept` in `keep_flags` (keyed by `ROW_KEY`), deduplicated by id and text."""
    key_stats = keep_flags.groupBy(ROW_KEY).agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    dropped_or_duplicated = checkpoint(key_stats.where("NOT kept OR rows > 1"))
    duplicate_keys = dropped_or_duplicated.where("kept").select(ROW_KEY)
    keyed = documents.select(row_key(), struct("*").alias("row"))
    retained = size_aware_join(
        keyed, dropped_or_duplicated.select(ROW_KEY), ROW_KEY, "left_anti"
    )
    if not duplicate_keys.isEmpty():
        retained = retained.unionByName(
            size_aware_join(keyed, duplicate_keys, ROW_KEY, "left_semi").dropDuplicates(
                [ROW_KEY]
            )
        )
    return retained.select("row.*")


def compute_id_boundaries(df: DataFrame, num_ranges: int) -> list[int]:
    """Return up to `num_ranges - 1` ascending ids that split `df` into ranges with roughly equal row counts."""
    id_sample = (
        df.select("doc_id")
        .dropna()
        .orderBy(xxhash64("doc_id"))
        .limit(num_ranges * _SAMPLES_PER_RANGE)
    )
    ids = sorted(doc_id for (doc_id,) in id_sample.collect())
    return (
        sorted({ids[(i * len(ids) - 1) // num_ranges] for i in range(1, num_ranges)})
        if ids
        else []
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the sum of `value` over preceding rows with the same `keys`, ordered by `bucket` and then `order_by`.

    Each bucket of a key is sorted separately, so heavily skewed keys are supported. `df` is read twice.
    """
    bucketed = df.withColumn("_bucket", bucket)
    totals = bucketed.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_total"))
    offset = F.sum("_total").over(Window.partitionBy(*keys).orderBy("_bucket")) - col(
        "_total"
    )
    window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Use a sort-merge join: the window needs this shuffle anyway, and Spark might underestimate and broadcast `df`.
    joined = bucketed.hint("merge").join(
        totals.select(*keys, "_bucket", offset.alias("_earlier")), [*keys, "_bucket"]
    )
    return joined.withColumn(
        output_col, col("_earlier") + F.sum(value).over(window) - value
    ).drop("_bucket", "_earlier")
