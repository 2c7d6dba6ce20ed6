"""Exact deduplication of incoming batches against immutable snapshots, prefiltered with binary fuse filters.

Texts are duplicates if they are identical after collapsing each whitespace run to a single space. A snapshot
stores its distinct texts bucketed by digest, with one filter per bucket. The filters are probed using only a
batch's digests. The few positives are joined with the buckets, and duplicates within the batch are grouped
separately; both kinds of match are verified byte for byte. All other texts are new and are never shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    lit,
    pmod,
    regexp_replace,
    sha2,
    struct,
    substring,
    when,
)

from sigmaloom.llm.corpus import (
    ROW_KEY,
    WHITESPACE_CHARS,
    compute_id_boundaries,
    size_aware_join,
    filter_kept_documents,
    row_key,
    text_or_empty,
)
from sigmaloom.llm.fuse_filter import BinaryFuseFilter
from sigmaloom.operators.skew import lookup
from sigmaloom.session import checkpoint, scratch_folder, get_shuffle_partitions

# Matches whitespace runs that are not already a single space.
_IRREGULAR_WHITESPACE_PATTERN = rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]"

_BUCKETS_SCHEMA = "bucket bigint, digest bigint, text string, keep_id bigint"
_FILTERS_SCHEMA = "bucket bigint, bucket_count bigint, seed bigint, segment_length bigint, cells binary"


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of texts, stored under `path` as the Parquet tables `buckets` and `filters`."""

    spark: SparkSession
    path: str

    @classmethod
    def seal(
        cls, documents: DataFrame, path: str, texts_per_bucket: int = 50_000
    ) -> "Snapshot":
        """Write a snapshot of the distinct texts, each with its minimum id. Fail if it already exists."""
        spark = documents.sparkSession
        num_buckets = max(
            math.ceil(documents.count() / texts_per_bucket),
            4 * get_shuffle_partitions(spark),
        )
        texts = _normalise_and_hash(documents).withColumn(
            "bucket", pmod("digest", num_buckets)
        )
        deduplicated = texts.groupBy("bucket", "digest", "text").agg(
            F.min(f"{ROW_KEY}.doc_id").alias("keep_id")
        )
        deduplicated.sortWithinPartitions("bucket", "digest").write.parquet(
            f"{path}/buckets"
        )

        def build_filter(bucket: pa.Table) -> pa.Table:
            fuse_filter = BinaryFuseFilter.build(_get_digest_keys(bucket))
            params = {
                "bucket_count": num_buckets,
                "seed": fuse_filter.seed,
                "segment_length": fuse_filter.segment_length,
            }
            row = {
                "bucket": bucket["bucket"][0].as_py(),
                **params,
                "cells": fuse_filter.cells.tobytes(),
            }
            return pa.Table.from_pylist([row])

        snapshot = cls(spark, path)
        digests = snapshot.buckets().select("bucket", "digest")
        digests.groupBy("bucket").applyInArrow(
            build_filter, _FILTERS_SCHEMA
        ).write.parquet(f"{path}/filters")
        return snapshot

    def buckets(self) -> DataFrame:
        return self.spark.read.schema(_BUCKETS_SCHEMA).parquet(f"{self.path}/buckets")

    def filters(self) -> DataFrame:
        return self.spark.read.schema(_FILTERS_SCHEMA).parquet(f"{self.path}/filters")

    def screen(self, digests: DataFrame) -> DataFrame:
        """Filter distinct `digests` to those possibly in the snapshot (no false negatives, 0.4% false positives)."""
        (num_buckets,) = (
            self.filters().agg(coalesce(F.max("bucket_count"), lit(1))).first()
        )
        bucketed = digests.select(pmod("digest", num_buckets).alias("bucket"), "digest")
        cogrouped = bucketed.groupBy("bucket").cogroup(self.filters().groupBy("bucket"))
        return cogrouped.applyInArrow(_probe_filter, "bucket bigint, digest bigint")


def find_exact_duplicates(
    batch: DataFrame, snapshots: Sequence[Snapshot] = ()
) -> DataFrame:
    """Return the row key, `text_sha256`, canonical id (`keep_id`) and `kept` flag for each row in a batch.

    A previously stored text takes its canonical id from the first snapshot containing it. Otherwise its minimum
    id in the batch is used, with nulls last. Identical copies of the canonical row are all marked as kept.
    """
    row_hashes = checkpoint(_normalise_and_hash(batch).drop("text"))
    digests = row_hashes.groupBy("digest").agg(count("*").alias("rows"))
    positives = [checkpoint(snapshot.screen(digests)) for snapshot in snapshots]
    digests_to_verify = reduce(
        DataFrame.union,
        (df.select("digest") for df in [digests.where("rows > 1"), *positives]),
    )
    keys_to_verify = checkpoint(
        lookup(row_hashes, checkpoint(digests_to_verify.distinct()), ["digest"])
        .select(ROW_KEY)
        .distinct()
    )
    unique_rows = row_hashes.join(keys_to_verify, ROW_KEY, "left_anti").withColumns(
        {"keep_id": _get_doc_id(ROW_KEY), "kept": lit(True)}
    )

    rows_to_verify = size_aware_join(
        batch.select(row_key(), "doc_id", "text"), keys_to_verify, ROW_KEY, "left_semi"
    )
    normalised = checkpoint(_normalise_and_hash(rows_to_verify))
    candidates = normalised.select(
        "digest",
        "text",
        _build_candidate(len(snapshots), _get_doc_id(ROW_KEY), col(ROW_KEY)),
    )
    for age, (snapshot, filter_hits) in enumerate(
        zip(snapshots, positives, strict=True)
    ):
        stored = size_aware_join(
            snapshot.buckets(), filter_hits, ["bucket", "digest"], "left_semi"
        )
        candidates = candidates.union(
            stored.select(
                "digest", "text", _build_candidate(age, col("keep_id"), lit(None))
            )
        )
    verified_rows = _with_canonical_candidate(normalised, candidates).withColumns(
        {
            "keep_id": _get_doc_id("claim"),
            "kept": col("claim.key").eqNullSafe(col(ROW_KEY)),
        }
    )
    return unique_rows.drop("digest").unionByName(
        verified_rows.select(ROW_KEY, "text_sha256", "keep_id", "kept")
    )


def group_exact_duplicates(documents: DataFrame, batches: int = 2) -> DataFrame:
    """Group exact duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    The corpus is processed in about `batches` ascending id ranges, each saved as a snapshot for later batches.
    The minimum id for each text is therefore kept regardless of the batch count. Null ids and identical rows are
    handled as in `find_exact_duplicates`.
    """
    results = checkpoint(
        _deduplicate_in_batches(documents, batches).withColumn(
            "group", struct("text_sha256", "keep_id")
        )
    )
    group_sizes = checkpoint(
        results.groupBy("group")
        .agg(count("*").alias("group_size"))
        .where("group_size > 1")
    )
    joined = lookup(results, group_sizes, ["group"], "left").fillna({"group_size": 1})
    return joined.select(
        _get_doc_id(ROW_KEY), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(documents: DataFrame, batches: int = 2) -> DataFrame:
    """Return exactly one unmodified row per distinct text: the one kept by `group_exact_duplicates`."""
    return filter_kept_documents(documents, _deduplicate_in_batches(documents, batches))


def short_digest(sha256: Column) -> Column:
    """Return the first 60 bits of a hex SHA-256 as the filter and bucket key. Collisions only affect performance."""
    return conv(substring(sha256, 1, 15), 16, 10).cast("long")


def _deduplicate_in_batches(documents: DataFrame, batches: int) -> DataFrame:
    doc_id, remaining = col("doc_id"), documents
    snapshots: list[Snapshot] = []
    results = []
    for boundary in compute_id_boundaries(documents, batches):
        batch = remaining.where(doc_id <= boundary)
        remaining = documents.where((doc_id > boundary) | doc_id.isNull())
        results.append(find_exact_duplicates(batch, snapshots))
        snapshots.append(
            Snapshot.seal(batch, scratch_folder(documents.sparkSession, "snapshot"))
        )
    return reduce(
        DataFrame.union, [*results, find_exact_duplicates(remaining, snapshots)]
    )


def _normalise_and_hash(documents: DataFrame) -> DataFrame:
    texts = documents.select(
        row_key(),
        regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ").alias(
            "text"
        ),
    )
    return texts.withColumn("text_sha256", sha2("text", 256)).withColumn(
        "digest", short_digest(col("text_sha256"))
    )


def _build_candidate(age: int, doc_id: Column, key: Column) -> Column:
    """Build a struct whose minimum is the canonical row: oldest source first, then lowest id, with nulls last."""
    fields = {
        "age": lit(age),
        "nameless": doc_id.isNull(),
        "doc_id": doc_id,
        "key": key,
    }
    return struct(*(column.alias(name) for name, column in fields.items())).alias(
        "claim"
    )


def _with_canonical_candidate(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the canonical candidate for each row's exact text. The lookup side carries text only on digest collisions."""
    canonical = candidates.groupBy("digest", "text").agg(F.min("claim").alias("claim"))
    collision_text = when(
        count("*").over(Window.partitionBy("digest")) > 1, col("text")
    )
    canonical = checkpoint(
        canonical.select("digest", "claim", collision_text.alias("rival"))
    )
    return lookup(df, canonical, ["digest"]).where("rival IS NULL OR rival = text")


def _get_doc_id(struct_col: str) -> Column:
    return col(f"{struct_col}.doc_id")


def _get_digest_keys(digests: pa.Table) -> np.ndarray:
    return digests["digest"].to_numpy().view(np.uint64)


def _probe_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
    if not filters.num_rows or not digests.num_rows:
        return digests[:0]
    (row,) = filters.to_pylist()
    fuse_filter = BinaryFuseFilter(
        row["seed"], row["segment_length"], np.frombuffer(row["cells"], np.uint8)
    )
    return digests.filter(fuse_filter.may_contain(_get_digest_keys(digests)))
