"""Exact substring deduplication: remove long repeated byte strings by merging Burrows-Wheeler transforms (BWTs).

A window is a substring of the minimum match length, and its anchor is its minimizer: the inner substring with the
smallest hash. Equal windows have equal anchors, so suffixes with different anchors never need to be compared. This
partitions one corpus-wide merge into many small ones without missing any matches:

1. Texts are split into segments: runs of windows with the same anchor. An anchor seen only once rules out a repeat.
2. Identical segments are deduplicated and counted, and one that occurs more than once is a repeat in its entirety.
   If an anchor has any segment that occurs only once, all its distinct segments are hash-partitioned into shards.
3. Each shard is transformed independently. Shards that hold the same anchors are then merged, and the repeats
   are the intervals of the merged suffix order whose common prefix covers a whole window.

A hot anchor has too many distinct segments for one merge, for example at the boundary of a passage quoted by a
third of the corpus. It is split by recursing on its segments with longer anchors. Anchor hashes only partition the
work; matches are determined by comparing bytes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    get,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from sigmaloom.llm import bwt
from sigmaloom.llm.corpus import (
    ROW_KEY,
    size_aware_join,
    row_key,
    sparse_lookup,
    text_or_empty,
)
from sigmaloom.llm.hashing import GOLDEN_GAMMA, sliding_uint64_windows, mix64
from sigmaloom.llm.ragged import Ragged, concat_ranges
from sigmaloom.session import checkpoint, get_shuffle_partitions

MERGE_BYTES = 2**20

_SHARDS_PER_MERGE = 8
_SHARD_SCHEMA = "bucket bigint, symbols binary, segments array<struct<digest: binary, copies: bigint>>"
_RUN_SCHEMA = "digest binary, skipped int, count int"


def remove_repeated_substrings(
    documents: DataFrame, window: int = 400, merge_bytes: int = MERGE_BYTES
) -> DataFrame:
    """Remove every substring of `window` bytes that occurs more than once, within or across documents.

    Adds `spans`, the maximal removed ranges as byte offsets (`start`, `end`), and `kept`, the remaining bytes. A span
    may split a multi-byte character, so `kept` is binary. All occurrences are removed, including the first, and
    matches never cross document boundaries. Ids may be null, and a duplicate row counts as another occurrence.
    Invalid UTF-8 is replaced with U+FFFD.
    """
    if not 0 < window <= bwt.MAX_SHARD_SYMBOLS // 8:
        raise ValueError(
            f"The window must be from 1 to {bwt.MAX_SHARD_SYMBOLS // 8} bytes"
        )
    content = make_valid_utf8(text_or_empty()).cast("binary")
    texts = documents.select(
        row_key().alias("key"),
        content.alias("bytes"),
        lit(1).cast("long").alias("copies"),
    )
    runs = _find_repeated_windows(texts, window, window * 3 // 4, merge_bytes)
    run_span = struct(
        col("first").alias("start"),
        (col("first") + col("count") + window - 1).alias("end"),
    )
    by_document = runs.groupBy(col("key").alias(ROW_KEY)).agg(
        sort_array(collect_set(run_span)).alias("spans")
    )
    spans = checkpoint(by_document.withColumn("spans", _merge_spans(col("spans"))))

    keyed = documents.drop("spans").select(row_key(), struct("*").alias("row"))
    joined = size_aware_join(keyed, spans, ROW_KEY, "left").select(
        "row.*", coalesce("spans", array()).alias("spans")
    )
    return joined.withColumn("kept", content).withColumn(
        "kept", _remove_spans(col("kept"), col("spans"))
    )


def anchored_segments(texts: Ragged, window: int, slack: int) -> pa.Array:
    """Split each text into segments: runs of `count` windows starting at `first` that share an `anchor`.

    An anchor is `slack` bytes shorter than a window, and a segment holds at most `window` windows. `recurs` is true
    if the anchor occurs more than once in the segment; otherwise no two of its windows can be equal.
    """
    hashes = _substring_hashes(texts.values, window - slack)
    min_hashes, width = hashes, 1
    while width <= slack:
        step = min(width, slack + 1 - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    ends = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    boundaries = np.unique(
        np.concatenate(
            [np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1, texts.offsets, ends]
        )
    )
    n_segments = -(-np.diff(boundaries) // window)
    starts = np.repeat(boundaries[:-1], n_segments) + window * concat_ranges(
        np.zeros_like(n_segments), n_segments
    )
    counts = np.diff(starts, append=len(texts.values))
    text_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
    in_bounds = starts < ends[text_indices]
    starts = starts[in_bounds]
    counts = counts[in_bounds]
    text_indices = text_indices[in_bounds]
    anchors = min_hashes[starts]
    lengths = counts + slack
    occurrences = Ragged.of_lengths(
        hashes[concat_ranges(starts, lengths)] == np.repeat(anchors, lengths), lengths
    ).sums()
    local_starts = (starts - texts.offsets[text_indices]).astype(np.int32)
    fields = [
        anchors.view(np.int64),
        local_starts,
        counts.astype(np.int32),
        occurrences > 1,
    ]
    segments = pa.StructArray.from_arrays(
        fields, ["anchor", "first", "count", "recurs"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, texts.offsets).astype(np.int32), segments
    )


def _find_repeated_windows(
    texts: DataFrame, window: int, slack: int, merge_bytes: int
) -> DataFrame:
    """Find repeated windows in `texts` (`key`, `bytes`, `copies`), as runs of `count` windows starting at `first`."""
    segments = checkpoint(_shared_segments(texts, window, slack))
    distinct = checkpoint(
        segments.groupBy("anchor", "digest", "bytes").agg(
            F.sum("copies").alias("copies")
        )
    )
    anchors = distinct.groupBy("anchor").agg(
        F.sum(F.length("bytes")).alias("load"), F.min("copies").alias("fewest")
    )
    unresolved = checkpoint(anchors.where("fewest = 1").drop("fewest"))
    # With zero slack an anchor is a whole window, so it has at most one distinct segment of each length.
    is_hot = (col("load") > merge_bytes) & lit(slack > 0)
    n_bytes, n_hot = unresolved.agg(
        zeroifnull(F.sum(when(~is_hot, col("load")))), count_if(is_hot)
    ).first()
    buckets = max(
        math.ceil(n_bytes / merge_bytes), get_shuffle_partitions(texts.sparkSession)
    )

    runs = _transform_and_merge_shards(
        size_aware_join(distinct, unresolved.where(~is_hot), "anchor", "left_semi"),
        window,
        buckets,
    )
    duplicates = distinct.where("copies > 1")
    if n_hot:
        hot_segments = size_aware_join(
            distinct, unresolved.where(is_hot), "anchor", "left_semi"
        )
        hot_segments = hot_segments.repartition(
            get_shuffle_partitions(texts.sparkSession), "digest"
        )
        hot_segments = checkpoint(
            hot_segments.selectExpr("digest AS key", "bytes", "copies")
        )
        runs = runs.union(
            _find_repeated_windows(hot_segments, window, slack // 20, merge_bytes)
        )
        duplicates = size_aware_join(
            duplicates, unresolved.where(is_hot), "anchor", "left_anti"
        )
    runs = runs.union(
        duplicates.select("digest", lit(0), F.length("bytes") - window + 1)
    )
    matches = segments.select("key", "first", "digest").join(runs, "digest")
    return matches.select(
        "key", (col("first") + col("skipped")).alias("first"), "count"
    )


def _shared_segments(texts: DataFrame, window: int, slack: int) -> DataFrame:
    """Return the segments that may contain a repeat, with their bytes. For the rest, only anchors are shuffled."""

    @arrow_udf("array<struct<anchor: bigint, first: int, count: int, recurs: boolean>>")
    def extract_segments(contents: pa.Array) -> pa.Array:
        blocks = Ragged.of_binary(contents).blocks()
        return pa.concat_arrays(
            [anchored_segments(block, window, slack) for block in blocks]
        )

    anchored = checkpoint(
        texts.select("key", "copies", extract_segments("bytes").alias("segments"))
    )
    anchored = anchored.select("key", "copies", inline("segments"))
    occurrences = F.sum(col("copies") + col("recurs").cast("int"))
    shared = checkpoint(
        anchored.groupBy("anchor")
        .agg(occurrences.alias("seen"))
        .where("seen > 1")
        .select("anchor")
    )
    candidates = sparse_lookup(anchored, shared, ["anchor"]).groupBy("key")
    candidates = checkpoint(
        candidates.agg(
            collect_set(struct("first", "count", "anchor")).alias("segments")
        )
    )
    segments = size_aware_join(texts, candidates, "key").select(
        "key", "bytes", "copies", inline(sort_array("segments"))
    )
    segments = segments.withColumn(
        "bytes", substring("bytes", col("first") + 1, col("count") + window - 1)
    )
    return segments.withColumn("digest", unhex(sha2("bytes", 256))).drop("count")


def _transform_and_merge_shards(
    distinct_segments: DataFrame, window: int, buckets: int
) -> DataFrame:
    """Compute each shard's BWT in one stage, then merge the shards of each anchor bucket in the next."""

    def merge_shards(shards: pa.Table) -> pa.Table:
        return _find_repeated_runs(shards, window)

    n_partitions = get_shuffle_partitions(distinct_segments.sparkSession)
    sharded = distinct_segments.withColumns(
        {
            "bucket": pmod(xxhash64("anchor"), buckets),
            "shard": pmod(xxhash64("digest"), _SHARDS_PER_MERGE),
        }
    )
    by_shard = (
        sharded.drop("anchor")
        .repartition(n_partitions, "bucket", "shard")
        .groupBy("bucket", "shard")
    )
    transforms = by_shard.applyInArrow(_transform_shard, _SHARD_SCHEMA)
    return (
        transforms.repartition(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(merge_shards, _RUN_SCHEMA)
    )


def _transform_shard(shard: pa.Table) -> pa.Table:
    """Return one row per BWT, with its segments in BWT order. A large shard is split into several BWTs."""
    segments = shard.select(["digest", "copies"]).to_struct_array().combine_chunks()

    def transform_blocks() -> Iterator[pa.RecordBatch]:
        row_offset = 0
        for block in Ragged.of_binary(shard["bytes"]).blocks():
            symbols, order = bwt.transform(block)
            ordered = pa.ListArray.from_arrays(
                [0, len(order)], segments.take(row_offset + order)
            )
            yield pa.record_batch(
                {
                    "bucket": [shard["bucket"][0]],
                    "symbols": [symbols.tobytes()],
                    "segments": ordered,
                }
            )
            row_offset += len(block)

    return pa.Table.from_batches(transform_blocks())


def _find_repeated_runs(shards: pa.Table, window: int) -> pa.Table:
    """Merge the BWTs and return the runs of repeated windows in segments that occur only once."""
    merged = bwt.merge(list(Ragged.of_binary(shards["symbols"])), window)
    digests, copies = shards["segments"].combine_chunks().flatten().flatten()
    repeated_rows = np.flatnonzero(
        merged.in_repeated_interval() & (copies.to_numpy() == 1)[merged.strings]
    )
    segment_ids = merged.strings[repeated_rows].astype(np.int64)
    offsets = (
        np.bincount(merged.strings)[segment_ids] - 1 - merged.lengths[repeated_rows]
    )
    window_keys = np.sort(segment_ids << 32 | offsets)
    run_starts = np.flatnonzero(np.diff(window_keys, prepend=-2) != 1)
    return pa.table(
        {
            "digest": digests.take(window_keys[run_starts] >> 32),
            "skipped": window_keys[run_starts].astype(np.int32),
            "count": np.diff(run_starts, append=len(window_keys)).astype(np.int32),
        }
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length`-byte substring at each position by combining the hashes of shorter substrings."""
    width = min(length, 8)
    hashes = sliding_uint64_windows(data)[:-1] & np.uint64(256**width - 1)
    while width < length:
        step = min(width, length - width)
        mixed = hashes[:-step] * GOLDEN_GAMMA
        mixed ^= mixed >> (17 + width % 23)
        mixed += hashes[step:]
        hashes, width = mixed, width + step
    return mix64(hashes)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both their starts and their ends must be in ascending order."""
    first_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["start"] > get(spans, i - 1)["end"], lit(True)),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: coalesce(get(spans, i + 1)["start"] > span["end"], lit(True)),
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. Casting to string is safe because `concat_ws` does not validate UTF-8."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(F.length(content)))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return concat_ws("", parts).cast("binary")
