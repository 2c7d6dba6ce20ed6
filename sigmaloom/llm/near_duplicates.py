"""Near-duplicate detection on word shingles, with HyperMinHash.

1. Sketch every text, and collapse documents with identical shingle sets into one representative.
2. Group sketches that share an LSH band as candidates.
3. Cluster candidates whose collision-corrected estimate is near or above the threshold. Only sketches are shuffled.
4. Fetch the full shingle sets of the cluster members, and verify links with exact Jaccard similarity.

There are no false positives. The false negative rate is about `miss_rate` at the threshold, and far lower above it.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    size,
    when,
    xxhash64,
)

from sigmaloom.llm import hyperminhash
from sigmaloom.llm.corpus import (
    ROW_KEY,
    size_aware_join,
    filter_kept_documents,
    row_key,
    sparse_lookup,
    text_or_empty,
)
from sigmaloom.llm.hashing import NOT_SPACE, find_runs, hash_ngrams
from sigmaloom.llm.linking import LinkPredicate, find_group_components
from sigmaloom.llm.ragged import Ragged, concat_ranges
from sigmaloom.operators.skew import lookup
from sigmaloom.session import checkpoint


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching criteria, and limits on how much of a candidate group one task processes.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A document's shingle set is its distinct
    n-grams of `shingle_words` words, stored as 64-bit hashes. A shorter document has one shingle of all its words.

    Attributes:
        threshold: The minimum Jaccard similarity for two sets to be linked.
        miss_rate: The acceptable probability that a pair exactly at the threshold shares no LSH band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5
    tile_documents: int = 1024
    tile_shingles: int = 2**19

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether `intersection / union` meets the threshold, using integers so that exact ties are linked."""
        fraction = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * fraction.denominator >= union * fraction.numerator


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum id in its component) and `kept` for every row.

    Texts without words are never linked. Neither are rows with a null id, which are kept with a null component.
    Every other row takes the component of the minimum id with the same shingle set. An id that appears with
    several different sets gets the links of all of them.
    """
    return _mark_near_duplicates(documents, similarity).drop(ROW_KEY)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the unmodified rows that `group_near_duplicates` marks as kept. Duplicate rows are returned only once."""
    return filter_kept_documents(
        documents, _mark_near_duplicates(documents, similarity)
    )


def build_shingle_sets(texts: Ragged, shingle_size: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text, without normalising case."""
    word_hashes = find_runs(texts, NOT_SPACE).hashes()
    padded_lengths = np.where(
        word_hashes.lengths > 0, np.maximum(word_hashes.lengths, shingle_size), 0
    )
    padded = Ragged.of_lengths(
        np.zeros(padded_lengths.sum(), np.uint64), padded_lengths
    )
    padded.values[concat_ranges(padded.offsets[:-1], word_hashes.lengths)] = (
        word_hashes.values
    )
    return hash_ngrams(padded, shingle_size).distinct()


def _mark_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sketched = checkpoint(_sketch_documents(documents, similarity))
    is_linkable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    doc_digests = sketched.select(
        ROW_KEY,
        "doc_id",
        "n_shingles",
        when(is_linkable, col("set_digest")).alias("set_digest"),
    )
    digest_groups = (
        doc_digests.where(is_linkable)
        .groupBy("set_digest")
        .agg(F.min(ROW_KEY).alias("first"), count("*").alias("rows"))
    )
    duplicate_sets = checkpoint(digest_groups.where("rows > 1").drop("rows"))

    def with_representative(df: DataFrame) -> DataFrame:
        joined = lookup(df, duplicate_sets, ["set_digest"], "left").withColumn(
            "first", coalesce("first", ROW_KEY)
        )
        return joined.withColumn("node", col("first.doc_id"))

    representatives = with_representative(sketched.where(is_linkable)).where(
        col("first") == col(ROW_KEY)
    )
    representatives = representatives.select(ROW_KEY, "node", "n_shingles", "sketch")
    components = checkpoint(_find_components(documents, representatives, similarity))
    component_id = coalesce("component", "node")
    return lookup(
        with_representative(doc_digests), components, ["node"], "left"
    ).select(
        ROW_KEY,
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _find_components(
    documents: DataFrame, representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find connected components among the distinct shingle sets. Each set's `node` is its minimum document id."""

    def load_shingle_sets(nodes: DataFrame) -> DataFrame:
        row_keys = checkpoint(
            representatives.join(nodes, "node", "left_semi").select(ROW_KEY)
        )
        texts = size_aware_join(
            documents.select(row_key(), "text"), row_keys, ROW_KEY, "left_semi"
        )
        return texts.select(
            col(f"{ROW_KEY}.doc_id").alias("node"),
            _make_shingler(similarity)("text").alias("shingles"),
        )

    candidates = checkpoint(
        _group_by_lsh_band(representatives, similarity).withColumn(
            "load", lit(1 / similarity.tile_documents)
        )
    )
    sketches = size_aware_join(
        representatives.drop(ROW_KEY),
        candidates.select("node").distinct(),
        "node",
        "left_semi",
    )
    approx_clusters = find_group_components(
        candidates,
        sketches,
        _make_estimated_jaccard_predicate(similarity),
        lambda nodes: _find_isolated_nodes(load_shingle_sets(nodes), similarity),
    )
    approx_clusters = checkpoint(
        approx_clusters.selectExpr("component AS group", "node")
    )

    shingle_sets = checkpoint(load_shingle_sets(approx_clusters))
    tile_fraction = greatest(
        size("shingles") / similarity.tile_shingles, lit(1 / similarity.tile_documents)
    )
    members = checkpoint(
        approx_clusters.join(
            shingle_sets.select("node", least(tile_fraction, lit(0.5)).alias("load")),
            "node",
        )
    )
    return find_group_components(
        members,
        shingle_sets,
        _make_exact_jaccard_predicate(similarity),
        lambda nodes: _find_isolated_nodes(
            shingle_sets.join(nodes, "node", "left_semi"), similarity
        ),
    )


def _sketch_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_block(texts: Ragged) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
        digests = pa.array(
            [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ],
            pa.binary(),
        )
        registers = Ragged.of_lengths(
            hyperminhash.build_sketches(shingle_sets).ravel(),
            [hyperminhash.NUM_BUCKETS] * len(shingle_sets),
        )
        fields = [pa.array(shingle_sets.lengths), digests, registers.to_binary()]
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "set_digest", "sketch"]
        )

    @arrow_udf("n_shingles bigint, set_digest binary, sketch binary")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                sketch_block(block)
                for block in Ragged.of_binary(pc.ascii_lower(texts)).blocks()
            ]
        )

    sketched = documents.select(
        row_key(), "doc_id", sketch_texts(text_or_empty()).alias("sketched")
    )
    return sketched.select(ROW_KEY, "doc_id", "sketched.*")


def _make_shingler(similarity: SimilarityConfig) -> Callable:
    @arrow_udf("array<bigint>")
    def shingle_texts(texts: pa.Array) -> pa.Array:
        blocks = Ragged.of_binary(pc.ascii_lower(texts)).blocks()
        shingle_sets = Ragged.stack(
            [build_shingle_sets(block, similarity.shingle_words) for block in blocks]
        )
        return pa.ListArray.from_arrays(
            shingle_sets.offsets.astype(np.int32), shingle_sets.values.view(np.int64)
        )

    return shingle_texts


def _group_by_lsh_band(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `group` and `node` for nodes that share an LSH band. Bands with identical members form one group."""
    band_width = hyperminhash.choose_band_width(
        similarity.threshold, similarity.miss_rate
    )

    @arrow_udf("array<bigint>")
    def hash_bands(sketches: pa.Array) -> pa.Array:
        keys = hyperminhash.compute_band_keys(
            _decode_registers(sketches), band_width
        ).view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], keys.ravel()
        )

    band_keys = checkpoint(
        representatives.select("node", hash_bands("sketch").alias("keys"))
    )
    bands = band_keys.select("node", explode("keys").alias("key"))
    buckets = bands.groupBy("key").agg(
        count("*").alias("nodes"), bit_xor(xxhash64("node")).alias("group")
    )
    shared_buckets = checkpoint(buckets.where("nodes > 1").drop("nodes"))
    return (
        sparse_lookup(bands, shared_buckets, ["key"]).select("group", "node").distinct()
    )


def _make_estimated_jaccard_predicate(
    similarity: SimilarityConfig,
) -> Callable[[pa.Table], LinkPredicate]:
    min_estimate = similarity.threshold - hyperminhash.estimate_margin(
        similarity.threshold
    )

    def make_predicate(tile: pa.Table) -> LinkPredicate:
        registers = _decode_registers(tile["sketch"])
        sizes = tile["n_shingles"].to_numpy()

        def is_linked(row: int, candidates: np.ndarray) -> np.ndarray:
            estimates = hyperminhash.estimate_jaccard(
                registers[row], sizes[row], registers[candidates], sizes[candidates]
            )
            passes_size_filter = similarity.reached(
                np.minimum(sizes[candidates], sizes[row]),
                sizes[candidates].clip(sizes[row]),
            )
            return passes_size_filter & (estimates >= min_estimate)

        return is_linked

    return make_predicate


def _make_exact_jaccard_predicate(
    similarity: SimilarityConfig,
) -> Callable[[pa.Table], LinkPredicate]:
    def make_predicate(tile: pa.Table) -> LinkPredicate:
        sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
        shingle_ids = (
            pc.list_flatten(tile["shingles"])
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        # Drop shingles that occur in only one set, since they cannot be in any intersection.
        shared_sets = Ragged.of_lengths(shingle_ids, sizes).where(
            np.bincount(shingle_ids)[shingle_ids] > 1
        )
        shared_counts = shared_sets.lengths
        in_row = np.zeros(len(shingle_ids), bool)

        def is_linked(row: int, candidates: np.ndarray) -> np.ndarray:
            intersection = np.minimum(shared_counts[candidates], shared_counts[row])
            size_sum = sizes[candidates] + sizes[row]
            may_match = similarity.reached(intersection, size_sum - intersection)
            candidate_sets = shared_sets.take(candidates[may_match])
            in_row[shared_sets[row]] = True
            intersection[may_match] = candidate_sets.holding(
                in_row[candidate_sets.values]
            ).sums()
            in_row[shared_sets[row]] = False
            return similarity.reached(intersection, size_sum - intersection)

        return is_linked

    return make_predicate


def _find_isolated_nodes(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return nodes with too many unique shingles to match any other input set, such as pages sharing only boilerplate."""
    # No set is empty, but with a plain `explode` Spark would check that by recomputing each set in a second Python worker.
    shingles = shingle_sets.select(
        "node",
        size("shingles").alias("size"),
        explode_outer("shingles").alias("shingle"),
    )
    shingle_freqs = shingles.groupBy("shingle").agg(
        count("*").alias("sets"),
        F.min("node").alias("node"),
        F.min("size").alias("size"),
    )
    unique_counts = (
        shingle_freqs.where("sets = 1")
        .groupBy("node", "size")
        .agg(count("*").alias("own"))
    )
    return unique_counts.where(
        ~similarity.reached(col("size") - col("own"), col("size").cast("long"))
    ).select("node")


def _decode_registers(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return Ragged.of_binary(sketches, np.uint16).values.reshape(
        -1, hyperminhash.NUM_BUCKETS
    )
