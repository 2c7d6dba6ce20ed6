"""Nearest-centroid language identification on TF-IDF byte n-gram vectors, with several centroids per language."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    floor,
    log2,
    make_valid_utf8,
    octet_length,
    percentile,
    pmod,
    when,
    xxhash64,
)

from sigmaloom.llm.corpus import size_aware_join, text_or_empty
from sigmaloom.llm.hashing import count_hash_buckets
from sigmaloom.llm.ragged import Ragged
from sigmaloom.session import checkpoint

UNDETERMINED = "und"

_FEATURE_BITS = 15
_NUM_FEATURES = 2**_FEATURE_BITS
_NGRAM_SIZES = (2, 3, 4)

# 2^32 divided by the golden ratio, the usual multiplier for hashing 32-bit keys.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Maps every non-letter ASCII character to a space.
_BYTE_NORMALISATION_TABLE = np.array(
    [
        byte if byte > 127 or bytes([byte]).isalpha() else ord(" ")
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model. Each centroid takes 128 KiB.

    Attributes:
        idf: The inverse document frequency of each hashed n-gram.
        centroids: One unit-length column per centroid.
        languages: The language of each centroid.
        radii: The cosine distance threshold for rejecting a text, keyed by language and length bucket.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    radii: dict[tuple[str, int], float]

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the language and cosine similarity of each text's nearest centroid, breaking ties by language name."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            rows_with_letters = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
            for row, (features, weights) in zip(
                rows_with_letters,
                _iter_tfidf_vectors(texts.take(rows_with_letters), self.idf),
                strict=True,
            ):
                similarities = weights @ self.centroids.take(features, axis=0)
                best_index = similarities.argmax()
                predictions[row], scores[row] = (
                    self.languages[best_index],
                    similarities[best_index],
                )
        return predictions, scores.clip(0, 1)

    def radius(self, language: str, length_bucket: int) -> float:
        """Return the rejection threshold for a language and length bucket.

        A bucket without one falls back to the next shorter bucket, since shorter texts are further from the centroids.
        """
        candidate_radii = (
            self.radii.get((language, bucket))
            for bucket in range(length_bucket, -1, -1)
        )
        return next((radius for radius in candidate_radii if radius is not None), 1.0)


def fit_language_model(
    documents: DataFrame,
    centroids_per_language: int = 4,
    examples_per_language: int = 2000,
    radius_quantile: float = 0.99,
    radius_scale: float = 1.1,
) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and at least one letter of text. Duplicate rows count each time.

    Document frequencies and rejection radii use all of those rows. Each language's centroids come from spherical
    k-means on a deterministic sample of at most `examples_per_language` texts. Each radius is `radius_scale` times
    the `radius_quantile` quantile of the cosine distances for that language and length bucket.
    """
    labelled = documents.select("lang", make_valid_utf8("text").alias("text"))
    labelled = labelled.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    idf = _compute_idf(labelled)

    def fit_centroids(examples: pa.Table) -> pa.Table:
        texts = examples["text"].combine_chunks().sort()
        lang_centroids = spherical_k_means(
            list(_iter_tfidf_vectors(texts, idf)), centroids_per_language
        )
        return pa.table(
            {
                "lang": examples["lang"][: len(lang_centroids)],
                "centroid": [row.tobytes() for row in lang_centroids],
            }
        )

    samples_by_lang = _sample_per_language(labelled, examples_per_language).groupBy(
        "lang"
    )
    centroid_rows = sorted(
        samples_by_lang.applyInArrow(
            fit_centroids, "lang string, centroid binary"
        ).collect()
    )
    centroids = np.array(
        [np.frombuffer(row.centroid, np.float32) for row in centroid_rows]
    ).reshape(-1, _NUM_FEATURES)
    model = LanguageModel(
        idf,
        np.ascontiguousarray(centroids.T),
        tuple(row.lang for row in centroid_rows),
        {},
    )

    distance = when(col("lang_pred") == col("lang"), 1 - col("score"))
    distance_quantiles = (
        identify_languages(labelled, model)
        .groupBy("lang", _length_bucket().alias("length_class"))
        .agg(
            percentile(F.round(distance, 3), radius_quantile).alias("distance"),
            count(distance).alias("texts"),
        )
        .where(col("texts") * (1 - radius_quantile) >= 0.2)
    )
    return replace(
        model,
        radii={
            (row.lang, row.length_class): radius_scale * row.distance
            for row in distance_quantiles.collect()
        },
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` (nearest language), `score` (cosine similarity) and `rejected` (outside the rejection radius).

    Texts without letters, and all texts if the model is empty, are `UNDETERMINED`, score 0 and are rejected.
    Predictions depend only on the text, so ids may be null or duplicated.
    """

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_language(texts: pa.Array, length_buckets: pa.Array) -> pa.Array:
        languages, scores = model.nearest(texts)
        radii = np.fromiter(
            map(model.radius, languages, length_buckets.to_numpy().tolist()), float
        )
        fields = [
            pa.array(languages, pa.string()),
            pa.array(scores),
            pa.array(1 - scores >= radii),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "rejected"])

    prediction = predict_language(make_valid_utf8(text_or_empty()), _length_bucket())
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def spherical_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    num_clusters: int,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Fit up to `num_clusters` unit centroids to sparse unit vectors, until the mean cosine similarity converges."""
    assignments = np.random.default_rng(0).permutation(len(vectors)) % num_clusters
    objective = -1.0
    while True:
        sums = np.zeros((num_clusters, _NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors, strict=True):
            sums[cluster, features] += weights
        sums = sums[np.unique(assignments)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        centroids_by_feature = np.ascontiguousarray(centroids.T)
        similarities = np.array(
            [
                weights @ centroids_by_feature.take(features, axis=0)
                for features, weights in vectors
            ]
        )
        assignments = similarities.argmax(axis=1)
        prev_objective = objective
        objective = similarities.max(axis=1).mean()
        if objective - prev_objective < tolerance:
            return centroids


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` distinct texts per language by taking the minimum hash in each hash bucket.

    Only the sampled texts are shuffled.
    """
    hashed = labelled.withColumn("draw", xxhash64("text"))
    min_hashes = (
        hashed.groupBy("lang", pmod("draw", sample_size))
        .agg(F.min("draw").alias("draw"))
        .select("lang", "draw")
    )
    return (
        size_aware_join(hashed, checkpoint(min_hashes), ["lang", "draw"], "left_semi")
        .select("lang", "text")
        .distinct()
    )


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    """Compute smoothed IDF by summing per-partition document frequencies. An extra slot holds the document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            counts[-1] += batch.num_rows
            for features, _ in _count_ngrams(batch["text"]):
                counts[:-1] += np.bincount(features.values, minlength=_NUM_FEATURES)
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "slot bigint, texts bigint"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("texts").alias("texts")).toArrow()
    doc_freqs = np.bincount(
        totals["slot"].to_numpy(), totals["texts"].to_numpy(), _NUM_FEATURES + 1
    )
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _length_bucket() -> Column:
    """Bucket texts by byte length on a log2 scale."""
    return floor(log2(octet_length(text_or_empty()) + 1)).cast("int")


def _count_ngrams(texts: pa.Array) -> Iterator[tuple[Ragged, np.ndarray]]:
    """Yield hashed n-grams and their counts for each block of lowercased, space-padded texts."""
    max_ngram_size = max(_NGRAM_SIZES)
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " " * (max_ngram_size - 1), ""
    )
    for block in Ragged.of_binary(padded).blocks():
        normalised = np.concatenate(
            [
                _BYTE_NORMALISATION_TABLE.take(block.values),
                np.zeros(max_ngram_size, np.uint8),
            ]
        )
        windows = block.holding(
            np.ndarray(len(block.values), "<u4", normalised, strides=(1,)).copy()
        )
        # Dropping windows that start with two spaces also stops n-grams from crossing into the next text.
        windows = windows.where(windows.values & 0xFFFF != int.from_bytes(b"  "))
        ngrams = (windows.values & (256**size - 1) for size in _NGRAM_SIZES)
        yield count_hash_buckets(
            [windows.holding(ngram * _HASH_MULTIPLIER) for ngram in ngrams],
            _FEATURE_BITS,
        )


def _iter_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's feature indices and L2-normalised TF-IDF weights, using sublinear term frequency."""
    for features, counts in _count_ngrams(texts):
        tfidf = features.holding(
            (1 + np.log(counts, dtype=np.float32)) * idf.take(features.values)
        )
        for indices, weights in zip(features, tfidf, strict=True):
            yield indices, weights / np.sqrt(weights @ weights)
