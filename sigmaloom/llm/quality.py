"""Quality classifier using a linear SVM with naive Bayes features (NBSVM; Wang and Manning, 2012)."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from sigmaloom.llm.corpus import text_or_empty
from sigmaloom.llm.hashing import (
    LETTER_OR_DIGIT,
    NOT_SPACE,
    count_hash_buckets,
    find_runs,
    mix64,
    hash_ngrams,
)
from sigmaloom.llm.ragged import Ragged
from sigmaloom.llm.training import SampleLimits, sample_labelled_features, logistic

_log = logging.getLogger(__name__)

_FEATURE_BITS = 20

# Tokens are runs of letters and digits, or runs of other non-whitespace characters.
_TOKEN_KINDS = NOT_SPACE + LETTER_OR_DIGIT

# Byte lookup table for word shapes: uppercase letters map to "A", other letters to "a" and digits to "0".
_BYTE_SHAPES = np.where(LETTER_OR_DIGIT, ord("a"), np.arange(256)).astype(np.uint64)
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")

# Chosen so that margins of -1 and +1 score about 0.05 and 0.95.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and SVM weights for the scaled features (8 MB in total)."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: Ragged) -> np.ndarray:
        scaled = _scale_features(features, self.ratios)
        return (
            scaled.holding(scaled.values * self.weights[features.values]).sums()
            + self.bias
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 1.0,
    sample_limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Train a classifier for label 1 (good) versus the rest on a labelled sample capped by `sample_limits`.

    Rows with a null id or label are ignored. With only one class, the model always predicts that class. With no
    labels, every text scores 0.5 and is therefore classified as good.
    """
    features, classes = sample_labelled_features(
        documents, labels, label_col, extract_ngram_features, sample_limits
    )
    is_positive = classes == 1
    if is_positive.all() or not is_positive.any():
        zeros = np.zeros(2**_FEATURE_BITS, np.float32)
        return QualityModel(
            zeros, zeros, float(is_positive.any()) - float(not is_positive.all())
        )
    ratios = compute_log_count_ratios(features, is_positive)
    feature_values = [
        row for block in features.blocks() for row in _scale_features(block, ratios)
    ]
    weights, bias = dual_coordinate_descent(
        features, feature_values, np.where(is_positive, 1.0, -1.0), cost
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` between 0 and 1 and a `predicted` label, which is 1 when the score is at least 0.5.

    Scores depend only on the text, so ids may be null or duplicated. Empty text is scored by the bias alone.
    """
    scored = documents.withColumn("score", _build_score_column(model))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose `score_quality` score is at least `min_score`, without adding columns."""
    return documents.where(_build_score_column(model) >= min_score)


def extract_ngram_features(texts: pa.Array) -> Ragged:
    """Return the hashed n-grams present in each text: token 1- and 2-grams, and word shape 1- to 3-grams.

    A shape encodes how a word begins and ends, and whether it repeats the previous word. Shapes let patterns such
    as all caps, lists and repeated words generalise to words and languages missing from the labelled data.
    """
    return Ragged.stack(
        [_extract_block_features(block) for block in Ragged.of_binary(texts).blocks()]
    )


def compute_log_count_ratios(
    features: Ragged, is_positive: np.ndarray, smoothing: float = 1.0
) -> np.ndarray:
    """Return the log ratio of each feature's relative document frequency in positive versus negative examples.

    Both frequencies are smoothed by the same amount, so unseen features have a log ratio of 0.
    """
    counts = np.zeros((2, 2**_FEATURE_BITS), np.float32)
    class_sizes = np.bincount(is_positive).astype(np.float32)
    for row, label in zip(features, is_positive, strict=True):
        counts[int(label), row] += 1
    negative_freq, positive_freq = (
        counts / class_sizes[:, None] + smoothing / class_sizes.min()
    )
    return np.log(positive_freq / negative_freq)


def dual_coordinate_descent(
    features: Ragged,
    feature_values: Iterable[np.ndarray],
    targets: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_passes: int = 500,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared norm plus `cost` times the hinge loss.

    Each step solves for one example's dual variable exactly (Hsieh et al., 2008). Shrinking removes examples beyond
    the margin from the active set, and convergence is confirmed with a final pass over all examples.
    """
    weights, bias = np.zeros(2**_FEATURE_BITS), 0.0
    examples = list(zip(features, feature_values, targets.tolist(), strict=True))
    hessian_diag = [float(values @ values) + 1 for _, values, _ in examples]
    duals = [0.0] * len(examples)
    active = list(range(len(examples)))
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        rng.shuffle(active)
        max_violation, next_active = 0.0, []
        for row in active:
            indices, values, target = examples[row]
            gradient = target * (float(weights.take(indices) @ values) + bias) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[indices] += step * target * values
                bias += step * target
                max_violation = max(max_violation, abs(gradient))
            if duals[row] or gradient < tolerance:
                next_active.append(row)
        if max_violation <= tolerance and len(active) == len(examples):
            return weights, bias
        active = (
            next_active if max_violation > tolerance else list(range(len(examples)))
        )
    _log.warning(
        "The support vector machine has not settled after %d passes", max_passes
    )
    return weights, bias


def _build_score_column(model: QualityModel) -> Column:
    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        blocks = Ragged.of_binary(texts).blocks()
        margins = np.concatenate(
            [model.margins(_extract_block_features(block)) for block in blocks]
        )
        return pa.array(logistic(_SCORE_SLOPE * margins))

    return score_texts(text_or_empty())


def _extract_block_features(texts: Ragged) -> Ragged:
    tokens = find_runs(texts, _TOKEN_KINDS).hashes()
    words = find_runs(texts, NOT_SPACE)
    first_bytes = texts.values[words.starts]
    last_bytes = texts.values[words.starts + words.lengths - 1]
    shape_codes = (
        _BYTE_SHAPES[first_bytes] << 16
        | _BYTE_SHAPES[last_bytes] << 8
        | words.hashes().run_starts()
    )
    shapes = Ragged(mix64(shape_codes), words.offsets)
    ngrams = [
        tokens,
        hash_ngrams(tokens, 2),
        shapes,
        hash_ngrams(shapes, 2),
        hash_ngrams(shapes, 3),
    ]
    return count_hash_buckets(ngrams, _FEATURE_BITS)[0]


def _scale_features(features: Ragged, ratios: np.ndarray) -> Ragged:
    """Scale binary features by their ratios, then L2-normalise so that one threshold suits short and long texts."""
    scaled = ratios[features.values]
    norms = np.sqrt(features.holding(scaled**2).sums()).astype(np.float32)
    scaled /= np.repeat(np.where(norms > 0, norms, 1), features.lengths)
    return features.holding(scaled)
