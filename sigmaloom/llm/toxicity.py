"""Toxicity severity scoring with cumulative-link (proportional odds) ordinal regression on sparse word features.

A single weight vector maps each text to a latent score s, and P(grade > k) = logistic(s - threshold k) for each
of the ascending thresholds between grades.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from sigmaloom.llm.corpus import text_or_empty
from sigmaloom.llm.hashing import (
    LETTER_OR_DIGIT,
    count_hash_buckets,
    find_runs,
    mix64,
    hash_spans,
)
from sigmaloom.llm.ragged import Ragged
from sigmaloom.llm.training import SampleLimits, sample_labelled_features, logistic

_log = logging.getLogger(__name__)

_FEATURE_BITS = 22

# Word prefixes of these byte lengths are used as features alongside whole words, to cover inflected forms.
_STEM_BYTES = (4, 6)

_MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class SeverityModel:
    """A fitted ordinal regression model of toxicity severity.

    Attributes:
        grades: Distinct grades seen in training, in ascending order.
        thresholds: Latent score cut points between consecutive grades, in ascending order.
        features: Indices of the features with non-zero weight, in ascending order and aligned with `weights`.
        length_weight: Weight of a text's log feature count. Corrects for longer texts having more chance matches.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    length_weight: float

    def exceedance(self, features: Ragged) -> np.ndarray:
        """Return P(grade > k) for each text and threshold k."""
        weights = np.zeros(2**_FEATURE_BITS, np.float32)
        weights[self.features] = self.weights
        scores = features.holding(
            weights[features.values]
        ).sums() + self.length_weight * np.log1p(features.lengths)
        return (
            logistic(scores[:, None] - self.thresholds)
            * (features.lengths > 0)[:, None]
        )


def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_features: int = 4096,
    l1_penalty: float = 0.25,
    sample_limits: SampleLimits = SampleLimits(),
) -> SeverityModel:
    """Fit a model to the integer grades in `label_col` (any number of levels), on a sample within `sample_limits`.

    Selects the `max_features` features most strongly associated with higher grades. Their weights are L1-regularised
    by `l1_penalty` and constrained to be non-negative, so benign padding cannot cancel out abusive content.
    Rows with a null id or label are ignored. With only one grade the model always predicts it; with none, grade 0.
    """
    features, targets = sample_labelled_features(
        documents, labels, label_col, extract_word_features, sample_limits
    )
    grades, ranks = np.unique(targets, return_inverse=True)
    if len(grades) < 2:
        return SeverityModel(
            grades if len(grades) else np.zeros(1, int),
            np.zeros(0),
            np.zeros(0, int),
            np.zeros(0),
            0,
        )
    selected = _select_top_features(features, ranks, max_features)
    col_indices = np.full(2**_FEATURE_BITS, -1, np.int32)
    col_indices[selected] = np.arange(len(selected))
    design_matrix = features.holding(col_indices[features.values])
    log_lengths = np.log1p(features.lengths)
    weights, length_weight, thresholds = _maximise_likelihood(
        design_matrix.where(design_matrix.values >= 0),
        len(selected),
        log_lengths - log_lengths.mean(),
        ranks,
        l1_penalty,
    )
    nonzero = weights > 0
    thresholds = thresholds + length_weight * log_lengths.mean()
    return SeverityModel(
        grades, thresholds, selected[nonzero], weights[nonzero], length_weight
    )


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Add `severity` (expected grade), `grade` (median grade) and `toxic` (whether `grade` exceeds the lowest grade).

    Scores depend only on the text, so ids may be null or duplicated. Texts without words get the lowest grade.
    """

    @arrow_udf("severity double, grade int")
    def predict_severity(texts: pa.Array) -> pa.Array:
        exceedance_probs = model.exceedance(extract_word_features(texts))
        severity = model.grades[0] + exceedance_probs @ np.diff(model.grades)
        grade = model.grades[(exceedance_probs >= 0.5).sum(axis=1)]
        return pa.StructArray.from_arrays(
            [pa.array(severity), pa.array(grade, pa.int32())], ["severity", "grade"]
        )

    prediction = predict_severity(make_valid_utf8(text_or_empty()))
    scored = documents.withColumns(
        {"severity": prediction["severity"], "grade": prediction["grade"]}
    )
    return scored.withColumn("toxic", col("grade") > int(model.grades[0]))


def extract_word_features(texts: pa.Array) -> Ragged:
    """Return the distinct hashed lowercase words and word stems in each text."""
    return Ragged.stack(
        [
            _extract_block_features(block)
            for block in Ragged.of_binary(pc.utf8_lower(texts)).blocks()
        ]
    )


def _extract_block_features(texts: Ragged) -> Ragged:
    words = find_runs(texts, LETTER_OR_DIGIT)
    hashes = [words.hashes()]
    for size in _STEM_BYTES:
        starts = Ragged(words.starts, words.offsets).where(words.lengths >= size)
        hashes.append(
            starts.holding(
                mix64(
                    hash_spans(
                        texts.values, starts.values, np.full_like(starts.values, size)
                    )
                )
            )
        )
    return count_hash_buckets(hashes, _FEATURE_BITS)[0]


def _select_top_features(features: Ragged, ranks: np.ndarray, top_k: int) -> np.ndarray:
    """Select the `top_k` features with the highest positive mean-grade z-score, among those in multiple examples."""
    centred_ranks = (ranks - ranks.mean()).astype(np.float32)
    doc_freq, rank_sums = np.zeros((2, 2**_FEATURE_BITS), np.float32)
    np.add.at(doc_freq, features.values, np.float32(1))
    np.add.at(rank_sums, features.values, np.repeat(centred_ranks, features.lengths))
    eligible = np.flatnonzero((doc_freq > 1) & (rank_sums > 0))
    return np.sort(
        eligible[
            np.argsort(
                -rank_sums[eligible] / np.sqrt(doc_freq[eligible]), kind="stable"
            )[:top_k]
        ]
    )


def _maximise_likelihood(
    design_matrix: Ragged,
    n_features: int,
    log_lengths: np.ndarray,
    ranks: np.ndarray,
    l1_penalty: float,
    tolerance: float = 1e-6,
    max_steps: int = 5000,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit feature weights, length weight and thresholds by accelerated projected gradient descent with restarts."""
    row_indices = design_matrix.owners()
    col_indices = design_matrix.values.astype(np.intp)
    n_thresholds = ranks.max()

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        length_weight = params[n_features]
        cut_points = np.concatenate([[-np.inf], params[n_features + 1 :], [np.inf]])
        scores = (
            design_matrix.holding(weights[col_indices]).sums()
            + length_weight * log_lengths
        )
        upper = cut_points[ranks + 1] - scores
        lower = cut_points[ranks] - scores
        # logistic(upper) - logistic(lower) = logistic(upper) * logistic(-lower) * (1 - exp(lower - upper))
        loss = (
            np.logaddexp(0, -upper)
            + np.logaddexp(0, lower)
            - np.log1p(-np.exp(lower - upper))
        )
        gap_term = 1 / np.expm1(upper - lower)
        d_upper = -logistic(-upper) - gap_term
        d_lower = logistic(lower) + gap_term
        d_scores = -d_upper - d_lower
        d_weights = (
            np.bincount(col_indices, d_scores[row_indices], n_features) + l1_penalty
        )
        d_thresholds = (
            np.bincount(ranks, d_upper)[:-1] + np.bincount(ranks, d_lower)[1:]
        )
        penalty = l1_penalty * weights.sum() + length_weight**2 / 2
        return loss.sum() + penalty, np.concatenate(
            [d_weights, [d_scores @ log_lengths + length_weight], d_thresholds]
        )

    def project_to_feasible(params: np.ndarray) -> np.ndarray:
        gaps = _MIN_THRESHOLD_GAP * np.arange(n_thresholds)
        thresholds = np.maximum.accumulate(params[n_features + 1 :] - gaps) + gaps
        return np.concatenate(
            [np.maximum(params[:n_features], 0), [params[n_features]], thresholds]
        )

    # Diagonal preconditioning: parameters that affect more examples take smaller steps.
    scale = np.concatenate(
        [
            np.bincount(col_indices, minlength=n_features),
            np.full(1 + n_thresholds, len(ranks)),
        ]
    )
    grade_cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    best_params = lookahead = np.concatenate(
        [np.zeros(n_features + 1), np.log(grade_cdf / (1 - grade_cdf))]
    )
    best_loss = np.inf
    step_size = 1.0
    momentum_steps = 0
    for _ in range(max_steps):
        lookahead_loss, gradient = loss_and_gradient(lookahead)
        while True:
            params = project_to_feasible(lookahead - step_size * gradient / scale)
            loss, delta = loss_and_gradient(params)[0], params - lookahead
            if (
                loss
                <= lookahead_loss
                + gradient @ delta
                + (scale * delta) @ delta / (2 * step_size)
                + 1e-9
            ):
                break
            step_size /= 2
        if abs(best_loss - loss) <= tolerance * loss:
            break
        if loss > best_loss:
            lookahead, momentum_steps = best_params, 0
        else:
            lookahead = project_to_feasible(
                params + momentum_steps / (momentum_steps + 3) * (params - best_params)
            )
            best_params = params
            best_loss = loss
            step_size = step_size * 1.1
            momentum_steps = momentum_steps + 1
    else:
        _log.warning("The severity model has not settled after %d steps", max_steps)
    return (
        best_params[:n_features],
        float(best_params[n_features]),
        best_params[n_features + 1 :],
    )
