"""Bounded sampling of labelled texts for classifier training."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length, lit, xxhash64

from sigmaloom.llm.corpus import text_or_empty
from sigmaloom.llm.ragged import Ragged
from sigmaloom.session import checkpoint


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the training sample that bound memory use regardless of corpus size.

    Attributes:
        examples: Maximum number of labelled documents to sample. Sampling is random but reproducible.
        entries: Maximum total number of feature entries (four bytes each). Examples are never truncated: the one
            that reaches this limit is the last to be included.
    """

    examples: int = 12_000
    entries: int = 10_000_000
    seed: int = 0


def sample_labelled_features(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    featurise: Callable[[pa.Array], Ragged],
    limits: SampleLimits,
) -> tuple[Ragged, np.ndarray]:
    """Sample documents with a non-null `label_col` and return their int32 features and their labels.

    `featurise` runs on the executors. Texts are deduplicated per label, so that a heavily duplicated document
    does not make all of its words look predictive.
    """

    @arrow_udf("binary")
    def encode_features(texts: pa.Array) -> pa.Array:
        return featurise(texts).to_binary()

    key = xxhash64("doc_id", lit(limits.seed))
    valid = labels.select("doc_id", col(label_col).cast("int").alias("label")).dropna()
    sampled = (
        valid.join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(key, "label")
        .limit(limits.examples)
    )
    labelled = documents.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    examples = checkpoint(
        labelled.select(
            "doc_id", "label", encode_features(text_or_empty()).alias("features")
        )
        .groupBy("label", "features")
        .agg(F.min(key).alias("draw"))
    )
    entry_count = length("features") / 4
    totals = examples.select("draw", entry_count.alias("entries"))
    totals = totals.withColumn(
        "before", F.sum("entries").over(Window.orderBy("draw")) - col("entries")
    )
    cutoff_key = (
        totals.where(col("before") < limits.entries).agg(F.max("draw")).first()[0]
    )
    sample = (
        examples.where(col("draw") <= lit(cutoff_key))
        .orderBy("draw", "label", F.hash("features"))
        .toArrow()
    )
    return Ragged.of_binary(sample["features"], np.int32), sample["label"].to_numpy()


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the sigmoid 1 / (1 + exp(-x)) without overflow."""
    return np.exp(-np.logaddexp(0, -values))
