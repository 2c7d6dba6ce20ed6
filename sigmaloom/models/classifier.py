"""Train, save and apply logistic regression classifiers."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

_PRIOR_WEIGHT = 0.01


def train_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, model_dir: str
) -> None:
    """Train on the rows with a non-null boolean `label_col` and save the model to a new directory.

    A low-weight synthetic row per class acts as a weak prior, so the fit is defined even if classes are missing.
    """
    labelled = examples.where(col(label_col).isNotNull()).select(
        *feature_cols,
        col(label_col).cast("double").alias("label"),
        lit(1.0).alias("weight")
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        *(lit(0.0) for _ in feature_cols), col("id").cast("double"), lit(_PRIOR_WEIGHT)
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(
            family="binomial", weightCol="weight", regParam=1e-3, tol=1e-4
        ),
    ]
    Pipeline(stages=stages).fit(labelled.union(prior)).save(model_dir)


def with_probability(df: DataFrame, model_dir: str, output_col: str) -> DataFrame:
    """Add the saved model's positive-class probability as `output_col`."""
    scored = PipelineModel.load(model_dir).transform(df)
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )
