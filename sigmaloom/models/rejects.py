"""Predict from a roll's readings whether it will be rejected at inspection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count_if,
    greatest,
    lit,
    log,
    sqrt,
    zeroifnull,
)

from sigmaloom.analysis.charts import get_valid_baselines
from sigmaloom.functions.numbers import finite_or_null
from sigmaloom.models.classifier import train_classifier, with_probability
from sigmaloom.operators.prepare import filter_not_null
from sigmaloom.operators.skew import lookup
from sigmaloom.operators.spans import with_span_totals
from sigmaloom.settings import PRODUCT_CHART

FEATURES = ("log_variation", "beyond_share", "offset_sigmas")

_MIN_VARIATION = 1e-3


def build_roll_features(
    readings: DataFrame,
    inspections: DataFrame,
    limits: DataFrame,
    min_readings: int = 5,
) -> DataFrame:
    """Return the inspections whose roll has enough prepared readings, with `reading_count` and `FEATURES` added."""
    baselines = get_valid_baselines(limits)
    enriched_readings = lookup(
        filter_not_null(readings, "thickness"),
        baselines,
        PRODUCT_CHART.series_keys,
        "left",
    )
    # asinh is near-logarithmic, so deviations become relative and outliers cannot dominate the fit or its sums.
    thickness = asinh("thickness")
    z_score = (col("thickness") - col("mean")) / col("std_dev")
    rolls = with_span_totals(
        inspections,
        "inspection_id",
        enriched_readings,
        ["machine_id", "product_id"],
        F.count("*").alias("reading_count"),
        _to_decimal(F.sum(thickness)).alias("total"),
        _to_decimal(F.sum(thickness * thickness)).alias("squares"),
        _to_decimal(F.sum(asinh(zeroifnull(finite_or_null(z_score))))).alias("sigmas"),
        count_if(F.abs(z_score) > PRODUCT_CHART.sigmas).alias("beyond"),
    )
    count = col("reading_count")
    mean = col("total").cast("double") / count
    variance = greatest(
        col("squares").cast("double") - count * mean * mean, lit(0.0)
    ) / (count - 1)
    return rolls.where(count >= max(min_readings, 2)).select(
        *inspections.columns,
        count,
        log(sqrt(variance) + _MIN_VARIATION).alias("log_variation"),
        sqrt(col("beyond") / count).alias("beyond_share"),
        F.abs(col("sigmas").cast("double") / count).alias("offset_sigmas"),
    )


def train_reject_model(rolls: DataFrame, model_dir: str) -> None:
    """Train on the rolls from `build_roll_features` that have an inspection result, and save the model."""
    train_classifier(rolls, FEATURES, "rejected", model_dir)


def score_rolls(rolls: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's `reject_probability` to the output of `build_roll_features`."""
    return with_probability(rolls, model_dir, "reject_probability")


def _to_decimal(column: Column) -> Column:
    return column.cast("decimal(38,8)")
