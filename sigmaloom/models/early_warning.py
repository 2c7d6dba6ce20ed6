"""Predict from each completed subgroup whether the next one will raise a confirmed alert."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, log1p

from sigmaloom.models.classifier import train_classifier, with_probability
from sigmaloom.operators.detection import (
    closes_subgroup,
    number_readings,
    subgroup_number,
)
from sigmaloom.operators.prepare import prepare_limits
from sigmaloom.operators.series import WindowFactory
from sigmaloom.settings import PRODUCT_CHART, Chart

FEATURES = ("level", "latest_level", "lasting_level", "spread")

_LASTING_SUBGROUPS = 3


def build_subgroup_features(
    readings: DataFrame, limits: DataFrame, chart: Chart = PRODUCT_CHART
) -> DataFrame:
    """Return one row per completed subgroup with a non-null mean and valid limits, without using future readings.

    `distance` is the absolute offset of the subgroup mean from the midpoint of the limits, divided by their
    half-width. `FEATURES` are the same measure for the subgroup, its last two readings and the last three subgroups,
    plus the subgroup's scaled range. They are log-transformed so that a single outlier cannot dominate the fit.
    """
    size = chart.subgroup_size

    def build_rolling_stats(window: WindowFactory) -> dict[str, Column]:
        def rolling(aggregate: Column, n_rows: int) -> Column:
            return aggregate.over(window().rowsBetween(1 - n_rows, 0))

        return {
            "level": rolling(avg(chart.value), size),
            "latest_level": rolling(avg(chart.value), 2),
            "lasting_level": rolling(avg(chart.value), _LASTING_SUBGROUPS * size),
            "spread": rolling(F.max(chart.value), size)
            - rolling(F.min(chart.value), size),
        }

    valid_limits = prepare_limits(limits).where(col("lcl_d") < col("ucl_d"))
    series = number_readings(readings, chart).trailing(
        _LASTING_SUBGROUPS * size - 1, build_rolling_stats
    )
    midpoint = (col("ucl_d") + col("lcl_d")) / 2
    half_width = (col("ucl_d") - col("lcl_d")) / 2

    def scale_feature(name: str) -> Column:
        magnitude = (
            col(name) if name == "spread" else F.abs(coalesce(name, "level") - midpoint)
        )
        return log1p(magnitude / half_width).alias(name)

    return (
        series.lookup(valid_limits)
        .rows.where(closes_subgroup(size) & col("level").isNotNull())
        .select(
            *chart.series_keys,
            subgroup_number(size).alias("subgroup_no"),
            (F.abs(col("level") - midpoint) / half_width).alias("distance"),
            *map(scale_feature, FEATURES),
        )
    )


def train_warning_model(
    subgroups: DataFrame, model_dir: str, chart: Chart = PRODUCT_CHART
) -> None:
    """Train on pairs of consecutive subgroups from `build_subgroup_features` and save the model."""
    labels = subgroups.select(
        *chart.series_keys,
        (col("subgroup_no") - 1).alias("subgroup_no"),
        (col("distance") > 1).alias("next_alerts"),
    )
    train_classifier(
        subgroups.join(labels, [*chart.series_keys, "subgroup_no"]),
        FEATURES,
        "next_alerts",
        model_dir,
    )


def score_subgroups(subgroups: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's `risk` score to the output of `build_subgroup_features`."""
    return with_probability(subgroups, model_dir, "risk")
