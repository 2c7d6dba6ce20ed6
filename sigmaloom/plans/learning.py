"""Model training and scoring queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sigmaloom.functions.times import timestamp_literal
from sigmaloom.models import early_warning, rejects
from sigmaloom.models.multivariate import detect_multivariate_outliers
from sigmaloom.models.profiles import cluster_profiles, compute_machine_profiles
from sigmaloom.models.regression import explain_thickness, fit_thickness_models
from sigmaloom.models.traces import NormalTraces, rank_traces, build_trace_features
from sigmaloom.operators.detection import chart_points
from sigmaloom.operators.limits import daily_limits
from sigmaloom.plans.inputs import product_readings, readings_and_limits, table
from sigmaloom.session import checkpoint, scratch_folder

# Train/holdout cutoff: models are trained on data before this timestamp and score the rest.
TRAINING_END = datetime(2024, 3, 2)


def thickness_regression(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict thickness for holdout readings from line speed and web position, using one model per product."""
    readings = product_readings(spark, data_dir)
    is_training = col("event_time") < timestamp_literal(training_end)
    predictions = explain_thickness(
        readings.where(~is_training), fit_thickness_models(readings.where(is_training))
    )
    return predictions.select(
        "seq_no", "product_id", "thickness", "predicted", "train_rmse", "unexplained"
    )


def joint_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are multivariate outliers in thickness and line speed relative to their baseline."""
    return detect_multivariate_outliers(product_readings(spark, data_dir)).select(
        "seq_no",
        "product_id",
        "event_time",
        "thickness",
        "line_speed",
        "t_squared",
        "baseline_count",
    )


def roll_reject_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train and save a model on earlier inspection results, then predict each holdout roll's reject probability."""
    readings, limits = readings_and_limits(spark, data_dir)
    rolls = checkpoint(
        rejects.build_roll_features(
            readings, table(spark, data_dir, "roll_inspections"), limits
        )
    )
    model_dir = scratch_folder(spark, "reject-model")
    is_training = col("started_at") < timestamp_literal(training_end)
    rejects.train_reject_model(rolls.where(is_training), model_dir)
    scored = rejects.score_rolls(rolls.where(~is_training), model_dir)
    return scored.select("inspection_id", "reading_count", "reject_probability")


def drift_early_warning(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on earlier days, then score each holdout subgroup for the risk of a confirmed alert in the next one."""
    subgroups = checkpoint(
        early_warning.build_subgroup_features(*readings_and_limits(spark, data_dir))
    )
    model_dir = scratch_folder(spark, "warning-model")
    is_training = col("date_key") < f"{training_end:%Y-%m-%d}"
    early_warning.train_warning_model(subgroups.where(is_training), model_dir)
    scored = early_warning.score_subgroups(subgroups.where(~is_training), model_dir)
    return scored.select("date_key", "product_id", "subgroup_no", "risk")


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group machines into four clusters by the shape of their cross-web profile."""
    return cluster_profiles(
        compute_machine_profiles(table(spark, data_dir, "readings"))
    )


def unusual_trace_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank traces of about 30 readings by anomaly score per day, to find patterns that control limits miss."""
    readings = product_readings(spark, data_dir)
    traces = checkpoint(
        build_trace_features(chart_points(readings, daily_limits(readings)))
    )
    return rank_traces(traces, NormalTraces.fit(traces))
