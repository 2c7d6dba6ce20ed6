"""Production analytics queries for film quality, rolls and machines."""

from pyspark.sql import DataFrame, SparkSession

from sigmaloom.analysis import production, rolls
from sigmaloom.analysis.assumptions import check_stability
from sigmaloom.analysis.coverage import (
    sample_subgroups_for_audit,
    estimate_baseline_activity,
)
from sigmaloom.analysis.repairs import with_repaired_timestamps
from sigmaloom.analysis.waves import detect_trace_waves, match_rollers
from sigmaloom.jobs.housekeeping import store_daily_activity
from sigmaloom.operators.prepare import prepare_readings
from sigmaloom.plans.inputs import product_readings, table
from sigmaloom.session import scratch_folder


def process_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily process capability (spread and centring relative to its tolerances)."""
    return production.compute_process_capability(
        product_readings(spark, data_dir), table(spark, data_dir, "product_specs")
    )


def cross_web_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-web thickness profile, used to identify crown, wedge and heavy-edge defects."""
    return production.compute_web_profile(table(spark, data_dir, "readings"))


def roll_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each machine's readings into rolls and summarise each roll."""
    return rolls.summarise_rolls(product_readings(spark, data_dir))


def out_of_limit_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate film segments with out-of-limit thickness by metre range and lane, so they can be cut out."""
    return rolls.find_defect_runs(
        product_readings(spark, data_dir), table(spark, data_dir, "day_limits")
    )


def roll_variation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each roll's thickness variance into cross-web, down-web and residual components to guide tuning."""
    return rolls.decompose_variance_by_direction(product_readings(spark, data_dir))


def roll_periodicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periodic thickness variation along the film and match each wavelength to roller circumferences."""
    waves = match_rollers(
        detect_trace_waves(table(spark, data_dir, "roll_traces")),
        table(spark, data_dir, "machine_rollers"),
    )
    return waves.select(
        "trace_id", "cycles", "roller", "machine_id", "wavelength_m", "amplitude"
    )


def changeover_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute machine idle and settling time for each product changeover, after repairing invalid timestamps."""
    readings = prepare_readings(
        with_repaired_timestamps(table(spark, data_dir, "readings"))
    )
    return rolls.summarise_changeovers(
        readings, table(spark, data_dir, "product_specs")
    )


def coating_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metres within tolerance and excess coating above nominal per day, product and machine."""
    return rolls.compute_film_yield(
        product_readings(spark, data_dir), table(spark, data_dir, "product_specs")
    )


def process_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each machine's daily variation is random noise or mean drift, which would distort its limits."""
    return check_stability(product_readings(spark, data_dir))


def machine_variance_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's between- and within-machine variance, to show where pooled limits are too wide."""
    return production.compute_machine_anova(table(spark, data_dir, "readings"))


def machine_gain_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each machine's thickness bias, controlling for product mix."""
    return production.fit_machine_gains(table(spark, data_dir, "readings"))


def distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of products, machines and machine-seconds per baseline from daily sketches."""
    summaries = store_daily_activity(
        table(spark, data_dir, "readings"), scratch_folder(spark, "activity")
    )
    return estimate_baseline_activity(summaries)


def subgroup_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample three complete subgroups per product and day for manual audit."""
    return sample_subgroups_for_audit(product_readings(spark, data_dir)).select(
        "date_key",
        "product_id",
        "pick_no",
        "subgroup_count",
        "subgroup_no",
        "closing_seq_no",
        "subgroup_mean",
    )
