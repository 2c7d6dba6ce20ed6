"""Product and machine analysis: process capability, cross-web profiles and between-machine variation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, lit, try_divide

from sigmaloom.functions.numbers import finite_or_null, zero_if_tiny
from sigmaloom.operators.medians import exact_medians, histogram
from sigmaloom.operators.moments import merge_summaries, summarise, with_sigma
from sigmaloom.operators.prepare import nullify_non_finite, filter_not_null
from sigmaloom.operators.skew import find_hot_groups, fits_broadcast, lookup
from sigmaloom.session import checkpoint

MACHINE_PRODUCT_KEYS = ["machine_id", "product_id"]

_ITERATIONS_PER_CHECKPOINT = 4


def filter_valid_specs(specs: DataFrame) -> DataFrame:
    """Keep specs that have one finite limit, or two with the lower below the upper."""
    lower = col("lower_spec")
    upper = col("upper_spec")
    has_valid_limits = coalesce(lower < upper, lower.isNotNull() | upper.isNotNull())
    return nullify_non_finite(specs, ["lower_spec", "upper_spec"]).where(
        has_valid_limits
    )


def is_out_of_spec() -> Column:
    """Return whether the thickness is strictly outside the joined spec limits."""
    thickness = col("thickness")
    return coalesce(
        (thickness < col("lower_spec")) | (thickness > col("upper_spec")), lit(False)
    )


def compute_process_capability(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute each product's daily `pp` (spread) and `ppk` (spread and centring) against its spec limits."""
    lower = col("lower_spec")
    upper = col("upper_spec")
    daily_stats = summarise(
        lookup(readings, filter_valid_specs(specs), ["product_id"]),
        ["date_key", "product_id", "lower_spec", "upper_spec"],
        "thickness",
        count_if(is_out_of_spec()).alias("out_of_spec_count"),
    )
    mu, sigma = col("mu"), col("sigma")
    return with_sigma(daily_stats).select(
        "date_key",
        "product_id",
        "value_count",
        mu.alias("mean_thickness"),
        "out_of_spec_count",
        try_divide(upper - lower, 6 * sigma).alias("pp"),
        zero_if_tiny(try_divide(least(upper - mu, mu - lower), 3 * sigma)).alias("ppk"),
    )


def filter_plausible_thicknesses(readings: DataFrame) -> DataFrame:
    """Keep readings with a machine ID, a product ID and a finite positive thickness. No timestamp is required."""
    return filter_not_null(readings, *MACHINE_PRODUCT_KEYS).where(
        finite_or_null(col("thickness")) > 0
    )


def count_thickness_by_position(readings: DataFrame) -> DataFrame:
    """Return the `frequency` of each plausible thickness per machine, product and web position."""
    valid_readings = filter_not_null(
        filter_plausible_thicknesses(readings), "td_position"
    )
    return histogram(
        valid_readings, [*MACHINE_PRODUCT_KEYS, "td_position"], "thickness"
    )


def compute_median_thickness(frequencies: DataFrame) -> DataFrame:
    """Compute the median thickness (`typical`) per machine and product from `count_thickness_by_position` output."""
    medians = exact_medians(frequencies, MACHINE_PRODUCT_KEYS, "thickness")
    return medians.select(*MACHINE_PRODUCT_KEYS, col("median").alias("typical"))


def compute_web_profile(readings: DataFrame) -> DataFrame:
    """Compute the thickness at each cross-web position, also as a percentage of the machine-product median."""
    frequencies = count_thickness_by_position(readings)
    mean = F.sum(col("thickness") * col("frequency")) / F.sum("frequency")
    lane_stats = exact_medians(
        frequencies,
        [*MACHINE_PRODUCT_KEYS, "td_position"],
        "thickness",
        mean.alias("mean_thickness"),
    )
    return lane_stats.join(
        compute_median_thickness(frequencies), MACHINE_PRODUCT_KEYS
    ).select(
        *MACHINE_PRODUCT_KEYS,
        "td_position",
        "value_count",
        "mean_thickness",
        col("median").alias("median_thickness"),
        (100 * col("median") / col("typical")).alias("profile_percent"),
    )


def compute_machine_anova(readings: DataFrame) -> DataFrame:
    """Run a one-way ANOVA of thickness by machine for each product."""
    cleaned_readings = nullify_non_finite(
        filter_not_null(readings, *MACHINE_PRODUCT_KEYS), ["thickness"]
    )
    product_stats = merge_summaries(
        summarise(cleaned_readings, MACHINE_PRODUCT_KEYS, "thickness"),
        ["product_id"],
        count("*").alias("machine_count"),
    )
    machine_count = col("machine_count")
    value_count = col("value_count")
    between_ss = zero_if_tiny(col("between_squares"))
    within_ss = zero_if_tiny(col("within_squares"))
    return product_stats.where(machine_count > 1).select(
        "product_id",
        machine_count,
        value_count,
        between_ss.alias("between_ss"),
        within_ss.alias("within_ss"),
        try_divide(
            between_ss / (machine_count - 1),
            try_divide(within_ss, value_count - machine_count),
        ).alias("f_ratio"),
    )


def fit_machine_gains(readings: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit thickness as product level times machine `gain` by alternately updating levels and gains.

    The readings are scanned once; the iterations use one aggregated row per machine and product.
    """
    pair_totals = checkpoint(
        filter_plausible_thicknesses(readings)
        .groupBy(*MACHINE_PRODUCT_KEYS)
        .agg(F.sum("thickness").alias("total"), count("*").alias("readings"))
    )

    def choose_join_hint(key: str) -> str:
        """Broadcast only for a skewed join key; otherwise the repeated broadcasts (40 by default) are slower than shuffles."""
        is_skewed = find_hot_groups(pair_totals, [key]) is not None
        return (
            "broadcast"
            if is_skewed and fits_broadcast(pair_totals.groupBy(key).count())
            else "shuffle_hash"
        )

    join_hints = {key: choose_join_hint(key) for key in MACHINE_PRODUCT_KEYS}

    def update_factors(factors: DataFrame, join_key: str, group_key: str) -> DataFrame:
        factor = F.sum("total") / F.sum(col("readings") * col("factor"))
        return (
            pair_totals.join(factors.hint(join_hints[join_key]), join_key)
            .groupBy(group_key)
            .agg(factor.alias("factor"))
        )

    machine_stats = pair_totals.groupBy("machine_id").agg(
        F.sum("readings").alias("reading_count"), count("*").alias("product_count")
    )
    gains = machine_stats.select("machine_id", lit(1.0).alias("factor"))
    for iteration in range(1, iterations + 1):
        levels = update_factors(gains, join_key="machine_id", group_key="product_id")
        gains = update_factors(levels, join_key="product_id", group_key="machine_id")
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            gains = checkpoint(gains)
    return gains.withColumnRenamed("factor", "gain").join(machine_stats, "machine_id")
