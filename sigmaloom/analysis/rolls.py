"""Per-machine film analysis: rolls, defects, changeovers and yield. All functions take prepared readings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count_if,
    lag,
    min_by,
    struct,
    try_divide,
    when,
)

from sigmaloom.analysis.production import (
    MACHINE_PRODUCT_KEYS,
    is_out_of_spec,
    filter_valid_specs,
)
from sigmaloom.functions.numbers import finite_or_null, integer_divide, zero_if_tiny
from sigmaloom.functions.times import seconds_between
from sigmaloom.operators.moments import summarise
from sigmaloom.operators.prepare import prepare_limits, filter_not_null
from sigmaloom.operators.series import Series, WindowFactory, running_max
from sigmaloom.operators.skew import lookup
from sigmaloom.session import checkpoint
from sigmaloom.settings import PRODUCT_CHART

_ROLL_KEYS = ["machine_id", "roll_no", "product_id"]


def summarise_rolls(readings: DataFrame) -> DataFrame:
    """Return one summary row per roll. A roll ends when the length counter resets or the product changes."""
    return (
        _build_machine_series(readings, "thickness")
        .runs(_is_same_roll, "roll_no")
        .rows.groupBy(*_ROLL_KEYS)
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            (F.max("md_length") - F.min("md_length")).alias("length_m"),
            F.count("*").alias("reading_count"),
            avg("thickness").alias("mean_thickness"),
            F.min("thickness").alias("min_thickness"),
            F.max("thickness").alias("max_thickness"),
        )
    )


def find_defect_runs(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Find each roll's length and lane ranges where consecutive readings are all above or all below the control limits."""
    thickness = col("thickness")
    side = when(thickness > col("ucl_i_d"), "above").when(
        thickness < col("lcl_i_d"), "below"
    )
    readings_with_limits = lookup(
        filter_not_null(readings, "thickness"),
        prepare_limits(limits),
        PRODUCT_CHART.series_keys,
        "left",
    )
    return (
        _build_machine_series(
            readings_with_limits.withColumn("side", side), "side", "td_position"
        )
        .runs(
            lambda previous: _is_same_roll(previous) & (col("side") == previous("side"))
        )
        .rows.where(col("side").isNotNull())
        .groupBy(*MACHINE_PRODUCT_KEYS, "side", "run_no")
        .agg(
            min_by("seq_no", "row_num").alias("first_seq_no"),
            F.min("event_time").alias("started_at"),
            F.count("*").alias("reading_count"),
            F.min("md_length").alias("from_m"),
            F.max("md_length").alias("to_m"),
            F.min("td_position").alias("from_mm"),
            F.max("td_position").alias("to_mm"),
        )
        .drop("run_no")
    )


def decompose_variance_by_direction(
    readings: DataFrame, readings_per_stretch: int = 10
) -> DataFrame:
    """Decompose each roll's sum of squared thickness deviations into three components with different remedies.

    `across_ss` is the variation between lane means and calls for a die adjustment. Of the remainder, `along_ss` is the
    variation between stretches of `readings_per_stretch` readings and points to feed or speed. `noise_ss` is the residual.
    """
    roll_series = _build_machine_series(readings, "td_position", "thickness").runs(
        _is_same_roll, "roll_no"
    )
    series_with_start = roll_series.running(
        opening=running_max(struct("roll_no", (-col("row_num")).alias("negated_row")))
    )
    stretch_id = integer_divide(
        col("row_num") + col("opening.negated_row"), readings_per_stretch
    ).alias("stretch")
    lane_keys = [*_ROLL_KEYS, "td_position"]
    measurements = checkpoint(
        filter_not_null(series_with_start.rows, "td_position", "thickness").select(
            *lane_keys, stretch_id, "thickness"
        )
    )

    count, mean = col("value_count"), col("mu")
    lane_stats = checkpoint(summarise(measurements, lane_keys, "thickness"))
    roll_means = lane_stats.groupBy(*_ROLL_KEYS).agg(
        (F.sum(count * mean) / F.sum(count)).alias("roll_mean")
    )
    across_stats = (
        lane_stats.join(roll_means, _ROLL_KEYS)
        .groupBy(*_ROLL_KEYS)
        .agg(
            F.sum(count).alias("value_count"),
            F.count("*").alias("lane_count"),
            zero_if_tiny(F.sum(count * (mean - col("roll_mean")) ** 2)).alias(
                "across_ss"
            ),
        )
    )
    residuals = lookup(
        measurements, lane_stats.select(*lane_keys, "mu"), lane_keys
    ).withColumn("rest", col("thickness") - mean)
    along_stats = (
        summarise(residuals, [*_ROLL_KEYS, "stretch"], "rest")
        .groupBy(*_ROLL_KEYS)
        .agg(
            zero_if_tiny(F.sum(count * mean**2)).alias("along_ss"),
            zero_if_tiny(F.sum("squares")).alias("noise_ss"),
        )
    )
    return across_stats.join(along_stats, _ROLL_KEYS)


def summarise_changeovers(
    readings: DataFrame, specs: DataFrame, steady_readings: int = 5
) -> DataFrame:
    """Summarise the idle time and settling time of each product changeover on a machine.

    The film settles at the reading that first completes `steady_readings` consecutive in-spec thicknesses. The
    `settle_` columns are null if that never happens or the product has no spec limits.

    A bad timestamp could look like years of idle time, so the readings must come from `repairs.with_repaired_timestamps`;
    `retimed_count` is the number of estimated timestamps in a run. A single-reading run is flagged as `stray`, since
    it is more likely a late or mislabelled reading than a real changeover.
    """
    readings_with_specs = lookup(
        filter_not_null(readings, "thickness"),
        filter_valid_specs(specs),
        ["product_id"],
        "left",
    )
    is_in_spec = coalesce("lower_spec", "upper_spec").isNotNull() & ~is_out_of_spec()
    lookback = steady_readings - 1

    def build_window_columns(window: WindowFactory) -> dict[str, Column]:
        is_same_run = lag("run_no", lookback).over(window()) == col("run_no")
        return {
            "from_product": lag("product_id").over(window()),
            "idle_seconds": seconds_between(
                lag("event_time").over(window()), col("event_time")
            ),
            "steady": is_same_run
            & bool_and("good").over(window().rowsBetween(-lookback, 0)),
        }

    def get_first_steady_value(name: str) -> Column:
        return F.min(when(col("steady"), col(name)))

    return (
        _build_machine_series(
            readings_with_specs.withColumn("good", is_in_spec), "good", "retimed"
        )
        .runs(lambda previous: col("product_id") == previous("product_id"))
        .trailing(max(lookback, 1), build_window_columns)
        .rows.where(col("run_no") > 1)
        .groupBy("machine_id", (col("run_no") - 1).alias("changeover_no"), "product_id")
        .agg(
            min_by("from_product", "row_num").alias("from_product"),
            F.min("event_time").alias("started_at"),
            min_by("idle_seconds", "row_num").alias("idle_seconds"),
            F.count("*").alias("reading_count"),
            (get_first_steady_value("row_num") - F.min("row_num") + 1).alias(
                "settle_readings"
            ),
            seconds_between(
                F.min("event_time"), get_first_steady_value("event_time")
            ).alias("settle_seconds"),
            count_if("retimed").alias("retimed_count"),
            (F.count("*") == 1).alias("stray"),
        )
    )


def compute_film_yield(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute the metres produced, in-spec share and excess coating per day, product and machine.

    Each reading represents the film since the previous reading on its roll. `excess_percent` is the length-weighted
    mean excess of in-spec film over the nominal thickness. Only `made_m` is populated for products without spec limits.
    """

    def compute_length_delta(window: WindowFactory) -> dict[str, Column]:
        def previous(name: str) -> Column:
            return lag(name).over(window())

        return {
            "metres": when(
                _is_same_roll(previous), col("md_length") - previous("md_length")
            )
        }

    readings_with_specs = lookup(
        filter_not_null(readings, "thickness"),
        filter_valid_specs(specs),
        ["product_id"],
        "left",
    )
    evaluated = readings_with_specs.withColumns(
        {
            "good": when(
                coalesce("lower_spec", "upper_spec").isNotNull(), ~is_out_of_spec()
            ),
            "excess": 100
            * (try_divide("thickness", finite_or_null(col("nominal"))) - 1),
        }
    )
    in_spec_metres = when(col("good"), col("metres")).when(~col("good"), 0.0)
    return (
        _build_machine_series(evaluated, "date_key", "good", "excess")
        .trailing(1, compute_length_delta)
        .rows.where(col("metres") > 0)
        .groupBy("date_key", "product_id", "machine_id")
        .agg(
            F.sum("metres").alias("made_m"),
            F.sum(in_spec_metres).alias("good_m"),
            (F.sum(in_spec_metres) / F.sum("metres")).alias("good_share"),
            try_divide(
                F.sum(in_spec_metres * col("excess")), F.sum(in_spec_metres)
            ).alias("excess_percent"),
        )
    )


def _build_machine_series(readings: DataFrame, *columns: str) -> Series:
    order_by = ["event_time", "md_length", "seq_no"]
    valid_readings = filter_not_null(
        readings, *MACHINE_PRODUCT_KEYS, "md_length"
    ).select(*MACHINE_PRODUCT_KEYS, *order_by, *columns)
    return Series.of(valid_readings, ["machine_id"], order_by)


def _is_same_roll(previous: Callable[[str], Column]) -> Column:
    return (col("md_length") >= previous("md_length")) & (
        col("product_id") == previous("product_id")
    )
