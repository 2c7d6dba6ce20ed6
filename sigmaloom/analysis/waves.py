"""Detect periodic thickness waves along the film and match them to the rollers that may cause them.

An out-of-round roller marks the film once per revolution, so the wavelength equals its circumference.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_set,
    explode_outer,
    greatest,
    inline,
    lit,
    struct,
)

from sigmaloom.functions.numbers import finite_or_null
from sigmaloom.operators.skew import lookup
from sigmaloom.settings import TOLERANCE

# Shorter traces have too few samples, and waves with fewer cycles are indistinguishable from drift.
MIN_VALUES = 32
MIN_CYCLES = 5

# Fraction of pure-noise traces in which a wave is detected. Matches the normal three-sigma tail probability.
_FALSE_ALARM_RATE = 0.0027

# Approximate maximum roller slip, as a fraction of revolutions.
_SLIP_TOLERANCE = 0.01

_WAVE_LIST_TYPE = pa.list_(pa.struct({"cycles": pa.int32(), "amplitude": pa.float64()}))


def detect_trace_waves(traces: DataFrame) -> DataFrame:
    """Return one row per significant spectral peak of each trace, with `cycles`, `wavelength_m` and `amplitude`."""

    @arrow_udf("array<struct<cycles: int, amplitude: double>>")
    def find_waves(thicknesses: pa.Array) -> pa.Array:
        return pa.array(
            [
                _find_spectral_peaks(trace.values.to_numpy(zero_copy_only=False))
                for trace in thicknesses
            ],
            _WAVE_LIST_TYPE,
        )

    valid_traces = traces.where(
        (finite_or_null(col("step_m")) > 0) & (array_size("thickness") >= MIN_VALUES)
    )
    length = array_size("thickness") * col("step_m")
    peaks = valid_traces.select(
        "trace_id",
        "machine_id",
        length.alias("length_m"),
        inline(find_waves("thickness")),
    )
    return peaks.withColumn("wavelength_m", col("length_m") / col("cycles"))


def match_rollers(waves: DataFrame, rollers: DataFrame) -> DataFrame:
    """Join each wave from `detect_trace_waves` to every matching `roller` on its machine, or null if none matches."""
    valid_rollers = rollers.where(finite_or_null(col("circumference_m")) > 0)
    rollers_by_machine = valid_rollers.groupBy("machine_id").agg(
        collect_set(struct("roller", "circumference_m")).alias("rollers")
    )

    def matches_wave(roller: Column) -> Column:
        revolutions = col("length_m") / roller["circumference_m"]
        cycles = col("cycles")
        return (
            F.abs(revolutions - cycles)
            <= greatest(cycles * _SLIP_TOLERANCE, lit(1)) + TOLERANCE
        )

    joined = lookup(waves, rollers_by_machine, ["machine_id"], "left")
    return joined.withColumn(
        "roller", explode_outer(F.filter("rollers", matches_wave)["roller"])
    ).drop("rollers")


def _find_spectral_peaks(values: np.ndarray) -> list[tuple[int, float]]:
    """Return (cycles, amplitude) for each wave in the linearly detrended trace. Gaps are zero-filled to keep spacing."""
    valid_indices = np.flatnonzero(np.isfinite(values))
    if len(valid_indices) < MIN_VALUES:
        return []
    x_centred = valid_indices - valid_indices.mean()
    y_centred = values[valid_indices] - values[valid_indices].mean()
    residuals = np.zeros(len(values))
    residuals[valid_indices] = y_centred - x_centred * (
        (x_centred * y_centred).sum() / (x_centred**2).sum()
    )
    if (sum_of_squares := (residuals**2).sum()) < TOLERANCE:
        return []
    power = np.abs(np.fft.rfft(residuals)) ** 2
    cycles = np.arange(MIN_CYCLES, len(values) // 2)
    noise_threshold = sum_of_squares * math.log(len(values) / 2 / _FALSE_ALARM_RATE)
    peaks = cycles[
        power[cycles]
        > np.maximum(np.maximum(power[cycles - 1], power[cycles + 1]), noise_threshold)
    ]
    return list(
        zip(
            peaks.tolist(),
            (2 * np.sqrt(power[peaks]) / len(valid_indices)).tolist(),
            strict=True,
        )
    )
