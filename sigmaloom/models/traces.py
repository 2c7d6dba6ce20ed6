"""Rank anomalous sequences of readings that stay within their control limits.

A trace is a fixed number of consecutive readings for one machine and product. Its features are independent of
the product's units and level, so one baseline model covers the whole plant. The model is the mean and
covariance of the features, refitted after removing the outliers of an initial fit.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    min_by,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from sigmaloom.functions.numbers import finite_or_null
from sigmaloom.operators.detection import (
    CONFIRMED,
    PROVISIONAL,
    number_readings,
    subgroup_number,
)
from sigmaloom.operators.prepare import filter_not_null
from sigmaloom.operators.series import Series
from sigmaloom.session import checkpoint
from sigmaloom.settings import MACHINE_CHART

FEATURES = (
    "thickness_noise",
    "thickness_memory",
    "thickness_trend",
    "thickness_repeats",
    "speed_noise",
    "speed_coupling",
    "position_stalls",
)

# The 99th percentile of the Mahalanobis distance for a seven-dimensional normal distribution.
_TYPICAL_DISTANCE = 4.3
_MIN_VARIANCE = 1e-4
_MIN_VARIATION = 1e-4


def build_trace_features(points: DataFrame, length: int = 30) -> DataFrame:
    """Split `chart_points` into traces and compute the `FEATURES` and `alert_count` of each.

    Leftover readings at the end of a machine's day are merged into its last trace, so every reading with a
    non-null machine and thickness is in exactly one trace. A feature is null if its sensor has too little data.
    """
    keys = MACHINE_CHART.series_keys
    sensor_cols = ("thickness", "line_speed", "td_position")
    valid_points = checkpoint(
        filter_not_null(points, "machine_id", "thickness").select(
            *keys, *MACHINE_CHART.order, *sensor_cols, "verdict"
        )
    )
    series = (
        number_readings(valid_points, MACHINE_CHART, keep=valid_points.columns)
        .trailing(
            1,
            lambda window: {
                f"last_{name}": lag(name).over(window()) for name in sensor_cols
            },
        )
        .totals(series_length=count("*"))
    )
    last_trace_no = greatest(floor(col("series_length") / length), lit(1))

    def log_relative_stddev(name: str) -> Column:
        return log(try_divide(stddev_samp(name), F.abs(avg(name))) + _MIN_VARIATION)

    def correlation(y_col: str, x_col: str) -> Column:
        denominator = sqrt(regr_sxx(y_col, x_col) * regr_syy(y_col, x_col))
        return when(
            regr_count(y_col, x_col) >= length / 3,
            try_divide(regr_sxy(y_col, x_col), denominator),
        )

    def repeat_rate(name: str) -> Column:
        return F.sum((col(name) == col(f"last_{name}")).cast("int")) / greatest(
            count("*"), lit(length)
        )

    features = (
        log_relative_stddev("thickness"),
        correlation("thickness", "last_thickness"),
        correlation("thickness", "row_num"),
        repeat_rate("thickness"),
        log_relative_stddev("line_speed"),
        correlation("thickness", "line_speed"),
        repeat_rate("td_position"),
    )
    return series.rows.groupBy(
        *keys, least(subgroup_number(length), last_trace_no).alias("trace_no")
    ).agg(
        min_by("seq_no", "row_num").alias("first_seq_no"),
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        count("*").alias("reading_count"),
        count_if(col("verdict").isin(PROVISIONAL, CONFIRMED)).alias("alert_count"),
        *(
            finite_or_null(feature).alias(name)
            for name, feature in zip(FEATURES, features, strict=True)
        ),
    )


@dataclass(frozen=True)
class NormalTraces:
    """The mean and covariance of the `FEATURES` of normal traces. Null features are imputed with the mean."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, traces: DataFrame) -> "NormalTraces":
        """Fit on the traces without alerts, then refit with outliers removed."""
        alert_free = traces.where(col("alert_count") == 0)
        return cls._moments(
            alert_free.where(cls._moments(alert_free).distance() <= _TYPICAL_DISTANCE)
        )

    @classmethod
    def _moments(cls, traces: DataFrame) -> "NormalTraces":
        mean = np.nan_to_num(
            np.array(traces.agg(*map(avg, FEATURES)).first(), dtype=float)
        )
        centred = traces.select(*_centre_features(mean)).toDF(*FEATURES)
        mean_products = centred.agg(
            *(avg(col(a) * col(b)) for a, b in product(FEATURES, repeat=2))
        ).first()
        covariance = np.nan_to_num(np.array(mean_products, dtype=float)).reshape(
            len(FEATURES), -1
        )
        return cls(mean, covariance + _MIN_VARIANCE * np.eye(len(FEATURES)))

    def distance(self) -> Column:
        """Return a trace's Mahalanobis distance from the fitted mean."""
        centred = _centre_features(self.mean)
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        whitened = (
            sum(centred[j] * row[j] for j in range(i + 1))
            for i, row in enumerate(whitening)
        )
        return sqrt(sum(component**2 for component in whitened))

    def oddest_feature(self) -> Column:
        """Return the name of the feature with the largest absolute z-score."""
        sigmas = np.sqrt(np.diag(self.covariance)).tolist()
        z_scores = (
            struct((F.abs(deviation) / sigma).alias("size"), lit(name).alias("name"))
            for name, deviation, sigma in zip(
                FEATURES, _centre_features(self.mean), sigmas, strict=True
            )
        )
        return greatest(*z_scores)["name"]


def _centre_features(means: np.ndarray) -> list[Column]:
    return [
        coalesce(col(name) - mean, lit(0.0))
        for name, mean in zip(FEATURES, means.tolist(), strict=True)
    ]


def rank_traces(traces: DataFrame, model: NormalTraces) -> DataFrame:
    """Add each trace's anomaly `score`, most anomalous feature (`oddest_feature`) and daily rank (`place`).

    Traces are ranked by descending score. Those without alerts come first, since nothing else reports them.
    """
    scored = traces.withColumns(
        {"score": model.distance(), "oddest_feature": model.oddest_feature()}
    )
    order_by = [col("alert_count") > 0, desc("score"), "first_seq_no"]
    return Series.of(scored, ["date_key"], order_by).rows.withColumnRenamed(
        "row_num", "place"
    )
