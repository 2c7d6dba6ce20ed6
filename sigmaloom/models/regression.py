"""Per-product ridge regression of thickness on line speed and web position.

All models are fitted in a single aggregation: the means and covariances are sufficient statistics, and the
three normal equations are solved in closed form on each aggregated row.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from sigmaloom.functions.numbers import above, zero_if_tiny
from sigmaloom.operators.prepare import filter_not_null
from sigmaloom.operators.skew import lookup
from sigmaloom.session import checkpoint

_FEATURES = ("speed", "position", "position_squared")


def fit_thickness_models(
    readings: DataFrame, min_readings: int = 30, l2_penalty: float = 1.0
) -> DataFrame:
    """Return the means, feature slopes and `train_rmse` for each product with at least `min_readings` readings.

    `l2_penalty` applies to the weights of the standardised features. Constant features get zero weight.
    """
    variables = (*_FEATURES, "thickness")

    def aggregate_covariance(x_col: str, y_col: str) -> Column:
        both_vary = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
        return (
            when(both_vary, covar_pop(x_col, y_col))
            .otherwise(0.0)
            .alias(_covariance_name(x_col, y_col))
        )

    moments = (
        _with_features(readings)
        .groupBy("product_id")
        .agg(
            count("*").alias("readings"),
            *(avg(name).alias(f"mean_{name}") for name in variables),
            *(
                aggregate_covariance(*pair)
                for pair in combinations_with_replacement(variables, 2)
            ),
        )
        .where(col("readings") >= min_readings)
    )

    def cov(x_col: str, y_col: str) -> Column:
        return col(_covariance_name(x_col, y_col))

    # In raw units, penalising a standardised weight is equivalent to inflating that feature's variance.
    shrinkage = l2_penalty / col("readings")
    diagonal = {
        a: when(cov(a, a) > 0, cov(a, a) * (1 + shrinkage)).otherwise(1.0)
        for a in _FEATURES
    }
    matrix = [
        [col(f"diagonal_{a}") if a == b else cov(a, b) for b in _FEATURES]
        for a in _FEATURES
    ]
    slope_exprs = _solve_linear_system(matrix, [cov(a, "thickness") for a in _FEATURES])

    slopes = {a: col(f"slope_{a}") for a in _FEATURES}
    explained_variance = sum(
        slopes[a] * (cov(a, "thickness") + shrinkage * slopes[a] * cov(a, a))
        for a in _FEATURES
    )
    train_rmse = zero_if_tiny(
        sqrt(greatest(cov("thickness", "thickness") - explained_variance, lit(0.0)))
    )
    return (
        moments.withColumns({f"diagonal_{a}": entry for a, entry in diagonal.items()})
        .withColumns(
            {f"slope_{a}": expr for a, expr in zip(_FEATURES, slope_exprs, strict=True)}
        )
        .select(
            "product_id",
            *(f"mean_{a}" for a in variables),
            *slopes.values(),
            train_rmse.alias("train_rmse"),
        )
    )


def explain_thickness(
    readings: DataFrame, models: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Add the `predicted` thickness, and flag residuals larger than `sigmas` times `train_rmse` as `unexplained`."""
    effects = (
        col(f"slope_{name}") * (col(name) - col(f"mean_{name}")) for name in _FEATURES
    )
    abs_error = F.abs(col("thickness") - col("predicted"))
    return (
        lookup(_with_features(readings), checkpoint(models), ["product_id"])
        .select(
            *readings.columns,
            sum(effects, col("mean_thickness")).alias("predicted"),
            "train_rmse",
        )
        .withColumn("unexplained", above(abs_error, sigmas * col("train_rmse")))
    )


def _with_features(readings: DataFrame) -> DataFrame:
    position = col("td_position").cast("double")
    features = dict(
        zip(_FEATURES, (col("line_speed"), position, position * position), strict=True)
    )
    return filter_not_null(
        readings, "thickness", "line_speed", "td_position"
    ).withColumns(features)


def _covariance_name(x_col: str, y_col: str) -> str:
    return "_by_".join(sorted((x_col, y_col)))


def _solve_linear_system(matrix: list[list[Column]], rhs: list[Column]) -> list[Column]:
    """Solve a symmetric 3x3 linear system using Cramer's rule."""

    def determinant(rows: list[list[Column]]) -> Column:
        (a, b, c), (d, e, f), (g, h, i) = rows
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    matrix_det = determinant(matrix)
    return [
        try_divide(determinant([*matrix[:row], rhs, *matrix[row + 1 :]]), matrix_det)
        for row in range(3)
    ]
