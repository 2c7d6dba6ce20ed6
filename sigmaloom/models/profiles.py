"""Cluster machines by cross-web thickness profile to find those that need the same adjustment."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from sigmaloom.analysis.production import (
    MACHINE_PRODUCT_KEYS,
    count_thickness_by_position,
    compute_median_thickness,
)
from sigmaloom.operators.medians import exact_medians
from sigmaloom.operators.prepare import filter_not_null
from sigmaloom.operators.skew import lookup
from sigmaloom.session import checkpoint

PROFILE_COLUMNS = ("left_percent", "middle_percent", "right_percent")

_MAX_ITERATIONS = 1000
_MAX_STARTS = 20


def compute_machine_profiles(readings: DataFrame) -> DataFrame:
    """Return `PROFILE_COLUMNS` per machine: median thickness on each third of the web, as a percentage.

    Percentages are relative to the machine's median thickness for each product.
    """
    frequencies = count_thickness_by_position(readings)
    position = col("td_position").cast("long")
    web_extents = frequencies.groupBy("machine_id").agg(
        F.min(position).alias("edge"),
        (F.max(position) - F.min(position)).alias("width"),
    )
    left, middle, right = PROFILE_COLUMNS
    scaled_offset = 3 * (position - col("edge"))
    width = col("width")
    baselines = checkpoint(
        compute_median_thickness(frequencies).join(web_extents, "machine_id")
    )
    percentages = lookup(frequencies, baselines, MACHINE_PRODUCT_KEYS).select(
        "machine_id",
        when(scaled_offset < width, left)
        .when(scaled_offset > 2 * width, right)
        .otherwise(middle)
        .alias("third"),
        (100 * col("thickness") / col("typical")).alias("percent"),
        "frequency",
    )
    medians = exact_medians(percentages, ["machine_id", "third"], "percent")
    pivot_exprs = (
        F.max(when(col("third") == name, col("median"))).alias(name)
        for name in PROFILE_COLUMNS
    )
    return filter_not_null(
        medians.groupBy("machine_id").agg(*pivot_exprs), *PROFILE_COLUMNS
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Run k-means to convergence and add a 1-based `cluster_no`. No cluster is empty.

    Returns fewer than `n_clusters` clusters only if there are fewer distinct profiles.
    """
    points = checkpoint(profiles).withColumn(
        "features", array_to_vector(array(*PROFILE_COLUMNS))
    )
    k = points.select(*PROFILE_COLUMNS).distinct().limit(n_clusters).count()
    if k < 2:
        return points.select(*profiles.columns, lit(1).alias("cluster_no"))
    for seed in range(_MAX_STARTS):
        model = KMeans(k=k, seed=seed, tol=0.0, maxIter=_MAX_ITERATIONS).fit(points)
        if model.summary.numIter < _MAX_ITERATIONS and all(model.summary.clusterSizes):
            return model.transform(points).select(
                *profiles.columns, (col("prediction") + 1).alias("cluster_no")
            )
    raise RuntimeError(
        f"k-means did not settle, or left a cluster empty, from each of {_MAX_STARTS} starts"
    )
