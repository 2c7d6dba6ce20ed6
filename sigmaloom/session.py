"""SparkSession defaults and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The Spark UI is opt-in, so jobs do not open a web port by default.
    "spark.ui.enabled": "false",
    # Long-running jobs would otherwise accumulate checkpoints indefinitely.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults; `settings` override them."""
    builder = SparkSession.builder.appName("sigmaloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return apply_performance_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_performance_defaults(spark: SparkSession) -> SparkSession:
    """Apply settings that only affect performance, without overriding values already set on the session."""
    defaults = {
        # Split skewed join partitions even if that introduces an extra shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Spark would otherwise launch one listing task per hourly directory or log file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        ),
        # Readings compress so well that the 1 MB default would coalesce a micro-batch into a single partition.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # The JVM does not JIT-compile larger methods; interpreting them is several times slower than Spark's fallback.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="sigmaloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
