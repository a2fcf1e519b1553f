"""SparkSession setup with this library's recommended settings. Any other classic session also works."""

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs checkpoint every few steps; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let AQE use a shuffled hash join to avoid sorting the reviews when the other side's partitions are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skewed joins from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Loops and micro-batches repeat their stages, so raise the codegen cache size from the default 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "fairstars", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and partition counts come from ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
