"""SparkSession builder tuned for these jobs. The jobs also work with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configuration, applied only at Spark startup.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # A long-running stream creates new checkpoints with every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and iterative jobs repeat their plans, so caching generated code avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column takes longer than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The cluster configuration takes precedence over these defaults.
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pack more small landing files into each task, and split small tables across more tasks.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    name: str = "isohyet", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` extends or overrides the defaults."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**_STARTUP_CONFIG, **(settings or {})})
        .getOrCreate()
    )
    current_config = spark.conf.getAll
    for key, value in _DEFAULT_CONFIG.items():
        if key not in current_config:
            spark.conf.set(key, value)
    return spark
