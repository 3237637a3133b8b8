"""SparkSession builders with defaults tuned for the landing jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A shared class loader lets micro-batches and restarted streams reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A single extract generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def build_session(
    app_name: str = "quayside", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session using the master passed to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(settings={**local_settings, **(settings or {})})
