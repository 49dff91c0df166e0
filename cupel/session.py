"""SparkSession setup for CLI jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing call sites costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A larger cache keeps complex jobs from recompiling the same generated classes every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "cupel",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession that defaults to UTC with the Spark UI disabled.

    Resource sizing, connectors and ``spark.checkpoint.dir`` are left to the cluster configuration.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONFIG, **(config or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
