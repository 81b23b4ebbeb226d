"""SparkSession builder with defaults tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up checkpoints that no DataFrame references; long-running streams depend on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Long requests need this many followers per seed; limits up to this value apply before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "5000",
    # Keep Arrow batches small: several copies of each are held outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # One job generates more classes than the default cache holds, which would cause repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "segue", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and checkpoint directory come from the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )
