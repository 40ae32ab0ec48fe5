"""Spark session settings that operators require while their jobs run."""

from pyspark.sql import SparkSession

# Limit the Arrow batch size for tasks that hold a model: each text batch is buffered several times in transit.
ARROW_BATCH_SIZE_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "2m")
# Clean up shuffle files for jobs whose result is materialized; they would otherwise remain until garbage collection.
SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)

IDLE_TIMEOUT_SETTING = "spark.sql.execution.pyspark.udf.idleTimeoutSeconds"
KILL_ON_IDLE_TIMEOUT_SETTING = "spark.sql.execution.pyspark.udf.killOnIdleTimeout"


def configure_worker_idle_timeout(spark: SparkSession, idle_seconds: int = 120) -> None:
    """Configure Spark to kill a Python worker after `idle_seconds` without I/O so that its task is retried.

    Spark would otherwise wait indefinitely. Results are evaluated lazily, so the setting stays in effect
    for the rest of the session. Does nothing if the session already has an idle timeout.
    """
    if spark.conf.get(IDLE_TIMEOUT_SETTING, None) is None:
        spark.conf.set(IDLE_TIMEOUT_SETTING, f"{idle_seconds}s")
        spark.conf.set(KILL_ON_IDLE_TIMEOUT_SETTING, "true")
