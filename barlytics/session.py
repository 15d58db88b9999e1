"""Local Spark session creation and temporary session config overrides."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def create_local_session(
    cores: int, memory: str = "8g", **extra_conf: str
) -> SparkSession:
    """Create a local session sized for ``cores``. On a cluster, use ``spark-submit`` instead."""
    default_conf = {
        "spark.driver.memory": memory,
        # Batch jobs benefit more from GC throughput than from short pause times.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Recording the Python call site of every column expression slows wide plans down.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # An isolated session has its own remote class loader, which slows code generation down.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("barlytics")
    return builder.config(map=default_conf | extra_conf).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int | bool) -> Iterator[None]:
    """Temporarily override a session config value for jobs that start within the block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
