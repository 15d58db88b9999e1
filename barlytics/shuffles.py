"""Repartitioning helpers that keep task size constant as the input grows.

Spark coalesces small shuffle partitions, but never exceeds the session's partition count, and sizes
them by compressed bytes. A bar takes a few bytes in a shuffle but a few thousand once expanded to
every timeframe with its features, so these helpers size partitions by row count instead.
"""

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.barlytics.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 150_000


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for ``row_count`` rows, or None if Spark's default suffices."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required = math.ceil(row_count / get_rows_per_task(spark))
    return (
        required
        if required > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_by_keys(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Hash-partition by ``keys``, using enough partitions for ``row_count`` rows."""
    num_partitions = estimate_num_partitions(rows.sparkSession, row_count)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def cluster_if_large(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Apply :func:`repartition_by_keys` to large inputs, before a step that shuffles by ``keys``."""
    return (
        repartition_by_keys(rows, row_count, *keys)
        if estimate_num_partitions(rows.sparkSession, row_count)
        else rows
    )


def repartition_by_range(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys``. This counts and samples the input first."""
    num_partitions = estimate_num_partitions(rows.sparkSession, rows.count())
    return (
        rows.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else rows.repartitionByRange(*keys)
    )
