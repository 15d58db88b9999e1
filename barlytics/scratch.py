"""Stage intermediate results on shared cluster storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.paths import Location
from barlytics.session import setting

MAX_BROADCAST_ROWS = 1_000_000

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_scratch_dir: ContextVar[Location | None] = ContextVar(
    "block_folder", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barlytics-"))
    return sc.getCheckpointDir()


@cache
def _get_app_scratch_dir(spark: SparkSession, shared_folder: str) -> Location:
    scratch_dir = Location(spark, shared_folder) / f"barlytics-{uuid4().hex}"
    scratch_dir.make_temporary_folder()
    return scratch_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``.

    It lasts until the enclosing :func:`temporary_scratch` block ends, or else the application.
    """
    scratch_dir = _current_scratch_dir.get() or _get_app_scratch_dir(
        spark, _get_checkpoint_dir(spark)
    )
    return (scratch_dir / f"{label}-{uuid4().hex}").path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete all data staged within the block when the block exits."""
    with Location(
        spark, scratch_path(spark, "block")
    ).temporary_folder() as scratch_dir:
        token = _current_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _current_scratch_dir.reset(token)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to Parquet and read them back, truncating their lineage."""
    return _stage_to_parquet(rows, scratch_path(rows.sparkSession, "stage"))


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame that ``compute`` returns, and delete any intermediate data it staged."""
    path = scratch_path(spark, "stage")
    with temporary_scratch(spark):
        return _stage_to_parquet(compute(), path)


def _stage_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    # By default, Spark keeps the job's shuffle files until the next garbage collection.
    with setting(rows.sparkSession, _RELEASE_SHUFFLES, True):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, staged DataFrame if it is small; else its join shuffles."""
    row_count = rows.count() if row_count is None else row_count
    return F.broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows
