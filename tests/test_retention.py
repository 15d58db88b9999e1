"""Test time travel, version expiration and the files scanned by updates to stored tables."""

from datetime import datetime
from pathlib import Path
from string import ascii_uppercase

import pytest
from pyspark.sql import DataFrame
from barlytics.sources.partitioning import Partitioning
from barlytics.sources.tables import SCHEMAS
from tests.support import create_bars_df, create_df


def make_bar(ticker: str, month: int, close: float | None) -> tuple:
    return ticker, datetime(2021, month, 5), close, close, close, close, 1


def create_updates_df(spark, *updates: tuple):
    """Build updates from (message ID, ticker, month, close) tuples; a null close is a withdrawal."""
    rows = [
        (message_id, datetime(2022, 1, 1), *make_bar(*bar_args), bar_args[-1] is None)
        for message_id, *bar_args in updates
    ]
    return create_df(spark, rows, SCHEMAS["bar_updates"])


def list_data_files(directory: Path) -> set[str]:
    return {path.as_uri().replace("%3D", "=") for path in directory.rglob("*.parquet")}


def count_batch_scans(batch_id: int, df: DataFrame) -> int:
    """Count the scans in the physical plan of ``df`` that read files from the given batch."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(n) for n in range(leaves.size()))
    files_per_scan = (
        scan.relation().inputFiles()
        for scan in scans
        if scan.nodeName().startswith("Scan p")
    )
    return sum(
        any(f"batch-{batch_id:010d}" in path for path in paths)
        for paths in files_per_scan
    )


def test_partitioning_is_sized_from_input_data(spark):
    bars_df = create_bars_df(
        spark, [make_bar("A", month + 1, 1.0) for month in range(12)] * 100
    )
    assert Partitioning.sized_for(bars_df) == Partitioning(length=3, ticker_buckets=4)
    assert Partitioning.sized_for(bars_df, partition_rows=10) == Partitioning(
        ticker_buckets=10
    )
