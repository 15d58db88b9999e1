"""Test stored tables under duplicate, out-of-order and interrupted updates."""

import json
from datetime import datetime
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from barlytics.operators.cleaning import valid_bars
from barlytics.operators.resample import roll_up
from barlytics.paths import Location
from barlytics.scratch import stage
from barlytics.sources.partitioning import monthly_partitioning
from barlytics.sources.store import DELETED_COLUMN, AppendTable, KeyedTable
from barlytics.sources.tables import read_table, write_table
from tests.support import get_file_mtimes, create_df, task_rows

KEY_VALUE_SCHEMA = "key string, value bigint"


@pytest.fixture
def messages(spark, awkward_dir):
    return read_table(spark, awkward_dir, "bar_updates")


def test_reads_latest_record_per_key_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert table.read().collect() == []
    table.initialize(create_df(spark, [("a", 1), ("b", 1), ("c", 1)], KEY_VALUE_SCHEMA))
    table.merge(
        create_df(
            spark,
            [("a", 2, False), ("b", None, True)],
            f"{KEY_VALUE_SCHEMA}, {DELETED_COLUMN} boolean",
        )
    )
    table.merge(create_df(spark, [("a", 3), ("d", 3)], KEY_VALUE_SCHEMA))
    assert sorted(table.read().collect()) == [("a", 3), ("c", 1), ("d", 3)]

    mtimes_before = get_file_mtimes(tmp_path)
    table.compact()
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert all("snapshot" in path for path in table.read().inputFiles())
    table.merge(create_df(spark, [("b", 4)], KEY_VALUE_SCHEMA))
    assert sorted(table.read().collect()) == [("a", 3), ("b", 4), ("c", 1), ("d", 3)]


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    failing_df = (
        spark.range(1).select(F.lit("a"), F.raise_error("stopped")).toDF("key", "value")
    )
    with pytest.raises(Exception, match="stopped"):
        table.append(failing_df, batch=0)
    assert table.last_batch() == -1
    for _ in range(2):
        table.append(create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), batch=0)
    assert table.read().collect() == [("a", 1)]


def test_append_table_compaction_does_not_drop_or_duplicate_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for value in range(5):
        table.append(create_df(spark, [("a", value)], KEY_VALUE_SCHEMA))
        table.compact()
        table.compact()
    assert sorted(row.value for row in table.read().collect()) == list(range(5))
    assert len(list(tmp_path.glob("snapshot-*"))) == 2


def test_reads_and_compaction_prune_unaffected_partitions(spark, tmp_path):
    schema = "ticker string, ts timestamp_ntz, value bigint"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["ticker", "ts"], monthly_partitioning(2)
    )
    rows = [
        (ticker, datetime(2021, month, 5), 1)
        for ticker in "ABCDEFGH"
        for month in (1, 2, 3)
    ]
    table.initialize(create_df(spark, rows, schema))
    files_before = set(table.read().inputFiles())
    updated_row = (*rows[0][:2], 2)
    assert len(files_before) == 6
    assert (
        len(table.read(near=create_df(spark, [updated_row], schema)).inputFiles()) == 1
    )
    onward_df = table.read(
        near=create_df(spark, [rows[1], ("A", None, 1)], schema), onward=True
    )
    assert sorted(onward_df.where("ticker = 'A'").collect()) == rows[1:3]

    table.merge(create_df(spark, [updated_row], schema))
    table.compact()
    assert len(files_before & set(table.read().inputFiles())) == 5
    assert sorted(table.read().collect()) == [updated_row, *rows[1:]]


def test_latest_manifest_lookup_needs_few_existence_checks(spark, tmp_path):
    (tmp_path / "_manifests").mkdir()
    for version in range(1, 10_001):
        manifest = json.dumps({"version": version, "last_batch": version - 1})
        (tmp_path / "_manifests" / f"{version:010d}.json").write_text(manifest)
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for max_calls in 80, 1:
        with mock.patch.object(
            Location, "exists", autospec=True, side_effect=Location.exists
        ) as mock_exists:
            assert table.last_batch() == 9999
        assert mock_exists.call_count <= max_calls


def test_interrupted_write_can_be_retried(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "part-0.parquet").write_text("cut short")
    for value in 1, 2:
        written_df = write_table(
            create_df(spark, [("a", value)], KEY_VALUE_SCHEMA), str(tmp_path / "table")
        )
        assert written_df.collect() == [("a", 1)]


def generate_random_walk(
    ticker: str, months: tuple[int, ...], days: int = 25
) -> list[tuple]:
    time_slots = [
        (month, day + 1, hour)
        for month in months
        for day in range(days)
        for hour in range(9)
    ]
    closes = (
        100
        + np.random.default_rng(len(ticker)).normal(size=len(time_slots) + 1).cumsum()
    )
    return [
        (
            ticker,
            datetime(2021, *slot),
            open_,
            max(open_, close) + 1,
            min(open_, close) - 1,
            close,
            7,
        )
        for slot, open_, close in zip(time_slots, closes.tolist(), closes[1:].tolist())
    ]
