"""Tests that shards are balanced, have contiguous slots and do not depend on input partitioning."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from barlytics.llm.sharding import TOLERANCE, assign_shards, write_shards
from tests.support import create_df

RECORD_SCHEMA = "key bigint, size bigint, range string, shard string"
SHARD_ASSIGNMENT_SCHEMA = "shard bigint, slot bigint, Part bigint"


def build_sharded_table(records_df, num_shards):
    assigned_df = assign_shards(
        records_df, num_shards, F.col("size"), F.col("range"), F.col("key")
    )
    table = (
        assigned_df.toArrow()
        .to_pandas()
        .sort_values(["shard", "slot"], ignore_index=True)
    )
    assert list(table) == ["key", "size", "range", "shard", "slot"]
    assert (table["slot"] == table.groupby("shard").cumcount()).all()
    return table


def test_splits_skewed_group_and_colocates_small_groups(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.randint(1, 100), f"g{n // 3}" if n % 3 else "hot", "")
        for n in range(9000)
    ]
    records_df = create_df(spark, rows, RECORD_SCHEMA)
    table = build_sharded_table(records_df, 7)

    shard_sizes = table.groupby("shard")["size"].sum()
    assert sorted(table["key"]) == list(range(9000))
    assert list(shard_sizes.index) == list(range(7))
    assert (abs(shard_sizes / shard_sizes.mean() - 1) <= TOLERANCE).all()
    shards_per_group = table.groupby("range")["shard"].nunique()
    assert list(shards_per_group[shards_per_group > 1].index) == ["hot"]
    assert table.equals(build_sharded_table(records_df.repartition(5), 7))


def test_assigns_shards_to_null_duplicate_and_oversized_records(spark):
    rows = [(None, None, None, ""), (None, 0, None, ""), (2, 10**12, "b", "")]
    rows += [(1, 5, "a", "")] * 2
    table = build_sharded_table(create_df(spark, rows, RECORD_SCHEMA), 40)
    assert len(table) == len(rows)
    assert table["shard"].between(0, 39).all()


def test_writes_shard_parts_in_slot_order(spark, tmp_path):
    rows = [(n % 2, n // 2, n or None) for n in reversed(range(7))]
    records_df = create_df(spark, rows, SHARD_ASSIGNMENT_SCHEMA)
    for attempt_df in records_df, records_df.where("slot = 0"):
        write_shards(attempt_df, str(tmp_path / "shards"), rows_per_part=3)
    parts = {
        "/".join(path.parts[-3:-1]): pq.ParquetFile(path).read().to_pydict()
        for path in tmp_path.rglob("*.parquet")
    }
    assert parts == {
        "shard=0/part_=0": {"slot": [0, 1, 2], "Part": [None, 2, 4]},
        "shard=0/part_=1": {"slot": [3], "Part": [6]},
        "shard=1/part_=0": {"slot": [0, 1, 2], "Part": [1, 3, 5]},
    }


def test_empty_input_produces_no_rows_or_parquet_files(spark, tmp_path):
    assert build_sharded_table(create_df(spark, [], RECORD_SCHEMA), 3).empty
    write_shards(
        create_df(spark, [], SHARD_ASSIGNMENT_SCHEMA), str(tmp_path / "shards")
    )
    assert not list(tmp_path.rglob("*.parquet"))
