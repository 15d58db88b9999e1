"""Range-partition records into shards of nearly equal size, using sampled splitters.

Keys are sampled in proportion to record size, and the sample quantiles split the keys into ranges.
The ranges are then measured and assigned to shards in key order. A range that would overflow its
shard is resampled and subdivided. Only samples and range totals are collected to the driver, a few
hundred per shard regardless of the number of records.
"""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.frames import (
    constant_array,
    bind_once,
    restore_input_columns,
    add_working_columns,
)
from barlytics.paths import Location
from barlytics.scratch import stage, temporary_scratch

TOLERANCE = 0.01
ROWS_PER_PART = 100_000

_RANGES_PER_SHARD = 8
_SUBDIVISIONS = 32
_SAMPLES_PER_RANGE = 16
# A key holds the record's group hash in its high bits and its identity hash in its low bits.
_GROUP_BITS, _IDENTITY_BITS = 36, 26


def assign_shards(
    records: DataFrame,
    shards: int,
    size: Column,
    group: Column,
    identity: Column,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add each record's zero-based ``shard`` and its contiguous, zero-based ``slot`` in that shard.

    A shard's total ``size`` differs from the mean by at most ``tolerance`` times the mean, or by
    the largest record size if that is greater. Records in the same ``group`` are adjacent, and are
    split across shards by ``identity`` only if the group alone exceeds that tolerance. The result
    does not depend on the order or partitioning of the input.

    A size that is null or below 1 counts as 1. Null groups and identities are treated as ordinary
    values. Records with the same group and identity count as one large record, and their slot order
    is arbitrary. Shards may be empty if records are few or very large. The new columns replace any
    existing columns of the same name.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("there must be at least one shard, and a tolerance above zero")
    key = F.shiftleft(
        _truncated_hash(group, _GROUP_BITS), _IDENTITY_BITS
    ) + _truncated_hash(identity, _IDENTITY_BITS)
    size = F.greatest(size.cast("bigint"), F.lit(1))
    keyed_df = add_working_columns(
        records, key.alias("key"), size.alias("size"), identity.alias("identity")
    )
    with temporary_scratch(records.sparkSession):
        keys_df = keyed_df.groupBy("key").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
        ranges = _fit_ranges(stage(keys_df), shards, tolerance)

    first_slots = ranges.groupby("shard")["rows"].cumsum() - ranges["rows"]
    offset_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("key", "identity")) - 1
    )
    # Without the explode, Spark would evaluate local relations before constant folding.
    return restore_input_columns(
        keyed_df.withColumn("range", F.explode(F.array(_range_index(ranges["low"])))),
        shard=constant_array(ranges["shard"])[F.col("range")].cast("int"),
        slot=constant_array(first_slots)[F.col("range")] + offset_in_range,
    )


def write_shards(
    sharded_df: DataFrame, folder: str, rows_per_part: int = ROWS_PER_PART
) -> None:
    """Write the output of :func:`assign_shards` as Parquet, partitioned as ``shard=S/part=P``.

    Part P is a single sorted file holding ``rows_per_part`` slots starting at ``P * rows_per_part``,
    so a large shard is written in parallel. All rows and columns are preserved; if a ``part`` column
    already exists, the partition column gets an underscore suffix. Empty shards have no directory.
    The write is idempotent: an interrupted write can be retried, and a completed one is unchanged.
    """
    if rows_per_part < 1:
        raise ValueError("a part takes at least one row")
    part_col = "part"
    while part_col in map(str.lower, sharded_df.columns):
        part_col += "_"
    sorted_df = (
        sharded_df.withColumn(part_col, F.floor(F.col("slot") / rows_per_part))
        .repartition("shard", part_col)
        .sortWithinPartitions("shard", part_col, "slot")
    )
    writer = sorted_df.write.partitionBy("shard", part_col)
    Location(sharded_df.sparkSession, folder).write_once(writer.parquet)


def _truncated_hash(value: Column, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 64 - bits)


def _fit_ranges(keys_df: DataFrame, num_shards: int, tolerance: float) -> pd.DataFrame:
    """Return the ranges in key order, each with its lowest key, row count and assigned shard."""
    total_size = keys_df.agg(F.sum("size")).first()[0]
    if total_size is None:
        return pd.DataFrame({"low": [0], "rows": [0], "shard": [0]})
    shard_size = total_size / num_shards
    shuffle_partitions = int(
        keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    range_size = total_size / max(
        _RANGES_PER_SHARD * num_shards, 2 * shuffle_partitions
    )
    splitters = np.union1d(
        [0],
        _bracketing_splitters(_quantile_keys(keys_df, range_size, 0), _IDENTITY_BITS),
    )

    for seed in count(1):
        ranges = _compute_range_stats(keys_df, splitters)
        ends = ranges["size"].cumsum() / shard_size
        starts = ends.shift(fill_value=0)
        overflows = (np.floor(starts) + 1 < ends) & (ends - starts > tolerance)
        needs_split = (overflows & (ranges["low"] < ranges["high"])).to_numpy()
        if not needs_split.any():
            return ranges.assign(
                shard=np.minimum((starts + ends) // 2, num_shards - 1).astype(int)
            )

        range_size = max(
            range_size / _SUBDIVISIONS, min(range_size, tolerance * shard_size / 4)
        )
        overflow_df = keys_df.where(
            constant_array(needs_split.astype(int))[_range_index(ranges["low"])] == 1
        )
        split_keys = _quantile_keys(overflow_df, range_size, seed)
        # A range that spans multiple groups is split only at group boundaries.
        is_multi_group = (
            ranges["low"] ^ ranges["high"]
        ).to_numpy() >> _IDENTITY_BITS > 0
        ignored_bits = (
            is_multi_group[np.searchsorted(ranges["low"], split_keys, "right") - 1]
            * _IDENTITY_BITS
        )
        splitters = np.union1d(
            splitters, _bracketing_splitters(split_keys, ignored_bits)
        )


def _quantile_keys(keys_df: DataFrame, range_size: float, seed: int) -> np.ndarray:
    """Return keys about ``range_size`` apart in cumulative size, estimated from a weighted sample."""
    spacing = range_size / _SAMPLES_PER_RANGE
    uniform = _truncated_hash(F.struct("key", F.lit(seed)), 53) / 2**53
    sample = keys_df.where(uniform * spacing < F.col("size")).toArrow().sort_by("key")
    range_indices = (
        np.cumsum(np.maximum(sample["size"].to_numpy(), spacing)) // range_size
    )
    return sample["key"].to_numpy()[np.diff(range_indices, prepend=0) > 0]


def _bracketing_splitters(
    keys: np.ndarray, ignored_bits: np.ndarray | int
) -> np.ndarray:
    """Return splitters on both sides of each key, disregarding its lowest ``ignored_bits`` bits."""
    return np.append(
        keys >> ignored_bits << ignored_bits, (keys >> ignored_bits) + 1 << ignored_bits
    )


def _compute_range_stats(keys_df: DataFrame, splitters: np.ndarray) -> pd.DataFrame:
    stats_df = keys_df.groupBy(_range_index(splitters).alias("range")).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.sum("size").alias("size"),
        F.sum("rows").alias("rows"),
    )
    return stats_df.toArrow().sort_by("low").to_pandas()


def _range_index(splitters: np.ndarray | pd.Series) -> Column:
    """Return the index of the last splitter less than or equal to ``key``, using binary search."""
    bounds = constant_array(splitters)
    steps = F.lit([2**power for power in reversed(range(len(splitters).bit_length()))])

    def binary_search(key: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(F.get(bounds, index + step) <= key, index + step).otherwise(
                index
            )

        return F.aggregate(steps, F.lit(0), advance)

    return bind_once(F.col("key"), binary_search)
