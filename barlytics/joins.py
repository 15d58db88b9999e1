"""Exact semi and anti joins that avoid shuffling most of a large table.

An incoming batch matches only a small part of the history but may be too large to broadcast. A
bounded-size Bloom filter of its join keys is broadcast instead, and only rows that pass the filter
are joined. False positives send more rows to the join but never change the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.values import all_of, any_of, null_to_false
from barlytics.scratch import stage
from barlytics.shuffles import cluster_if_large

MAX_BROADCAST_KEYS = 100_000

# For task sizing, this many key-only rows cost about as much as processing one full row.
_KEYS_PER_ROW = 8

# With four words per block, the false positive rate is 7% at 24 million keys.
_BLOCK_BITS = 19
_WORDS = tuple(f"_word_{i}" for i in range(4))


def matching(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left semi join ``rows`` to ``others`` on ``keys``. ``others`` must be cheap to re-read."""
    others = _cast_join_keys(rows, others, keys)
    if others.count() <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(others), list(keys), "left_semi")
    candidates_df, _ = _split_by_bloom_filter(rows, others)
    return candidates_df.join(others, list(keys), "left_semi")


def unmatched(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left anti join ``rows`` to ``others`` on ``keys``. Both must be cheap to re-read."""
    others = _cast_join_keys(rows, others, keys)
    if others.count() <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(others), list(keys), "left_anti")
    candidates_df, unmatched_df = _split_by_bloom_filter(rows, others)
    return candidates_df.join(others, list(keys), "left_anti").unionByName(unmatched_df)


def anti_join_large(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`unmatched`, when ``others`` is too large for the filter and matches most rows.

    Only the key columns are anti joined, in partitions sized by row count. The few new keys are
    staged and then joined back to ``rows`` to retrieve the remaining columns.
    """
    total_rows = rows.count() + others.count()
    left_keys_df, right_keys_df = (
        cluster_if_large(
            _cast_join_keys(rows, df, keys), total_rows // _KEYS_PER_ROW, *keys
        )
        for df in (rows, others)
    )
    new_keys_df = stage(left_keys_df.join(right_keys_df, list(keys), "left_anti"))
    null_key_df = rows.where(any_of(F.col(key).isNull() for key in keys))
    return matching(rows, new_keys_df, keys).unionByName(null_key_df)


def flag_possible_matches(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Flag the rows :func:`matching` would keep, plus false positives, in one pass over both."""
    probed_df, might_match = _probe_bloom_filter(
        rows, _cast_join_keys(rows, others, keys)
    )
    keys_not_null = all_of(F.col(key).isNotNull() for key in keys)
    return probed_df.select(*rows.columns, (might_match & keys_not_null).alias(name))


def _cast_join_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Select the keys of ``others``, cast to their types in ``rows`` as hashes depend on type."""
    return others.select(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches."""
    probed_df, might_match = _probe_bloom_filter(rows, keys)
    return probed_df.where(might_match).select(*rows.columns), probed_df.where(
        ~might_match
    ).select(*rows.columns)


def _probe_bloom_filter(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return ``rows`` joined to a blocked Bloom filter of ``keys``, and the membership test."""
    key_hash = F.xxhash64(*keys.columns)
    block_id = F.shiftrightunsigned(key_hash, 64 - _BLOCK_BITS)

    def bit_mask(word: str) -> Column:
        bit_index = (
            F.shiftright(key_hash, 6 * _WORDS.index(word)).bitwiseAND(63).cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    bloom_df = keys.groupBy(block_id.alias("_block")).agg(
        *(F.bit_or(bit_mask(w)).alias(w) for w in _WORDS)
    )
    probed_df = rows.join(F.broadcast(bloom_df), block_id == F.col("_block"), "left")
    return probed_df, null_to_false(
        all_of(F.col(word).bitwiseAND(bit_mask(word)) != 0 for word in _WORDS)
    )
