"""Cluster sets into connected components by exact Jaccard similarity within candidate pools.

Candidate pairs are never materialized as a table. Each task compares a bounded tile of sets with a
matrix multiplication and emits only the edges needed to connect them. Most pools fit in a single
tile. An oversized pool takes two passes:

1. Assign every member to two small random tiles. This connects a large group of near-duplicates at
   a cost linear in its size.
2. Prune members that share too few elements with other components, which eliminates texts that
   only have a passage in common. Compare the rest in as many tiles as needed, skipping comparisons
   within the pool's largest component.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import (
    RaggedArray,
    find_equal_runs,
    split_batches_by_size,
    rebatch_by_key,
)
from barlytics.llm.links import linked_components
from barlytics.scratch import broadcast_if_small, stage

TILE_ELEMENTS = 2**18

_BATCH_BYTES = 2**22
_MATRIX_CELLS = 2**22
_ELEMENTS_PER_SHARD = 2**19
_SETS_PER_RANDOM_TILE = 128
_COMMON_ELEMENT_THRESHOLD = 8
_MULTIPLE_COMPONENTS = -1


def find_similar_components(
    pools_df: DataFrame,
    sets_df: DataFrame,
    threshold: Fraction,
    tile_elements: int = TILE_ELEMENTS,
) -> DataFrame:
    """Return ``node, root`` for each set connected to a smaller node through similar pool members.

    ``pools_df`` has columns ``pool, node, size``. ``sets_df`` has a non-negative integer ``node``
    and its distinct 64-bit ``elements``, packed as binary.
    """
    # A fixed overhead per set bounds the number of sets in a tile, and hence its pairwise matrix.
    pools_df = pools_df.withColumn(
        "load", (F.col("size") + math.isqrt(tile_elements)) / tile_elements
    )
    pool_stats_df = pools_df.groupBy("pool").agg(
        _block_count().alias("blocks"),
        F.greatest(
            _block_count(), F.ceil(2 * F.count("*") / _SETS_PER_RANDOM_TILE)
        ).alias("tiles"),
        F.min("size").alias("smallest"),
    )
    oversized_df = stage(pool_stats_df.where(F.col("blocks") > 2))
    oversized_count = oversized_df.count()
    oversized_df = broadcast_if_small(oversized_df, oversized_count)

    tile_ids = (
        F.pmod(F.xxhash64("pool", "node", F.lit(salt)), F.col("tiles"))
        for salt in range(2)
    )
    tiles_df = pools_df.join(oversized_df, "pool", "left").withColumn(
        "component", F.col("node")
    )
    tiles_df = tiles_df.withColumn(
        "tile", F.explode(F.array_distinct(F.array(*tile_ids)))
    )
    components_df = linked_components(
        _find_similarity_edges(tiles_df, sets_df, threshold)
    )
    if not oversized_count:
        return components_df

    members_df = pools_df.join(oversized_df, "pool").join(components_df, "node", "left")
    members_df = stage(members_df.withColumn("component", F.coalesce("root", "node")))
    tiles_df = stage(
        _build_remaining_tiles(
            stage(_filter_cross_component_candidates(members_df, sets_df, threshold))
        )
    )
    if tiles_df.isEmpty():
        return components_df
    return linked_components(
        components_df.union(_find_similarity_edges(tiles_df, sets_df, threshold))
    )


def _block_count() -> Column:
    return F.ceil(F.sum(F.least("load", F.lit(1.0))))


def _filter_cross_component_candidates(
    members_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep members that may share enough elements with other components to meet the threshold."""
    nodes_df = members_df.select("node", "component", "size").distinct()
    shards = math.ceil(nodes_df.agg(F.sum("size")).first()[0] / _ELEMENTS_PER_SHARD)
    exclusive_counts_df = (
        sets_df.join(nodes_df, "node")
        .mapInArrow(
            partial(_shard_elements, shards), "shard bigint, occurrences binary"
        )
        .groupBy("shard")
        .applyInArrow(_count_exclusive_elements, "node bigint, private bigint")
        .groupBy("node")
        .agg(F.sum("private").alias("private"))
    )
    size, (numerator, denominator) = F.col("size"), threshold.as_integer_ratio()
    max_intersection = size - F.coalesce("private", F.lit(0))
    min_union = F.greatest(size, size + F.col("smallest") - max_intersection)
    return members_df.join(exclusive_counts_df, "node", "left").where(
        max_intersection * denominator >= min_union * numerator
    )


def _build_remaining_tiles(members_df: DataFrame) -> DataFrame:
    """Pair each block outside a pool's largest component with every other block of the pool."""
    component_loads_df = members_df.groupBy("pool", "component").agg(
        F.sum("load").alias("load")
    )
    layouts_df = (
        component_loads_df.groupBy("pool")
        .agg(
            F.max_by("component", F.struct("load", "component")).alias("core"),
            F.ceil(F.max("load")).alias("inner"),
            F.ceil(F.sum("load") - F.max("load")).alias("outer"),
        )
        .where(F.col("outer") > 0)
    )
    in_largest_component = F.col("component") == F.col("core")
    node_hash = F.xxhash64("node")
    inner_blocks = F.col("inner")
    outer_blocks = F.col("outer")
    block = F.when(
        in_largest_component, outer_blocks + F.pmod(node_hash, inner_blocks)
    ).otherwise(F.pmod(node_hash, outer_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest_component, outer_blocks).otherwise(
            outer_blocks + inner_blocks
        )
        - 1,
    )
    return (
        members_df.join(stage(layouts_df), "pool")
        .select("*", block.alias("block"), F.explode(paired_blocks).alias("partner"))
        .where(F.col("block") != F.col("partner"))
        .withColumn("tile", F.sort_array(F.array("block", "partner")))
        .select("pool", "tile", "node", "component")
    )


def _find_similarity_edges(
    tiles_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges between the components of similar sets in the same tile."""
    return (
        tiles_df.select(F.xxhash64("pool", "tile").alias("tile"), "node", "component")
        .join(sets_df, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "component")
        .mapInArrow(partial(_compare_tiles, threshold), "node bigint, root bigint")
    )


def _compare_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile", "elements", _BATCH_BYTES):
        sets = RaggedArray.of(batch["elements"], "u8")
        components = batch["component"].to_numpy()
        roots = components.copy()
        for start, stop in zip(*find_equal_runs(batch["tile"].to_numpy())):
            tile = sets.rows(start, stop)
            intersections = _intersection_sizes(tile)
            sizes = tile.sizes
            unions = sizes[:, None] + sizes - intersections
            is_similar = (
                intersections * threshold.denominator >= unions * threshold.numerator
            )
            roots[start:stop] = components[start + _label_components(is_similar)]
        is_relabelled = roots != components
        yield pa.record_batch(
            {"node": components[is_relabelled], "root": roots[is_relabelled]}
        )


def _intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, with zeros on the diagonal."""
    num_sets = len(sets.offsets) - 1
    order = np.argsort(sets.values)
    starts, stops = find_equal_runs(sets.values[order])
    frequencies = stops - starts
    rows = np.repeat(np.arange(num_sets), sets.sizes)[
        order[np.repeat(frequencies > 1, frequencies)]
    ]
    frequencies = frequencies[frequencies > 1]
    columns = np.repeat(np.arange(len(frequencies)), frequencies)

    intersections = np.zeros((num_sets, num_sets), np.int64)
    chunk_size = max(_MATRIX_CELLS // num_sets, 1)
    for offset in range(0, len(frequencies), chunk_size):
        chunk = slice(*np.searchsorted(columns, [offset, offset + chunk_size]))
        incidence = np.zeros(
            (num_sets, min(chunk_size, len(frequencies) - offset)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - offset] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, 0)
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each vertex of a small graph with the lowest vertex index in its component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=0)
    for seed in np.flatnonzero(unvisited):
        frontier = [seed] if unvisited[seed] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = seed, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _shard_elements(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack ``element, component, node`` triples by shard, emitting common elements once per batch."""
    for batch in split_batches_by_size(batches, "elements", _BATCH_BYTES):
        sets = RaggedArray.of(batch["elements"], "u8")
        id_columns = (
            np.repeat(batch[name].to_numpy(), sets.sizes)
            for name in ("component", "node")
        )
        triples = np.column_stack([sets.values.view(np.int64), *id_columns])[
            np.argsort(sets.values)
        ]
        starts, stops = find_equal_runs(triples[:, 0])
        is_common = stops - starts >= _COMMON_ELEMENT_THRESHOLD
        emit_mask = np.repeat(~is_common, stops - starts)
        emit_mask[starts], triples[starts[is_common], 1] = True, _MULTIPLE_COMPONENTS
        triples = triples[emit_mask]
        shard = ((triples[:, 0].view(np.uint64) >> 32) * shards >> 32).astype(np.int64)
        starts, stops = find_equal_runs(shard)
        packed = RaggedArray(triples.ravel(), 3 * np.append(0, stops)).to_binary()
        yield pa.record_batch({"shard": shard[starts], "occurrences": packed})


def _count_exclusive_elements(shard: pa.Table) -> pa.Table:
    """Count each node's elements in this shard that are known to occur in no other component."""
    triples = RaggedArray.of(
        shard["occurrences"].combine_chunks(), "i8"
    ).values.reshape(-1, 3)
    elements, components, nodes = triples[np.argsort(triples[:, 0])].T
    starts, stops = find_equal_runs(elements)
    min_components = np.minimum.reduceat(components, starts)
    is_exclusive = (min_components == np.maximum.reduceat(components, starts)) & (
        min_components != _MULTIPLE_COMPONENTS
    )
    nodes, counts = np.unique(
        nodes[np.repeat(is_exclusive, stops - starts)], return_counts=True
    )
    return pa.table({"node": nodes, "private": counts})
