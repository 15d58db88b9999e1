"""Exact top-k inner product search, using cover trees over blocks of queries and data.

The top level of the index is a cover tree built on a bounded sample. Each vector is routed to one
of its leaves, adjacent leaves are grouped into blocks, and one tree is built per block. The sample
also gives each query a lower bound on its k-th best score, so a query block is joined only with the
data blocks whose leaves could still improve its results.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.arrays import sizes_to_offsets, ranges
from barlytics.llm.cover_tree import LEAF_POINTS, SCORE_LIMIT, CoverTree, DualTreeSearch
from barlytics.scratch import stage

BLOCK_COMPONENTS = 2**21
MAX_SAMPLE_COMPONENTS = 2**21

_SAMPLES_PER_BLOCK = 256
_SAMPLES_PER_LEAF = 8


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id, vector``, mapping each ``embedding`` component x to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids
    are resolved by keeping the vector that sorts first. The job fails if a quantized component
    overflows 64 bits.
    """

    def quantize_component(x: Column) -> Column:
        overflow_error = F.raise_error(
            F.format_string("the component %s does not fit 64 bits", x)
        )
        return F.when(F.abs(x * scale) < 2.0**63, F.floor(x * scale)).otherwise(
            overflow_error
        )

    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    valid_df = embeddings.where(F.col("vec_id").isNotNull() & is_finite)
    by_id = valid_df.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return stage(
        by_id.agg(F.min(F.transform(components, quantize_component)).alias("vector"))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` matches, excluding its own id.

    Both inputs must be in the format returned by :func:`quantize`. Ties are broken by the smaller
    id. A query with fewer than ``k`` candidates returns all of them, and an empty input produces no
    rows. Shorter vectors are zero-padded. The job fails if a returned score overflows 64 bits.
    """

    def search_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pair in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            query_tree, data_tree = (
                CoverTree.from_bytes(pair[side]) for side in ("queries", "data")
            )
            lower_bounds = np.frombuffer(pair["floors"], np.int64)
            for hits in DualTreeSearch(query_tree, data_tree, k, lower_bounds).run():
                yield pa.record_batch(
                    hits._replace(queries=query_tree.ids[hits.queries])._asdict()
                )

    schema = "queries bigint, ids bigint, scores bigint"
    hits_df = candidate_block_pairs(queries, vectors, k, block_components).mapInArrow(
        search_block_pairs, schema
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    overflow_error = F.raise_error(
        F.format_string("a score of %d does not fit 64 bits", "query_id")
    )
    score = F.when(F.abs("score") < SCORE_LIMIT, F.col("score")).otherwise(
        overflow_error
    )
    return (
        hits_df.toDF("query_id", "vec_id", "score")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", score.alias("score"))
    )


def candidate_block_pairs(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the ``queries`` and ``data`` tree pairs to search, with score lower bounds in ``floors``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    shape_aggs = (F.count("*"), F.max(F.size("vector")))
    (query_count, vector_count), dims = zip(
        *(df.agg(*shape_aggs).first() for df in (queries, vectors))
    )
    if not query_count or not vector_count:
        return spark.createDataFrame(
            [], "block int, queries binary, floors binary, data binary"
        )
    dim = max(*dims, 1)
    parallelism = spark.sparkContext.defaultParallelism
    block_rows = max(
        min(block_components // dim, math.ceil(vector_count / parallelism)), 1
    )
    sample_tree = _build_sample_tree(
        vectors, vector_count, dim, math.ceil(vector_count / block_rows)
    )
    query_blocks_df, _ = _partition_into_blocks(queries, sample_tree, block_rows)
    data_blocks_df, leaf_stats = _partition_into_blocks(
        vectors, sample_tree, block_rows
    )
    index_broadcast = spark.sparkContext.broadcast(
        (sample_tree.to_bytes(), *leaf_stats)
    )

    def index_data(block: pa.Table) -> pa.Table:
        return pa.table(
            {"block": block["block"][:1], "data": [_build_tree(block, dim).to_bytes()]}
        )

    def index_queries(block: pa.Table) -> pa.Table:
        sample_tree_bytes, *leaf_columns = index_broadcast.value
        search = DualTreeSearch(
            _build_tree(block, dim), CoverTree.from_bytes(sample_tree_bytes), k
        )
        candidate_blocks = _LeafStats(*leaf_columns).blocks_that_matter(search)
        tree_bytes = search.queries.to_bytes()
        lower_bounds = search.kth_scores.tobytes()
        return pa.table(
            {
                "queries": [tree_bytes],
                "floors": [lower_bounds],
                "blocks": [candidate_blocks.astype("i4")],
            }
        )

    data_trees_df = data_blocks_df.groupBy("block").applyInArrow(
        index_data, "block int, data binary"
    )
    query_schema = "queries binary, floors binary, blocks array<int>"
    query_trees_df = query_blocks_df.groupBy("block").applyInArrow(
        index_queries, query_schema
    )
    query_trees_df = query_trees_df.select(
        "queries", "floors", F.explode("blocks").alias("block")
    )
    # Searching a pair is expensive relative to its size, so use one partition per data block.
    num_partitions = math.ceil(vector_count / block_rows)
    query_trees_df, data_trees_df = (
        df.repartitionById(num_partitions, F.col("block"))
        for df in (query_trees_df, data_trees_df)
    )
    return query_trees_df.join(data_trees_df.hint("shuffle_hash"), "block")


class _LeafStats(NamedTuple):
    """The index, radius and block range of each non-empty leaf of the sample tree."""

    places: np.ndarray
    radii: np.ndarray
    first_blocks: np.ndarray
    last_blocks: np.ndarray

    def blocks_that_matter(self, search: DualTreeSearch) -> np.ndarray:
        """Run the sample tree search and return the blocks that could improve its results."""
        deque(search.run(), maxlen=0)
        balls = search.data.balls(search.data.leaves[self.places])._replace(
            radii=self.radii
        )
        is_candidate = search.could_improve(balls)
        return np.unique(
            ranges(self.first_blocks[is_candidate], self.last_blocks[is_candidate] + 1)
        )


def _build_sample_tree(
    vectors: DataFrame, vector_count: int, dim: int, num_blocks: int
) -> CoverTree:
    """Build a tree from vectors sampled by id hash. The sample affects speed but not the result."""
    sample_size = max(
        min(num_blocks * _SAMPLES_PER_BLOCK, MAX_SAMPLE_COMPONENTS // dim),
        _SAMPLES_PER_LEAF,
    )
    hash_bucket = F.pmod(F.xxhash64("vec_id"), F.lit(vector_count))
    sample_df = (
        vectors.where(hash_bucket < 2 * sample_size + _SAMPLES_PER_BLOCK)
        .orderBy(hash_bucket, "vec_id")
        .limit(sample_size)
    )
    return _build_tree(sample_df.toArrow(), dim, _SAMPLES_PER_LEAF)


def _partition_into_blocks(
    vectors: DataFrame, sample_tree: CoverTree, block_rows: int
) -> tuple[DataFrame, _LeafStats]:
    """Order vectors by leaf, then by id hash, and split them into blocks of about ``block_rows``.

    This spreads a skewed leaf, such as one with a heavily duplicated vector, across many blocks.
    """
    spark = vectors.sparkSession
    dim = sample_tree.points.shape[1]
    tree_broadcast = spark.sparkContext.broadcast(sample_tree.to_bytes())

    def route_to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = CoverTree.from_bytes(tree_broadcast.value)
        for batch in batches:
            leaf_indices, distances = map(
                pa.array, tree.route(_to_matrix(batch["vector"], dim))
            )
            yield batch.append_column("place", leaf_indices).append_column(
                "distance", distances
            )

    schema = "vec_id bigint, vector array<bigint>, place bigint, distance double"
    routed_df = stage(
        vectors.select("vec_id", "vector").mapInArrow(route_to_leaves, schema)
    )
    leaves = (
        routed_df.groupBy("place")
        .agg(F.count("*").alias("size"), F.max("distance"))
        .toArrow()
    )
    leaf_indices, sizes, radii = (
        column.to_numpy() for column in leaves.sort_by("place").columns
    )
    offsets = sizes_to_offsets(sizes)
    leaf_offsets_df = spark.createDataFrame(
        pa.table({"place": leaf_indices, "size": sizes, "before": offsets[:-1]})
    )
    position = F.col("before") + F.pmod(F.xxhash64("vec_id"), F.col("size"))
    block = F.floor(position / block_rows).cast("int").alias("block")
    blocks_df = routed_df.join(F.broadcast(leaf_offsets_df), "place").select(
        block, "vec_id", "vector"
    )
    return blocks_df, _LeafStats(
        leaf_indices, radii, offsets[:-1] // block_rows, (offsets[1:] - 1) // block_rows
    )


def _build_tree(
    vectors: pa.Table, dim: int, leaf_points: int = LEAF_POINTS
) -> CoverTree:
    points = _to_matrix(vectors["vector"].combine_chunks(), dim)
    return CoverTree.build(vectors["vec_id"].to_numpy(), points, leaf_points)


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    points = np.zeros((len(vectors), dim), np.int64)
    has_value = np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]
    points[has_value] = vectors.flatten().to_numpy()
    return points
