"""Connected components of large integer edge lists, with map-side contraction before shuffling."""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barlytics.operators.components import connected_components
from barlytics.scratch import stage

EDGES_PER_TASK = 2**20

_BATCHES_PER_CHUNK = 128


def linked_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, root`` for every endpoint except the smallest in each connected component.

    ``edges_df`` has non-null long columns ``node, root``. Each task first contracts a bounded chunk
    of edges into star graphs, so the iterative joins only resolve paths that span chunks.
    """
    edges_df = stage(edges_df)
    num_partitions = max(math.ceil(edges_df.count() / edges_per_task), 1)
    return connected_components(
        edges_df.coalesce(num_partitions).mapInArrow(
            _contract_to_stars, edges_df.schema
        )
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.concat_batches(chunk)
        nodes, endpoints = np.unique(
            np.append(edges["node"], edges["root"]), return_inverse=True
        )
        roots = _find_component_roots(len(nodes), *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Hook each tree to its smallest neighbour and compress paths until no edge spans two trees."""
    roots = np.arange(num_nodes)
    while (is_cross_edge := roots[src] != roots[dst]).any():
        src = roots[src[is_cross_edge]]
        dst = roots[dst[is_cross_edge]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
