"""Cover trees and dual-tree maximum inner product search.

The bound and the traversal follow Curtin and Ram, *Dual-tree Fast Exact Max-Kernel Search* (2014).
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np

from barlytics.llm.arrays import find_equal_runs, sizes_to_offsets, ranges

LEAF_POINTS = 96
# Scale ratio between consecutive levels, as used by Beygelzimer, Kakade and Langford (2006).
BASE = 1.3
# Scores that overflow 64 bits are clipped to plus or minus this value.
SCORE_LIMIT = 2**63 - 1

_NO_SCORE = -(2**63)
_ROUNDING_TOLERANCE = 1e-9
_CENTRES_PER_CHUNK = 256
_CELLS_PER_CHUNK = 2**21
_SCORED_ROWS, _SCORED_COLUMNS = 256, 4096


@dataclass
class CoverTree:
    """A cover tree over integer vectors. Node 0 is the root; each node is a range of the points.

    Each node is a ball centred on its first point, which is also the centre of its first child.
    The children cover the node at scale ``radius / BASE``, and their centres are further apart than
    that scale. A node with few points, or only identical ones, is a leaf.
    """

    ids: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    radii: np.ndarray
    child_bounds: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_points: int = LEAF_POINTS
    ) -> Self:
        order = np.argsort(ids)
        float_points = points.astype(float)
        nodes = [(0, len(ids), _l2_norms(float_points - float_points[order[0]]).max())]
        child_bounds = []
        for start, stop, radius in nodes:
            child_bounds.append(len(nodes))
            if stop - start > leaf_points and radius > 0:
                assignments, distances = _greedy_cover(
                    float_points[order[start:stop]], radius / BASE
                )
                child_order = np.lexsort((distances, assignments))
                order[start:stop] = order[start:stop][child_order]
                child_starts, child_stops = find_equal_runs(assignments[child_order])
                radii = np.maximum.reduceat(distances[child_order], child_starts)
                nodes += zip(
                    (start + child_starts).tolist(),
                    (start + child_stops).tolist(),
                    radii.tolist(),
                )
        node_arrays = map(np.array, (*zip(*nodes), [*child_bounds, len(nodes)]))
        return cls(ids[order], points[order], *node_arrays)

    def to_bytes(self) -> bytes:
        arrays = {field.name: getattr(self, field.name) for field in fields(self)}
        buffer = io.BytesIO()
        signed_bound = min(self.points.min(initial=-1), ~self.points.max(initial=0))
        np.savez(
            buffer,
            **arrays | {"points": self.points.astype(np.min_scalar_type(signed_bound))},
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(**np.load(io.BytesIO(data)))

    @cached_property
    def floats(self) -> np.ndarray:
        return self.points.astype(float)

    @cached_property
    def centres(self) -> np.ndarray:
        return self.floats[self.starts]

    @cached_property
    def norms(self) -> np.ndarray:
        return _l2_norms(self.centres)

    @cached_property
    def is_leaf(self) -> np.ndarray:
        return np.diff(self.child_bounds) == 0

    @cached_property
    def leaves(self) -> np.ndarray:
        """Leaf nodes sorted by start offset, so the leaves of each subtree are contiguous."""
        leaves = np.flatnonzero(self.is_leaf)
        return leaves[np.argsort(self.starts[leaves])]

    def children(self, nodes: np.ndarray | int) -> np.ndarray:
        nodes = np.atleast_1d(nodes)
        return ranges(self.child_bounds[nodes], self.child_bounds[nodes + 1])

    def members(self, nodes: np.ndarray | int) -> np.ndarray:
        nodes = np.atleast_1d(nodes)
        return ranges(self.starts[nodes], self.stops[nodes])

    def balls(self, nodes: np.ndarray) -> Balls:
        return Balls(self.centres[nodes], self.norms[nodes], self.radii[nodes])

    def route(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route each point to a leaf by descending to the nearest child centre at each level.

        Return each point's index into ``leaves`` and its distance to that leaf's centre.
        """
        float_points = points.astype(float)
        current_nodes = np.zeros(len(points), int)
        while len(active := np.flatnonzero(~self.is_leaf[current_nodes])):
            active = active[np.argsort(current_nodes[active])]
            for rows in np.split(active, find_equal_runs(current_nodes[active])[0][1:]):
                children = self.children(current_nodes[rows[0]])
                current_nodes[rows] = children[
                    _nearest_centres(float_points[rows], self.centres[children])[0]
                ]
        leaf_indices = self.starts[self.leaves].searchsorted(self.starts[current_nodes])
        return leaf_indices, _l2_norms(float_points - self.centres[current_nodes])


class Balls(NamedTuple):
    centres: np.ndarray
    norms: np.ndarray
    radii: np.ndarray

    def may_reach(self, others: Balls, thresholds: np.ndarray) -> np.ndarray:
        """Return a mask of the ``others`` whose score upper bound meets any ball's threshold."""
        max_norm_products = np.outer(
            self.norms + self.radii, others.norms + others.radii
        ) * (1 + _ROUNDING_TOLERANCE)
        upper_bounds = (
            self.centres @ others.centres.T
            + max_norm_products
            - np.outer(self.norms, others.norms)
        )
        return (
            (upper_bounds >= thresholds[:, None])
            | (thresholds[:, None] <= -SCORE_LIMIT)
        ).any(axis=0)


class Hits(NamedTuple):
    """Scored pairs, with queries identified by their position in the query tree."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class DualTreeSearch:
    """Find the top ``k`` scores per query, excluding its own id. Ties go to the smaller id.

    ``floors`` holds k-th best scores already known from other data; lower scores are pruned.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        floors: np.ndarray | None = None,
    ):
        self.queries, self.data, self.k = queries, data, k
        self.scored_pairs = 0
        self.kth_scores = (
            np.full(len(queries.ids), _NO_SCORE) if floors is None else floors.copy()
        )
        self._kth_ids = np.full(len(queries.ids), 2**63 - 1)

    def run(self) -> Iterator[Hits]:
        """Traverse both trees, splitting the side with the larger radius in each unpruned pair.

        A query group is either a single internal node or a set of sibling leaves.
        """
        queries, data = self.queries, self.data
        stack = [(np.array([0]), np.array([0]))]
        while stack:
            query_group, data_nodes = stack.pop()
            data_nodes, is_leaf_group = (
                self._prune(query_group, data_nodes),
                queries.is_leaf[query_group[0]],
            )
            is_wider = data.radii[data_nodes] >= queries.radii[query_group[0]]
            should_split = ~data.is_leaf[data_nodes] & (is_wider | is_leaf_group)
            if should_split.any():
                stack.append(
                    (
                        query_group,
                        np.append(
                            data_nodes[~should_split],
                            data.children(data_nodes[should_split]),
                        ),
                    )
                )
            elif is_leaf_group:
                yield from self._scan(query_group, data_nodes)
            else:
                children = queries.children(query_group)
                leaves, internal_nodes = (
                    children[queries.is_leaf[children] == is_leaf] for is_leaf in (1, 0)
                )
                stack += [
                    (subgroup, data_nodes)
                    for subgroup in (*internal_nodes[:, None], *self._bundles(leaves))
                ]

    def could_improve(self, balls: Balls) -> np.ndarray:
        """Return a mask of the ``balls`` that could meet the k-th score of at least one query."""
        is_candidate = np.zeros(len(balls.radii), bool)
        for rows in _chunks(
            np.arange(len(self.queries.ids)), _CELLS_PER_CHUNK // len(is_candidate) + 1
        ):
            points = self.queries.floats[rows]
            remaining_balls = Balls(*(array[~is_candidate] for array in balls))
            query_balls = Balls(points, _l2_norms(points), np.zeros(len(rows)))
            is_candidate[~is_candidate] = query_balls.may_reach(
                remaining_balls, self.kth_scores[rows]
            )
        return is_candidate

    def _bundles(self, leaves: np.ndarray) -> list[np.ndarray]:
        """Batch query leaves into groups large enough to amortize a matrix multiplication."""
        offsets = sizes_to_offsets(
            self.queries.stops[leaves] - self.queries.starts[leaves]
        )[:-1]
        return [
            leaves[start:stop]
            for start, stop in zip(*find_equal_runs(offsets // LEAF_POINTS))
        ]

    def _prune(self, query_group: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        """Return the data nodes that could meet the lowest k-th score of any node in the group.

        Single-point nodes are always kept, since computing their bound costs as much as scoring.
        """
        sizes = self.queries.stops[query_group] - self.queries.starts[query_group]
        scores = self.kth_scores[self.queries.members(query_group)]
        min_scores = np.minimum.reduceat(scores, sizes_to_offsets(sizes)[:-1])
        keep_mask = self.data.stops[data_nodes] - self.data.starts[data_nodes] == 1
        keep_mask[~keep_mask] = self.queries.balls(query_group).may_reach(
            self.data.balls(data_nodes[~keep_mask]), min_scores
        )
        return data_nodes[keep_mask]

    def _scan(self, query_group: np.ndarray, leaves: np.ndarray) -> Iterator[Hits]:
        """Score data leaves best-first in batches of increasing size, pruning before each batch."""
        priorities = self.data.centres[leaves] @ self.queries.centres[query_group].sum(
            axis=0
        )
        leaves = leaves[np.argsort(-priorities)]
        offsets = sizes_to_offsets(self.data.stops[leaves] - self.data.starts[leaves])[
            :-1
        ]
        leaf_batches = np.split(
            leaves, find_equal_runs(np.log(1 + offsets // self.k).astype(int))[0][1:]
        )
        for rows in _chunks(self.queries.members(query_group), _SCORED_ROWS):
            top_hits = Hits(*np.empty((3, 0), np.int64))
            for leaf_batch in leaf_batches:
                candidates = self.data.members(self._prune(query_group, leaf_batch))
                for columns in _chunks(candidates, _SCORED_COLUMNS):
                    top_hits = self._keep_best(
                        Hits(*map(np.append, top_hits, self._score(rows, columns)))
                    )
            yield top_hits

    def _score(self, rows: np.ndarray, columns: np.ndarray) -> Hits:
        query_vectors = self.queries.floats[rows]
        data_vectors = self.data.floats[columns]
        if _l2_norms(query_vectors).max() * _l2_norms(data_vectors).max() < 2**52:
            scores = query_vectors @ data_vectors.T
        else:
            exact_scores = (
                self.queries.points[rows].astype(object) @ self.data.points[columns].T
            )
            scores = exact_scores.clip(-SCORE_LIMIT, SCORE_LIMIT).astype(np.int64)
        self.scored_pairs += scores.size
        row_indices, column_indices = np.nonzero(
            scores >= self.kth_scores[rows, None].astype(scores.dtype)
        )
        rows = rows[row_indices]
        ids = self.data.ids[columns[column_indices]]
        scores = scores[row_indices, column_indices].astype(np.int64)
        is_hit = (scores > self.kth_scores[rows]) | (ids <= self._kth_ids[rows])
        is_hit &= ids != self.queries.ids[rows]
        return Hits(rows[is_hit], ids[is_hit], scores[is_hit])

    def _keep_best(self, hits: Hits) -> Hits:
        order = np.lexsort((hits.ids, -hits.scores, hits.queries))
        starts, stops = find_equal_runs(hits.queries[order])
        ranks = np.arange(len(order)) - np.repeat(starts, stops - starts)
        kth_indices = order[ranks == self.k - 1]
        self.kth_scores[hits.queries[kth_indices]] = hits.scores[kth_indices]
        self._kth_ids[hits.queries[kth_indices]] = hits.ids[kth_indices]
        return Hits(*(column[order[ranks < self.k]] for column in hits))


def _greedy_cover(points: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pick centres that cover the points at ``scale``; assign each point to the nearest."""
    points, uncovered, centres = points - points[0], np.arange(len(points)), []
    while len(uncovered):
        candidates, uncovered = np.split(uncovered, [_CENTRES_PER_CHUNK])
        is_separated = (
            _squared_distances(points[candidates], points[candidates]) > scale**2
        )
        is_centre = np.ones(len(candidates), bool)
        for i, separated_row in enumerate(is_separated):
            if is_centre[i]:
                is_centre[i + 1 :] &= separated_row[i + 1 :]
        centres += candidates[is_centre].tolist()
        squared_distances = _squared_distances(
            points[uncovered], points[candidates[is_centre]]
        )
        uncovered = uncovered[squared_distances.min(axis=1) > scale**2]
    return _nearest_centres(points, points[centres])


def _nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    shifted_centres = centres - centres[0]
    chunks = _chunks(points - centres[0], _CELLS_PER_CHUNK // len(centres) + 1)
    assignments = np.concatenate(
        [_squared_distances(chunk, shifted_centres).argmin(axis=1) for chunk in chunks]
    )
    return assignments, _l2_norms(points - centres[assignments])


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (
        np.add.outer(_l2_norms(points) ** 2, _l2_norms(others) ** 2)
        - 2 * points @ others.T
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))
