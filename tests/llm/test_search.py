"""Tests for cover trees and top-k inner product search against a brute-force reference."""

import math
from itertools import combinations

import numpy as np
import pytest

from barlytics.llm.cover_tree import BASE, CoverTree, DualTreeSearch, Hits
from barlytics.llm.search import candidate_block_pairs, quantize, top_inner_products

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, vector string, score string"


def reference_top_k(queries: dict, vectors: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in vectors.items()
        }
        ranked = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked[:k], 1)
        ]
    return rows


def clustered(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (20, 6))
    return centres[rng.integers(0, 20, count)] + rng.integers(-9, 9, (count, 6))


def scattered(count: int) -> np.ndarray:
    return np.random.default_rng(0).integers(-20, 20, (count, 64))


@pytest.mark.parametrize("points", [clustered, scattered])
def test_cover_tree_satisfies_nesting_covering_and_separation(points):
    original_tree = CoverTree.build(np.arange(600), points(600), leaf_points=8)
    tree = CoverTree.from_bytes(original_tree.to_bytes())
    assert np.array_equal(tree.points, points(600)[tree.ids])
    assert sorted(tree.members(np.flatnonzero(tree.is_leaf))) == list(range(600))
    for node in np.flatnonzero(~tree.is_leaf):
        children, centre = tree.children(node), tree.centres[node]
        assert (tree.centres[children[0]] == centre).all()
        max_distance = np.linalg.norm(
            tree.floats[tree.members(children)] - centre, axis=1
        ).max()
        assert math.isclose(max_distance, tree.radii[node])
        sibling_distances = [
            math.dist(*pair) for pair in combinations(tree.centres[children], 2)
        ]
        assert (
            min(sibling_distances)
            > tree.radii[node] / BASE
            >= tree.radii[children].max()
        )


def test_dual_tree_search_prunes_most_clustered_pairs_without_losing_recall():
    points, ids = clustered(4000), np.arange(4000)
    search = DualTreeSearch(
        *(CoverTree.build(ids[:n], points[:n], 16) for n in (400, 4000)), k=5
    )
    hits = Hits(*map(np.concatenate, zip(*search.run())))
    assert search.scored_pairs < 0.2 * 400 * 4000

    scores = points[:400] @ points.T
    np.fill_diagonal(scores, -(2**60))
    top_ids = hits.ids[
        np.argsort(search.queries.ids[hits.queries], kind="stable")
    ].reshape(400, 5)
    assert (top_ids == np.argsort(-scores, kind="stable")[:, :5]).all()


def test_blocked_search_matches_brute_force(spark):
    valid = dict(enumerate(np.random.default_rng(1).normal(size=(400, 4)).tolist()))
    valid |= {vec_id: [2.0, 2.0, -0.01, 0.0] for vec_id in range(0, 400, 3)}
    valid |= {
        -20: [],
        401: [1.5],
        420: [3e7 + 0.02, 0.04, 1.0],
        421: [3e7 + 0.02, 0.02],
    }
    invalid = [None, [1.0, None], [math.nan], [-math.inf]]
    rows = [
        *valid.items(),
        *enumerate(invalid, 500),
        (None, [1.0]),
        (1, valid[1]),
        (401, [9.0]),
    ]
    vectors_df = quantize(
        spark.createDataFrame([(*row, "", "") for row in rows], EMBEDDING_SCHEMA), 64
    )
    result_df = top_inner_products(
        vectors_df.where("vec_id % 4 = 0"), vectors_df, 20, block_components=450
    )

    quantized = {
        vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in valid.items()
    }
    queries = {
        vec_id: vector for vec_id, vector in quantized.items() if vec_id % 4 == 0
    }
    assert sorted(result_df.collect()) == reference_top_k(queries, quantized, 20)


def test_prunes_most_block_pairs_for_clustered_data(spark):
    points = dict(enumerate(clustered(2000).tolist()))
    vectors_df = spark.createDataFrame(
        points.items(), "vec_id bigint, vector array<bigint>"
    )
    queries_df = vectors_df.where("vec_id < 400")
    options = {"k": 3, "block_components": 6 * 40}
    assert (
        candidate_block_pairs(queries_df, vectors_df, **options).count() < 0.3 * 10 * 50
    )
    expected = reference_top_k({n: points[n] for n in range(400)}, points, 3)
    assert (
        sorted(top_inner_products(queries_df, vectors_df, **options).collect())
        == expected
    )


def test_large_norm_vectors_raise_only_when_result_overflows_int64(spark):
    def get_top_match_for_first(*embeddings: list[float]) -> list[tuple]:
        rows = [
            (vec_id, embedding, "", "") for vec_id, embedding in enumerate(embeddings)
        ]
        vectors_df = quantize(spark.createDataFrame(rows, EMBEDDING_SCHEMA), 64)
        return top_inner_products(
            vectors_df.where("vec_id = 0"), vectors_df, 1
        ).collect()

    assert get_top_match_for_first([1.0, 0.0], [5e7, 0.0], [0.5, 0.0], [-1e17]) == [
        (0, 1, 1, 4096 * 5e7)
    ]
    for large_value in 5e7, 1e300:
        with pytest.raises(Exception, match="does not fit 64 bits"):
            get_top_match_for_first([5e7], [large_value])


def test_handles_empty_input_and_fewer_than_k_vectors(spark):
    vectors_df = quantize(
        spark.createDataFrame(
            [(0, [1.0], "", ""), (1, [-2.0], "", "")], EMBEDDING_SCHEMA
        ),
        1,
    )
    assert sorted(top_inner_products(vectors_df, vectors_df, 20).collect()) == [
        (0, 1, 1, -2),
        (1, 1, 0, -2),
    ]
    assert top_inner_products(vectors_df, vectors_df.where("false"), 20).collect() == []
