"""Tests for market-wide correlation across block sizes, and for connected components."""

import random
from datetime import timedelta

import pytest

from barlytics.operators import correlation
from barlytics.operators.components import connected_components
from barlytics.plans import market_sql
from barlytics.plans.inputs import load_clean_bars
from tests.awkward import FIRST_DAY, generate_random_walk
from tests.support import assert_same_rows, create_bars_df, create_df, run_sql


def test_peers_are_independent_of_block_size(spark, data_dir):
    peers_df = correlation.correlated_peers(
        load_clean_bars(spark, data_dir), block_size=4
    )
    assert_same_rows(peers_df, run_sql(data_dir, market_sql.CORRELATED_PEERS))


def test_clusters_are_merged_across_tiles(spark, data_dir):
    clusters_df = correlation.correlation_clusters(
        load_clean_bars(spark, data_dir), block_size=4
    )
    expected = run_sql(data_dir, market_sql.CORRELATION_CLUSTERS)
    assert max(expected["cluster_size"].to_pylist()) > 2
    assert_same_rows(clusters_df, expected)


def test_excludes_pairs_with_constant_returns_on_overlapping_dates(spark):
    days = [FIRST_DAY + timedelta(days=day) for day in range(100)]
    # HALF's close halves on each of the 70 days that SHORT trades, then follows a random walk.
    halving_bars = [
        ("HALF", ts, 1.0, 1.0, 1.0, 0.5**day, 1) for day, ts in enumerate(days[:70])
    ]
    rows = halving_bars + generate_random_walk("HALF", days[70:])
    rows += generate_random_walk("SHORT", days[:70]) + generate_random_walk(
        "LONG", days
    )
    peers = correlation.correlated_peers(
        create_bars_df(spark, rows), block_size=1
    ).collect()
    pairs = {(row.ticker, row.peer) for row in peers}
    assert pairs == {
        ("HALF", "LONG"),
        ("LONG", "HALF"),
        ("SHORT", "LONG"),
        ("LONG", "SHORT"),
    }


@pytest.mark.parametrize("shape", ["chain", "sparse"])
def test_connected_components_match_min_label_propagation(spark, shape):
    rng = random.Random(4)
    nodes = rng.sample(range(200), 200)
    chain_edges = zip(nodes, nodes[1:])
    sparse_edges = (rng.choices(nodes, k=2) for _ in range(130))
    edges = [
        tuple(edge) for edge in (chain_edges if shape == "chain" else sparse_edges)
    ]
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    actual = connected_components(
        create_df(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )
