"""Correlations of daily returns between tickers, computed on each pair's shared dates only.

All-pairs comparison takes quadratic time, but need not produce a quadratic number of rows.
Tickers are hashed into blocks, each pair of blocks (a tile) is computed as a matrix product in one
task, and the task emits only a few rows per ticker.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.operators import daily
from barlytics.operators.components import connected_components
from barlytics.scratch import stage
from barlytics.settings import BASKET, MARKET_TICKER

MIN_OVERLAP_DAYS = 60
TICKERS_PER_BLOCK = 1024


def basket_correlations(
    bars: DataFrame, basket: Sequence[str] = BASKET, min_days: int = MIN_OVERLAP_DAYS
) -> DataFrame:
    """Correlate each ticker with every other basket ticker; null if either return is constant."""
    pairs = _join_reference_returns(stage(daily.daily_returns(bars)), basket)
    return (
        pairs.groupBy("ticker", "basket_ticker")
        .agg(*(moment.alias(name) for name, moment in _moment_aggregates().items()))
        .where(F.col("shared_days") >= min_days)
        .select(
            "ticker",
            "basket_ticker",
            "shared_days",
            _correlation().alias("correlation"),
        )
    )


def rolling_beta(
    bars: DataFrame, days: int = 60, market_ticker: str = MARKET_TICKER
) -> DataFrame:
    """Regress each ticker's returns on the market's over a rolling window of shared ``days``."""
    window = daily.ticker_date_window().rowsBetween(1 - days, 0)
    moments = _moment_aggregates() | {"mean_x": F.avg("x"), "mean_y": F.avg("y")}
    beta = F.try_divide("covariance", "variance_x")
    return (
        _join_reference_returns(stage(daily.daily_returns(bars)), [market_ticker])
        .withColumns({name: moment.over(window) for name, moment in moments.items()})
        .where(F.col("shared_days") == days)
        .select(
            "ticker",
            "trade_date",
            beta.alias("beta"),
            (F.col("mean_y") - beta * F.col("mean_x")).alias("alpha"),
            _correlation().alias("correlation"),
        )
    )


def correlated_peers(
    bars: DataFrame,
    top_k: int = 5,
    min_days: int = MIN_OVERLAP_DAYS,
    block_size: int = TICKERS_PER_BLOCK,
) -> DataFrame:
    """Return each ticker's ``top_k`` most correlated peers, by exact search over all tickers."""

    def select_top_peers(tile: _Tile) -> Iterator[dict]:
        for view in tile.sides():
            # NaN sorts last, and the stable sort breaks ties by peer ticker in ascending order.
            top_indices = np.argsort(-view.correlation, axis=1, kind="stable")[
                :, :top_k
            ]
            row, rank = np.nonzero(
                ~np.isnan(np.take_along_axis(view.correlation, top_indices, axis=1))
            )
            column = top_indices[row, rank]
            yield {
                "ticker": view.tickers.take(view.rows[row]),
                "peer": view.tickers.take(view.columns[column]),
                "correlation": view.correlation[row, column],
                "shared_days": view.shared_days[row, column].astype(np.int64),
            }

    schema = "ticker string, peer string, correlation double, shared_days bigint"
    candidates = _map_block_pairs(
        daily.daily_returns(bars), select_top_peers, schema, min_days, block_size
    )
    rank_window = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")
    return (
        candidates.withColumn("peer_rank", F.row_number().over(rank_window))
        .where(F.col("peer_rank") <= top_k)
        .select("ticker", "peer_rank", "peer", "correlation", "shared_days")
    )


def correlation_clusters(
    bars: DataFrame,
    threshold: float = 0.6,
    min_days: int = MIN_OVERLAP_DAYS,
    block_size: int = TICKERS_PER_BLOCK,
) -> DataFrame:
    """Cluster tickers into components connected by correlations of at least ``threshold``.

    A cluster is named after its smallest ticker. Each tile emits one edge per ticker, to the
    smallest ticker reachable within the tile, so a dense cluster does not expand into all pairs.
    """

    def build_tile_edges(tile: _Tile) -> Iterator[dict]:
        adjacency = np.zeros((len(tile.tickers),) * 2, dtype=bool)
        adjacency[np.ix_(tile.rows, tile.columns)] = tile.correlation >= threshold
        adjacency |= adjacency.T
        connected_nodes = np.flatnonzero(adjacency.any(axis=1))
        yield {
            "ticker": tile.tickers.take(connected_nodes),
            "reaches": tile.tickers.take(_label_components(adjacency)[connected_nodes]),
            "links": adjacency.sum(axis=1)[connected_nodes],
        }

    daily_df = daily.with_daily_return(daily.positive_close_daily_bars(bars))
    returns = stage(daily_df.select("ticker", "trade_date", "daily_return"))
    schema = "ticker string, reaches string, links bigint"
    edges = stage(
        _map_block_pairs(
            returns.dropna(), build_tile_edges, schema, min_days, block_size
        )
    )
    roots = connected_components(edges.select("ticker", "reaches"))
    members = (
        returns.select("ticker", F.col("ticker").alias("root"), F.lit(0).alias("links"))
        .union(edges)
        .union(roots.select("node", "root", F.lit(0)))
        .groupBy("ticker")
        .agg(F.min("root").alias("cluster_name"), F.sum("links").alias("link_count"))
    )
    cluster_sizes = members.groupBy("cluster_name").agg(
        F.count("*").alias("cluster_size")
    )
    members_with_size = members.join(cluster_sizes, "cluster_name")
    return members_with_size.select(
        "ticker", "cluster_name", "cluster_size", "link_count"
    )


def return_vectors(returns: DataFrame, min_days: int) -> DataFrame:
    """Collect each ticker's returns into the parallel arrays ``days`` and ``returns``.

    Tickers with constant returns or fewer than ``min_days`` returns are excluded.
    """
    observation = F.struct(F.unix_date("trade_date").alias("day"), "daily_return")
    return (
        returns.groupBy("ticker")
        .agg(F.sort_array(F.collect_list(observation)).alias("points"))
        .select("ticker", F.col("points.day"), F.col("points.daily_return"))
        .toDF("ticker", "days", "returns")
        .where(
            (F.size("days") >= min_days)
            & (F.array_min("returns") < F.array_max("returns"))
        )
    )


def return_matrix(
    days: pa.ListArray, returns: pa.ListArray, dates: np.ndarray
) -> np.ndarray:
    """Build a matrix of return vectors (rows) by sorted ``dates`` (columns), NaN where missing."""
    matrix = np.full((len(days), len(dates)), np.nan)
    row_indices = np.repeat(np.arange(len(days)), days.value_lengths())
    matrix[row_indices, np.searchsorted(dates, days.flatten())] = returns.flatten()
    return matrix


def _join_reference_returns(returns: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Join each return ``y`` by date to the returns ``x`` of a few other reference ``tickers``."""
    reference_df = returns.where(F.col("ticker").isin(*tickers)).toDF(
        "basket_ticker", "trade_date", "x"
    )
    pairs = returns.toDF("ticker", "trade_date", "y").join(reference_df, "trade_date")
    return pairs.where(F.col("ticker") != F.col("basket_ticker"))


def _moment_aggregates() -> dict[str, Column]:
    """Return the count, covariance and variance aggregates of ``x`` and ``y``.

    Spark updates these around a running mean, so the variance of a constant is exactly 0.
    """
    return {
        "shared_days": F.count("*"),
        "covariance": F.covar_pop("x", "y"),
        "variance_x": F.var_pop("x"),
        "variance_y": F.var_pop("y"),
    }


def _correlation() -> Column:
    return F.try_divide("covariance", F.sqrt("variance_x") * F.sqrt("variance_y"))


class _Tile(NamedTuple):
    """Correlations between two blocks; NaN where a pair cannot be compared."""

    tickers: pa.Array
    """The sorted tickers of both blocks; ``rows`` and ``columns`` index into this array."""
    rows: np.ndarray
    columns: np.ndarray
    correlation: np.ndarray
    shared_days: np.ndarray

    def sides(self) -> Iterator["_Tile"]:
        """Yield this tile and, if its two blocks differ, its transpose."""
        yield self
        if self.rows is not self.columns:
            tickers, rows, columns, correlation, shared_days = self
            yield _Tile(tickers, columns, rows, correlation.T, shared_days.T)


def _map_block_pairs(
    returns: DataFrame,
    summarize: Callable[[_Tile], Iterator[dict]],
    schema: str,
    min_days: int,
    block_size: int,
) -> DataFrame:
    """Apply ``summarize`` to every pair of ticker blocks, including each block with itself."""

    def process_tile(key: tuple[pa.Scalar, ...], vectors: pa.Table) -> pa.Table:
        vectors = vectors.sort_by("ticker")
        days, values = (vectors[name].combine_chunks() for name in ("days", "returns"))
        matrix = return_matrix(days, values, np.unique(days.flatten()))
        block_ids = vectors["block"].to_numpy()
        row_block, column_block = (scalar.as_py() for scalar in key)
        rows = np.flatnonzero(block_ids == row_block)
        columns = (
            rows
            if row_block == column_block
            else np.flatnonzero(block_ids == column_block)
        )
        correlation, shared_days = _pairwise_correlation(
            matrix[rows], matrix[columns], min_days
        )
        correlation[rows[:, None] == columns] = np.nan
        tile = _Tile(
            vectors["ticker"].combine_chunks(), rows, columns, correlation, shared_days
        )
        return pa.concat_tables(pa.table(batch) for batch in summarize(tile))

    vectors = stage(return_vectors(returns, min_days))
    num_blocks = max(math.ceil(vectors.count() / block_size), 1)
    num_tiles = num_blocks * (num_blocks + 1) // 2
    return (
        vectors.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(num_blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {"first": F.least("block", "other"), "second": F.greatest("block", "other")}
        )
        # Tiles are compute-heavy for their size in bytes, so partitions must not be coalesced.
        .repartition(min(num_tiles, 100_000), "first", "second")
        .groupBy("first", "second")
        .applyInArrow(process_tile, schema)
    )


def _pairwise_correlation(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Pearson correlation and overlap count of each left row with each right row.

    Only positions where neither row is NaN are used.
    """
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    shared_days = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    sum_sq_x = x**2 @ has_y
    sum_sq_y = has_x @ y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / shared_days
        sq_dev_y = sum_sq_y - sum_y**2 / shared_days
        correlation = (x @ y - sum_x * sum_y / shared_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
    is_comparable = (shared_days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    correlation[~is_comparable] = np.nan

    # Near-constant returns cause catastrophic cancellation above; recompute those pairs directly.
    is_unstable = (sq_dev_x < 1e-4 * sum_sq_x) | (sq_dev_y < 1e-4 * sum_sq_y)
    for row, column in zip(*np.nonzero(is_comparable & is_unstable)):
        pair = np.stack([left[row], right[column]])
        pair = pair[:, ~np.isnan(pair).any(axis=0)]
        correlation[row, column] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return correlation.clip(-1, 1), shared_days


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest node in its component."""
    src, dst = np.nonzero(adjacency)
    labels = np.arange(len(adjacency))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels
