"""Find the price windows of other tickers that are most similar to each ticker's latest chart.

This is an approximate nearest neighbour search. Charts are partitioned into Voronoi cells around a
sample of pivot charts, and each probe (query chart) searches its own cell first. A better match can
only be in a cell whose boundary is closer than the worst match so far, and is almost always near
that boundary, so only cells within a fraction of that distance are searched. The target cell size
is fixed, so the fraction of charts scanned decreases as the data grows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.operators import daily
from barlytics.scratch import stage

CHARTS_PER_CELL = 2000
MAX_PIVOTS = 2**16
# Fraction of the worst match's distance. At 1 the search is exact but scans many times more charts.
DEFAULT_SEARCH_RADIUS = 0.35
# Number of pairwise distances held in memory at once.
BLOCK_SIZE = 2**22

_MATCH_SCHEMA = "ticker string, match_ticker string, match_end date, distance double"


def daily_charts(bars: DataFrame, days: int) -> DataFrame:
    """Return every non-constant rolling window of ``days`` daily closes, z-score normalized."""
    window = daily.ticker_date_window().rowsBetween(1 - days, 0)
    chart = F.transform(
        "closes", lambda close: (close - F.col("mean")) / F.col("deviation")
    )
    return (
        daily.positive_close_daily_bars(bars)
        .withColumns(
            {
                "closes": F.collect_list("close").over(window),
                "mean": F.avg("close").over(window),
                "deviation": F.stddev_pop("close").over(window),
            }
        )
        .where((F.size("closes") == days) & (F.col("deviation") > 0))
        .select("ticker", "trade_date", chart.alias("chart"))
    )


def find_similar_charts(
    bars: DataFrame,
    days: int = 20,
    count: int = 10,
    cell_size: int = CHARTS_PER_CELL,
    reach: float = DEFAULT_SEARCH_RADIUS,
) -> DataFrame:
    """Rank the ``count`` nearest charts from other tickers for each ticker's latest chart."""
    charts = stage(daily_charts(bars, days))
    probes = charts.groupBy("ticker").agg(
        F.max_by("chart", "trade_date").alias("chart")
    )
    pivot_count = min(math.ceil(charts.count() / cell_size), MAX_PIVOTS)
    sample = charts.orderBy(F.xxhash64("ticker", "trade_date")).take(pivot_count)
    pivots = np.unique(np.reshape([row.chart for row in sample], (-1, days)), axis=0)

    indexed_charts = stage(_assign_cells(charts, pivots, beyond_home=False))
    matches = _select_top_matches(
        _search_cells(
            indexed_charts, _assign_cells(probes, pivots, False), count, cell_size
        ),
        count,
    )
    if len(pivots) > 1:
        own_cell_matches = stage(matches)
        kth_distances = own_cell_matches.where(F.col("match_rank") == count).select(
            "ticker", "distance"
        )
        radius_probes = probes.join(kth_distances, "ticker", "left").fillna(
            {"distance": math.inf}
        )
        radius_probes = radius_probes.withColumn("distance", F.col("distance") * reach)
        other_cell_matches = _search_cells(
            indexed_charts, _assign_cells(radius_probes, pivots, True), count, cell_size
        )
        matches = _select_top_matches(
            own_cell_matches.drop("match_rank").union(other_cell_matches), count
        )
    return matches


def assign_nearest_pivots(charts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the index of each chart's nearest pivot.

    All charts have the same norm, so the nearest pivot has the largest dot product.
    """
    return (charts @ pivots.T).argmax(axis=1)


def cell_boundary_distances(charts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return each chart's distance to the boundary between its own cell and every cell."""
    similarities = charts @ pivots.T
    nearest_pivots = pivots[similarities.argmax(axis=1)]
    pivot_distances = np.sqrt(
        np.maximum(2 * (pivots.shape[1] - nearest_pivots @ pivots.T), 0)
    )
    return (similarities.max(axis=1, keepdims=True) - similarities) / (
        pivot_distances + 1e-6
    )


def _assign_cells(df: DataFrame, pivots: np.ndarray, beyond_home: bool) -> DataFrame:
    """Add a ``cell`` column with the index of each chart's nearest pivot.

    With ``beyond_home``, instead emit one row per other cell within the chart's ``distance``.
    """

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, len(pivots)):
                charts = _to_matrix(chunk["chart"])
                row_indices = np.arange(chunk.num_rows)
                cell_ids = assign_nearest_pivots(charts, pivots)
                if beyond_home:
                    radii = chunk["distance"].to_numpy()[:, None]
                    within_radius = cell_boundary_distances(charts, pivots) <= radii
                    within_radius[row_indices, cell_ids] = False
                    row_indices, cell_ids = np.nonzero(within_radius)
                yield chunk.take(row_indices).append_column("cell", pa.array(cell_ids))

    return df.mapInArrow(
        assign_batches, df.withColumn("cell", F.lit(None).cast("long")).schema
    )


def _search_cells(
    charts: DataFrame, probes: DataFrame, count: int, cell_size: int
) -> DataFrame:
    """Find each probe's nearest charts within every cell it is assigned to.

    To limit skew, oversized cells are sharded by both chart and probe, and each pair of shards is
    searched as one tile.
    """

    def search_tile(candidates: pa.Table, tile_probes: pa.Table) -> pa.Table:
        index_pairs = [np.empty((2, 0), dtype=int)]
        if candidates.num_rows and tile_probes.num_rows:
            index_pairs.extend(_nearest_pairs(candidates, tile_probes, count))
        probe_indices, match_indices = np.hstack(index_pairs)
        probe = tile_probes.take(probe_indices)
        match = candidates.take(match_indices)
        distance = np.linalg.norm(
            _to_matrix(probe["chart"]) - _to_matrix(match["chart"]), axis=1
        )
        columns = [probe["ticker"], match["ticker"], match["trade_date"], distance]
        return pa.table(columns, ["ticker", "match_ticker", "match_end", "distance"])

    def count_shards(df: DataFrame, shard_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / (4 * cell_size)).alias(shard_col)
        )

    def assign_shard(shard_col: str) -> Column:
        return F.pmod(F.xxhash64("ticker", "chart"), F.col(shard_col))

    def explode_shards(shard_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(shard_col) - 1))

    probes = stage(probes)
    shard_counts = count_shards(charts, "chart_shard").join(
        count_shards(probes, "probe_shard"), "cell"
    )
    tile_keys = ["cell", "chart_shard", "probe_shard"]
    sharded_charts = charts.join(shard_counts, "cell").withColumn(
        "chart_shard", assign_shard("chart_shard")
    )
    sharded_probes = probes.join(shard_counts, "cell").withColumn(
        "probe_shard", assign_shard("probe_shard")
    )
    return (
        sharded_charts.withColumn("probe_shard", explode_shards("probe_shard"))
        .groupBy(*tile_keys)
        .cogroup(
            sharded_probes.withColumn(
                "chart_shard", explode_shards("chart_shard")
            ).groupBy(*tile_keys)
        )
        .applyInArrow(search_tile, _MATCH_SCHEMA)
    )


def _nearest_pairs(
    candidates: pa.Table, probes: pa.Table, count: int
) -> Iterator[np.ndarray]:
    """Yield 2 x N index arrays pairing probes with their nearest candidates from other tickers."""
    tickers = pa.chunked_array([*candidates["ticker"].chunks, *probes["ticker"].chunks])
    ticker_ids = tickers.combine_chunks().dictionary_encode().indices.to_numpy()
    candidate_ticker_ids, probe_ticker_ids = np.split(ticker_ids, [candidates.num_rows])
    candidate_charts = _to_matrix(candidates["chart"])
    probe_charts = _to_matrix(probes["chart"])
    count = min(count, len(candidate_charts))
    step = BLOCK_SIZE // len(candidate_charts) + 1
    for start in range(0, len(probe_charts), step):
        similarities = probe_charts[start : start + step] @ candidate_charts.T
        similarities[
            probe_ticker_ids[start : start + step, None] == candidate_ticker_ids
        ] = -np.inf
        top_k = np.argpartition(similarities, -count, axis=1)[:, -count:]
        rows, cols = np.nonzero(
            np.isfinite(np.take_along_axis(similarities, top_k, axis=1))
        )
        yield np.stack([start + rows, top_k[rows, cols]])


def _select_top_matches(matches: DataFrame, count: int) -> DataFrame:
    by_distance = Window.partitionBy("ticker").orderBy(
        "distance", "match_ticker", "match_end"
    )
    return (
        matches.withColumn("match_rank", F.row_number().over(by_distance))
        .where(F.col("match_rank") <= count)
        .select("ticker", "match_rank", "match_ticker", "match_end", "distance")
    )


def _to_matrix(charts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = np.asarray(pa.chunked_array(charts).combine_chunks().flatten())
    return values.reshape(len(charts), len(values) // max(len(charts), 1))


def _split_batch(
    batch: pa.RecordBatch, distances_per_row: int
) -> Iterator[pa.RecordBatch]:
    step = BLOCK_SIZE // 16 // distances_per_row + 1
    return (batch.slice(start, step) for start in range(0, batch.num_rows, step))
