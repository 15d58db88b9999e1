"""Test that approximate summaries stay within their documented error bounds."""

import numpy as np
import pytest

from barlytics.plans import bars
from barlytics.plans import inputs_sql as sql
from tests.support import run_sql


def test_quantiles_are_observed_returns_within_rank_error_bound(spark, any_dir):
    prices = run_sql(
        any_dir, sql.build_query(sql.POSITIVE_CLOSE_BARS_CTE, "FROM priced ORDER BY ts")
    ).to_pandas()
    returns = {
        ticker: np.sort(closes.to_numpy()[1:] / closes.to_numpy()[:-1] - 1)
        for ticker, closes in prices.groupby("ticker")["close"]
        if len(closes) > 1
    }
    rows = bars.return_quantiles(spark, any_dir).collect()
    assert len(rows) == 7 * len(returns)
    for ticker, percentile, count, value in rows:
        assert count == len(returns[ticker])
        ranks = np.flatnonzero(returns[ticker] == value) + 1
        assert abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1


def test_coverage_estimates_are_close_to_exact_counts(spark, any_dir):
    exact_counts_sql = """
        SELECT period, count(*) AS n, count(DISTINCT ticker) AS tickers,
            count(DISTINCT (ticker, ts::DATE)) AS days, count(DISTINCT (ticker, ts)) AS times
        FROM bars, unnest([strftime(ts, '%Y-%m'), strftime(ts, '%Y'), 'all']) AS periods(period)
        WHERE ts IS NOT NULL GROUP BY period ORDER BY period"""
    expected = [
        tuple(row.values()) for row in run_sql(any_dir, exact_counts_sql).to_pylist()
    ]
    estimated = sorted(bars.coverage_counts(spark, any_dir).collect())
    for estimated_row, expected_row in zip(estimated, expected, strict=True):
        assert estimated_row[:2] == expected_row[:2]
        assert estimated_row[2:] == pytest.approx(expected_row[2:], rel=0.05, abs=2)
