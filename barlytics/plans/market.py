"""Queries that compare tickers across the whole market."""

from pyspark.sql import DataFrame, SparkSession

from barlytics.operators import correlation, market
from barlytics.operators.cleaning import DAY
from barlytics.plans.inputs import (
    load_clean_bars,
    load_partitioned_series,
    load_daily_closes,
)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily advances, declines and tickers in an uptrend."""
    return market.market_breadth(load_daily_closes(spark, data_dir))


def intraday_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of tickers at or above their daily open for each five-minute interval."""
    return market.intraday_breadth(load_partitioned_series(spark, data_dir, DAY))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    return market.top_movers(load_clean_bars(spark, data_dir))


def relative_strength_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers daily by 20-day return and compare each with the market return."""
    return market.relative_strength_rank(load_daily_closes(spark, data_dir))


def returns_by_market_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ticker's returns by the prior count of basket tickers in an uptrend."""
    return market.returns_by_market_regime(load_daily_closes(spark, data_dir))


def basket_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each ticker and each basket ticker."""
    return correlation.basket_correlations(load_daily_closes(spark, data_dir))


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's rolling 60-day beta against the market."""
    return correlation.rolling_beta(load_daily_closes(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most correlated peers for each ticker."""
    return correlation.correlated_peers(load_daily_closes(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into connected components of strongly correlated pairs."""
    return correlation.correlation_clusters(load_daily_closes(spark, data_dir))
