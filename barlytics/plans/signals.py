"""Queries that detect signal events and measure their outcomes."""

from pyspark.sql import DataFrame, SparkSession

from barlytics.operators import backtests, episodes, screens
from barlytics.plans.inputs import load_clean_series


def pulse_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive bars in which a ticker's EMAs are in bullish alignment."""
    return episodes.pulse_runs(load_clean_series(spark, data_dir))


def squeeze_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each volatility squeeze with its breakout direction and forward return."""
    return episodes.squeeze_episodes(load_clean_series(spark, data_dir))


def ema_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars where the 21-bar EMA crosses the 34, 50 or 200-bar EMA."""
    return episodes.ema_crossovers(load_clean_series(spark, data_dir))


def macd_signal_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars where MACD crosses its 9-bar signal line."""
    return episodes.macd_signal_crosses(load_clean_series(spark, data_dir))


def sar_trend_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long and short legs between parabolic SAR reversals, with their returns."""
    return episodes.sar_trend_legs(load_clean_series(spark, data_dir))


def pattern_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forward returns by candle pattern and timeframe, with all bars as a baseline."""
    return backtests.pattern_forward_returns(load_clean_series(spark, data_dir))


def engulfing_barrier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each engulfing signal by the barrier it hits first: a 2-ATR target or a 1-ATR stop."""
    return backtests.engulfing_barrier_outcomes(load_clean_series(spark, data_dir))


def pulse_strategy_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's return and drawdown when held only during bullish EMA alignment."""
    return backtests.pulse_strategy_performance(load_clean_series(spark, data_dir))


def ema_pair_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all fifteen pairs of the six EMAs as trend-following rules on every ticker."""
    return backtests.ema_pair_sweep(load_clean_series(spark, data_dir))


def frequent_signal_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of signals and count how often the next bar closed higher."""
    bars_df = load_clean_series(spark, data_dir, "high", "low", "close", "volume")
    return screens.frequent_signal_sets(bars_df)
