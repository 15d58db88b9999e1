"""Queries that clean, resample and audit bars."""

from pyspark.sql import DataFrame, SparkSession

from barlytics.operators import cleaning, quality, resample, sessions, summaries
from barlytics.plans.inputs import (
    load_clean_bars,
    load_partitioned_series,
    load_clean_series,
    load_raw_bars,
    resolve_output_path,
)
from barlytics.sources.bar_files import parse_lines, rejected_lines
from barlytics.sources.tables import read_table, write_table


def valid_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the indicators' input table: complete, finite bars, deduplicated by ticker and time."""
    valid_df = cleaning.valid_bars(load_raw_bars(spark, data_dir))
    return write_table(valid_df, resolve_output_path(spark, output_dir, "valid_bars"))


def bar_file_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw lines rejected during ingestion, with their file, line number and reason."""
    rejected_df = rejected_lines(parse_lines(read_table(spark, data_dir, "bar_lines")))
    quarantine_df = rejected_df.select(
        "file_name", "line_no", "ticker", "reason", "line_text"
    )
    return write_table(
        quarantine_df, resolve_output_path(spark, output_dir, "quarantine")
    )


def derive_timeframes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the 5-minute bars and five longer timeframes into one table, tagged by timeframe."""
    series_by_day = load_partitioned_series(spark, data_dir, cleaning.DAY)
    return resample.stack_timeframes(series_by_day).rows.drop(cleaning.DAY)


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate to one bar per ticker and calendar date, including extended hours."""
    return resample.daily_bars(load_clean_bars(spark, data_dir))


def weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bars by calendar week and month."""
    return resample.weekly_monthly_bars(load_clean_bars(spark, data_dir))


def resample_raw_bars(
    spark: SparkSession, data_dir: str, minutes: int = 15
) -> DataFrame:
    """Resample the raw bars, including any usable prices from incomplete bars."""
    return resample.resample_raw(load_raw_bars(spark, data_dir), minutes)


def trades_to_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 5-minute bars built from raw trades."""
    bars = resample.trades_to_bars(read_table(spark, data_dir, "trades"))
    return write_table(bars, resolve_output_path(spark, output_dir, "trade_bars"))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate, conflicting, out-of-order and implausible rows per ticker."""
    return quality.quality_report(load_raw_bars(spark, data_dir))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's regular-hours bars, which lookback windows silently span."""
    return quality.trading_gaps(
        load_raw_bars(spark, data_dir).where(cleaning.is_valid_bar())
    )


def bar_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each ticker to a complete regular-session grid, forward-filling empty slots."""
    return load_clean_series(spark, data_dir).per_series(quality.fill_session_grid)


def bad_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that are outliers relative to nearby bars and would distort the indicators."""
    return quality.bad_prints(load_clean_series(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pre-market, regular and after-hours trading and the opening gap per ticker-day."""
    return load_clean_series(spark, data_dir).per_series(sessions.session_summary)


def relative_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots with at least five times the ticker's average volume for that time of day."""
    series_by_slot = load_partitioned_series(spark, data_dir, cleaning.SLOT_TIME)
    return series_by_slot.per_series(sessions.relative_volume_spikes)


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of each ticker's bar-to-bar returns, for stops and tail risk."""
    return summaries.return_quantiles(load_clean_series(spark, data_dir))


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct tickers, ticker-days and bars in the raw data for each period."""
    return summaries.coverage_counts(load_raw_bars(spark, data_dir))


def busiest_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the price levels that account for at least 1% of a ticker's share volume."""
    return summaries.busiest_price_levels(read_table(spark, data_dir, "trades"))
