"""Queries for the market basket and the daily context of each bar."""

from pyspark.sql import DataFrame, SparkSession

from barlytics.jobs.batch import export_wide_basket
from barlytics.operators import basket
from barlytics.plans.inputs import (
    load_basket_bars,
    load_clean_bars,
    load_clean_series,
    resolve_output_path,
)
from barlytics.sources.tables import write_table


def market_basket(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the basket table with each bar's comparison to the daily open and the daily trend."""
    basket_df = basket.market_basket(load_basket_bars(spark, data_dir))
    return write_table(
        basket_df, resolve_output_path(spark, output_dir, "market_basket")
    )


def basket_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the nine basket tickers as a wide CSV, keeping only timestamps common to all."""
    output_path = resolve_output_path(spark, output_dir, "basket_wide")
    return export_wide_basket(spark, load_basket_bars(spark, data_dir), output_path)


def daily_open_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket flags, daily open and first-bar-of-day flag for all tickers."""
    return basket.with_daily_context(load_clean_bars(spark, data_dir)).select(
        "ticker", "ts", "is_first_bar", "daily_open", *basket.BASKET_FLAGS
    )


def asof_daily_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily rows into the intraday timeline and forward-fill the values."""
    return basket.daily_timeline(load_clean_bars(spark, data_dir))


def features_with_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticker's trend with the basket state at the same timestamp."""
    basket_df = basket.market_basket(load_basket_bars(spark, data_dir))
    return basket.with_basket_state(load_clean_series(spark, data_dir), basket_df)


def market_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the daily checklist: stacked EMAs, close at or above them, long bonds up, gold up."""
    return basket.market_checklist(load_basket_bars(spark, data_dir))
