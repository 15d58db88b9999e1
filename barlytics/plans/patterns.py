"""Queries that flag candlestick patterns."""

from pyspark.sql import DataFrame, SparkSession

from barlytics.functions import candles
from barlytics.functions.candles import Pattern, pattern
from barlytics.functions.values import all_of
from barlytics.operators import patterns
from barlytics.operators.cleaning import valid_bars
from barlytics.plans.inputs import load_clean_series, load_raw_bars
from barlytics.scratch import stage
from barlytics.settings import PRICES
from barlytics.sources.tables import read_table

# The open, high, low and close column names in user-supplied candle tables.
EXPORT_PRICES = ("first_px", "max_px", "min_px", "last_px")


@pattern(bars=2)
def inside_bar(before, bar):
    """Match a bar whose range lies strictly within the previous bar's range."""
    return (bar.high < before.high) & (bar.low > before.low)


@pattern(bars=3)
def three_white_soldiers(first, second, third):
    """Match three consecutive bullish candles with successively higher closes."""
    has_higher_closes = (second.close > first.close) & (third.close > second.close)
    return first.rises & second.rises & third.rises & has_higher_closes


@pattern(bars=7)
def narrow_range_7(*latest):
    """Match a bar whose range is narrower than that of each of the previous six bars."""
    *previous_bars, bar = latest
    return all_of(bar.range < previous.range for previous in previous_bars)


def price_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the feature table's patterns: hammer, inverted hammer, bearish and bullish engulfing."""
    return _detect_patterns(spark, data_dir, *candles.PRICE_ACTION_FLAGS)


def all_candle_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag all twenty built-in patterns for every bar in a single pass."""
    return _detect_patterns(spark, data_dir, *candles.ALL_PATTERNS)


def doji_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag doji, gravestone doji and dragonfly doji. These single-bar patterns need no sort."""
    bars_df = valid_bars(load_raw_bars(spark, data_dir)).select("ticker", "ts", *PRICES)
    doji_variants = [candles.doji, candles.gravestone_doji, candles.dragonfly_doji]
    return patterns.find_patterns(bars_df, doji_variants).drop(*PRICES)


def hanging_man_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hanging man and bullish hanging man patterns."""
    return _detect_patterns(
        spark, data_dir, candles.hanging_man, candles.bullish_hanging_man
    )


def harami_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bearish and bullish harami patterns."""
    return _detect_patterns(
        spark, data_dir, candles.bearish_harami, candles.bullish_harami
    )


def dark_cloud_and_piercing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dark cloud cover and its bullish counterpart, the piercing pattern."""
    return _detect_patterns(
        spark, data_dir, candles.dark_cloud_cover, candles.piercing_pattern
    )


def star_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag star, doji star and shooting star patterns."""
    return _detect_patterns(
        spark, data_dir, candles.star, candles.doji_star, candles.shooting_star
    )


def rain_drop_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rain drop and rain drop doji, the gap-down counterparts of the star patterns."""
    return _detect_patterns(spark, data_dir, candles.rain_drop, candles.rain_drop_doji)


def morning_star_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the three-bar reversal patterns morning star and morning star doji."""
    return _detect_patterns(
        spark, data_dir, candles.morning_star, candles.morning_star_doji
    )


def custom_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag three example user-defined patterns that are not in the built-in catalogue."""
    return _detect_patterns(
        spark, data_dir, inside_bar, three_white_soldiers, narrow_range_7
    )


def patterns_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price action in user-supplied, newest-first candle tables; reject unparseable tables."""
    exports_df = read_table(spark, data_dir, "candle_exports")
    parsed_df = patterns.parse_candle_tables(
        exports_df, EXPORT_PRICES, "export_id", "row_no"
    )
    return patterns.find_patterns(
        stage(parsed_df),
        candles.PRICE_ACTION_FLAGS,
        keys=["export_id"],
        order="row_no",
        newest_first=True,
    )


def candle_export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each user-supplied candle table has numeric prices and enough rows."""
    exports_df = read_table(spark, data_dir, "candle_exports")
    return patterns.validate_candle_tables(
        exports_df, EXPORT_PRICES, "export_id", "row_no"
    )


def _detect_patterns(spark: SparkSession, data_dir: str, *family: Pattern) -> DataFrame:
    return patterns.with_patterns(
        load_clean_series(spark, data_dir, *PRICES), *family
    ).drop(*PRICES)
