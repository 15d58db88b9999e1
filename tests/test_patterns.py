"""Tests for candlestick pattern detection and its handling of user-supplied DataFrames."""

import pytest

from barlytics.functions import candles
from barlytics.functions.candles import Pattern, pattern
from barlytics.operators.patterns import find_patterns
from barlytics.plans.patterns_sql import ALL_CANDLE_PATTERNS
from tests.support import create_df, run_sql

SCHEMA = "position bigint, open double, high double, low double, close double"


def flags(spark, prices, *patterns, **options):
    df = create_df(
        spark, [(position, *row) for position, row in enumerate(prices)], SCHEMA
    )
    result_df = find_patterns(df, patterns, order="position", **options)
    assert result_df.columns == [*df.columns, *(p.name for p in patterns)]
    return [tuple(row[5:]) for row in sorted(result_df.collect())]


def test_hammers(spark):
    cases = {
        (18, 20, 10, 19): (True, False),
        (12, 20, 10, 11): (False, True),
        (16.5, 20, 10, 20): (True, False),
        (20, 20, 10, 16.5): (False, False),
        (16, 20, 10, 19): (False, False),
        (10, 10, 10, 10): (False, False),
        (1, 0, 0.001, 2): (False, False),
        (float("nan"), 20, 10, 19): (False, False),
    }
    assert flags(spark, cases, candles.hammer, candles.inverted_hammer) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "before, bar, expected",
    [
        ((11, 10), (9, 12), (True, False)),
        ((11, 10), (10, 12), (True, False)),
        ((11, 10), (10, 11), (False, False)),
        ((10, 11), (12, 9), (False, True)),
        ((None, 10), (9, 12), (False, False)),
    ],
)
def test_engulfing(spark, before, bar, expected):
    prices = [(open_price, 20, 1, close) for open_price, close in (before, bar)]
    actual = flags(spark, prices, candles.bullish_engulfing, candles.bearish_engulfing)
    assert actual == [(None, None), expected]


def test_newest_first_input_returns_same_flags_in_reverse(spark):
    prices = [(11, 20, 1, 10), (9, 20, 1, 12), (13, 20, 1, 8)]
    reversed_flags = flags(
        spark, prices[::-1], *candles.PRICE_ACTION, newest_first=True
    )
    assert reversed_flags[::-1] == flags(spark, prices, *candles.PRICE_ACTION)


def test_custom_pattern_is_null_during_warm_up_even_if_condition_is_false(spark):
    @pattern(bars=3)
    def rebound(first, _, bar):
        return bar.rises & (bar.close > first.close)

    prices = [(2, 3, 1, 1), (2, 3, 1, 1), (1, 3, 1, 2), (2, 3, 1, 1)]
    actual = flags(spark, prices, rebound, rebound.named("my flag"))
    assert actual == [(None, None), (None, None), (True, True), (False, False)]


def test_price_columns_support_custom_names_and_string_values(spark):
    ohlc_cols = ["Px. Open", "hi", "lo", "last"]
    df = spark.createDataFrame([(" 18 ", "2e1", "+10", "19", 0)], [*ohlc_cols, "n"])
    result_df = find_patterns(df, [candles.hammer], ohlc=ohlc_cols, order="n")
    assert result_df.collect() == [(" 18 ", "2e1", "+10", "19", 0, True)]


@pytest.mark.parametrize(
    "ohlc", [["open", "high", "low"], ["open", "high", "low", "Last"], "ohlc"]
)
def test_ohlc_requires_exactly_four_existing_columns(spark, ohlc):
    with pytest.raises(ValueError, match="columns"):
        flags(spark, [], candles.hammer, ohlc=ohlc)


def test_pattern_requires_at_least_one_bar():
    with pytest.raises(ValueError, match="at least one bar"):
        Pattern("nothing", 0, lambda: None)


def test_sample_data_covers_every_pattern(data_dir):
    result = run_sql(data_dir, ALL_CANDLE_PATTERNS)
    for candle_pattern in candles.ALL_PATTERNS:
        assert {True, False} <= set(
            result[candle_pattern.name].to_pylist()
        ), candle_pattern.name
