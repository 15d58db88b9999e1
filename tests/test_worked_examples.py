"""Test small examples against hand-computed results."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barlytics.functions import candles
from barlytics.functions.candles import Candle
from barlytics.operators.backtests import ema_pair_sweep, pulse_strategy_performance
from barlytics.operators.correlation import rolling_beta
from barlytics.operators.market import market_breadth
from barlytics.operators.screens import evaluate_rules
from tests.support import create_bars_df, create_df

# Candles are (open, high, low, close) tuples.
WHITE, BLACK = (10, 21, 9, 20), (20, 21, 9, 10)
RISING_CANDLES = [(8, 9, 8, 9), (9, 10, 9, 10)]

# Pattern name -> (preceding candles, matching final candle, near-miss final candle).
PATTERN_EXAMPLES = {
    "doji": ([], (15, 20, 10, 15.9), (15, 20, 10, 16.1)),
    "gravestone_doji": ([], (10.9, 20, 10, 11), (11.1, 20, 10, 11.2)),
    "dragonfly_doji": ([], (19, 20, 10, 19.1), (18.8, 20, 10, 18.9)),
    "hanging_man": (RISING_CANDLES, (12, 12, 9, 11), (12, 12, 9.1, 11)),
    "bullish_hanging_man": (RISING_CANDLES, (11, 12, 9, 12), (12, 12, 9, 11)),
    "bearish_harami": ([WHITE], (19.9, 20, 11, 12), (20, 20, 11, 12)),
    "bullish_harami": ([BLACK], (10.1, 19, 10, 18), (10, 19, 10, 18)),
    "dark_cloud_cover": ([WHITE], (21, 22, 14, 14.9), (21, 22, 14, 15)),
    "piercing_pattern": ([BLACK], (9, 16, 8, 15.1), (9, 16, 8, 15)),
    "star": ([WHITE], (20.1, 28, 18, 22), (20, 28, 18, 22)),
    "doji_star": ([WHITE], (21, 28, 18, 21.9), (21, 28, 18, 22.1)),
    "shooting_star": ([WHITE], (21, 24, 21, 22), (21, 23.9, 21, 22)),
    "rain_drop": ([BLACK], (9.9, 12, 2, 8), (10, 12, 2, 8)),
    "rain_drop_doji": ([BLACK], (9, 12, 2, 8.1), (9, 12, 2, 7.9)),
    "morning_star": ([BLACK, (9, 12, 2, 7)], (9, 16, 8, 15.1), (9, 16, 8, 15)),
    "morning_star_doji": ([BLACK, (9, 12, 2, 9)], (9, 16, 8, 15.1), (9, 16, 8, 15)),
}


def test_each_pattern_detects_match_and_rejects_near_miss(spark):
    def detect_pattern(name, prices):
        bars = (Candle(*(F.lit(float(price)) for price in candle)) for candle in prices)
        return getattr(candles, name)(*bars)

    result_columns = (
        F.array(
            detect_pattern(name, [*preceding, matching]),
            detect_pattern(name, [*preceding, near_miss]),
        ).alias(name)
        for name, (preceding, matching, near_miss) in PATTERN_EXAMPLES.items()
    )
    row = spark.range(1).select(*result_columns).first()
    assert row.asDict() == dict.fromkeys(PATTERN_EXAMPLES, [True, False])


def test_evaluates_twenty_thousand_rules(spark):
    operands = [("high", "low"), ("low", "high"), ("close", "open"), ("close", "ema_8")]
    rules = [(rule_id, *operands[rule_id % 4]) for rule_id in range(20_000)]
    rules = create_df(
        spark, rules, "rule_id bigint, left_column string, right_column string"
    )
    bars_df = create_bars_df(
        spark, [("X", datetime(2021, 9, 1), 1.0, 3.0, 1.0, 2.0, 1)]
    )
    (row,) = evaluate_rules(bars_df, rules).collect()
    assert (row.rules_met, row.met_count) == (
        ",".join(map(str, range(0, 20_000, 2))),
        10_000,
    )


def create_daily_bars_df(spark, **closes_by_ticker: list[float | None]):
    """Create one bar per ticker and day with equal OHLC prices, skipping null closes."""
    bars = [
        (ticker, datetime(2021, 9, 1, 10) + timedelta(days=day), *[float(close)] * 4, 1)
        for ticker, closes in closes_by_ticker.items()
        for day, close in enumerate(closes)
        if close is not None
    ]
    return create_bars_df(spark, bars)


def test_pulse_strategy_holds_position_from_bar_after_signal(spark):
    # The EMAs align bullishly at the 34th close. The strategy holds through the drop to 17
    # and misses the rebound to 20.
    closes = [*range(1, 35), 68, *[17] * 9, 20]
    (row,) = pulse_strategy_performance(create_daily_bars_df(spark, X=closes)).collect()
    assert (row.entries, row.hold_return) == (1, 19)
    assert (row.strategy_return, row.max_drawdown) == pytest.approx((-0.5, 0.75))


def test_ema_pair_holds_position_while_fast_ema_is_above_slow_ema(spark):
    # The two-bar EMA is 15, 25, 15, 25; the close is above it at 20, at 30, and at 30 again.
    (row,) = ema_pair_sweep(
        create_daily_bars_df(spark, X=[10, 20, 30, 10, 30, 45]), (1, 2)
    ).collect()
    assert (row.bars_held, row.entries) == (3, 2)
    assert row.log_return == pytest.approx(math.log(10 / 20 * 45 / 30))


def test_breadth_compares_with_previous_close_per_ticker(spark):
    bars_df = create_daily_bars_df(spark, A=[1, 2, 3], B=[5, None, 4], C=[7, 7, 6])
    columns = (
        "ticker_count",
        "advancing",
        "declining",
        "above_ema_2",
        "advance_decline_line",
    )
    rows = (
        market_breadth(bars_df, periods=[2])
        .orderBy("trade_date")
        .select(*columns)
        .collect()
    )
    assert rows == [(3, 0, 0, 0, 0), (2, 1, 0, 2, 1), (3, 1, 2, 1, 0)]


def test_rolling_beta_recovers_known_beta_and_alpha(spark):
    bars_df = create_daily_bars_df(
        spark, SPY=[100, 110, 88, 88], X=[100, 130, 91, 100.1]
    )
    (row,) = rolling_beta(bars_df, days=3).where("ticker = 'X'").collect()
    assert (row.beta, row.alpha, row.correlation) == pytest.approx((2, 0.1, 1))
