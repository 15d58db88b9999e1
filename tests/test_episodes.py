"""Tests for episodes, barrier outcomes and trading gaps on small, hand-checked synthetic series."""

from datetime import datetime, timedelta

from barlytics.functions.signals import Squeeze
from barlytics.operators import episodes
from barlytics.operators.backtests import engulfing_barrier_outcomes
from barlytics.operators.quality import trading_gaps
from tests.support import create_bars_df


def at(bar_index: int) -> datetime:
    return datetime(2021, 9, 1, 9, 30) + bar_index * timedelta(minutes=5)


def candles_to_bars(candles: list[tuple], ticker: str = "A") -> list[tuple]:
    return [(ticker, at(index), *candle, 100) for index, candle in enumerate(candles)]


def make_doji_candles(*closes: float) -> list[tuple]:
    """Build candles with open equal to close, and high and low one point either side."""
    return [(close, close + 1, close - 1, close) for close in closes]


def values(df, columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns.split()).collect()))


def test_pulse_run_starts_after_slowest_ema_warm_up_and_ends_on_crash(spark):
    rising = make_doji_candles(*range(101, 141))
    bars_df = create_bars_df(
        spark,
        candles_to_bars(rising, "LASTS")
        + candles_to_bars(rising + make_doji_candles(2), "CRASHES"),
    )
    runs_df = episodes.pulse_runs(bars_df)
    assert values(
        runs_df, "ticker start_ts end_ts bar_count run_low run_high is_open"
    ) == [
        ("CRASHES", at(33), at(39), 7, 133, 141, False),
        ("LASTS", at(33), at(39), 7, 133, 141, True),
    ]


def test_squeeze_fires_on_first_large_move(spark):
    # The Bollinger band offset equals the last move; the Keltner offset is half the true range.
    squeeze = Squeeze(
        sma_period=2, deviation_period=2, atr_period=1, keltner_widths={"half": 0.5}
    )
    bars_df = create_bars_df(
        spark, candles_to_bars(make_doji_candles(10, 10, 10, 20, 25, 25, 16, 12, 12))
    )
    episodes_df = episodes.squeeze_episodes(bars_df, squeeze, horizon=1)
    assert values(
        episodes_df, "start_ts end_ts bar_count fired_ts direction return_1"
    ) == [
        (at(1), at(2), 2, at(3), "up", 0.25),
        (at(5), at(5), 1, at(6), "down", -0.25),
        (at(8), at(8), 1, None, None, None),
    ]


def test_equal_emas_count_as_upward_crossover(spark):
    # From the third bar on, the slow EMA is 11, 9, 9, 7 and 6.5.
    bars_df = create_bars_df(
        spark, candles_to_bars(make_doji_candles(10, 11, 12, 7, 9, 5, 6))
    )
    crossovers_df = episodes.ema_crossovers(bars_df, fast_period=1, slow_periods=[3])
    assert values(crossovers_df, "ts direction ema_slow bars_since_cross") == [
        (at(3), "down", 9, None),
        (at(4), "up", 9, 1),
        (at(5), "down", 7, 1),
    ]


def test_sar_leg_spans_consecutive_reversals(spark):
    # The third bar's low (7) breaks the stop at 9; the fifth's high (17) breaks the stop near 12.
    legs_df = episodes.sar_trend_legs(
        create_bars_df(spark, candles_to_bars(make_doji_candles(10, 11, 8, 7, 16, 20)))
    )
    assert values(
        legs_df, "start_ts end_ts direction bars_held leg_return is_open"
    ) == [
        (at(2), at(4), "short", 2, -1.0, False),
        (at(4), at(5), "long", 1, 0.25, True),
    ]


def test_first_barrier_hit_sets_outcome_and_ties_resolve_to_stop(spark):
    # Every range is 2, so the engulfing close of 100.5 has its target at 104.5 and stop at 98.5.
    setup = [
        *make_doji_candles(*[100] * 12),
        (100.25, 101, 99, 99.75),
        (99.5, 101, 99, 100.5),
    ]
    scenarios = {
        "BOTH": [(100, 105, 98, 100)],
        "LATE": make_doji_candles(100, 100, 100, 110),
        "SOON": make_doji_candles(100),
        "STOP": make_doji_candles(99.5, 110),
        "TARGET": make_doji_candles(100, 103.5, 90),
    }
    rows = [
        row
        for ticker, candles in scenarios.items()
        for row in candles_to_bars(setup + candles, ticker)
    ]
    target_candles = setup + scenarios["TARGET"]
    mirrored = [
        tuple(200 - candle[index] for index in (0, 2, 1, 3))
        for candle in target_candles
    ]
    bars_df = create_bars_df(spark, rows + candles_to_bars(mirrored, "MIRRORED"))
    outcomes_df = engulfing_barrier_outcomes(bars_df, max_bars=3)
    assert values(
        outcomes_df, "ticker side target_price stop_price outcome exit_ts bars_held"
    ) == [
        ("BOTH", "long", 104.5, 98.5, "stop", at(14), 1),
        ("LATE", "long", 104.5, 98.5, "timeout", at(16), 3),
        ("MIRRORED", "short", 95.5, 101.5, "target", at(15), 2),
        ("SOON", "long", 104.5, 98.5, "open", None, None),
        ("STOP", "long", 104.5, 98.5, "stop", at(14), 1),
        ("TARGET", "long", 104.5, 98.5, "target", at(15), 2),
    ]


def test_gaps_count_only_regular_hours_slots_where_other_tickers_traded(spark):
    # Slots 75 to 77 end a session, 100 is after hours, 288 opens the next, and 289 is empty.
    slots = {
        "MARKET": (75, 76, 77, 100, 288, 290),
        "HALTED": (75, 100, 290),
        "LISTED": (290,),
    }
    rows = [
        (ticker, at(slot), 1, 1, 1, 1, 100)
        for ticker in slots
        for slot in slots[ticker]
    ]
    gaps_df = trading_gaps(create_bars_df(spark, rows))
    assert values(gaps_df, "ticker gap_start gap_end missed_slots dates_touched") == [
        ("HALTED", at(76), at(288), 3, 2)
    ]
