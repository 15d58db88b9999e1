"""Tests for indicators and resampling on small sets of bars with hand-computed results."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barlytics.functions.clock import from_micros, in_regular_hours, to_micros
from barlytics.functions.signals import Squeeze
from barlytics.operators import indicators, resample
from barlytics.operators.basket import with_daily_context
from barlytics.operators.cleaning import valid_bars
from barlytics.sources.tables import SCHEMAS
from tests.awkward import five_minute_timestamps, generate_random_walk
from tests.support import assert_same_rows, create_bars_df, create_df

OPENING = datetime(2021, 9, 1, 9, 30)


def at(minutes):
    return OPENING + timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def bars(spark):
    """Build seven bars that include a zero volume, a time gap and a flat bar."""
    rows = [
        (0, 10, 12, 9, 12, 100),
        (5, 12, 14, 11, 14, 200),
        (10, 14, 16, 13, 13, 0),
        (15, 13, 13, 8, 9, 100),
        (20, 9, 10, 7, 7, 400),
        (45, 6, 6, 6, 6, 200),
        (50, 7, 17, 7, 15, 100),
    ]
    return create_bars_df(
        spark, [("X", at(minutes), *values) for minutes, *values in rows]
    )


def column(df, name):
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.ts)]


def approx(*values):
    return pytest.approx(list(values), abs=1e-6)


def test_squeeze_fires_once_when_it_ends(bars):
    squeeze = Squeeze(
        sma_period=3, deviation_period=3, atr_period=3, keltner_widths={"my": 1.3}
    )
    result_df = indicators.with_squeeze(bars, squeeze)
    assert column(result_df, "my_squeeze_on") == [
        False,
        False,
        True,
        True,
        False,
        True,
        False,
    ]
    assert column(result_df, "my_squeeze_fired") == [
        False,
        False,
        False,
        False,
        True,
        False,
        True,
    ]


def test_timeframes_are_separate_series(bars):
    ema_df = indicators.with_emas(
        resample.stack_timeframes(bars, {"15Min": 15}).rows, [2]
    )
    assert column(ema_df.where("timeframe = '15Min'"), "ema_2") == approx(
        None, 10, 13.333333
    )


def test_indicators_are_unaffected_by_future_bars_and_other_tickers(spark):
    ticker_bars = generate_random_walk("A", five_minute_timestamps(300))
    isolated_df = indicators.with_squeeze(create_bars_df(spark, ticker_bars[:200]))
    other_bars = generate_random_walk("a", five_minute_timestamps(99))
    combined_df = indicators.with_squeeze(
        create_bars_df(spark, other_bars + ticker_bars)
    )
    assert_same_rows(
        combined_df.join(isolated_df, ["ticker", "ts"], "left_semi"),
        isolated_df,
        tolerance=0,
    )


def test_resampling_skips_empty_buckets(bars):
    assert sorted(resample.resample(bars, 15).drop("ticker").collect()) == [
        (at(0), 10, 16, 9, 13, 300, 3),
        (at(15), 13, 13, 7, 7, 500, 2),
        (at(45), 6, 17, 6, 15, 300, 2),
    ]


def test_buckets_restart_at_midnight_when_width_does_not_divide_day(spark):
    bars_df = create_bars_df(
        spark, generate_random_walk("A", five_minute_timestamps(700))
    )
    rollup_df = resample.roll_up(bars_df, {"35Min": 35, "7H": 420})
    seven_hour_df = rollup_df.where("timeframe = '7H'").drop("timeframe")
    assert {ts.hour for ts in column(seven_hour_df, "ts")} == {0, 7, 14, 21}
    assert_same_rows(seven_hour_df, resample.resample(bars_df, 420))
    with pytest.raises(ValueError, match="minutes wide"):
        resample.resample(bars_df, 0)


def test_regular_hours_bounds_are_inclusive(spark):
    timestamps = [at(-5), at(0), at(390), at(390) + timedelta(microseconds=1)]
    bars_df = create_bars_df(spark, generate_random_walk("A", timestamps))
    flagged_df = bars_df.withColumn("regular", in_regular_hours(F.col("ts")))
    assert column(flagged_df, "regular") == [False, True, True, False]


def test_timestamps_round_trip_through_microseconds(spark):
    timestamps = [datetime.min, datetime(2021, 3, 14, 2, 30, 0, 1), datetime.max]
    bars_df = create_bars_df(spark, generate_random_walk("A", timestamps))
    assert_same_rows(
        bars_df.withColumn("ts", from_micros(to_micros(F.col("ts")))), bars_df
    )


def test_daily_open_uses_pre_market_bar(spark):
    opens = [(-330, 10), (0, 9), (5, 11), (1440, 8)]
    result_df = with_daily_context(
        create_bars_df(spark, [("X", at(m), o, 12, 7, 9, 1) for m, o in opens])
    )
    assert column(result_df, "daily_open") == [10, 10, 10, 8]
    assert column(result_df, "open_ge_daily_open") == [True, False, True, True]


def test_invalid_restatement_does_not_supersede_valid_bar(spark):
    closes = [1.0, 2.0, float("nan")]
    raw_rows = [
        (bar_id, "X", OPENING, 1, 2, 1, close, 5) for bar_id, close in enumerate(closes)
    ]
    valid_df = valid_bars(create_df(spark, raw_rows, SCHEMAS["bars"]))
    assert valid_df.select("bar_id", "close", "versions").collect() == [(1, 2.0, 2)]
