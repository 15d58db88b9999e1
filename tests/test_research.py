"""Test portfolio, ranking, significance and replay studies against reference implementations."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from barlytics.operators.portfolio import (
    equity_curve,
    performance,
    positions,
    rebalance_calendar,
    rotation_backtest,
    rotation_positions,
    rotation_sweep,
)
from barlytics.operators.prediction import (
    cross_section_quantile_returns,
    cross_section_correlations,
)
from barlytics.operators.rotations import rotation_tests
from barlytics.operators.series import Series
from barlytics.operators.significance import with_q_values
from barlytics.scratch import stage
from tests.awkward import FIRST_DAY, five_minute_timestamps
from tests.support import create_bars_df, create_df, task_rows


def reference_ema(closes: list[float], period: int) -> float:
    ema = sum(closes[:period]) / period if len(closes) >= period else np.nan
    for close in closes[period:]:
        ema += 2 / (period + 1) * (close - ema)
    return ema


def simulate_rotation(
    closes: dict[date, dict[str, float]], max_holdings: int
) -> list[tuple]:
    """Simulate the weekly rotation day by day, tracking cash and shares, and return its curve."""
    cash, shares, prices, histories, week, peak, curve = 1.0, {}, {}, {}, None, 0, []
    for day, quotes in sorted(closes.items()):
        for ticker, close in quotes.items():
            histories.setdefault(ticker, []).append(close)
        if not (
            valid_quotes := {
                ticker: close for ticker, close in quotes.items() if close > 0
            }
        ):
            continue
        prices |= valid_quotes
        equity, traded_value = (
            cash + sum(n * prices[ticker] for ticker, n in shares.items()),
            0,
        )
        if week != (week := day.isocalendar()[:2]):
            emas = {
                t: [reference_ema(histories[t], period) for period in (8, 21, 34)]
                for t in valid_quotes
            }
            uptrending = [
                t for t, (fast, medium, slow) in emas.items() if fast > medium > slow
            ]
            selected = sorted(
                uptrending, key=lambda t: ((emas[t][2] - prices[t]) / prices[t], t)
            )[:max_holdings]
            target_shares = {
                ticker: equity / len(selected) / prices[ticker] for ticker in selected
            }
            traded_value = sum(
                abs(target_shares.get(t, 0) - shares.get(t, 0)) * prices[t]
                for t in prices
            )
            cash, shares = 0 if selected else equity, target_shares
        peak = max(peak, equity)
        curve.append(
            (day, equity, len(shares), traded_value / equity, 1 - equity / peak)
        )
    return curve


@pytest.fixture(scope="module")
def market(spark):
    """Return synthetic closes by date and ticker, and the corresponding bars DataFrame.

    The data includes delistings, a crash and two tickers with identical prices.
    """
    rng, closes = random.Random(5), {}
    for ticker, listed_days in zip("ABCDEF", (60, 73, 200, 200, 200, 200)):
        close = 50.0
        for day_offset in range(listed_days):
            close *= 1 + rng.gauss(
                -0.03 if 90 < day_offset < 120 else 0.01 + 1 / listed_days, 0.02
            )
            if rng.random() > 0.1:
                quotes = closes.setdefault(FIRST_DAY.date() + timedelta(day_offset), {})
                quotes[ticker] = 0.0 if rng.random() < 0.02 else close
    for quotes in closes.values():
        quotes |= {"c": quotes["C"]} if "C" in quotes else {}
    bars = [
        (ticker, datetime(day.year, day.month, day.day, hour), *[price] * 4, 1)
        for day, quotes in closes.items()
        for ticker, close in quotes.items()
        for hour, price in ((10, 1.0), (15, close))
    ]
    return closes, create_bars_df(spark, bars)


def assert_same_curve(curve_df, expected: list[tuple]) -> None:
    actual = sorted(curve_df.collect())
    assert [row[0] for row in actual] == [row[0] for row in expected]
    metrics = ([row[1:] for row in rows] for rows in (actual, expected))
    np.testing.assert_allclose(*metrics, atol=1e-12)


def test_rotation_matches_simulation_with_delistings_and_all_cash_weeks(market):
    closes, bars_df = market
    expected = simulate_rotation(closes, 3)
    assert {0, 3} <= {row[2] for row in expected[60:]}
    assert_same_curve(rotation_backtest(bars_df, count=3), expected)


def test_sweep_variants_are_independent(market):
    closes, bars_df = market
    curves_df = stage(rotation_sweep(bars_df, (1, 4, 4), ("week", "quarter")))
    for count in 1, 4:
        variant_df = curves_df.where(f"period = 'week' AND max_holdings = {count}")
        assert_same_curve(
            variant_df.drop("period", "max_holdings"), simulate_rotation(closes, count)
        )


def test_position_profits_sum_to_portfolio_return(market):
    closes, bars_df = market
    profits = [
        position.profit for position in rotation_positions(bars_df, count=3).collect()
    ]
    assert 1 + sum(profits) == pytest.approx(simulate_rotation(closes, 3)[-1][1])


def test_positions_match_hand_computed_values(spark):
    weeks = [date(2021, 9, 6) + timedelta(weeks=offset) for offset in range(4)]
    schema = "trade_date date, ticker string, close double"
    quotes = [*zip(weeks, "AAAA", (10.0, 20.0, 10.0, 8.0)), (weeks[0], "HALTED", 4.0)]
    target_rows = [
        (*quotes[i], weight) for i, weight in ((0, 0.5), (4, 0.5), (1, 1.0), (3, 1.0))
    ]
    prices_df = spark.createDataFrame(quotes, schema)
    targets_df = spark.createDataFrame(target_rows, f"{schema}, weight double")
    # A doubles at 50% weight (+0.5), then halves at 100% weight on equity of 1.5 (-0.75).
    assert sorted(
        positions(prices_df, rebalance_calendar(prices_df), targets_df).collect()
    ) == [
        ("A", weeks[0], 10.0, weeks[2], 10.0, 2, 0.5 - 0.75),
        ("A", weeks[3], 8.0, None, 8.0, 1, 0.0),
        ("HALTED", weeks[0], 4.0, weeks[1], 4.0, 1, 0.0),
    ]


def test_performance_matches_hand_computed_values(spark):
    rows = [
        ("a", 1, 2.0, 1.0, 0.0),
        ("a", 2, 1.0, 0.5, 0.5),
        ("cash", 1, 1.0, 0.0, 0.0),
    ]
    schema = "name string, trade_date bigint, equity double, turnover double, drawdown double"
    assert sorted(performance(create_df(spark, rows, schema), ["name"]).collect()) == [
        ("a", 0, 0.5, 1.5, pytest.approx(0.75 * 252**0.5), pytest.approx(252**0.5 / 3)),
        ("cash", 0, 0, 0, 0, None),
    ]


def test_equity_curve_applies_partial_weights_and_transaction_costs(spark):
    days = date(2021, 9, 1), date(2021, 9, 20), date(2021, 10, 4), date(2021, 10, 5)
    schema = "trade_date date, ticker string, close double"
    prices_df = spark.createDataFrame(
        zip(days, "AAAA", (10.0, 20.0, 15.0, 99.0)), schema
    )
    targets_df = spark.createDataFrame(
        [(days[0], "A", 10.0, 0.5)], f"{schema}, weight double"
    )
    curve_df = equity_curve(
        prices_df, rebalance_calendar(prices_df, "month"), targets_df, cost=0.1
    )
    # Buying a 50% weight costs 5% of equity; selling it later at a 60% weight costs 6%.
    final_equity = 0.95 * 1.25 * 0.94
    drawdown = 1 - 1.25 * 0.94 / 1.5
    expected = [
        (0.95, 1, 0.5, 0.05),
        (1.425, 1, 0, 0),
        (final_equity, 0, 0.6, drawdown),
        (final_equity, 0, 0, drawdown),
    ]
    np.testing.assert_allclose(
        [row[1:] for row in sorted(curve_df.collect())], expected
    )


def test_cross_section_correlations_match_pandas_with_ties_and_at_minimum_size(
    spark, capsys
):
    rng, rows = random.Random(1), []
    for ts, size in zip(five_minute_timestamps(7), (9, 10, 10, 11, 12, 40, 40)):
        for i in range(size):
            outcome = 0.5 if size == 12 else float(rng.randrange(4))
            nullable_value = rng.random() if i else None
            rows.append(
                (
                    "1D",
                    ts,
                    outcome,
                    rng.choice([0.0, -0.0, 1.0, outcome]),
                    nullable_value,
                    3.0,
                )
            )
    indicators = ["tied", "gappy", "constant"]
    value_schema = ", ".join(f"{name} double" for name in ["outcome", *indicators])
    observations_df = create_df(
        spark, rows, f"timeframe string, ts timestamp_ntz, {value_schema}"
    )
    expected = {
        (ts, name): pytest.approx(score)
        for ts, cross_section in pd.DataFrame(
            rows, columns=observations_df.columns
        ).groupby("ts")
        for name, score in cross_section.corr("spearman", 10, True)["outcome"][
            indicators
        ]
        .dropna()
        .items()
    }
    scores_df = cross_section_correlations(observations_df, indicators)
    scores_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert {
        (row.ts, row.indicator): row.score for row in scores_df.collect()
    } == expected
    assert len(expected) == 8


def test_tied_values_are_assigned_to_same_quantile(spark):
    values = (1.0, 2.0, 2.0, 2.0, 2.0, 3.0, None)
    outcomes = (0.0, 1.0, 2.0, 3.0, 6.0, 12.0, 99.0)
    rows = [
        ("1D", FIRST_DAY, *observation, 7.0) for observation in zip(outcomes, values)
    ]
    rows += [("1H", *row[1:]) for row in rows[1:]]
    schema = "timeframe string, ts timestamp_ntz, outcome double, tied double, constant double"
    result_df = cross_section_quantile_returns(
        create_df(spark, rows, schema), ["tied", "constant"], 3, min_tickers=6
    )
    assert sorted(result_df.drop("ts").collect()) == [
        ("1D", "tied", 1, 1, 0.0, -4.0),
        ("1D", "tied", 2, 4, 3.0, -1.0),
        ("1D", "tied", 3, 1, 12.0, 8.0),
    ]


@pytest.mark.parametrize("limit", [1000, 40, 6])
def test_rotation_tests_match_brute_force_circular_shifts(spark, limit):
    rng = np.random.default_rng(2)
    rows = []
    expected = []
    for ticker, count in {
        "ONE": 1,
        "TWO": 2,
        "EVEN": 60,
        "PRIME": 101,
        "RISING": 50,
    }.items():
        is_up = (rng.random(count) < 0.5) | (ticker == "RISING")
        flags = {
            "noise": rng.random(count) < 0.3,
            "seer": is_up,
            "once": np.arange(count) == count - 1,
            "never": np.zeros(count, bool),
        }
        observations = np.column_stack([is_up, *flags.values()]).tolist()
        rows += [
            (ticker, 7 * n, *(flag or None for flag in row))
            for n, row in enumerate(observations)
        ]
        for name, signal in flags.items():
            if 0 < signal.sum() < count and 0 < is_up.sum() < count:
                hits = np.array(
                    [(signal & np.roll(is_up, -shift)).sum() for shift in range(count)]
                )
                deviations = abs(count * hits - signal.sum() * is_up.sum())
                counts = count, is_up.sum(), signal.sum(), hits[0]
                expected.append(
                    (ticker, name, *counts, (deviations >= deviations[0]).mean())
                )
    rows += [("SILENT", n, n % 3 == 0, *[False] * len(flags)) for n in range(50)]
    flag_schema = ", ".join(f"{name} boolean" for name in ["up", *flags])
    with task_rows(spark, limit):
        series = Series.of(
            create_df(spark, rows[::-1], f"ticker string, ts bigint, {flag_schema}")
        )
        assert sorted(rotation_tests(series, list(flags), "up").collect()) == sorted(
            expected
        )


@pytest.mark.parametrize("limit", [1000, 2])
def test_q_values_match_hand_computed_values(spark, limit):
    p_values_df = create_df(
        spark, [(p,) for p in (0.01, 0.04, 0.04, 0.05, 1.0)], "p_value double"
    )
    with task_rows(spark, limit):
        adjusted = sorted(with_q_values(p_values_df).collect())
    assert [row.q_value for row in adjusted] == pytest.approx(
        [0.05, 0.0625, 0.0625, 0.0625, 1]
    )
