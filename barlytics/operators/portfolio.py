"""Backtest multi-ticker portfolios, compounding from one rebalance to the next.

The growth factor between two rebalances does not depend on earlier periods. All periods are
therefore valued in parallel, and only the cumulative product of their factors is computed in date
order, on a table with one row per date. Shares are fractional, and cash earns no interest.

To run several portfolios in one query plan, add key columns that identify them to the calendar and
the targets. These columns are carried through to the results.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlytics.functions.signals import ema_deviations
from barlytics.operators.daily import with_daily_pulse
from barlytics.operators.resample import daily_bars
from barlytics.operators.series import Series
from barlytics.scratch import broadcast_if_small, stage
from barlytics.settings import PULSE_PERIODS

PERIODS = ("week", "month", "quarter", "year")
TRADING_DAYS_PER_YEAR = 252


def rotation_backtest(
    bars: DataFrame, count: int = 10, period: str = "week", cost: float = 0.0
) -> DataFrame:
    """Return the :func:`equity_curve` of buying the strongest uptrends as each period starts."""
    return equity_curve(*_build_rotation_inputs(bars, count, period), cost)


def rotation_positions(
    bars: DataFrame, count: int = 10, period: str = "week", cost: float = 0.0
) -> DataFrame:
    """Return the :func:`positions` held in a :func:`rotation_backtest`."""
    return positions(*_build_rotation_inputs(bars, count, period), cost)


def rotation_sweep(
    bars: DataFrame, counts: Sequence[int], periods: Sequence[str], cost: float = 0.0
) -> DataFrame:
    """Run a :func:`rotation_backtest` for each combination of ``period`` and ``max_holdings``.

    The bars are read once and the tickers are ranked once, regardless of the number of variants.
    """
    daily_scores = stage(trend_scores(bars))
    calendars = (
        rebalance_calendar(daily_scores, period).withColumn("period", F.lit(period))
        for period in sorted(set(periods))
    )
    max_holdings = F.explode(F.lit(sorted(set(counts))))
    calendar = stage(
        reduce(DataFrame.union, calendars).withColumn("max_holdings", max_holdings)
    )
    top_ranked = _select_top_ranked(daily_scores, calendar, max(counts)).join(
        calendar.where("rebalances"), "trade_date"
    )
    selected = top_ranked.where(F.col("place") <= F.col("max_holdings"))
    return equity_curve(
        daily_scores, calendar, _equal_weights(selected, _portfolio_key(calendar)), cost
    )


def trend_scores(bars: DataFrame) -> DataFrame:
    """Return each ticker's daily ``close`` and ``score``, its deviation from the slow EMA.

    The score is null outside an uptrend. Dates with a non-positive close contribute to the EMAs
    but are excluded from the output.
    """
    (slow_ema_deviation,) = ema_deviations([max(PULSE_PERIODS)]).values()
    closes = daily_bars(bars).select("ticker", "trade_date", "close")
    return (
        with_daily_pulse(closes)
        .where(F.col("close") > 0)
        .select(
            *closes.columns,
            F.when(F.col("daily_market_pulse"), slow_ema_deviation).alias("score"),
        )
    )


def rebalance_calendar(daily_df: DataFrame, period: str = "week") -> DataFrame:
    """Return each distinct ``trade_date``, with ``rebalances`` true on the first of each period."""
    if period not in PERIODS:
        raise ValueError(f"a period is one of {PERIODS}, not {period!r}")
    period_start = F.min("trade_date").over(
        Window.partitionBy(F.trunc("trade_date", period))
    )
    dates = daily_df.select("trade_date").distinct()
    return dates.withColumn("rebalances", F.col("trade_date") == period_start)


def top_equal_weights(
    daily_scores: DataFrame, calendar: DataFrame, count: int
) -> DataFrame:
    """Assign an equal ``weight`` to the top ``count`` tickers by non-null ``score`` per rebalance.

    Ties are broken by ascending ticker.
    """
    return _equal_weights(_select_top_ranked(daily_scores, calendar, count), [])


def equity_curve(
    prices: DataFrame, calendar: DataFrame, targets: DataFrame, cost: float = 0.0
) -> DataFrame:
    """Compute ``equity, holding_count, turnover, drawdown`` for each date in ``calendar``.

    Equity starts at 1. ``targets`` gives the ``weight`` of each ``ticker`` bought at its ``close``
    on a rebalance's ``trade_date``; the remainder is cash. Holdings are marked to their latest
    close in ``prices``, so a halted or delisted ticker keeps its value until it is sold. Turnover
    is traded value divided by equity. The transaction cost is the fraction ``cost`` of the traded
    value, deducted pro rata from all holdings.
    """
    targets = stage(targets)
    return _compound_equity(
        calendar, stage(_holding_values(prices, calendar, targets)), targets, cost
    )


def positions(
    prices: DataFrame, calendar: DataFrame, targets: DataFrame, cost: float = 0.0
) -> DataFrame:
    """Return each continuous holding of a ticker in an :func:`equity_curve`, with its profit.

    A position has an ``entry_date``, an ``entry_price``, an ``exit_date`` (null while open), the
    ``last_price`` at which it was valued, and a ``period_count``. Its ``profit`` is in units of
    starting equity, so the profits sum to the portfolio's gain plus its transaction costs.
    """
    keys = _portfolio_key(calendar)
    targets = stage(targets)
    holding_values = stage(_holding_values(prices, calendar, targets))
    daily_equity = _compound_equity(calendar, holding_values, targets, cost).select(
        *keys, "trade_date", "equity"
    )
    period_ends = holding_values.groupBy(*keys, "ticker", "bought_on").agg(
        F.max(F.when(F.col("rebalances"), F.col("trade_date"))).alias("sold_on"),
        *(F.max_by(name, "trade_date").alias(name) for name in ("price", "value")),
    )
    ticker_window = Window.partitionBy(*keys, "ticker").orderBy("bought_on")
    gain = F.coalesce("value", "weight") - F.col("weight")
    return (
        targets.join(daily_equity, [*keys, "trade_date"])
        .withColumnRenamed("trade_date", "bought_on")
        .join(period_ends, [*keys, "ticker", "bought_on"], "left")
        .withColumn(
            "opens",
            ~F.lag("sold_on").over(ticker_window).eqNullSafe(F.col("bought_on")),
        )
        .withColumn(
            "entry_date",
            F.max(F.when(F.col("opens"), F.col("bought_on"))).over(ticker_window),
        )
        .groupBy(*keys, "ticker", "entry_date")
        .agg(
            F.min_by("close", "bought_on").alias("entry_price"),
            F.max_by("sold_on", "bought_on").alias("exit_date"),
            F.max_by(F.coalesce("price", "close"), "bought_on").alias("last_price"),
            F.count("*").alias("period_count"),
            F.sum(F.col("equity") * gain).alias("profit"),
        )
    )


def performance(curves: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each curve's total return, maximum drawdown, turnover, volatility and Sharpe ratio.

    Volatility and the Sharpe ratio are annualized and use the population standard deviation of
    daily returns, with no risk-free rate. The Sharpe ratio is null if all returns are equal.
    """

    def daily_return_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "daily_return": F.col("equity") / F.lag("equity", 1, 1.0).over(window) - 1
        }

    stddev = F.stddev_pop("daily_return")
    annualization_factor = math.sqrt(TRADING_DAYS_PER_YEAR)
    return (
        _to_date_series(curves, keys)
        .with_windows(daily_return_columns)
        .rows.groupBy(*keys)
        .agg(
            (F.max_by("equity", "trade_date") - 1).alias("total_return"),
            F.max("drawdown").alias("max_drawdown"),
            F.sum("turnover").alias("turnover"),
            (stddev * annualization_factor).alias("volatility"),
            (F.try_divide(F.avg("daily_return"), stddev) * annualization_factor).alias(
                "sharpe_ratio"
            ),
        )
    )


def _build_rotation_inputs(
    bars: DataFrame, count: int, period: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the prices, calendar and targets for a single rotation portfolio."""
    daily_scores = stage(trend_scores(bars))
    calendar = stage(rebalance_calendar(daily_scores, period))
    return daily_scores, calendar, top_equal_weights(daily_scores, calendar, count)


def _portfolio_key(calendar: DataFrame) -> list[str]:
    return calendar.drop("trade_date", "rebalances").columns


def _to_date_series(daily_df: DataFrame, keys: Sequence[str]) -> Series:
    return Series.bounded(daily_df, keys, order="trade_date")


def _select_top_ranked(
    daily_scores: DataFrame, calendar: DataFrame, count: int
) -> DataFrame:
    rank_window = Window.partitionBy("trade_date").orderBy(F.desc("score"), "ticker")
    return (
        daily_scores.where(F.col("score").isNotNull())
        .join(
            broadcast_if_small(calendar.where("rebalances")), "trade_date", "left_semi"
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= count)
    )


def _equal_weights(selected: DataFrame, keys: Sequence[str]) -> DataFrame:
    weight = 1 / F.count("*").over(Window.partitionBy(*keys, "trade_date"))
    return selected.select(
        *keys, "trade_date", "ticker", "close", weight.alias("weight")
    )


def _holding_values(
    prices: DataFrame, calendar: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute ``price``, ``value`` and portfolio ``growth`` for each holding carried into a date.

    ``value`` and ``growth`` are relative to the equity on ``bought_on``, the previous rebalance.
    """

    def previous_rebalance_columns(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            "bought_on": F.max(F.when(F.col("rebalances"), F.col("trade_date"))).over(
                preceding_window
            )
        }

    keys = _portfolio_key(calendar)
    quote_keys = ["ticker", "trade_date"]
    dates = (
        _to_date_series(calendar, keys).with_windows(previous_rebalance_columns).rows
    )
    purchases = targets.withColumnsRenamed({"trade_date": "bought_on", "close": "paid"})
    holdings = stage(dates.join(purchases, [*keys, "bought_on"]))
    quotes = prices.select(*quote_keys, "close").join(
        broadcast_if_small(holdings), quote_keys, "semi"
    )
    holding_window = Window.partitionBy(*keys, "bought_on", "ticker").orderBy(
        "trade_date"
    )
    date_window = Window.partitionBy(*keys, "trade_date")
    # Round so that floating-point error leaves no residual cash when the weights sum to 1.
    cash = F.round(1 - F.sum("weight").over(date_window), 14)
    return (
        holdings.join(quotes, quote_keys, "left")
        .withColumn(
            "price", F.coalesce(F.last("close", True).over(holding_window), "paid")
        )
        .withColumn("value", F.col("weight") * F.col("price") / F.col("paid"))
        .withColumn("growth", cash + F.sum("value").over(date_window))
    )


def _compound_equity(
    calendar: DataFrame, holding_values: DataFrame, targets: DataFrame, cost: float
) -> DataFrame:
    keys = _portfolio_key(calendar)
    date_keys = [*keys, "trade_date"]
    net_growth = F.col("growth") * (1 - cost * F.col("turnover"))
    equity = F.col("equity")

    def equity_columns(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        opening_equity = F.product(F.when(F.col("rebalances"), net_growth)).over(
            preceding_window
        )
        holding_count = F.last(F.when(F.col("rebalances"), F.col("bought")), True).over(
            window
        )
        return {
            "equity": F.coalesce(opening_equity, F.lit(1)) * net_growth,
            "holding_count": holding_count,
        }

    daily_changes = (
        calendar.join(
            holding_values.groupBy(*date_keys).agg(F.first("growth").alias("growth")),
            date_keys,
            "left",
        )
        .join(
            _summarize_rebalances(holding_values, targets, date_keys), date_keys, "left"
        )
        .fillna({"growth": 1.0, "bought": 0, "turnover": 0.0})
    )
    return (
        _to_date_series(daily_changes, keys)
        .with_windows(equity_columns)
        .with_running_maxima({"peak": F.greatest(equity, F.lit(1.0))})
        .select(
            equity,
            "holding_count",
            "turnover",
            (1 - equity / F.col("peak")).alias("drawdown"),
        )
        .rows
    )


def _summarize_rebalances(
    holding_values: DataFrame, targets: DataFrame, date_keys: Sequence[str]
) -> DataFrame:
    """Compute the number of tickers ``bought`` and the ``turnover`` for each rebalance."""
    sold_weight = (-F.col("value") / F.col("growth")).alias("weight")
    sales = holding_values.where("rebalances").select(*date_keys, "ticker", sold_weight)
    return (
        targets.select(*sales.columns)
        .union(sales)
        .groupBy(*date_keys, "ticker")
        .agg(F.sum("weight").alias("net"), (F.max("weight") > 0).alias("is_held"))
        .groupBy(*date_keys)
        .agg(
            F.count_if("is_held").cast("int").alias("bought"),
            F.sum(F.abs("net")).alias("turnover"),
        )
    )
