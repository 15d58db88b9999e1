"""Market indicators derived from the intraday and daily direction of a small basket of funds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.clock import day_start
from barlytics.functions.recurrences import ema_recurrences
from barlytics.functions.signals import market_pulse
from barlytics.functions.values import all_of, count_true, null_to_false
from barlytics.operators.daily import ticker_date_window, with_daily_pulse
from barlytics.operators.resample import daily_bars, ohlcv_aggregates
from barlytics.operators.series import Bars, Series
from barlytics.scratch import broadcast_if_small, stage
from barlytics.settings import BASKET, MARKET_TICKER, PULSE_PERIODS

BASKET_FLAGS = ("open_ge_daily_open", "daily_market_pulse")

# Proxy funds for long-term bonds and gold in the daily checklist.
BONDS_TICKER = "TLT"
GOLD_TICKER = "GLD"


def with_daily_context(bars: DataFrame) -> DataFrame:
    """Add ``daily_open``, the daily pulse and flags that compare each bar with the day's open.

    The daily open comes from the earliest bar, including pre-market. ``daily_market_pulse`` uses
    the day's final close, so it has look-ahead bias; use ``multi_timeframe_pulse`` for backtests.
    """
    daily_df = stage(_build_daily_summaries(bars).drop("daily_close", "previous_close"))
    return (
        bars.withColumn("trade_date", F.to_date("ts"))
        .join(broadcast_if_small(daily_df), ["ticker", "trade_date"])
        .withColumn("is_first_bar", F.col("ts") == F.col("first_ts"))
        .withColumn("open_ge_daily_open", F.col("open") >= F.col("daily_open"))
        .drop("first_ts")
    )


def market_basket(bars: DataFrame, basket: Sequence[str] = BASKET) -> DataFrame:
    """Return the :data:`BASKET_FLAGS` from :func:`with_daily_context` for each basket bar."""
    basket_bars = bars.where(F.col("ticker").isin(*basket))
    return with_daily_context(basket_bars).select("ts", "ticker", *BASKET_FLAGS)


def basket_position(basket: Sequence[str] = BASKET) -> Column:
    """Return the ticker's 1-based position in the basket."""
    return F.array_position(F.lit(list(basket)), F.col("ticker")).cast("int")


def pivot_basket(basket_table: DataFrame, basket: Sequence[str] = BASKET) -> DataFrame:
    """Pivot the flags to per-ticker columns, keeping timestamps where every ticker has a bar."""
    flags = (
        _value_for_ticker(ticker, name).alias(f"{ticker.lower()}_{name}")
        for ticker in basket
        for name in BASKET_FLAGS
    )
    return (
        basket_table.where(F.col("ticker").isin(*basket))
        .groupBy("ts")
        .agg(*flags, F.count("*").alias("members"))
        .where(F.col("members") == len(basket))
        .drop("members")
    )


def with_basket_state(bars: Bars, basket_table: DataFrame) -> DataFrame:
    """Left-join each bar's close and pulse to the basket's state on the exact timestamp."""
    basket_state = stage(
        basket_table.groupBy("ts").agg(
            F.count("*").cast("int").alias("basket_count"),
            F.count_if("open_ge_daily_open").cast("int").alias("basket_above_open"),
            F.count_if("daily_market_pulse").cast("int").alias("basket_in_pulse"),
            _value_for_ticker(MARKET_TICKER, "open_ge_daily_open").alias(
                "spy_above_open"
            ),
            _value_for_ticker(MARKET_TICKER, "daily_market_pulse").alias(
                "spy_in_pulse"
            ),
        )
    )
    ema_series = (
        Series.of(bars)
        .select("close")
        .with_recurrences(*ema_recurrences(PULSE_PERIODS))
    )
    pulse_df = ema_series.select("close", market_pulse().alias("market_pulse")).rows
    return (
        pulse_df.join(broadcast_if_small(basket_state), "ts", "left")
        .fillna(0, ["basket_count", "basket_above_open", "basket_in_pulse"])
        .select(*pulse_df.columns, *basket_state.columns[1:])
    )


def daily_timeline(bars: DataFrame) -> DataFrame:
    """Merge bars with one 00:00 row per ticker and date, forward-filling values.

    Every date with bars has its own daily row, so this as-of join reduces to an equi-join on the
    date and needs no ordered scan of the bars. The daily columns look ahead to that day's close.
    """
    daily_df = stage(_build_daily_summaries(bars))
    daily_cols = ["daily_open", "daily_close", "daily_market_pulse"]
    midnight = day_start(F.col("trade_date"))
    bar_rows = (
        bars.withColumn("trade_date", F.to_date("ts"))
        .join(broadcast_if_small(daily_df), ["ticker", "trade_date"])
        .select("ticker", "ts", F.lit(True).alias("is_bar"), "close", *daily_cols)
    )
    midnight_rows = daily_df.where(F.col("first_ts") > midnight).select(
        "ticker", midnight, F.lit(False), "previous_close", *daily_cols
    )
    return bar_rows.union(midnight_rows)


def market_checklist(bars: DataFrame) -> DataFrame:
    """Evaluate four daily checks: market EMAs stacked, close above them, bonds up and gold up."""
    daily_df = daily_bars(
        bars.where(F.col("ticker").isin(MARKET_TICKER, BONDS_TICKER, GOLD_TICKER))
    )
    is_up = F.col("close") > F.lag("close").over(ticker_date_window())
    above_emas = null_to_false(
        all_of(F.col("close") >= F.col(f"ema_{period}") for period in PULSE_PERIODS)
    )
    checks = {
        "market_pulse": _value_for_ticker(MARKET_TICKER, "daily_market_pulse"),
        "above_averages": _value_for_ticker(MARKET_TICKER, "above"),
        "bonds_up": _value_for_ticker(BONDS_TICKER, "is_up"),
        "gold_up": _value_for_ticker(GOLD_TICKER, "is_up"),
    }
    return (
        with_daily_pulse(
            daily_df.select("ticker", "trade_date", "close", is_up.alias("is_up"))
        )
        .withColumn("above", above_emas)
        .groupBy("trade_date")
        .agg(*(check.alias(name) for name, check in checks.items()))
        .where(F.col("market_pulse").isNotNull())
        .withColumn("checks_met", count_true(F.col(name) for name in checks))
    )


def _value_for_ticker(ticker: str, name: str) -> Column:
    """Return an aggregate that selects one ticker's value in a group, or null if it has no row."""
    return F.max(F.when(F.col("ticker") == ticker, F.col(name)))


def _build_daily_summaries(bars: DataFrame) -> DataFrame:
    daily_df = (
        bars.groupBy("ticker", F.to_date("ts").alias("trade_date"))
        .agg(*ohlcv_aggregates(), F.min("ts").alias("first_ts"))
        .drop("high", "low", "volume")
        .withColumn("previous_close", F.lag("close").over(ticker_date_window()))
    )
    return (
        with_daily_pulse(daily_df)
        .select(*daily_df.columns, "daily_market_pulse")
        .withColumnsRenamed({"open": "daily_open", "close": "daily_close"})
    )
