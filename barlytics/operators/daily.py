"""Per-ticker daily series used by the market-wide analyses.

Each ticker has at most one row per date here, regardless of bar density, so ordinary windows and
aggregations are sufficient.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlytics.functions.recurrences import ema_recurrences
from barlytics.functions.signals import market_pulse
from barlytics.functions.values import simple_return
from barlytics.operators.resample import daily_bars
from barlytics.operators.series import Series
from barlytics.settings import PULSE_PERIODS


def ticker_date_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("trade_date")


def daily_series(daily_df: DataFrame) -> Series:
    return Series.bounded(daily_df, ["ticker"], "trade_date")


def with_daily_pulse(
    daily_df: DataFrame, extra_periods: Iterable[int] = ()
) -> DataFrame:
    """Add EMAs of the daily close, and ``daily_market_pulse`` as of that close."""
    ema_series = daily_series(daily_df).with_recurrences(
        *ema_recurrences([*PULSE_PERIODS, *extra_periods])
    )
    return ema_series.rows.withColumn("daily_market_pulse", market_pulse())


def positive_close_daily_bars(bars: DataFrame) -> DataFrame:
    """Resample only bars with a positive close to daily bars, so that returns are defined."""
    return daily_bars(bars.where(F.col("close") > 0))


def with_daily_return(daily_df: DataFrame) -> DataFrame:
    """Add ``daily_return`` since the ticker's previous date with bars; null on its first date."""
    previous_close = F.lag("close").over(ticker_date_window())
    return daily_df.withColumn(
        "daily_return", simple_return(previous_close, F.col("close"))
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Return ``ticker, trade_date, daily_return`` for every date except each ticker's first."""
    returns = with_daily_return(positive_close_daily_bars(bars))
    return returns.select("ticker", "trade_date", "daily_return").dropna()
