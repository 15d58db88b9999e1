"""Market-wide cross-sectional metrics: breadth, top movers, relative strength and regimes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.clock import bucket_start
from barlytics.functions.recurrences import ema_recurrences
from barlytics.functions.signals import market_pulse, previous
from barlytics.functions.values import simple_return
from barlytics.operators import daily
from barlytics.operators.cleaning import DAY, partition_key_if_present
from barlytics.operators.resample import daily_bars
from barlytics.operators.series import Bars, Series
from barlytics.scratch import stage
from barlytics.settings import BASE_MINUTES, BASKET, MARKET_TICKER, PULSE_PERIODS


def market_breadth(bars: DataFrame, periods: Sequence[int] = (50, 200)) -> DataFrame:
    """Count, per date, the tickers advancing, declining, in pulse and at or above each EMA."""
    close = F.col("close")
    previous_close = (
        F.lag(close).over(daily.ticker_date_window()).alias("previous_close")
    )
    daily_closes = daily_bars(bars).select(
        "ticker", "trade_date", close, previous_close
    )
    daily_counts = (
        daily.with_daily_pulse(daily_closes, periods)
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("ticker_count"),
            F.count_if(close > F.col("previous_close")).alias("advancing"),
            F.count_if(close < F.col("previous_close")).alias("declining"),
            F.count_if("daily_market_pulse").alias("in_pulse"),
            *(
                F.count_if(close >= F.col(f"ema_{n}")).alias(f"above_ema_{n}")
                for n in periods
            ),
        )
    )
    net_advances = {"advance_decline_line": F.col("advancing") - F.col("declining")}
    return _to_market_series(daily_counts).with_running_sums(net_advances).rows


def intraday_breadth(bars: Bars) -> DataFrame:
    """Count, per five-minute slot, the tickers whose latest open is at or above their day's open.

    Only tickers seen so far that day are counted. Their state changes are summed cumulatively
    through the day, so inactive tickers still count without a cross join of tickers and slots.
    Series partitioned by ``DAY`` keep that partitioning, so no task holds their full history.
    """
    day_window = Window.partitionBy("trade_date").orderBy("slot")
    return (
        Series.of(bars, ["ticker"])
        .per_series(_slot_states)
        .groupBy("trade_date", "slot")
        .agg(
            F.count("*").alias("active_tickers"),
            F.count_if(F.col("was_up").isNull()).alias("newly_seen"),
            F.sum(F.col("up") - F.coalesce("was_up", F.lit(0))).alias("newly_up"),
        )
        .select(
            F.col("slot").alias("ts"),
            "active_tickers",
            F.sum("newly_seen").over(day_window).alias("seen_tickers"),
            F.sum("newly_up").over(day_window).alias("tickers_up"),
        )
        .withColumn("up_share", F.col("tickers_up") / F.col("seen_tickers"))
    )


def top_movers(bars: DataFrame, count: int = 10) -> DataFrame:
    """Return the top gainers and losers for each date, breaking ties by ascending ticker."""
    daily_return = F.col("daily_return")
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs(daily_return).desc(), "ticker"
    )
    return (
        daily.with_daily_return(daily.positive_close_daily_bars(bars))
        .where(daily_return != 0)
        .withColumn("side", F.when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("mover_rank", F.row_number().over(rank_window))
        .where(F.col("mover_rank") <= count)
        .select(
            "trade_date",
            "side",
            "mover_rank",
            "ticker",
            "daily_return",
            "close",
            "volume",
        )
    )


def relative_strength_rank(
    bars: DataFrame, days: int = 20, market: str = MARKET_TICKER
) -> DataFrame:
    """Rank tickers on each date by their return over their own last ``days`` trading dates."""
    return_col = f"return_{days}"
    trailing_return = simple_return(
        F.lag("close", days).over(daily.ticker_date_window()), F.col("close")
    )
    rank_window = Window.partitionBy("trade_date").orderBy(F.desc(return_col))
    date_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    market_return = F.max(F.when(F.col("ticker") == market, F.col(return_col))).over(
        date_window
    )
    return (
        daily.positive_close_daily_bars(bars)
        .select("ticker", "trade_date", trailing_return.alias(return_col))
        .dropna()
        .withColumns(
            {
                "excess_return": F.col(return_col) - market_return,
                "strength_rank": F.rank().over(rank_window).cast("long"),
                "ranked_tickers": F.count("*").over(date_window),
            }
        )
    )


def returns_by_market_regime(
    bars: DataFrame, basket: Sequence[str] = BASKET
) -> DataFrame:
    """Summarize each ticker's daily returns by regime: the number of basket tickers in pulse.

    Each basket ticker's state comes from its latest strictly earlier date to avoid look-ahead bias.
    """
    returns = daily.with_daily_return(daily.positive_close_daily_bars(bars))
    daily_returns = stage(
        returns.select("ticker", "trade_date", "close", "daily_return")
    )
    pulse_change = market_pulse().cast("int") - market_pulse(previous).cast("int")
    daily_changes = (
        daily.daily_series(daily_returns.where(F.col("ticker").isin(*basket)))
        .with_recurrences(*ema_recurrences(PULSE_PERIODS, with_previous=True))
        .rows.select("trade_date", pulse_change.alias("change"))
        .union(daily_returns.select("trade_date", F.lit(0)))
        .groupBy("trade_date")
        .agg(F.sum("change").alias("change"))
    )
    regimes = (
        _to_market_series(daily_changes)
        .with_running_sums({"in_pulse": F.col("change")})
        .select((F.col("in_pulse") - F.col("change")).cast("int").alias("regime"))
    )
    daily_return = F.col("daily_return")
    return (
        daily_returns.where(daily_return.isNotNull())
        .join(regimes.rows, "trade_date")
        .groupBy("ticker", "regime")
        .agg(
            F.count("*").alias("day_count"),
            F.count_if(daily_return > 0).alias("up_days"),
            F.avg(daily_return).alias("mean_return"),
            F.stddev_pop(daily_return).alias("stdev_return"),
        )
    )


def _slot_states(bars: DataFrame) -> DataFrame:
    """Return each ticker's ``up`` flag (1 or 0) per slot, and its previous value as ``was_up``.

    ``was_up`` is null in the ticker's first slot of the day.
    """
    partition_cols = partition_key_if_present(bars, DAY)
    ticker_day_window = Window.partitionBy(
        "ticker", *partition_cols, "trade_date"
    ).orderBy("slot")
    is_up = F.col("last_open") >= F.first("first_open").over(ticker_day_window)
    return (
        bars.groupBy(
            "ticker",
            *partition_cols,
            bucket_start(F.col("ts"), BASE_MINUTES).alias("slot"),
        )
        .agg(
            F.min_by("open", "ts").alias("first_open"),
            F.max_by("open", "ts").alias("last_open"),
        )
        .withColumn("trade_date", F.to_date("slot"))
        .withColumn("up", is_up.cast("int"))
        .withColumn("was_up", F.lag("up").over(ticker_day_window))
    )


def _to_market_series(daily_totals: DataFrame) -> Series:
    """Wrap market-wide totals, one row per date, as a single series."""
    return Series.bounded(daily_totals, keys=[], order="trade_date")
