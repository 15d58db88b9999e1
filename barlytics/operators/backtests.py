"""Backtests of trading signals. Signals use no look-ahead, and transaction costs are ignored."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barlytics.functions import candles
from barlytics.functions.candles import Pattern
from barlytics.functions.recurrences import AverageTrueRange, ema_recurrences
from barlytics.functions.signals import market_pulse, previous
from barlytics.functions.values import null_to_false
from barlytics.operators.patterns import (
    candle_helper_columns,
    flag_patterns,
    max_lookback,
    pattern_flags,
)
from barlytics.operators.resample import stack_timeframes
from barlytics.operators.series import Bars, Series
from barlytics.scratch import stage
from barlytics.settings import EMA_PERIODS, PRICES, PULSE_PERIODS


def pattern_forward_returns(
    bars: Bars,
    patterns: Sequence[Pattern] = candles.PRICE_ACTION,
    horizons: Sequence[int] = (1, 5, 20),
) -> DataFrame:
    """Aggregate forward returns by timeframe, pattern and horizon; ``any`` is the baseline."""

    def window_columns(window: WindowSpec) -> dict[str, Column]:
        future_closes = {
            f"close_in_{n}": F.lead("close", n).over(window) for n in horizons
        }
        return future_closes | candle_helper_columns(window, patterns)

    series = stack_timeframes(bars).select(*PRICES)
    windowed = series.with_windows(
        window_columns, before=max_lookback(patterns), after=max(horizons)
    ).rows
    close = F.col("close")
    future_close = F.col("later")
    matches = (
        F.when(is_match, name) for name, is_match in pattern_flags(patterns).items()
    )
    horizon_structs = (
        F.struct(F.lit(n).alias("horizon"), F.col(f"close_in_{n}").alias("later"))
        for n in horizons
    )
    return (
        windowed.where(close > 0)
        .withColumn("pattern", F.explode(F.array(F.lit("any"), *matches)))
        .where(F.col("pattern").isNotNull())
        .select("timeframe", "pattern", "close", F.inline(F.array(*horizon_structs)))
        .where(future_close > 0)
        .groupBy("timeframe", "pattern", "horizon")
        .agg(
            F.count("*").alias("signal_count"),
            F.avg(future_close / close - 1).alias("mean_return"),
            F.stddev_pop(future_close / close - 1).alias("stdev_return"),
            F.avg((future_close > close).cast("double")).alias("up_share"),
        )
    )


def engulfing_barrier_outcomes(
    bars: Bars, target_atrs: float = 2, stop_atrs: float = 1, max_bars: int = 78
) -> DataFrame:
    """Determine whether each engulfing candle hit its target or its stop first.

    ``outcome`` is ``stop`` (which takes precedence if one bar hits both), ``target``, ``timeout``
    after ``max_bars`` bars, or ``open`` if the series ends sooner. The range join is bucketed into
    blocks of ``max_bars``, so each signal joins to two blocks rather than its whole series.
    """
    engulfing = (candles.bullish_engulfing, candles.bearish_engulfing)
    side = F.when(F.col("bullish_engulfing"), 1).when(F.col("bearish_engulfing"), -1)
    series = (
        flag_patterns(Series.of(bars).select(*PRICES), engulfing)
        .with_row_numbers("bar_no")
        .with_recurrences(AverageTrueRange())
        .with_columns({"signed_atr": F.when(F.col("atr") > 0, side * F.col("atr"))})
        .select("bar_no", "high", "low", "close", "signed_atr")
    )
    keys = list(series.keys)
    numbered_bars = stage(series.rows)

    def block_id(bar_no: Column) -> Column:
        return F.floor(bar_no / max_bars)

    bar_no = F.col("bar_no")
    signed_atr = F.col("signed_atr")
    signals = numbered_bars.where(signed_atr.isNotNull()).select(
        *keys,
        "ts",
        (signed_atr > 0).alias("is_long"),
        (F.col("close") + target_atrs * signed_atr).alias("target_price"),
        (F.col("close") - stop_atrs * signed_atr).alias("stop_price"),
        bar_no.alias("signal_no"),
        F.explode(F.array(block_id(bar_no), block_id(bar_no) + 1)).alias("block"),
    )
    candidate_bars = numbered_bars.select(
        *keys,
        block_id(bar_no).alias("block"),
        "bar_no",
        F.col("ts").alias("bar_ts"),
        "high",
        "low",
    )

    def hits_barrier(price_col: str, is_upper: Column) -> Column:
        level = F.col(price_col)
        return F.when(is_upper, F.col("high") >= level).otherwise(F.col("low") <= level)

    is_long = F.col("is_long")
    bars_held = bar_no - F.col("signal_no")
    hit_stop = hits_barrier("stop_price", ~is_long)
    hit_target = hits_barrier("target_price", is_long)
    is_exit = bars_held.between(1, max_bars) & (
        hit_stop | hit_target | (bars_held == max_bars)
    )
    # Each signal also matches its own bar, so the inner join retains signals with no exit.
    exit_offset = F.when(bars_held > 0, bars_held.cast("int"))
    exits = (
        signals.join(candidate_bars, [*keys, "block"])
        .where(is_exit | (bars_held == 0))
        .groupBy(*keys, "ts", "is_long", "target_price", "stop_price")
        .agg(
            F.min_by(hit_stop, exit_offset).alias("stopped"),
            F.min_by(hit_target, exit_offset).alias("reached"),
            F.min_by("bar_ts", exit_offset).alias("exit_ts"),
            F.min(exit_offset).alias("bars_held"),
        )
    )
    outcome = (
        F.when(F.col("bars_held").isNull(), "open")
        .when(F.col("stopped"), "stop")
        .when(F.col("reached"), "target")
        .otherwise("timeout")
    )
    return exits.withColumns(
        {"side": F.when(is_long, "long").otherwise("short"), "outcome": outcome}
    ).select(
        *keys,
        "ts",
        "side",
        "target_price",
        "stop_price",
        "outcome",
        "exit_ts",
        "bars_held",
    )


def pulse_strategy_performance(bars: Bars) -> DataFrame:
    """Compute each series' return and maximum drawdown from holding the bar after each pulse bar.

    Equity is tracked in log space, which turns the cumulative product into a cumulative sum.
    """
    in_position = market_pulse() & F.col("next_log_return").isNotNull()
    equity_curve = (
        _with_next_return(bars, PULSE_PERIODS)
        .select(
            "close",
            in_position.alias("holds"),
            (in_position & ~market_pulse(previous)).alias("enters"),
            F.when(in_position, F.col("next_log_return")).otherwise(0.0).alias("gain"),
        )
        .with_running_sums({"equity": F.col("gain")})
        .with_running_maxima({"peak": F.greatest("equity", F.lit(0.0))})
    )
    return equity_curve.rows.groupBy(*equity_curve.keys).agg(
        F.count_if("holds").alias("bars_held"),
        F.count_if("enters").alias("entries"),
        F.expm1(F.sum("gain")).alias("strategy_return"),
        (F.max_by("close", "ts") / F.min_by("close", "ts") - 1).alias("hold_return"),
        (1 - F.exp(F.min(F.col("equity") - F.col("peak")))).alias("max_drawdown"),
    )


def ema_pair_sweep(bars: Bars, periods: Sequence[int] = EMA_PERIODS) -> DataFrame:
    """Backtest holding while the fast EMA is at or above the slow EMA, per series and period pair.

    All pairs are computed in a single aggregation, so rows are not duplicated per pair.
    """

    def aggregate_pair(fast_period: int, slow_period: int) -> Column:
        fast = f"ema_{fast_period}"
        slow = f"ema_{slow_period}"
        log_return = F.when(F.col(fast) >= F.col(slow), F.col("next_log_return"))
        return F.struct(
            F.lit(fast_period).alias("fast_period"),
            F.lit(slow_period).alias("slow_period"),
            F.count(log_return).alias("bars_held"),
            F.count(
                F.when(~null_to_false(previous(fast) >= previous(slow)), log_return)
            ).alias("entries"),
            F.coalesce(F.sum(log_return), F.lit(0.0)).alias("log_return"),
        )

    series = _with_next_return(bars, periods)
    pair_metrics = F.array(
        *(aggregate_pair(*pair) for pair in combinations(sorted(periods), 2))
    )
    totals = series.rows.groupBy(*series.keys).agg(pair_metrics.alias("scores"))
    return totals.select(*series.keys, F.inline("scores"))


def _with_next_return(bars: Bars, periods: Sequence[int]) -> Series:
    """Filter to bars with a positive close, then add EMAs and the next bar's log return."""

    def next_return(window: WindowSpec) -> dict[str, Column]:
        return {"next_log_return": F.log(F.lead("close").over(window) / F.col("close"))}

    positive_closes = Series.of(bars).select("close").where(F.col("close") > 0)
    windowed = positive_closes.with_windows(next_return, after=1)
    return windowed.with_recurrences(*ema_recurrences(periods, with_previous=True))
