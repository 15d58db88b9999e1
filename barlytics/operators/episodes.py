"""Detect events and episodes within each series: runs, squeezes, crossovers and trend legs.

Each operator first filters a series to the few bars where its state changes, and only then
compares those bars with one another.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barlytics.functions.recurrences import (
    ParabolicSar,
    LaggedOutput,
    SpreadEma,
    ema_recurrences,
)
from barlytics.functions.signals import Squeeze, market_pulse, previous
from barlytics.functions.values import any_of, simple_return
from barlytics.operators.series import Bars, Series
from barlytics.settings import MACD_PERIODS, MACD_SIGNAL_PERIOD, PULSE_PERIODS


def pulse_runs(bars: Bars) -> DataFrame:
    """Return each run of consecutive bars with bullishly stacked EMAs; ``is_open`` if ongoing."""
    pulse_bars = (
        Series.of(bars)
        .select("high", "low", "close")
        .with_windows(_last_bar_marker, after=1)
        .with_recurrences(*ema_recurrences(PULSE_PERIODS, with_previous=True))
        .where(market_pulse())
        .select(
            "high", "low", "close", "is_last", (~market_pulse(previous)).alias("starts")
        )
        .with_running_maxima({"start_ts": F.when(F.col("starts"), F.col("ts"))})
    )
    return pulse_bars.rows.groupBy(*pulse_bars.keys, "start_ts").agg(
        F.max("ts").alias("end_ts"),
        F.count("*").alias("bar_count"),
        F.min_by("close", "ts").alias("start_close"),
        F.max_by("close", "ts").alias("end_close"),
        F.max("high").alias("run_high"),
        F.min("low").alias("run_low"),
        F.max("is_last").alias("is_open"),
    )


def squeeze_episodes(
    bars: Bars, squeeze: Squeeze = Squeeze(), horizon: int = 12
) -> DataFrame:
    """Return each squeeze per variant, with the bar on which it fired and the forward return.

    ``direction`` is the side of the moving average on which that bar closed, and
    ``return_<horizon>`` is the close-to-close return over the next ``horizon`` bars. Both are null
    for an ongoing squeeze.
    """
    close = F.col("close")

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return _last_bar_marker(window) | {
            "previous_ts": F.lag("ts").over(window),
            "move": simple_return(close, F.lead(close, horizon).over(window)),
        }

    transitions = (
        Series.of(bars)
        .select(*dict.fromkeys(["high", "low", "close", squeeze.price]))
        .with_windows(build_window_columns, before=1, after=horizon)
        .with_row_numbers("bar_no")
        .with_recurrences(*squeeze.recurrences())
        .select(
            "bar_no",
            "previous_ts",
            "move",
            "is_last",
            _direction_label(close >= F.col(squeeze.measures[0])).alias("direction"),
            squeeze.states(),
        )
        .where(
            (F.col("is_on") != F.col("was_on")) | (F.col("is_on") & F.col("is_last"))
        )
        .by("variant")
    )
    # Pair each start with the next transition: the firing bar, or else the series' last bar.
    transition = F.struct("ts", "bar_no", "previous_ts", "move", "direction", "is_on")
    paired = transitions.with_windows(
        lambda w: {"end": F.coalesce(F.lead(transition).over(w), transition)}, after=1
    )
    end = F.col("end")
    has_fired = ~end.is_on
    return paired.rows.where(F.col("is_on") & ~F.col("was_on")).select(
        *paired.keys,
        F.col("ts").alias("start_ts"),
        F.when(has_fired, end.previous_ts).otherwise(end.ts).alias("end_ts"),
        (end.bar_no - F.col("bar_no") + end.is_on.cast("long")).alias("bar_count"),
        F.when(has_fired, end.ts).alias("fired_ts"),
        F.when(has_fired, end.direction).alias("direction"),
        F.when(has_fired, end.move).alias(f"return_{horizon}"),
    )


def ema_crossovers(
    bars: Bars, fast_period: int = 21, slow_periods: Sequence[int] = (34, 50, 200)
) -> DataFrame:
    """Return the bars where the fast EMA crosses each slow EMA; a tie counts as above."""
    fast_col = f"ema_{fast_period}"

    def is_crossover(period: int) -> Column:
        slow_col = f"ema_{period}"
        return (F.col(fast_col) >= F.col(slow_col)) != (
            previous(fast_col) >= previous(slow_col)
        )

    slow_ema_structs = (
        F.struct(
            F.lit(period).alias("slow_period"),
            F.col(f"ema_{period}").alias("ema_slow"),
            is_crossover(period).alias("crosses"),
        )
        for period in slow_periods
    )
    crossovers = (
        Series.of(bars)
        .select("close")
        .with_row_numbers("bar_no")
        .with_recurrences(
            *ema_recurrences([fast_period, *slow_periods], with_previous=True)
        )
        .where(any_of(is_crossover(period) for period in slow_periods))
        .select(
            "bar_no",
            "close",
            F.col(fast_col).alias("ema_fast"),
            F.inline(F.array(*slow_ema_structs)),
        )
        .where(F.col("crosses"))
        .by("slow_period")
        .with_windows(
            lambda window: {"previous_no": F.lag("bar_no").over(window)}, before=1
        )
    )
    return crossovers.select(
        _direction_label(F.col("ema_fast") >= F.col("ema_slow")).alias("direction"),
        "close",
        "ema_fast",
        "ema_slow",
        (F.col("bar_no") - F.col("previous_no")).alias("bars_since_cross"),
    ).rows


def macd_signal_crosses(
    bars: Bars,
    periods: tuple[int, int] = MACD_PERIODS,
    signal_period: int = MACD_SIGNAL_PERIOD,
) -> DataFrame:
    """Return the bars where MACD crosses its signal line; a tie counts as above."""
    fast_col, slow_col = (f"ema_{period}" for period in periods)
    macd = F.col(fast_col) - F.col(slow_col)
    is_above = macd >= F.col("signal_line")
    was_above = previous(fast_col) - previous(slow_col) >= previous("signal_line")
    direction = _direction_label(is_above).alias("direction")
    return (
        Series.of(bars)
        .select("close")
        .with_recurrences(
            *ema_recurrences(periods, with_previous=True),
            SpreadEma(signal_period, fast_col, slow_col, "signal_line"),
            LaggedOutput("signal_line"),
        )
        .where(is_above != was_above)
        .select(direction, "close", macd.alias("macd"), "signal_line")
        .rows
    )


def sar_trend_legs(bars: Bars) -> DataFrame:
    """Return the long and short legs from each SAR reversal to the next, or to the last bar."""
    boundary = F.struct("ts", "close", "bar_no", "sar_turn")
    boundaries = (
        Series.of(bars)
        .select("high", "low", "close")
        .with_windows(_last_bar_marker, after=1)
        .with_row_numbers("bar_no")
        .with_recurrences(ParabolicSar())
        .where(F.col("sar_turn").isNotNull() | F.col("is_last"))
        .select("close", "bar_no", "sar_turn")
        .with_windows(
            lambda window: {"end": F.coalesce(F.lead(boundary).over(window), boundary)},
            after=1,
        )
    )
    end, side = F.col("end"), F.col("sar_turn")
    return boundaries.rows.where(side.isNotNull()).select(
        *boundaries.keys,
        F.col("ts").alias("start_ts"),
        end.ts.alias("end_ts"),
        F.when(side > 0, "long").otherwise("short").alias("direction"),
        F.col("close").alias("entry_close"),
        end.close.alias("exit_close"),
        (end.bar_no - F.col("bar_no")).alias("bars_held"),
        (side * simple_return(F.col("close"), end.close)).alias("leg_return"),
        (end.sar_turn.isNull() | (end.ts == F.col("ts"))).alias("is_open"),
    )


def _last_bar_marker(window: WindowSpec) -> dict[str, Column]:
    return {"is_last": F.lead("ts").over(window).isNull()}


def _direction_label(is_up: Column) -> Column:
    return F.when(is_up, "up").otherwise("down")
