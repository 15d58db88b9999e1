"""Functions that each add one indicator to bars, for use with ``DataFrame.transform``.

Every indicator runs per ticker, and per timeframe if that column is present, over the whole
history. To get all of them in one pass, use :func:`barlytics.operators.features.feature_table`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics import settings
from barlytics.functions import rolling, signals
from barlytics.functions.recurrences import (
    AverageTrueRange,
    ParabolicSar,
    TrailingMoments,
    ema_recurrences,
)
from barlytics.functions.signals import Squeeze
from barlytics.operators.series import Bars, Series


def with_emas(bars: Bars, periods: Sequence[int] = settings.EMA_PERIODS) -> DataFrame:
    """Add ``ema_<n>``, and the close's deviation from it as ``ema_<n>_dev``, for each period."""
    ema_series = Series.of(bars).with_recurrences(*ema_recurrences(periods))
    return ema_series.rows.withColumns(signals.ema_deviations(periods))


def with_sma(
    bars: Bars, period: int = settings.SMA_PERIOD, price_col: str = "close"
) -> DataFrame:
    """Add the simple moving average ``sma_<n>``."""
    sma_series = Series.of(bars).with_windows(
        lambda window: {
            f"sma_{period}": rolling.trailing_mean(F.col(price_col), window, period)
        },
        before=period - 1,
    )
    return sma_series.rows


def with_macd(
    bars: Bars, periods: tuple[int, int] = settings.MACD_PERIODS
) -> DataFrame:
    """Add ``macd``, ``macd_fast_ema`` and ``macd_slow_ema``."""
    series = Series.of(bars)
    helper_cols = {f"ema_{period}" for period in periods} - set(series.columns)
    ema_series = series.with_recurrences(*ema_recurrences(periods))
    return ema_series.rows.withColumns(signals.macd_lines(periods)).drop(*helper_cols)


def with_cci(bars: Bars, period: int = settings.CCI_PERIOD) -> DataFrame:
    """Add ``typical_price`` and the Commodity Channel Index ``cci``."""
    series = Series.of(bars).with_columns({"typical_price": signals.typical_price()})
    windowed_series = series.with_windows(
        lambda w: rolling.cci_helper_columns(w, period), before=period - 1
    )
    helper_cols = set(windowed_series.columns) - set(series.columns)
    return windowed_series.rows.withColumn("cci", rolling.cci(period)).drop(
        *helper_cols
    )


def with_atr(bars: Bars, period: int = settings.ATR_PERIOD) -> DataFrame:
    """Add ``true_range`` and its smoothed average ``atr``."""
    return Series.of(bars).with_recurrences(AverageTrueRange(period)).rows


def with_parabolic_sar(
    bars: Bars, step: float = 0.02, max_acceleration: float = 0.2
) -> DataFrame:
    """Add ``sar``, its reversals ``sar_turn``, and the flags ``sar_ge_close`` and ``sar_trend``."""
    sar_series = Series.of(bars).with_recurrences(ParabolicSar(step, max_acceleration))
    return sar_series.rows.withColumns(signals.sar_flags())


def with_balance_of_power(
    bars: Bars, period: int = settings.BALANCE_OF_POWER_PERIOD
) -> DataFrame:
    """Add ``bop``, the smoothed ratio of candle body to range."""
    bop_series = Series.of(bars).with_windows(
        lambda window: {"bop": rolling.balance_of_power(window, period)},
        before=period - 1,
    )
    return bop_series.rows


def with_zscore(bars: Bars, period: int = settings.DEVIATION_PERIOD) -> DataFrame:
    """Add ``sma_<n>``, ``stdev_<n>`` and ``zscore``, which is null when the variance is zero."""
    moments = TrailingMoments(period)
    mean, stdev = (F.col(name) for name in moments.outputs)
    moments_series = Series.of(bars).with_recurrences(moments)
    return moments_series.rows.withColumn(
        "zscore", F.try_divide(F.col("close") - mean, stdev)
    )


def with_squeeze(bars: Bars, squeeze: Squeeze = Squeeze()) -> DataFrame:
    """Add a squeeze's mean, standard deviation and ATR, and each variant's bands and signals."""
    series = Series.of(bars)
    squeeze_series = series.with_recurrences(*squeeze.recurrences())
    helper_cols = set(squeeze_series.columns) - {*series.columns, *squeeze.measures}
    return squeeze_series.rows.withColumns(squeeze.columns()).drop(*helper_cols)
