"""Rolling indicators over short trailing frames, as native window expressions.

Frames are row-based rather than time-based, so they span nights, weekends and gaps. Spark
recomputes each frame's sum from scratch, so two of the indicators are also implemented as
recurrences for series that are already processed in Python.
"""

from collections.abc import Iterable
from functools import reduce

import numpy as np
from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from barlytics.functions.recurrences import Recurrence, validate_period

# Lambert's constant, which keeps most CCI values between -100 and 100.
CCI_SCALE = 0.015


def lag_columns(
    window: WindowSpec, col_names: Iterable[str], max_lag: int
) -> dict[str, Column]:
    """Build helper columns for lags 1 to ``max_lag``, to be read with :func:`earlier`."""
    return {
        f"_{col_name}_{offset}": F.lag(col_name, offset).over(window)
        for col_name in col_names
        for offset in range(1, max_lag + 1)
    }


def earlier(col_name: str, offset: int) -> Column:
    """Return a column lagged by ``offset`` rows; requires the columns from :func:`lag_columns`."""
    return F.col(f"_{col_name}_{offset}" if offset else col_name)


def trailing_mean(value: Column, window: WindowSpec, period: int) -> Column:
    """Return the mean of the last ``period`` values, or null if any are missing."""
    frame = window.rowsBetween(1 - validate_period(period), 0)
    return F.when(
        F.count(value).over(frame) == period, F.sum(value).over(frame) / period
    )


def balance_of_power(window: WindowSpec, period: int) -> Column:
    """Return the rolling mean of signed body over range, or null if any bar has zero range."""
    ratio = F.try_divide(F.col("close") - F.col("open"), F.col("high") - F.col("low"))
    return trailing_mean(ratio, window, period)


def cci_helper_columns(window: WindowSpec, period: int) -> dict[str, Column]:
    """Build the helper columns required by :func:`cci` from the ``typical_price`` column."""
    mean = trailing_mean(F.col("typical_price"), window, period)
    return {"_typical_mean": mean, **lag_columns(window, ["typical_price"], period - 1)}


def cci(period: int) -> Column:
    """Return the Commodity Channel Index, or null if the frame is incomplete or constant."""
    if period < 2:
        raise ValueError(f"the CCI needs at least two bars, not {period}")
    prices = [earlier("typical_price", offset) for offset in range(period)]
    mean = F.col("_typical_mean")
    mean_abs_dev = _pairwise_sum([F.abs(price - mean) for price in prices]) / period
    # Floating-point error can give equal prices a nonzero deviation, so compare them directly.
    prices_differ = F.greatest(*prices) > F.least(*prices)
    return F.when(
        prices_differ, F.try_divide(prices[0] - mean, CCI_SCALE * mean_abs_dev)
    )


class BalanceOfPower(Recurrence):
    """Computes ``bop`` with the same values and summation order as :func:`balance_of_power`."""

    inputs = ("open", "high", "low", "close")
    outputs = ("bop",)

    def __init__(self, period: int):
        self.period = self.memory = validate_period(period)
        self.initial = (np.nan,) * (period - 1)

    def advance(self, state, open_, high, low, close):
        return [
            sum(_advance_window(state, _safe_divide(close - open_, high - low)))
            / self.period
        ]


class CommodityChannelIndex(Recurrence):
    """Computes ``cci`` with the same values and summation order as :func:`cci`."""

    inputs = ("high", "low", "close")
    outputs = ("cci",)

    def __init__(self, period: int):
        self.period = self.memory = validate_period(period)
        self.initial = (np.nan,) * (period - 1)

    def advance(self, state, high, low, close):
        prices = _advance_window(state, (high + low + close) / 3)
        mean = sum(prices) / self.period
        mean_abs_dev = (
            _pairwise_sum([abs(price - mean) for price in prices[::-1]]) / self.period
        )
        prices_differ = reduce(np.maximum, prices) > reduce(np.minimum, prices)
        return [
            np.where(
                prices_differ,
                _safe_divide(prices[-1] - mean, CCI_SCALE * mean_abs_dev),
                np.nan,
            )
        ]


def _advance_window(state: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    """Return one array per window position, oldest first, and update ``state`` in place."""
    history = np.append(state, values)
    state[:] = history[len(values) :]
    return [history[start : start + len(values)] for start in range(len(state) + 1)]


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return dividend / np.where(divisor == 0, np.nan, divisor)


def _pairwise_sum(terms: list[Column] | list[np.ndarray]) -> Column | np.ndarray:
    """Sum the terms pairwise to keep the expression tree shallow for long periods."""
    mid = len(terms) // 2
    return _pairwise_sum(terms[:mid]) + _pairwise_sum(terms[mid:]) if mid else terms[0]
