"""Recursive indicators, which depend on their own previous value and cannot use SQL windows.

Each indicator updates a small, fixed-size state over a batch of bars. Only that state is carried
between batches, so the same code handles a full series, one segment of a long series or a
streaming micro-batch. Nulls are represented as NaN.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from math import nan

import numpy as np
import pandas as pd

from barlytics.settings import ATR_PERIOD


class Recurrence(ABC):
    """A stateful calculation over consecutive bars that can resume from a saved state."""

    inputs: tuple[str, ...]
    """Numeric columns that it reads; they may be outputs of an earlier recurrence."""
    outputs: tuple[str, ...]
    """Double columns that it adds."""
    initial: tuple[float, ...]
    """The state before a series' first bar."""
    memory: int = 2000
    """Bars after which the past usually leaves no trace in the state; affects only speed."""

    @abstractmethod
    def advance(self, state: np.ndarray, *columns: np.ndarray) -> Sequence[np.ndarray]:
        """Return the outputs for the next non-empty batch of bars and update ``state`` in place."""


def _exponential_smoothing(
    state: np.ndarray, values: np.ndarray, period: int, alpha: float
) -> np.ndarray:
    """Apply exponential smoothing, seeded with the mean of the first ``period`` non-null values."""
    seed_count, level = int(state[0]), state[1]
    smoothed = np.full(len(values), nan)
    seed_idx, update_idx = np.split(
        np.flatnonzero(~np.isnan(values)), [period - seed_count]
    )
    if len(seed_idx):
        level = np.append(level, values[seed_idx]).cumsum()[-1]
        if seed_count + len(seed_idx) == period:
            smoothed[seed_idx[-1]] = level = level / period
    if len(update_idx):
        seeded_series = pd.Series(np.append(level, values[update_idx]))
        smoothed[update_idx] = (
            seeded_series.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]
        )
        level = smoothed[update_idx[-1]]
    state[:] = seed_count + len(seed_idx), level
    return smoothed


def validate_period(period: int) -> int:
    if period < 1:
        raise ValueError(f"a period is at least one bar, not {period}")
    return period


class Ema(Recurrence):
    """Exponential moving average with alpha 2/(n+1), seeded with the mean of the first n values."""

    initial = (0.0, 0.0)

    def __init__(self, period: int, source: str = "close", name: str | None = None):
        self.period = validate_period(period)
        self.inputs = (source,)
        self.outputs = (name or f"ema_{period}",)
        self.memory = max(self.memory, 40 * period)

    def advance(self, state, values):
        return [
            _exponential_smoothing(state, values, self.period, 2 / (self.period + 1))
        ]


class SpreadEma(Ema):
    """Exponential moving average of the difference of two columns, as in the MACD signal line."""

    def __init__(self, period: int, minuend: str, subtrahend: str, name: str):
        super().__init__(period, name=name)
        self.inputs = (minuend, subtrahend)

    def advance(self, state, minuend, subtrahend):
        return super().advance(state, minuend - subtrahend)


class AverageTrueRange(Recurrence):
    """True range and its average, using Wilder's smoothing (alpha 1/n)."""

    inputs = ("high", "low", "close")
    outputs = ("true_range", "atr")
    initial = (0.0, 0.0, nan)

    def __init__(self, period: int = ATR_PERIOD):
        self.period = validate_period(period)
        self.memory = max(self.memory, 80 * period)

    def advance(self, state, high, low, close):
        previous_close = np.append(state[2], close[:-1])
        gap = np.maximum(abs(high - previous_close), abs(low - previous_close))
        true_range = np.fmax(high - low, gap)
        state[2] = close[-1]
        return true_range, _exponential_smoothing(
            state[:2], true_range, self.period, 1 / self.period
        )


class ParabolicSar(Recurrence):
    """Wilder's parabolic stop-and-reverse (SAR) level.

    ``sar_turn`` is 1 on an upward reversal, -1 on a downward reversal and null otherwise. The
    initial trend is assumed, so ``sar`` is null up to and including the first reversal.
    """

    inputs = ("high", "low")
    outputs = ("sar", "sar_turn")
    # State: SAR, extreme point, acceleration factor, uptrend flag, has-reversed flag, then the last
    # two highs and the last two lows.
    initial = (nan, nan, nan, 1.0, 0.0, nan, nan, nan, nan)

    def __init__(self, step: float = 0.02, limit: float = 0.2):
        self.step = step
        self.limit = limit

    def advance(self, state, highs, lows):
        levels, reversals, _ = self._walk(state, highs, lows)
        return levels, reversals

    def _walk(self, state, highs, lows):
        """Return the SAR levels, the reversals and the breached stops keyed by bar index."""
        step, limit = self.step, self.limit
        sar, extreme, accel, is_uptrend, has_reversed = state[:5].tolist()
        all_highs = np.append(state[5:7], highs)
        all_lows = np.append(state[7:9], lows)
        # These bounds are NaN before the third bar, so comparisons are false and nothing is clamped.
        floors = np.maximum(all_highs[:-2], all_highs[1:-1])
        caps = np.minimum(all_lows[:-2], all_lows[1:-1])
        bars = enumerate(
            zip(highs.tolist(), lows.tolist(), floors.tolist(), caps.tolist())
        )
        if np.isnan(accel):
            _, (extreme, sar, _, _) = next(bars)
            accel = step

        levels = [nan] * len(highs)
        reversals = np.full(len(highs), nan)
        breached_stops = {}
        for index, (high, low, floor, cap) in bars:
            sar += accel * (extreme - sar)
            if is_uptrend:
                if cap < sar:
                    sar = cap
                if low < sar:
                    breached_stops[index] = sar
                    sar, extreme, accel, is_uptrend, reversals[index] = (
                        extreme,
                        low,
                        step,
                        False,
                        -1,
                    )
                elif high > extreme:
                    extreme, accel = high, min(accel + step, limit)
            else:
                if floor > sar:
                    sar = floor
                if high > sar:
                    breached_stops[index] = sar
                    sar, extreme, accel, is_uptrend, reversals[index] = (
                        extreme,
                        high,
                        step,
                        True,
                        1,
                    )
                elif low < extreme:
                    extreme, accel = low, min(accel + step, limit)
            levels[index] = sar

        has_prior_reversal = np.logical_or.accumulate(
            np.append(has_reversed > 0, ~np.isnan(reversals))
        )
        state[:5] = sar, extreme, accel, is_uptrend, has_prior_reversal[-1]
        state[5:7], state[7:9] = all_highs[-2:], all_lows[-2:]
        return np.where(has_prior_reversal[:-1], levels, nan), reversals, breached_stops


class SarState(ParabolicSar):
    """The SAR state before each bar's own high and low are applied; null while the SAR is null.

    The SAR equals ``sar_stop`` unless the bar breaches that stop against ``sar_direction``
    (1 or -1), in which case it equals ``sar_extreme``.
    """

    outputs = ("sar_stop", "sar_direction", "sar_extreme")

    def advance(self, state, highs, lows):
        extreme = state[1]
        direction = 1 if state[3] else -1
        stops, reversals, breached_stops = self._walk(state, highs, lows)
        has_sar = ~np.isnan(stops)
        stops[list(breached_stops)] = list(breached_stops.values())
        trend_starts = pd.Series(np.append(direction, reversals))
        directions = trend_starts.ffill().to_numpy()
        signed_prices = (
            np.append(extreme, np.where(directions[1:] > 0, highs, lows)) * directions
        )
        extremes = (
            pd.Series(signed_prices).groupby(trend_starts.notna().cumsum()).cummax()
            * directions
        )
        columns = stops, directions[:-1], extremes.to_numpy()[:-1]
        return [np.where(has_sar, column, nan) for column in columns]


class TrailingMoments(Recurrence):
    """Rolling mean and population standard deviation of the last n values.

    The standard deviation of a constant window is exactly 0. This is a recurrence because Spark
    recomputes every sliding window frame from scratch, which for a 120-bar standard deviation
    costs over ten times as much as the preceding shuffle.
    """

    VALUES_PER_BLOCK = 2**16

    def __init__(self, period: int, source: str = "close"):
        self.period = validate_period(period)
        self.inputs = (source,)
        self.outputs = (f"sma_{period}", f"stdev_{period}")
        self.initial = (nan,) * (period - 1)
        self.memory = period

    def advance(self, state, values):
        history = np.append(state, values)
        windows = np.lib.stride_tricks.sliding_window_view(history, self.period)
        mean_delta, mean_sq_delta = np.empty((2, len(values)))
        block_rows = self.VALUES_PER_BLOCK // self.period + 1
        for start in range(0, len(values), block_rows):
            block = slice(start, start + block_rows)
            # Centre each window on its latest value to keep the sums small and numerically stable.
            deltas = windows[block] - values[block, None]
            mean_delta[block] = deltas.mean(axis=1)
            mean_sq_delta[block] = np.square(deltas, out=deltas).mean(axis=1)
        state[:] = history[len(values) :]
        return values + mean_delta, np.sqrt(
            np.maximum(mean_sq_delta - mean_delta**2, 0)
        )


class LaggedOutput(Recurrence):
    """Another recurrence's output lagged by one bar, without a second shuffle."""

    initial = (nan,)
    memory = 1

    def __init__(self, source: str):
        self.inputs = (source,)
        self.outputs = (f"previous_{source}",)

    def advance(self, state, values):
        shifted = np.append(state, values[:-1])
        state[0] = values[-1]
        return [shifted]


class LookbackBuffer(Recurrence):
    """Buffers the last n rows of the source columns in the state, oldest first; has no outputs."""

    outputs = ()

    def __init__(self, period: int, sources: Sequence[str]):
        self.inputs = tuple(sources)
        self.initial = (nan,) * (validate_period(period) * len(sources))
        self.memory = period

    def advance(self, state, *columns):
        latest_rows = np.column_stack([values[-self.memory :] for values in columns])
        state[:] = np.append(state, latest_rows)[-len(state) :]
        return []


def ema_recurrences(
    periods: Iterable[int], with_previous: bool = False
) -> list[Recurrence]:
    """Build recurrences for ``ema_<n>`` of close per period and optionally ``previous_ema_<n>``."""
    emas = [Ema(period) for period in periods]
    lagged_emas = [LaggedOutput(*ema.outputs) for ema in emas] if with_previous else []
    return [*emas, *lagged_emas]


class Scan:
    """Runs a sequence of recurrences in order, with their states concatenated in one array."""

    def __init__(self, recurrences: Iterable[Recurrence]):
        self.recurrences = list(recurrences)
        self.outputs = list(
            dict.fromkeys(name for r in self.recurrences for name in r.outputs)
        )
        all_inputs = dict.fromkeys(name for r in self.recurrences for name in r.inputs)
        self.inputs = [name for name in all_inputs if name not in self.outputs]
        self.initial = [value for r in self.recurrences for value in r.initial]
        self.memory = max(r.memory for r in self.recurrences)

    def advance(
        self, state: Sequence[float] | None, columns: Mapping[str, np.ndarray]
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the outputs for ``columns`` and the new state; a ``None`` state starts a series."""
        state = np.array(self.initial if state is None else state, dtype=float)
        arrays = {name: np.asarray(columns[name], dtype=float) for name in self.inputs}
        if not len(arrays[self.inputs[0]]):
            return {name: np.empty(0) for name in self.outputs}, state
        offset = 0
        for recurrence in self.recurrences:
            state_view = state[offset : offset + len(recurrence.initial)]
            results = recurrence.advance(
                state_view, *(arrays[name] for name in recurrence.inputs)
            )
            arrays.update(zip(recurrence.outputs, results))
            offset += len(state_view)
        return {name: arrays[name] for name in self.outputs}, state
