"""Row-level signals, derived from a bar's prices and indicator values."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlytics import settings
from barlytics.functions.recurrences import (
    AverageTrueRange,
    LaggedOutput,
    Recurrence,
    TrailingMoments,
)
from barlytics.functions.values import null_to_false


def previous(name: str) -> Column:
    """Return the previous bar's value of an indicator, as added by :class:`LaggedOutput`."""
    return F.col(f"previous_{name}")


def typical_price() -> Column:
    return (F.col("high") + F.col("low") + F.col("close")) / 3


def bar_vwap() -> Column:
    """Return the single-bar VWAP: the typical price, or null if volume is zero."""
    return F.when(F.col("volume") != 0, typical_price())


def market_pulse(get_col: Callable[[str], Column] = F.col) -> Column:
    """Check that the EMAs are fast > medium > slow; pass :func:`previous` for the previous bar."""
    fast, medium, slow = (get_col(f"ema_{period}") for period in settings.PULSE_PERIODS)
    return null_to_false((fast > medium) & (medium > slow))


def comparison_flags(
    pairs: Iterable[tuple[str, str]] = settings.COMPARISONS,
) -> dict[str, Column]:
    """Build a ``<left>_ge_<right>`` flag for each pair of columns."""
    return {
        f"{left}_ge_{right}": null_to_false(F.col(left) >= F.col(right))
        for left, right in pairs
    }


def ema_deviations(periods: Iterable[int]) -> dict[str, Column]:
    """Return the signed deviation of close from each EMA, as a fraction of close."""
    close = F.col("close")
    return {
        f"ema_{n}_dev": F.try_divide(close - F.col(f"ema_{n}"), close) for n in periods
    }


def macd_lines(periods: tuple[int, int] = settings.MACD_PERIODS) -> dict[str, Column]:
    """Return the MACD line and its fast and slow EMAs."""
    fast, slow = (F.col(f"ema_{period}") for period in periods)
    return {"macd": fast - slow, "macd_fast_ema": fast, "macd_slow_ema": slow}


def sar_flags() -> dict[str, Column]:
    """Flag whether the SAR is above or below close; both flags are true when they are equal."""
    sar, close = F.col("sar"), F.col("close")
    return {
        "sar_ge_close": null_to_false(sar >= close),
        "sar_trend": null_to_false(sar <= close),
    }


@dataclass(frozen=True)
class Squeeze:
    """A volatility squeeze: Bollinger bands that lie strictly inside a Keltner channel.

    Both are centred on the same simple moving average. By default the standard deviation uses
    120 bars while the average uses 20; set ``deviation_period`` to 20 for standard Bollinger bands.
    """

    price: str = "close"
    sma_period: int = settings.SMA_PERIOD
    deviation_period: int = settings.DEVIATION_PERIOD
    atr_period: int = settings.ATR_PERIOD
    bollinger_width: float = settings.BOLLINGER_WIDTH
    keltner_widths: Mapping[str, float] = field(
        default_factory=settings.KELTNER_WIDTHS.copy
    )

    @property
    def measures(self) -> tuple[str, str, str]:
        """Names of the SMA, standard deviation and ATR columns."""
        return f"sma_{self.sma_period}", f"stdev_{self.deviation_period}", "atr"

    def recurrences(self) -> list[Recurrence]:
        """Return the recurrences that must run before the squeeze columns can be computed."""
        return [
            TrailingMoments(self.sma_period, self.price),
            TrailingMoments(self.deviation_period, self.price),
            AverageTrueRange(self.atr_period),
            *(LaggedOutput(name) for name in self.measures),
        ]

    def bands(
        self, variant: str, get_col: Callable[[str], Column] = F.col
    ) -> dict[str, Column]:
        sma, stdev, atr = (get_col(name) for name in self.measures)
        bb_offset = self.bollinger_width * stdev
        kc_offset = self.keltner_widths[variant] * atr
        return {
            "bb_lower": sma - bb_offset,
            "bb_upper": sma + bb_offset,
            "kc_lower": sma - kc_offset,
            "kc_upper": sma + kc_offset,
        }

    def is_on(self, variant: str, get_col: Callable[[str], Column] = F.col) -> Column:
        """Check whether the squeeze is on; pass :func:`previous` for the previous bar."""
        bands = self.bands(variant, get_col)
        return null_to_false(
            (bands["bb_lower"] > bands["kc_lower"])
            & (bands["bb_upper"] < bands["kc_upper"])
        )

    def states(self) -> Column:
        """Explode to one row per ``variant``, with ``is_on`` and the previous bar's ``was_on``."""
        variant_structs = (
            F.struct(
                F.lit(variant).alias("variant"),
                self.is_on(variant).alias("is_on"),
                self.is_on(variant, previous).alias("was_on"),
            )
            for variant in self.keltner_widths
        )
        return F.inline(F.array(*variant_structs))

    def columns(self) -> dict[str, Column]:
        """Return each variant's four bands and its squeeze on and fired (just ended) flags."""
        columns = {}
        for variant in self.keltner_widths:
            is_on = self.is_on(variant)
            signals = {
                "squeeze_on": is_on,
                "squeeze_fired": self.is_on(variant, previous) & ~is_on,
            }
            for name, value in (self.bands(variant) | signals).items():
                columns[f"{variant}_{name}"] = value
        return columns
