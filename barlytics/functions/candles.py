"""Candlestick patterns, defined as predicates over the most recent candles.

The names follow Nison, *Japanese Candlestick Charting Techniques* (1991). To add a pattern, write
a function that takes its candles as arguments, oldest first::

    @pattern(bars=2)
    def gap_up(before, bar):
        return bar.low > before.high
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body and wick size thresholds, as fractions of the candle's range.
NEGLIGIBLE = 0.1
SMALL = 0.3
LONG = 0.7

# A hammer's range must exceed HAMMER_BODIES times its body, and its wick must exceed
# HAMMER_WICK_SHARE of the padded range.
HAMMER_BODIES = 3
HAMMER_WICK_SHARE = 0.6
HAMMER_RANGE_PADDING = 0.001


@dataclass(frozen=True)
class Candle:
    """The OHLC columns of one bar, with the derived properties used by pattern rules."""

    open: Column
    high: Column
    low: Column
    close: Column

    @property
    def range(self) -> Column:
        return self.high - self.low

    @property
    def body(self) -> Column:
        return F.abs(self.close - self.open)

    @property
    def top(self) -> Column:
        return F.greatest(self.open, self.close)

    @property
    def bottom(self) -> Column:
        return F.least(self.open, self.close)

    @property
    def middle(self) -> Column:
        return (self.open + self.close) / 2

    @property
    def upper_wick(self) -> Column:
        return self.high - self.top

    @property
    def lower_wick(self) -> Column:
        return self.bottom - self.low

    @property
    def rises(self) -> Column:
        return self.close > self.open

    @property
    def falls(self) -> Column:
        return self.close < self.open

    @property
    def is_doji(self) -> Column:
        return self.is_negligible(self.body)

    @property
    def is_small(self) -> Column:
        return (self.range > 0) & ~self.is_doji & (self.body <= SMALL * self.range)

    @property
    def is_long(self) -> Column:
        return (self.range > 0) & (self.body >= LONG * self.range)

    def is_negligible(self, length: Column) -> Column:
        return (self.range > 0) & (length <= NEGLIGIBLE * self.range)


@dataclass(frozen=True)
class Pattern:
    """A named rule over ``bars`` consecutive candles, passed oldest first."""

    name: str
    bars: int
    rule: Callable[..., Column]

    def __post_init__(self):
        if self.bars < 1:
            raise ValueError(f"pattern {self.name} must span at least one bar")

    def __call__(self, *candles: Candle) -> Column:
        """Apply the rule to the last ``bars`` candles."""
        return self.rule(*candles[-self.bars :])

    def named(self, name: str) -> "Pattern":
        """Return a copy of this pattern with a different flag column name."""
        return Pattern(name, self.bars, self.rule)


def pattern(bars: int) -> Callable[[Callable[..., Column]], Pattern]:
    """Return a decorator that wraps a rule function in a :class:`Pattern` of the same name."""
    return lambda rule: Pattern(rule.__name__, bars, rule)


def _has_hammer_wick(
    bar: Candle, wick_to_open: Column, wick_to_close: Column
) -> Column:
    """Check the hammer's body and wick thresholds.

    The body is signed here, so the body size check only rejects bearish candles.
    """
    padded_range = HAMMER_RANGE_PADDING + bar.high - bar.low
    return (
        (bar.range > HAMMER_BODIES * (bar.open - bar.close))
        & (F.try_divide(wick_to_open, padded_range) > HAMMER_WICK_SHARE)
        & (F.try_divide(wick_to_close, padded_range) > HAMMER_WICK_SHARE)
    )


def _engulfs(outer: Candle, inner: Candle) -> Column:
    return (
        (outer.top >= inner.top)
        & (outer.bottom <= inner.bottom)
        & (outer.body > inner.body)
    )


def _is_harami(inner: Candle, outer: Candle) -> Column:
    return outer.is_long & (inner.top < outer.top) & (inner.bottom > outer.bottom)


def _gaps_up(before: Candle, bar: Candle) -> Column:
    return before.rises & (bar.bottom > before.close)


def _gaps_down(before: Candle, bar: Candle) -> Column:
    return before.falls & (bar.top < before.close)


@pattern(bars=1)
def hammer(bar):
    """Match a candle that opens and closes above a long lower wick."""
    return _has_hammer_wick(bar, bar.open - bar.low, bar.close - bar.low)


@pattern(bars=1)
def inverted_hammer(bar):
    """Match a candle that opens and closes below a long upper wick."""
    return _has_hammer_wick(bar, bar.high - bar.open, bar.high - bar.close)


@pattern(bars=2)
def bearish_engulfing(before, bar):
    """Match a bearish body that engulfs the previous, smaller bullish body."""
    return before.rises & bar.falls & _engulfs(bar, before)


@pattern(bars=2)
def bullish_engulfing(before, bar):
    """Match a bullish body that engulfs the previous, smaller bearish body."""
    return before.falls & bar.rises & _engulfs(bar, before)


@pattern(bars=1)
def doji(bar):
    """Match a candle with a nonzero range that closes near its open."""
    return bar.is_doji


@pattern(bars=1)
def gravestone_doji(bar):
    """Match a doji whose body is at the bottom of its range."""
    return bar.is_doji & bar.is_negligible(bar.lower_wick)


@pattern(bars=1)
def dragonfly_doji(bar):
    """Match a doji whose body is at the top of its range."""
    return bar.is_doji & bar.is_negligible(bar.upper_wick)


@pattern(bars=3)
def hanging_man(first, before, bar):
    """Match a candle with a long lower wick and a negligible upper wick after a price rise.

    The body must be at or above the previous close.
    """
    has_wick_shape = (bar.lower_wick >= 2 * bar.body) & bar.is_negligible(
        bar.upper_wick
    )
    return (before.close > first.close) & (bar.bottom >= before.close) & has_wick_shape


@pattern(bars=3)
def bullish_hanging_man(first, before, bar):
    """Match a hanging man that closes above its open."""
    return hanging_man(first, before, bar) & bar.rises


@pattern(bars=2)
def bearish_harami(before, bar):
    """Match a bearish body strictly inside the previous long bullish body."""
    return before.rises & bar.falls & _is_harami(bar, before)


@pattern(bars=2)
def bullish_harami(before, bar):
    """Match a bullish body strictly inside the previous long bearish body."""
    return before.falls & bar.rises & _is_harami(bar, before)


@pattern(bars=2)
def dark_cloud_cover(before, bar):
    """Match a candle that opens above a long bullish body and closes in its lower half."""
    closes_in_lower_half = (bar.close > before.open) & (bar.close < before.middle)
    return (
        before.is_long & before.rises & (bar.open > before.close) & closes_in_lower_half
    )


@pattern(bars=2)
def piercing_pattern(before, bar):
    """Match a candle that opens below a long bearish body and closes in its upper half."""
    closes_in_upper_half = (bar.close > before.middle) & (bar.close < before.open)
    return (
        before.is_long & before.falls & (bar.open < before.close) & closes_in_upper_half
    )


@pattern(bars=2)
def star(before, bar):
    """Match a small body that gaps above a long bullish body."""
    return before.is_long & _gaps_up(before, bar) & bar.is_small


@pattern(bars=2)
def doji_star(before, bar):
    """Match a doji that gaps above a long bullish body."""
    return before.is_long & _gaps_up(before, bar) & bar.is_doji


@pattern(bars=2)
def shooting_star(before, bar):
    """Match a gap above a bullish body, with a long upper wick and a negligible lower wick."""
    has_wick_shape = (bar.upper_wick >= 2 * bar.body) & bar.is_negligible(
        bar.lower_wick
    )
    return _gaps_up(before, bar) & has_wick_shape


@pattern(bars=2)
def rain_drop(before, bar):
    """Match a small body that gaps below a long bearish body."""
    return before.is_long & _gaps_down(before, bar) & bar.is_small


@pattern(bars=2)
def rain_drop_doji(before, bar):
    """Match a doji that gaps below a long bearish body."""
    return before.is_long & _gaps_down(before, bar) & bar.is_doji


@pattern(bars=3)
def morning_star(first, before, bar):
    """Match a rain drop followed by a bullish candle closing above the first body's midpoint."""
    return rain_drop(first, before) & bar.rises & (bar.close > first.middle)


@pattern(bars=3)
def morning_star_doji(first, before, bar):
    """Match a morning star whose middle candle is a doji."""
    return rain_drop_doji(first, before) & bar.rises & (bar.close > first.middle)


PRICE_ACTION = (inverted_hammer, hammer, bearish_engulfing, bullish_engulfing)
PRICE_ACTION_FLAGS = tuple(p.named(f"is_{p.name}") for p in PRICE_ACTION)
ALL_PATTERNS = (
    *PRICE_ACTION,
    doji,
    gravestone_doji,
    dragonfly_doji,
    hanging_man,
    bullish_hanging_man,
    bearish_harami,
    bullish_harami,
    dark_cloud_cover,
    piercing_pattern,
    star,
    doji_star,
    shooting_star,
    rain_drop,
    rain_drop_doji,
    morning_star,
    morning_star_doji,
)
