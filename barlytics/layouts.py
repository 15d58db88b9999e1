"""CSV output schemas: the internal name, display header and type of each column, in order."""

from collections.abc import Iterable
from typing import NamedTuple

from barlytics.settings import COMPARISONS, EMA_PERIODS, KELTNER_WIDTHS


class Field(NamedTuple):
    name: str
    header: str
    type: str = "double"


Layout = tuple[Field, ...]

_TIMESTAMP_FIELD = Field("ts", "DateTime", "timestamp_ntz")
_BAR_FIELDS = (
    _TIMESTAMP_FIELD,
    Field("open", "Open"),
    Field("high", "High"),
    Field("low", "Low"),
    Field("close", "Close"),
    Field("volume", "Volume", "bigint"),
)
_EMA_FIELDS = tuple(Field(f"ema_{period}", f"{period} EMA") for period in EMA_PERIODS)
_REGULAR_HOURS_FIELD = Field("regular_hours", "Regular Market Hours", "boolean")
_MARKET_PULSE_FIELD = Field("market_pulse", "Market Pulse", "boolean")
_VWAP_FIELD = Field("vwap", "VWAP")
_OPERAND_HEADERS = {"close": "Close Price"} | {
    field.name: field.header for field in (_VWAP_FIELD, *_EMA_FIELDS)
}
_COMPARISON_FIELDS = tuple(
    Field(
        f"{left}_ge_{right}",
        f"{_OPERAND_HEADERS[left]} >= {_OPERAND_HEADERS[right]}",
        "boolean",
    )
    for left, right in COMPARISONS
)
_BASKET_FLAG_FIELDS = (
    Field("open_ge_daily_open", "Price >= Today's Open Price", "boolean"),
    Field("daily_market_pulse", "Daily Market Pulse", "boolean"),
)
_SQUEEZE_FIELDS = (
    Field("bb_lower", "Lower Bollinger Band"),
    Field("bb_upper", "Upper Bollinger Band"),
    Field("kc_lower", "Lower Keltner Channel"),
    Field("kc_upper", "Upper Keltner Channel"),
    Field("squeeze_on", "TTM Squeeze On", "boolean"),
    Field("squeeze_fired", "Squeeze Fired", "boolean"),
)

FEATURE_SHEET: Layout = (
    *_BAR_FIELDS,
    *(
        field
        for ema in _EMA_FIELDS
        for field in (ema, Field(f"{ema.name}_dev", f"Price to {ema.header} Var. %"))
    ),
    _REGULAR_HOURS_FIELD,
    _MARKET_PULSE_FIELD,
    Field("bar_vwap", "Intraday VWAP"),
    _VWAP_FIELD,
    *_COMPARISON_FIELDS,
    Field("macd", "MACD"),
    Field("macd_fast_ema", "MACD Fast EMA"),
    Field("macd_slow_ema", "MACD Slow EMA"),
    Field("cci", "CCI"),
    Field("atr", "ATR"),
    Field("stdev_120", "ZScore"),
    Field("sar", "Parabolic SAR"),
    Field("sar_ge_close", "Parabolic SAR >= Close", "boolean"),
    Field("sar_trend", "Parabolic SAR Trend", "boolean"),
    Field("bop", "Balance of Power"),
    Field("sma_20", "20 SMA"),
    *(
        Field(
            f"{variant}_{field.name}", f"{variant.title()} {field.header}", field.type
        )
        for variant in KELTNER_WIDTHS
        for field in _SQUEEZE_FIELDS
    ),
    Field("is_inverted_hammer", "Is Inverted Hammer", "boolean"),
    Field("is_hammer", "Is Hammer", "boolean"),
    Field("is_bearish_engulfing", "Is Bearish Engulfing", "boolean"),
    Field("is_bullish_engulfing", "Is Bullish Engulfing", "boolean"),
    Field("timeframe", "Time Frame", "string"),
)

TREND_SHEET: Layout = (
    *_BAR_FIELDS,
    *_EMA_FIELDS,
    _MARKET_PULSE_FIELD,
    _VWAP_FIELD,
    *_COMPARISON_FIELDS,
    _REGULAR_HOURS_FIELD,
)

BASKET_SHEET: Layout = (
    _TIMESTAMP_FIELD,
    Field("ticker", "Ticker", "string"),
    *_BASKET_FLAG_FIELDS,
)


def wide_basket_sheet(tickers: Iterable[str]) -> Layout:
    """Build the wide-format basket layout, with two flag columns per ticker."""
    flag_fields = (
        Field(f"{ticker.lower()}_{field.name}", f"{ticker}: {field.header}", field.type)
        for ticker in tickers
        for field in _BASKET_FLAG_FIELDS
    )
    return (_TIMESTAMP_FIELD, *flag_fields)
