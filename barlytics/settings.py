"""Market conventions and default parameters shared by all jobs."""

from datetime import datetime, timedelta

PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")

# The source timeframe and the timeframes resampled from it, with durations in minutes.
BASE_TIMEFRAME = "5Min"
BASE_MINUTES = 5
LONGER_TIMEFRAMES = {"15Min": 15, "30Min": 30, "1H": 60, "4H": 240, "1D": 1440}
TIMEFRAMES = (BASE_TIMEFRAME, *LONGER_TIMEFRAMES)

# Regular trading hours, as wall-clock offsets from midnight.
MARKET_OPEN = timedelta(hours=9, minutes=30)
MARKET_CLOSE = timedelta(hours=16)

# Indicator lookback periods, in bars.
EMA_PERIODS = (8, 13, 21, 34, 50, 200)
PULSE_PERIODS = (8, 21, 34)
MACD_PERIODS = (12, 26)
MACD_SIGNAL_PERIOD = 9
CCI_PERIOD = 20
ATR_PERIOD = 14
BALANCE_OF_POWER_PERIOD = 14
SMA_PERIOD = 20
DEVIATION_PERIOD = 120

# Half-widths of the Bollinger bands (in standard deviations) and Keltner channels (in ATRs).
BOLLINGER_WIDTH = 2.0
KELTNER_WIDTHS = {"normal": 1.5, "aggressive": 2.0, "slow": 1.0}

# Start timestamp of the feature table's anchored VWAP.
VWAP_ANCHOR = datetime(2021, 9, 1)

# Pairs of feature columns that get a `left >= right` flag.
COMPARISONS = (
    ("close", "vwap"),
    *(("close", f"ema_{period}") for period in EMA_PERIODS),
    *(("ema_21", f"ema_{period}") for period in (34, 50, 200)),
)

# Funds used to track market conditions, and the benchmark for the overall market.
BASKET = ("VXX", "SPY", "USO", "JNK", "IYR", "HYG", "EEM", "GLD", "TLT")
MARKET_TICKER = "SPY"

# Default number of ticker hash buckets per month for new tables.
TICKER_BUCKETS = 2
