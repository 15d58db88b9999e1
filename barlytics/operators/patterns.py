"""Detect candlestick patterns in bars, or in any table with four OHLC price columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from barlytics.functions.candles import Candle, Pattern
from barlytics.functions.rolling import earlier, lag_columns
from barlytics.functions.values import count_true, null_to_false, parse_decimal
from barlytics.operators.series import Bars, Series
from barlytics.scratch import broadcast_if_small, stage
from barlytics.settings import PRICES


def max_lookback(patterns: Sequence[Pattern]) -> int:
    """Return the number of preceding candles that the longest pattern needs."""
    return max(pattern.bars for pattern in patterns) - 1


def candle_helper_columns(
    window: WindowSpec, patterns: Sequence[Pattern], price_cols: Sequence[str] = PRICES
) -> dict[str, Column]:
    """Build the lagged helper columns that :func:`pattern_flags` reads."""
    lookback = max_lookback(patterns)
    history_flags = {
        f"_has_{n}": F.lag(F.lit(True), n).over(window) for n in range(1, lookback + 1)
    }
    return history_flags | lag_columns(window, price_cols, lookback)


def pattern_flags(
    patterns: Sequence[Pattern], price_cols: Sequence[str] = PRICES
) -> dict[str, Column]:
    """Build a flag column per pattern, null only until the series has enough candles."""
    candles = [
        Candle(*(earlier(name, offset) for name in price_cols))
        for offset in range(max_lookback(patterns), -1, -1)
    ]
    flags = {}
    for pattern in patterns:
        is_match = null_to_false(pattern(*candles))
        has_history = F.col(f"_has_{pattern.bars - 1}")
        flags[pattern.name] = (
            F.when(has_history, is_match) if pattern.bars > 1 else is_match
        )
    return flags


def flag_patterns(
    series: Series, patterns: Sequence[Pattern], price_cols: Sequence[str] = PRICES
) -> Series:
    """Add pattern flags, returning a series so that further ordered operations can be chained."""
    windowed = series
    if lookback := max_lookback(patterns):
        windowed = series.with_windows(
            lambda w: candle_helper_columns(w, patterns, price_cols), before=lookback
        )
    helper_cols = set(windowed.columns) - set(series.columns)
    return windowed.with_columns(pattern_flags(patterns, price_cols)).drop(*helper_cols)


def with_patterns(bars: Bars, *patterns: Pattern) -> DataFrame:
    """Add one flag column per pattern, named after the pattern; see :meth:`Pattern.named`."""
    return flag_patterns(Series.of(bars), patterns).rows


def find_patterns(
    candles: DataFrame,
    patterns: Sequence[Pattern],
    ohlc: Sequence[str] = PRICES,
    keys: Sequence[str] | None = None,
    order: str = "ts",
    newest_first: bool = False,
) -> DataFrame:
    """Add pattern flags to a table with any schema, leaving its existing columns unchanged.

    ``ohlc`` names the open, high, low and close columns, which may be numeric or strings; a missing
    or unparseable price fails every comparison. Rows are partitioned into series by ``keys`` and
    sorted by ``order``. With ``newest_first``, ``order`` is an integer position that is higher for
    older rows.
    """
    prices = dict(zip((f"_{name}" for name in PRICES), read_prices(candles, ohlc)))
    position = F.bitwise_not(order) if newest_first else F.col(order)
    prepared = candles.withColumns({**prices, "_position": position})
    make_series = Series.of if max_lookback(patterns) else Series.bounded
    flagged = flag_patterns(
        make_series(prepared, keys, "_position"), patterns, list(prices)
    )
    return flagged.rows.drop(*prices, "_position")


def read_prices(candles: DataFrame, ohlc: Sequence[str]) -> list[Column]:
    """Return the four OHLC columns as doubles. Raises ``ValueError`` unless all four exist."""
    if isinstance(ohlc, str) or len(ohlc) != len(PRICES):
        raise ValueError(
            f"name exactly four columns (open, high, low, close), not {ohlc!r}"
        )
    if missing_cols := [name for name in ohlc if name not in candles.columns]:
        raise ValueError(f"the table has no columns {missing_cols}")
    return [
        (
            parse_decimal(F.trim(_quoted_column(name)))
            if isinstance(candles.schema[name].dataType, StringType)
            else F.nanvl(_quoted_column(name).cast("double"), F.lit(None))
        )
        for name in ohlc
    ]


def validate_candle_tables(
    candles: DataFrame, ohlc: Sequence[str], key: str, order: str, min_rows: int = 2
) -> DataFrame:
    """Count the missing and unparseable prices in each candle table and assign it a status.

    ``status`` is ``bad_text`` if any price is unparseable, ``too_short`` if there are fewer than
    ``min_rows`` rows, and ``ok`` otherwise. Missing prices alone never fail validation.
    """
    prices = read_prices(candles, ohlc)
    presence_flags = [
        null_to_false(F.trim(_quoted_column(name)) != "") for name in ohlc
    ]
    missing_count = count_true(~is_present for is_present in presence_flags)
    invalid_count = count_true(
        is_present & price.isNull() for is_present, price in zip(presence_flags, prices)
    )
    status = (
        F.when(F.col("bad_values") > 0, "bad_text")
        .when(F.col("row_count") < min_rows, "too_short")
        .otherwise("ok")
    )
    return (
        candles.select(
            key, order, missing_count.alias("_missing"), invalid_count.alias("_bad")
        )
        .groupBy(key)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("_missing").alias("missing_values"),
            F.sum("_bad").alias("bad_values"),
            F.min(F.when(F.col("_bad") > 0, F.col(order))).alias("first_bad_row"),
        )
        .withColumn("status", status)
    )


def parse_candle_tables(
    candles: DataFrame, ohlc: Sequence[str], key: str, order: str
) -> DataFrame:
    """Parse prices as numeric ``open, high, low, close``, dropping tables with any parse error."""
    validation_results = validate_candle_tables(candles, ohlc, key, order)
    invalid_keys = stage(validation_results.where(F.col("bad_values") > 0).select(key))
    prices = (
        price.alias(name) for name, price in zip(PRICES, read_prices(candles, ohlc))
    )
    valid_candles = candles.join(broadcast_if_small(invalid_keys), key, "left_anti")
    return valid_candles.select(key, order, *prices)


def _quoted_column(name: str) -> Column:
    """Reference a column by its backtick-quoted name, which may contain dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")
