"""Validate and deduplicate loaded bars, feed messages and trades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.clock import SECONDS_PER_DAY, floor_seconds, to_seconds
from barlytics.functions.values import all_of, is_finite
from barlytics.operators.series import Series, latest_versions
from barlytics.scratch import broadcast_if_small, stage
from barlytics.settings import BAR_VALUES, BASE_MINUTES, PRICES

BAR_KEY = ["ticker", "ts"]

# Optional partition columns that split a ticker's history, for partition-local computations.
DAY = "_day"
SLOT_TIME = "_slot_time"


def is_valid_bar() -> Column:
    """Return whether a row has a timestamp, four finite prices and a volume. Never null."""
    has_required_values = all_of(
        F.col(name).isNotNull() for name in ("ts", *BAR_VALUES)
    )
    return has_required_values & all_of(is_finite(F.col(name)) for name in PRICES)


def valid_bars(raw_bars: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the last-loaded valid row per ticker and timestamp, counting the valid ``versions``.

    An invalid restatement never overrides a valid bar, and outliers are left unchanged. If the
    input is already partitioned by extra columns derived from ticker and timestamp, pass them as
    ``within`` to avoid another shuffle.
    """
    latest_values = (F.max_by(name, "bar_id").alias(name) for name in BAR_VALUES)
    return (
        raw_bars.where(is_valid_bar())
        .groupBy(*within, *BAR_KEY)
        .agg(
            F.max("bar_id").alias("bar_id"),
            *latest_values,
            F.count("*").alias("versions")
        )
        .drop(*within)
    )


def valid_series(raw_bars: DataFrame, partition_cols: Sequence[str] = ()) -> Series:
    """Return the bars of :func:`valid_bars` as a series, using one shuffle to clean and sort them.

    With ``partition_cols``, each partition of a ticker's history is a separate series. This keeps
    tasks balanced regardless of history length or ticker skew.
    """
    series = Series.of(
        with_partition_columns(raw_bars, partition_cols), ["ticker", *partition_cols]
    )
    return series.where(is_valid_bar()).keep_latest("bar_id").select(*BAR_VALUES)


def with_partition_columns(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add the requested partition columns, derived from ``ts``."""
    slot_start = floor_seconds(to_seconds(F.col("ts")), BASE_MINUTES)
    partition_exprs = {
        DAY: F.to_date("ts"),
        SLOT_TIME: F.pmod(slot_start, F.lit(SECONDS_PER_DAY)),
    }
    return df.withColumns({name: partition_exprs[name] for name in partition_cols})


def partition_key_if_present(data: DataFrame | Series, col_name: str) -> list[str]:
    """Return the column, if present, as an extra grouping key that avoids a reshuffle."""
    return [col_name] if col_name in data.columns else []


def closing_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the :func:`valid_bars` needed for each day's last close and last positive close.

    Each day's last bar is found by map-side aggregation, so the full history is never shuffled.
    Only the rare days whose last bar has a non-positive close are fully deduplicated.
    """
    day_key = ["ticker", "trade_date"]
    valid_df = raw_bars.where(is_valid_bar()).withColumn("trade_date", F.to_date("ts"))
    latest_bar = F.max(F.struct("ts", "bar_id", *BAR_VALUES)).alias("newest")
    last_bars = stage(
        valid_df.groupBy(*day_key).agg(latest_bar).select(*day_key, "newest.*")
    )
    non_positive_days = broadcast_if_small(
        last_bars.where(F.col("close") <= 0).select(*day_key)
    )
    full_day_bars = valid_bars(valid_df.join(non_positive_days, day_key, "left_semi"))
    columns = [*BAR_KEY, *BAR_VALUES]
    return (
        last_bars.where(F.col("close") > 0)
        .select(*columns)
        .union(full_day_bars.select(*columns))
    )


def is_valid_message() -> Column:
    """Return whether a feed message is a valid bar or a withdrawal with a bar timestamp."""
    return F.col("ts").isNotNull() & (F.col("withdrawn") | is_valid_bar())


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest valid feed message per ticker and timestamp."""
    valid_df = messages.where(is_valid_message())
    projected_df = valid_df.select(*BAR_KEY, *BAR_VALUES, "withdrawn", "update_id")
    return latest_versions(projected_df, BAR_KEY, "update_id")


def is_valid_trade() -> Column:
    """Return whether a trade has a timestamp, a finite positive price and positive shares."""
    price = F.col("price")
    return (
        F.col("ts").isNotNull() & is_finite(price) & (price > 0) & (F.col("shares") > 0)
    )


def valid_trades(trades: DataFrame) -> DataFrame:
    """Return the valid trades with duplicate deliveries removed."""
    valid_df = trades.where(is_valid_trade())
    return valid_df.select("trade_id", "ticker", "ts", "price", "shares").distinct()
