"""Aggregate bars and trades into higher-timeframe bars.

Buckets are aligned to wall-clock midnight, include their start, exclude their end and are labelled
by their start. Multi-day buckets are aligned to a Monday. Empty buckets produce no row.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.clock import (
    MINUTES_PER_DAY,
    bucket_start,
    validate_bucket_minutes,
    floor_seconds,
    from_micros,
    from_seconds,
    day_start,
    to_micros,
    to_seconds,
)
from barlytics.functions.values import is_finite
from barlytics.operators.cleaning import (
    BAR_KEY,
    DAY,
    partition_key_if_present,
    valid_trades,
    with_partition_columns,
)
from barlytics.operators.series import Bars, Series, latest_versions
from barlytics.settings import (
    BAR_VALUES,
    BASE_MINUTES,
    BASE_TIMEFRAME,
    LONGER_TIMEFRAMES,
    PRICES,
)
from barlytics.shuffles import repartition_by_keys, cluster_if_large


def ohlcv_aggregates(order: str = "ts") -> list[Column]:
    """Return the aggregates that merge bars into one. Nulls are ignored independently per column."""

    def order_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.col(order))

    return [
        F.min_by("open", order_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order_if_not_null("close")).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
    ]


def resample(
    bars: DataFrame, minutes: int, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Resample bars to a width of ``minutes``, with the number of source bars in ``bar_count``.

    If the input is partitioned by additional columns, pass them as ``partition_cols`` to avoid
    another shuffle. No bucket may span more than one of these partitions.
    """
    bucket_ts = bucket_start(F.col("ts"), minutes).alias("ts")
    return bars.groupBy("ticker", *partition_cols, bucket_ts).agg(
        *ohlcv_aggregates(), F.count("*").alias("bar_count")
    )


def resample_raw(raw_bars: DataFrame, minutes: int) -> DataFrame:
    """Resample raw rows, using the finite prices in the last-loaded version of each bar.

    A bucket is dropped only if one of its four prices is still null after aggregation.
    """
    latest = latest_versions(raw_bars.where(F.col("ts").isNotNull()), BAR_KEY, "bar_id")
    finite_prices = {
        name: F.when(is_finite(F.col(name)), F.col(name)) for name in PRICES
    }
    return resample(latest.withColumns(finite_prices), minutes).dropna(subset=PRICES)


def roll_up(
    bars: DataFrame,
    timeframes: Mapping[str, int] = LONGER_TIMEFRAMES,
    target_buckets: DataFrame | None = None,
    target_count: int = 0,
) -> DataFrame:
    """Aggregate bars to several timeframes, given as a mapping of label to width in minutes.

    The input is pre-aggregated once, to the greatest common divisor of the widths, and only those
    rows are exploded per timeframe. ``target_buckets`` restricts the work to the given
    ``ticker, timeframe, ts`` keys. ``target_count``, the expected number of these keys, is used to
    split a large job into enough tasks.
    """
    second = floor_seconds(
        to_seconds(F.col("ts")), math.gcd(*timeframes.values())
    ).alias("second")
    preaggregated = bars.groupBy("ticker", second).agg(
        *ohlcv_aggregates(), F.count("*").alias("bar_count")
    )
    exploded = _explode_timeframes(preaggregated, timeframes)
    keys = ["ticker", "timeframe", "bucket"]
    if target_buckets is not None:
        exploded = cluster_if_large(exploded, target_count, *keys)
        exploded = exploded.join(
            target_buckets.withColumn("bucket", to_seconds(F.col("ts"))),
            keys,
            "left_semi",
        )
    aggregated = exploded.groupBy(*keys).agg(
        *ohlcv_aggregates("second"), F.sum("bar_count").alias("bar_count")
    )
    return aggregated.select(*_bucket_key(), *BAR_VALUES, "bar_count")


def enclosing_buckets(
    df: DataFrame, timeframes: Mapping[str, int] = LONGER_TIMEFRAMES
) -> DataFrame:
    """Return the distinct ``ticker, timeframe, ts`` keys of the buckets containing the input rows."""
    timestamps = df.select("ticker", to_seconds(F.col("ts")).alias("second"))
    return _explode_timeframes(timestamps, timeframes).select(*_bucket_key()).distinct()


def _explode_timeframes(df: DataFrame, timeframes: Mapping[str, int]) -> DataFrame:
    """Emit each row once per ``timeframe``, with the ``bucket`` that contains its ``second``."""
    widths = [validate_bucket_minutes(minutes) for minutes in timeframes.values()]
    timeframe_map = F.map_from_arrays(F.lit(list(timeframes)), F.lit(widths))
    exploded = df.select("*", F.explode(timeframe_map).alias("timeframe", "minutes"))
    return exploded.withColumn(
        "bucket", floor_seconds(F.col("second"), F.col("minutes"))
    )


def _bucket_key() -> list[Column]:
    return [
        F.col("ticker"),
        F.col("timeframe"),
        from_seconds(F.col("bucket")).alias("ts"),
    ]


def stack_timeframes(
    bars: Bars, timeframes: Mapping[str, int] = LONGER_TIMEFRAMES
) -> Series:
    """Return one series per ticker and timeframe: the base bars plus the :func:`roll_up` bars.

    Bars are shuffled by ticker, if they are not already, before being exploded per timeframe.
    Series partitioned by ``DAY`` keep that partitioning, so no task holds a ticker's full history.
    """
    base = Series.of(bars, ["ticker"]).select(*BAR_VALUES)
    partition_cols = partition_key_if_present(base, DAY)
    if partition_cols and max(timeframes.values(), default=0) > MINUTES_PER_DAY:
        raise ValueError(
            "buckets of several days need series that are not divided by day"
        )
    base = base.clustered_by("ticker", *partition_cols)
    base = base.with_long_staged() if timeframes else base
    stacked = base.with_columns({"timeframe": F.lit(BASE_TIMEFRAME)}).by("timeframe")
    if timeframes:
        stacked = replace(
            stacked,
            short=_aggregate_all_timeframes(base.short, timeframes, partition_cols),
        )
        if base.long is not None:
            stacked = stacked.plus_bounded(
                _roll_up_long_series(base, timeframes).drop("bar_count")
            )
    return stacked.select(*BAR_VALUES)


def higher_timeframe_series(
    bars: Bars, timeframes: Mapping[str, int] = LONGER_TIMEFRAMES
) -> Series:
    """Return the :func:`roll_up` bars as series, reusing the input's partitioning by ticker."""
    base = Series.of(bars, ["ticker"]).select(*BAR_VALUES).clustered_by("ticker")
    rolled_up = replace(
        Series.bounded(roll_up(base.short, timeframes)), short_count=base.short_count
    )
    return (
        rolled_up
        if base.long is None
        else rolled_up.plus_bounded(_roll_up_long_series(base, timeframes))
    )


def _roll_up_long_series(base: Series, timeframes: Mapping[str, int]) -> DataFrame:
    partition_cols = partition_key_if_present(base, DAY)
    rolled_up = with_partition_columns(roll_up(base.long, timeframes), partition_cols)
    # Co-partition both sides of the union to avoid a second shuffle of the short series.
    return repartition_by_keys(rolled_up, base.short_count, "ticker", *partition_cols)


def _aggregate_all_timeframes(
    bars: DataFrame, timeframes: Mapping[str, int], partition_cols: Sequence[str]
) -> DataFrame:
    """Compute base and higher-timeframe bars in one pass, treating each base bar as its own bucket."""
    widths = {BASE_TIMEFRAME: 0} | {
        name: validate_bucket_minutes(width) for name, width in timeframes.items()
    }
    timeframe_map = F.map_from_arrays(F.lit(list(widths)), F.lit(list(widths.values())))
    micros = F.col("micros")
    minutes = F.col("minutes")
    start = F.when(
        minutes > 0, floor_seconds(F.col("second"), minutes) * 10**6
    ).otherwise(micros)
    return (
        bars.withColumns(
            {"micros": to_micros(F.col("ts")), "second": to_seconds(F.col("ts"))}
        )
        .select("*", F.explode(timeframe_map).alias("timeframe", "minutes"))
        .groupBy("ticker", *partition_cols, "timeframe", start.alias("start"))
        .agg(*ohlcv_aggregates("micros"))
        .select(
            "ticker",
            *partition_cols,
            "timeframe",
            from_micros(F.col("start")).alias("ts"),
            *BAR_VALUES
        )
    )


def daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per ticker and ``trade_date``, including extended hours."""
    return bars.groupBy("ticker", F.to_date("ts").alias("trade_date")).agg(
        *ohlcv_aggregates()
    )


def weekly_monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate bars to calendar weeks starting on Monday (``1W``) and to months (``1M``)."""
    periods = (
        F.struct(
            F.lit(label).alias("timeframe"),
            day_start(F.trunc("trade_date", unit)).alias("ts"),
        )
        for label, unit in (("1W", "week"), ("1M", "month"))
    )
    return (
        daily_bars(bars)
        .select("*", F.inline(F.array(*periods)))
        .groupBy("ticker", "timeframe", "ts")
        .agg(
            *ohlcv_aggregates("trade_date"),
            F.count("*").cast("int").alias("trading_days")
        )
    )


def trades_to_bars(trades: DataFrame, minutes: int = BASE_MINUTES) -> DataFrame:
    """Aggregate raw trades into bars, breaking timestamp ties by ``trade_id``."""
    sort_key = F.struct("ts", "trade_id")
    return (
        valid_trades(trades)
        .groupBy("ticker", bucket_start(F.col("ts"), minutes).alias("ts"))
        .agg(
            F.min_by("price", sort_key).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", sort_key).alias("close"),
            F.sum("shares").alias("volume"),
            F.count("*").alias("trade_count"),
            (F.sum(F.col("price") * F.col("shares")) / F.sum("shares")).alias(
                "trade_vwap"
            ),
        )
    )
