"""Summary statistics for large tables: quantiles, distinct counts and high-volume price levels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.values import simple_return
from barlytics.operators.cleaning import valid_trades
from barlytics.operators.series import Bars, Series

# 2^14 registers give a HyperLogLog sketch a standard error of about 0.8%.
SKETCH_BITS = 14


def return_quantiles(
    bars: Bars,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate the percentiles of each series' bar-to-bar returns with a mergeable sketch.

    Each result is an observed return with a relative rank error of at most ``1 / accuracy``.
    """
    series = (
        Series.of(bars)
        .select("close")
        .where(F.col("close") > 0)
        .with_windows(
            lambda window: {"previous_close": F.lag("close").over(window)}, before=1
        )
        .where(F.col("previous_close").isNotNull())
    )
    bar_return = simple_return(F.col("previous_close"), F.col("close"))
    quantiles = F.percentile_approx(
        bar_return, [p / 100 for p in percentiles], accuracy
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return (
        series.rows.groupBy(*series.keys)
        .agg(F.count("*").alias("return_count"), quantiles.alias("quantiles"))
        .select("*", F.explode(percentile_map).alias("percentile", "bar_return"))
        .select(*series.keys, "percentile", "return_count", "bar_return")
    )


def coverage_counts(raw_bars: DataFrame) -> DataFrame:
    """Count rows and approximate distinct tickers, ticker-days and bars by month, year and ``all``.

    HyperLogLog sketches are built once per month, then merged for the longer periods.
    """
    key_hashes = {
        "ticker_count": F.xxhash64("ticker"),
        "ticker_days": F.xxhash64("ticker", F.to_date("ts")),
        "distinct_bars": F.xxhash64("ticker", "ts"),
    }
    monthly_df = (
        raw_bars.where(F.col("ts").isNotNull())
        .groupBy(F.trunc(F.to_date("ts"), "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(key, SKETCH_BITS).alias(name)
                for name, key in key_hashes.items()
            ),
        )
    )
    year = F.format_string("%04d", F.year("month"))
    periods = F.array(
        F.format_string("%s-%02d", year, F.month("month")), year, F.lit("all")
    )
    return (
        monthly_df.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in key_hashes
            ),
        )
    )


def busiest_price_levels(trades: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the prices, in whole cents, with at least ``min_percent`` of a ticker's share volume.

    Trades are shuffled once for deduplication, then aggregated to a small number of price levels.
    The sums are exact.
    """
    cents = F.col("price") * 100 + 0.5
    levels_df = (
        valid_trades(trades)
        .where(cents < 2.0**63)
        .groupBy("ticker", F.floor(cents).alias("price_cents"))
        .agg(F.sum("shares").alias("level_shares"))
    )
    totals_df = levels_df.groupBy("ticker").agg(
        F.sum("level_shares").alias("total_shares")
    )
    level_shares, total_shares = (
        F.col(name).cast("decimal(20,0)") for name in ("level_shares", "total_shares")
    )
    return levels_df.join(totals_df, "ticker").where(
        100 * level_shares >= min_percent * total_shares
    )
