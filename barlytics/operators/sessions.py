"""Trading session summaries and intraday volume analysis per ticker."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.clock import in_regular_hours, time_of_day
from barlytics.functions.values import simple_return
from barlytics.operators.cleaning import SLOT_TIME, partition_key_if_present
from barlytics.operators.daily import ticker_date_window
from barlytics.operators.resample import resample
from barlytics.settings import BASE_MINUTES, MARKET_CLOSE, MARKET_OPEN


def session_summary(bars: DataFrame) -> DataFrame:
    """Compute pre-market, regular and after-hours volume and the opening gap per ticker and date.

    ``gap`` is the return from the most recent prior regular close to the regular open.
    ``gap_filled`` indicates whether the session traded back to that close.
    """
    bar_time = time_of_day(F.col("ts"))
    is_regular = in_regular_hours(F.col("ts"))

    def sum_volume_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("volume")).otherwise(0))

    daily_df = bars.groupBy("ticker", F.to_date("ts").alias("trade_date")).agg(
        sum_volume_if(bar_time < MARKET_OPEN).alias("pre_volume"),
        sum_volume_if(is_regular).alias("regular_volume"),
        sum_volume_if(bar_time > MARKET_CLOSE).alias("post_volume"),
        F.min_by("open", F.when(is_regular, F.col("ts"))).alias("regular_open"),
        F.max(F.when(is_regular, F.col("high"))).alias("regular_high"),
        F.min(F.when(is_regular, F.col("low"))).alias("regular_low"),
        F.max_by("close", F.when(is_regular, F.col("ts"))).alias("regular_close"),
    )
    prior_window = ticker_date_window().rowsBetween(Window.unboundedPreceding, -1)
    prior_close = F.col("prior_close")
    regular_open = F.col("regular_open")
    gap_up_filled = F.col("regular_low") <= prior_close
    gap_down_filled = F.col("regular_high") >= prior_close
    is_gap_filled = F.when(regular_open >= prior_close, gap_up_filled).otherwise(
        gap_down_filled
    )
    return (
        daily_df.withColumn(
            "prior_close", F.last("regular_close", ignorenulls=True).over(prior_window)
        )
        .withColumn("gap", simple_return(prior_close, regular_open))
        .withColumn("gap_filled", F.when(F.col("gap").isNotNull(), is_gap_filled))
    )


def relative_volume_spikes(
    bars: DataFrame, days: int = 20, multiple: int = 5
) -> DataFrame:
    """Find 5-minute slots with at least ``multiple`` times the ticker's baseline volume.

    The baseline is the mean over the previous ``days`` dates that have a bar at that time of day.
    Input partitioned by ``SLOT_TIME`` keeps that partitioning, so that no task processes a
    ticker's full history.
    """
    partition_cols = partition_key_if_present(bars, SLOT_TIME)
    slot_window = Window.partitionBy("ticker", *partition_cols, "clock").orderBy("ts")
    # The rolling sum is the difference of two cumulative sums, which is exact for integers.
    prefix_sum = F.col("before")
    rolling_sum = F.col("recent")
    volume = F.col("volume")
    decimal_type = "decimal(20,0)"
    return (
        resample(bars, BASE_MINUTES, partition_cols)
        .withColumn("clock", time_of_day(F.col("ts")))
        .withColumn("before", F.sum(volume).over(slot_window) - volume)
        .withColumn("recent", prefix_sum - F.lag(prefix_sum, days).over(slot_window))
        .where(
            (rolling_sum > 0)
            & (
                volume.cast(decimal_type) * days
                >= rolling_sum.cast(decimal_type) * multiple
            )
        )
        .select("ticker", "ts", "volume", (rolling_sum / days).alias("usual_volume"))
        .withColumn("relative_volume", volume / F.col("usual_volume"))
    )
