"""Multi-timeframe alignment, signal screening, rule evaluation and frequent signal set mining."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.clock import MINUTES_PER_DAY, time_of_day
from barlytics.functions.recurrences import ema_recurrences
from barlytics.functions.signals import comparison_flags, market_pulse, previous
from barlytics.functions.values import count_true, null_to_false
from barlytics.operators.features import add_signals
from barlytics.operators.resample import higher_timeframe_series, stack_timeframes
from barlytics.operators.series import Bars, Series
from barlytics.scratch import stage
from barlytics.settings import (
    COMPARISONS,
    EMA_PERIODS,
    LONGER_TIMEFRAMES,
    PRICES,
    PULSE_PERIODS,
)
from barlytics.shuffles import cluster_if_large

RULE_OPERANDS = (*PRICES, *(f"ema_{period}" for period in EMA_PERIODS))

MINED_SIGNALS = (
    "market_pulse",
    *(f"{left}_ge_{right}" for left, right in COMPARISONS),
    "sar_trend",
    "normal_squeeze_on",
)
MAX_MINED_SIGNALS = 16


def multi_timeframe_pulse(
    bars: Bars, timeframes: Mapping[str, int] = LONGER_TIMEFRAMES
) -> DataFrame:
    """Return each bar's market pulse and that of the latest completed bucket of each timeframe.

    The latest completed bucket is the ticker's last non-empty bucket before the bar's own. Buckets
    whose predecessor has the pulse set are collected into arrays per ticker and day, so a single
    equi-join covers all timeframes.
    """
    if max(timeframes.values()) > MINUTES_PER_DAY:
        raise ValueError("pulses can be aligned on timeframes of up to a day")
    series = Series.of(bars, ["ticker"])

    def bucket_index(minutes: int) -> Column:
        return (time_of_day(F.col("ts")).cast("long") / (minutes * 60)).cast("short")

    def cluster_by_ticker_date(df: DataFrame) -> DataFrame:
        return cluster_if_large(df, series.row_count, "ticker", "trade_date")

    bucket_lists = (
        F.collect_list(
            F.when(F.col("timeframe") == label, bucket_index(minutes))
        ).alias(label)
        for label, minutes in timeframes.items()
    )
    buckets_after_pulse = (
        higher_timeframe_series(series, timeframes)
        .select("close")
        .with_recurrences(*ema_recurrences(PULSE_PERIODS, with_previous=True))
        .rows.where(market_pulse(previous))
        .withColumn("trade_date", F.to_date("ts"))
        .transform(cluster_by_ticker_date)
        .groupBy("ticker", "trade_date")
        .agg(*bucket_lists)
    )
    base_pulse = (
        series.select("close")
        .with_recurrences(*ema_recurrences(PULSE_PERIODS))
        .select(F.to_date("ts").alias("trade_date"), market_pulse().alias("pulse_5min"))
    )
    pulses = {"pulse_5min": F.col("pulse_5min")} | {
        f"pulse_{label.lower()}": null_to_false(
            F.array_contains(label, bucket_index(minutes))
        )
        for label, minutes in timeframes.items()
    }
    return (
        cluster_by_ticker_date(base_pulse.rows)
        .join(buckets_after_pulse, ["ticker", "trade_date"], "left")
        .select("ticker", "ts", *(pulse.alias(name) for name, pulse in pulses.items()))
        .withColumn("timeframes_up", count_true(F.col(name) for name in pulses))
    )


def latest_signal_screen(bars: Bars) -> DataFrame:
    """Return the latest signals for each ticker and timeframe.

    Rows from the latest date in the data are marked ``is_current`` and ranked within their
    timeframe by the number of comparison flags they meet; ties share a rank.
    """
    output_cols = (
        "close",
        "market_pulse",
        "sar_trend",
        "normal_squeeze_on",
        "flags_met",
    )
    fired_bar_no = F.when(F.col("normal_squeeze_fired"), F.col("bar_no"))
    latest = stage(
        add_signals(stack_timeframes(bars).with_row_numbers("bar_no"))
        .rows.withColumn("flags_met", count_true(comparison_flags().values()))
        .groupBy("ticker", "timeframe")
        .agg(
            F.max("ts").alias("ts"),
            *(F.max_by(name, "ts").alias(name) for name in output_cols),
            (F.max("bar_no") - F.max(fired_bar_no)).alias("bars_since_fired"),
        )
    )
    latest_date = latest.agg(F.max(F.to_date("ts"))).scalar()
    flagged = latest.withColumn("is_current", F.to_date("ts") == latest_date)

    # Derive ranks from per-score counts to avoid shuffling a timeframe's tickers into one task.
    score_keys = ["timeframe", "flags_met", "is_current"]
    score_window = Window.partitionBy("timeframe").orderBy(F.desc("flags_met"))
    rank = (
        (F.sum("count").over(score_window) - F.col("count") + 1)
        .cast("int")
        .alias("screen_rank")
    )
    ranks = (
        flagged.where("is_current")
        .groupBy(*score_keys)
        .count()
        .select(*score_keys, rank)
    )
    return flagged.join(ranks, score_keys, "left").select(
        *flagged.columns, "screen_rank"
    )


def is_valid_rule() -> Column:
    """Check that both operands of a comparison rule exactly match a price or EMA column name."""
    left = F.col("left_column")
    right = F.col("right_column")
    return null_to_false(left.isin(*RULE_OPERANDS) & right.isin(*RULE_OPERANDS))


def evaluate_rules(bars: Bars, rules: DataFrame) -> DataFrame:
    """Return, per bar, the ids of the valid ``left_column >= right_column`` rules it satisfies.

    Any number of rules reduces to at most a hundred distinct comparisons. Each becomes one column
    expression carrying the ids of its rules, which avoids a cross join of bars and rules.
    """
    grouped_rules = rules.where(is_valid_rule()).groupBy("left_column", "right_column")
    comparisons = grouped_rules.agg(
        F.concat_ws(",", F.collect_list("rule_id"))
    ).collect()
    empty_ids = F.array().cast("array<bigint>")

    def rule_ids_if_met(left: str, right: str, ids_csv: str) -> Column:
        rule_ids = F.split(F.lit(ids_csv), ",").cast("array<bigint>")
        return F.when(F.col(left) >= F.col(right), rule_ids).otherwise(empty_ids)

    met_ids = F.sort_array(
        F.concat(
            empty_ids, *(rule_ids_if_met(*comparison) for comparison in comparisons)
        )
    )
    return (
        Series.of(bars)
        .select(*PRICES)
        .with_recurrences(*ema_recurrences(EMA_PERIODS))
        .select(met_ids.alias("met"))
        .select(
            F.array_join("met", ",").alias("rules_met"),
            F.size("met").alias("met_count"),
        )
        .rows
    )


def frequent_signal_sets(
    bars: Bars, signals: Sequence[str] = MINED_SIGNALS, min_percent: int = 20
) -> DataFrame:
    """Find the signal sets with at least ``min_percent`` support among bars that have a next bar.

    Bars are counted per exact combination of signals, encoded as a bitmask. Subsets are expanded
    from these counts (at most 2^n rows) rather than from the bars.
    """
    if len(signals) > MAX_MINED_SIGNALS:
        raise ValueError(f"at most {MAX_MINED_SIGNALS} signals can be combined")
    signal_bits = {name: 1 << index for index, name in enumerate(sorted(signals))}
    labelled = Series.of(bars).with_windows(
        lambda window: {"went_up": F.lead("close").over(window) > F.col("close")},
        after=1,
    )
    mask = F.col("mask")
    combination_counts = (
        add_signals(labelled)
        .rows.where(F.col("went_up").isNotNull())
        .groupBy(
            sum(
                F.col(name).cast("int") * bit for name, bit in signal_bits.items()
            ).alias("mask")
        )
        .agg(F.count("*").alias("cases"), F.count_if("went_up").alias("ups"))
    )
    subset = F.col("subset")
    itemsets = stage(
        combination_counts.withColumn("subset", F.explode(F.sequence(F.lit(0), mask)))
        .where(subset.bitwiseAND(mask) == subset)
        .groupBy("subset")
        .agg(F.sum("cases").alias("case_count"), F.sum("ups").alias("up_count"))
    )
    # The empty set matches every case, so the maximum count is the total.
    total_cases = itemsets.agg(F.max("case_count")).scalar()
    signal_names = (
        F.when(subset.bitwiseAND(bit) > 0, name) for name, bit in signal_bits.items()
    )
    return itemsets.where(
        (subset > 0) & (100 * F.col("case_count") >= min_percent * total_cases)
    ).select(
        F.concat_ws(",", *signal_names).alias("signals"),
        F.bit_count(subset).alias("set_size"),
        "case_count",
        "up_count",
    )
