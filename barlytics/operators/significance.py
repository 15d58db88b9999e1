"""Test whether signals predict the next bar's direction, with multiple-testing correction."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barlytics.functions.candles import PRICE_ACTION_FLAGS
from barlytics.functions.recurrences import ParabolicSar, ema_recurrences
from barlytics.functions.signals import Squeeze, market_pulse, sar_flags
from barlytics.operators.patterns import (
    candle_helper_columns,
    max_lookback,
    pattern_flags,
)
from barlytics.operators.resample import stack_timeframes
from barlytics.operators.rotations import rotation_tests
from barlytics.operators.series import Bars, Series
from barlytics.scratch import broadcast_if_small, stage, stage_result
from barlytics.settings import KELTNER_WIDTHS, PRICES, PULSE_PERIODS

SIGNALS = (
    "market_pulse",
    "sar_trend",
    *(f"{variant}_squeeze_fired" for variant in KELTNER_WIDTHS),
    *(pattern.name for pattern in PRICE_ACTION_FLAGS),
)


def signal_significance(bars: Bars) -> DataFrame:
    """Run a rotation test per ticker, timeframe and signal in ``SIGNALS``, and add its ``q_value``.

    Every bar but the last of its series is an observation, labeled up if the next close is higher.
    """

    def build_window_cols(window: WindowSpec) -> dict[str, Column]:
        is_up = F.lead("close").over(window) > F.col("close")
        return {"is_up": is_up, **candle_helper_columns(window, PRICE_ACTION_FLAGS)}

    def run_rotation_tests() -> DataFrame:
        pattern_cols = pattern_flags(PRICE_ACTION_FLAGS)
        observations = (
            series.with_windows(
                build_window_cols, before=max_lookback(PRICE_ACTION_FLAGS), after=1
            )
            .with_columns(pattern_cols)
            .select("high", "low", "close", "is_up", *pattern_cols)
            .with_recurrences(
                *ema_recurrences(PULSE_PERIODS),
                ParabolicSar(),
                *Squeeze().recurrences(),
            )
            .with_columns(
                {"market_pulse": market_pulse()} | sar_flags() | Squeeze().columns()
            )
        )
        return rotation_tests(
            observations.where(F.col("is_up").isNotNull()), SIGNALS, "is_up"
        )

    series = stack_timeframes(bars).select(*PRICES)
    return with_q_values(stage_result(series.short.sparkSession, run_rotation_tests))


def with_q_values(tests_df: DataFrame) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjusted ``p_value`` across all staged rows.

    Treating tests with ``q_value <= alpha`` as significant controls the false discovery rate at
    ``alpha``. Tied p-values are ranked once, and the ranking avoids a single-task global sort.
    """
    p_value = F.col("p_value")
    num_tests = tests_df.count()
    ascending = Series.of(
        stage(tests_df.groupBy(p_value).count()), keys=[], order="p_value"
    )
    ranked_df = ascending.with_running_sums({"rank": F.col("count")}).rows
    # Compute the running minimum in descending p-value order as a running maximum of negations.
    descending = Series.of(
        stage(ranked_df.withColumn("minus_p", -p_value)), keys=[], order="minus_p"
    )
    adjusted_df = descending.with_running_maxima(
        {"minus_q": -p_value * (num_tests / F.col("rank"))}
    ).rows
    q_values_df = stage(
        adjusted_df.select(p_value, (-F.col("minus_q")).alias("q_value"))
    )
    return tests_df.join(broadcast_if_small(q_values_df), "p_value").select(
        *tests_df.columns, "q_value"
    )
