"""Measure look-ahead bias: how the final bar table differs from point-in-time data.

A backtest on the final table sees bars before they arrived, and corrections before they were made.
These metrics quantify the impact using the events from :mod:`barlytics.operators.history`.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.clock import timestamp_ntz_literal
from barlytics.functions.values import any_of, null_to_false
from barlytics.operators import history
from barlytics.operators.changes import BUCKET_KEY
from barlytics.operators.cleaning import BAR_KEY
from barlytics.operators.features import feature_table
from barlytics.operators.series import Series
from barlytics.operators.significance import SIGNALS
from barlytics.scratch import broadcast_if_small, stage
from barlytics.settings import BAR_VALUES, BASE_MINUTES
from barlytics.shuffles import cluster_if_large

MISMATCH_CAUSES = ("late", "corrected", "withdrawn")
WAIT_MINUTES = (1, 5, 60, 1440)


def with_known_and_final_bars(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add the ``known_bar`` as of each row's ``ts``, and the ``final_bar`` from the final table.

    Where they differ, ``cause`` is the first that applies: the known bar is eventually
    ``withdrawn``, a newer bar arrived ``late``, or the known bar's values were ``corrected``.
    """
    events = stage(events)
    with_final_df = history.with_known_bar(
        df, history.bars_to_events(history.final_bars(events))
    )
    joined_df = history.with_known_bar(
        with_final_df.withColumnRenamed("known_bar", "final_bar"), events
    )
    known_bar = F.col("known_bar")
    final_bar = F.col("final_bar")
    return joined_df.withColumn(
        "cause",
        F.when(known_bar.isNotNull() & known_bar["final_close"].isNull(), "withdrawn")
        .when(~known_bar["ts"].eqNullSafe(final_bar["ts"]), "late")
        .when(
            any_of(known_bar[name] != final_bar[name] for name in BAR_VALUES),
            "corrected",
        ),
    )


def daily_look_ahead_exposure(df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`with_known_and_final_bars` per ticker and date.

    Reports row counts by cause and the largest absolute gap between the known and final close.
    """
    return df.groupBy("ticker", F.to_date("ts").alias("trade_date")).agg(
        F.count("*").alias("trade_count"),
        *(
            F.count_if(F.col("cause") == cause).alias(f"{cause}_count")
            for cause in MISMATCH_CAUSES
        ),
        F.max(F.abs(F.col("final_bar.close") - F.col("known_bar.close"))).alias(
            "max_close_gap"
        ),
    )


def settling_counts(
    versions: DataFrame, wait_minutes: Sequence[int] = WAIT_MINUTES
) -> DataFrame:
    """Count each ticker's live-feed bars by their status ``wait_minutes`` after the bar ended.

    A bar is ``missing`` if it has not arrived, ``provisional`` if it will later be corrected or
    withdrawn, and otherwise ``settled``. Bars from the loaded history have no arrival time and are
    excluded.
    """
    bar_lifecycles = versions.groupBy(*BAR_KEY).agg(
        F.bool_and(F.col("known_from").isNotNull()).alias("is_live"),
        F.min("known_from").alias("arrived"),
        F.max(F.greatest("known_from", "known_until")).alias("last_changed"),
    )
    cutoff = F.col("ts") + F.lit(timedelta(minutes=1)) * (
        F.col("wait_minutes") + BASE_MINUTES
    )
    has_arrived = F.col("arrived") <= cutoff
    is_settled = F.col("last_changed") <= cutoff
    return (
        bar_lifecycles.where("is_live")
        .withColumn("wait_minutes", F.explode(F.lit(sorted(set(wait_minutes)))))
        .groupBy("ticker", "wait_minutes")
        .agg(
            F.count_if(~has_arrived).alias("missing"),
            F.count_if(has_arrived & ~is_settled).alias("provisional"),
            F.count_if(is_settled).alias("settled"),
        )
    )


def restated_signals(
    events: DataFrame, as_of: datetime = datetime.min, signals: Sequence[str] = SIGNALS
) -> DataFrame:
    """Return the signal flags that later messages changed in the feature table built at ``as_of``.

    There is one row per ``ticker, timeframe, ts, signal``, whose ``change`` is ``appeared`` or
    ``vanished``. A missing bar has no signal. Each ticker is compared through its last date in the
    ``as_of`` snapshot, and only tickers with a later message on or before that date are computed.
    """
    snapshot_bars = history.get_bars_as_of(events, as_of)
    trade_date = F.to_date("ts")
    later_events = events.where(F.col("sent_at") > timestamp_ntz_literal(as_of))
    affected_ranges = stage(
        snapshot_bars.groupBy("ticker")
        .agg(F.max(trade_date).alias("last_date"))
        .join(
            later_events.groupBy("ticker").agg(
                F.min(trade_date).alias("first_revised")
            ),
            "ticker",
        )
        .where(F.col("first_revised") <= F.col("last_date"))
    )

    def build_affected_series(bars: DataFrame) -> Series:
        affected_bars = bars.join(broadcast_if_small(affected_ranges), "ticker").where(
            trade_date <= F.col("last_date")
        )
        return Series.of(stage(affected_bars.select(*BAR_KEY, *BAR_VALUES)))

    snapshots = {
        "then": build_affected_series(snapshot_bars),
        "now": build_affected_series(history.final_bars(events)),
    }

    def encode_signal_flags(snapshot: str) -> DataFrame:
        """Encode each row's flags as a bit string. None can change before ``first_revised``."""
        flag_bits = F.concat(
            *(F.when(F.col(name), "1").otherwise("0") for name in signals)
        )
        return (
            feature_table(snapshots[snapshot], columns=["timeframe", "ts", *signals])
            .join(broadcast_if_small(affected_ranges), "ticker")
            .where(trade_date >= F.col("first_revised"))
            .select(*BUCKET_KEY, flag_bits.alias(snapshot))
            .transform(cluster_if_large, snapshots["now"].row_count, *BUCKET_KEY)
        )

    def classify_change(index: int) -> Column:
        was_set, is_set = (
            null_to_false(F.substring(snapshot, index + 1, 1) == "1")
            for snapshot in snapshots
        )
        return F.when(is_set & ~was_set, "appeared").when(was_set & ~is_set, "vanished")

    changes = F.map_from_arrays(
        F.lit(list(signals)), F.array(*map(classify_change, range(len(signals))))
    )
    return (
        encode_signal_flags("then")
        .join(encode_signal_flags("now").hint("shuffle_hash"), BUCKET_KEY, "full")
        .where(~F.col("then").eqNullSafe(F.col("now")))
        .select(*BUCKET_KEY, F.explode(changes).alias("signal", "change"))
        .where(F.col("change").isNotNull())
    )
