"""Point-in-time history of each bar, used to reproduce past runs and decisions.

A bar's *events* are its row in the loaded history, if any, followed by its messages in
``update_id`` order. No-op events are kept because a late message can make them significant: a
repeat of the old prices becomes a new version once a correction is inserted before it.

Data is partitioned by both ticker and timestamp, so a dense ticker does not cause skew. Duplicate
messages are removed before the shuffle; only the distinct messages for one bar must share a task.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.clock import timestamp_ntz_literal
from barlytics.functions.values import null_to_false
from barlytics.joins import matching, unmatched
from barlytics.operators.changes import bar_state
from barlytics.operators.cleaning import BAR_KEY, is_valid_bar, is_valid_message
from barlytics.operators.intervals import with_max_active_value
from barlytics.scratch import broadcast_if_small, stage
from barlytics.settings import BAR_VALUES, BASE_MINUTES
from barlytics.sources.tables import BAR_SCHEMA

EVENT_KEY = [*BAR_KEY, "event_no"]
EVENT_SCHEMA = (
    f"{BAR_SCHEMA}, withdrawn boolean, update_id bigint, sent_at timestamp_ntz, event_no int, "
    "version int, known_until timestamp_ntz, end_reason string, outdated_at timestamp_ntz, "
    "final_close double"
)

_MESSAGE_COLUMNS = [*BAR_KEY, *BAR_VALUES, "withdrawn", "update_id", "sent_at"]


def bars_to_events(bars: DataFrame) -> DataFrame:
    """Convert cleaned bars to initial events, with no feed messages applied."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    return bars.select(*BAR_KEY, *BAR_VALUES).withColumns(
        {
            "withdrawn": F.lit(False),
            "update_id": F.lit(None).cast("bigint"),
            "sent_at": null_timestamp,
            "event_no": F.lit(1),
            "version": F.lit(1),
            "known_until": null_timestamp,
            "end_reason": F.lit(None).cast("string"),
            "outdated_at": null_timestamp,
            "final_close": F.col("close"),
        }
    )


def filter_new_messages(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the valid messages that are not yet in ``events``."""
    processed_messages = events.where(F.col("update_id").isNotNull())
    return messages.where(is_valid_message()).join(
        processed_messages, "update_id", "left_anti"
    )


def rebuild_affected_events(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Merge in already validated ``messages`` and return all events of the bars they affect."""
    existing_events = matching(events, messages, BAR_KEY)
    return _assign_event_versions(
        existing_events.select(*_MESSAGE_COLUMNS)
        .union(messages.select(*_MESSAGE_COLUMNS))
        .distinct()
    )


def build_bar_events(bars: DataFrame, messages: DataFrame) -> DataFrame:
    """Build the event history from cleaned bars and all valid messages, including for new bars."""
    initial_events = bars_to_events(bars)
    valid_messages = messages.where(is_valid_message())
    return unmatched(initial_events, valid_messages, BAR_KEY).unionByName(
        rebuild_affected_events(initial_events, valid_messages)
    )


def bar_versions(events: DataFrame) -> DataFrame:
    """Return each bar's versions, numbered from 1, with their validity intervals.

    ``update_id`` and ``known_from`` are null for a version from the loaded history;
    ``known_until`` and ``end_reason`` are null for a current version.
    """
    start_cols = "update_id", F.col("sent_at").alias("known_from")
    return events.where(F.col("version").isNotNull()).select(
        *BAR_KEY, "version", *BAR_VALUES, *start_cols, "known_until", "end_reason"
    )


def get_bars_as_of(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the bar table with all messages sent at or before ``as_of`` merged."""
    cutoff = timestamp_ntz_literal(as_of)
    is_active = ~null_to_false(F.col("sent_at") > cutoff) & ~null_to_false(
        F.col("outdated_at") <= cutoff
    )
    return events.where(is_active & ~F.col("withdrawn")).select(
        *BAR_KEY, *BAR_VALUES, "update_id"
    )


def final_bars(events: DataFrame) -> DataFrame:
    """Return the bar table with all messages merged."""
    return get_bars_as_of(events, datetime.max)


def with_known_bar(
    df: DataFrame, events: DataFrame, bar_minutes: int = BASE_MINUTES
) -> DataFrame:
    """Add ``known_bar``: the ticker's latest completed bar as known at each row's ``ts``.

    A bar completes ``bar_minutes`` after its start. Messages sent after the row's ``ts`` are
    ignored, and a withdrawal falls back to the previous bar, however old. The struct holds the
    bar's ``ts``, values and ``update_id``. Its only look-ahead field is ``final_close``, which is
    null if the bar is eventually withdrawn.
    """
    bar_end = F.col("ts") + timedelta(minutes=bar_minutes)
    validity_intervals = events.where(~F.col("withdrawn")).select(
        "ticker",
        F.greatest("sent_at", bar_end).alias("since"),
        F.col("outdated_at").alias("until"),
        F.struct("ts", *BAR_VALUES, "update_id", "final_close").alias("value"),
    )
    return with_max_active_value(df, validity_intervals, "known_bar")


def prune_history_for_lookup(
    raw_bars: DataFrame,
    messages: DataFrame,
    lookup_df: DataFrame,
    bar_minutes: int = BASE_MINUTES,
) -> DataFrame:
    """Prune the loaded bars to those that :func:`with_known_bar` could match to ``lookup_df``.

    A bar that completed before a ticker's first lookup row and is never withdrawn supersedes all
    earlier bars. Only each day's last bar is considered for this cutoff, so years of history are
    scanned but never shuffled.
    """
    first_lookups = lookup_df.groupBy("ticker").agg(F.min("ts").alias("first_row"))
    cutoff_candidates = (
        raw_bars.where(is_valid_bar())
        .groupBy("ticker", F.to_date("ts").alias("trade_date"))
        .agg(F.max("ts").alias("ts"))
        .join(messages.where("withdrawn"), BAR_KEY, "left_anti")
    )
    ts = F.col("ts")
    bar_duration = timedelta(minutes=bar_minutes)
    cutoff_ts = F.max(F.when(ts + bar_duration <= F.col("first_row"), ts)).alias(
        "oldest"
    )
    cutoffs = stage(
        first_lookups.join(cutoff_candidates, "ticker", "left")
        .groupBy("ticker")
        .agg(cutoff_ts)
    )
    pruned_df = raw_bars.join(broadcast_if_small(cutoffs), "ticker").where(
        ~null_to_false(ts < F.col("oldest"))
    )
    return pruned_df.select(*raw_bars.columns)


def _assign_event_versions(events: DataFrame) -> DataFrame:
    """Number each bar's events and versions, and compute when each was superseded."""
    bar_window = Window.partitionBy(*BAR_KEY)
    oldest_first = bar_window.orderBy(F.asc_nulls_first("update_id"))
    newest_first = bar_window.orderBy(F.desc_nulls_last("update_id"))
    newer_events_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    is_change = F.col("changes")
    is_withdrawn = F.col("withdrawn")
    starts_version = is_change & ~is_withdrawn
    end_reason = F.when(is_withdrawn, "withdrawn").otherwise("replaced")
    return (
        events.withColumn(
            "changes", ~bar_state().eqNullSafe(F.lag(bar_state()).over(oldest_first))
        )
        .withColumns(
            {
                "event_no": F.row_number().over(oldest_first),
                "version": F.when(
                    starts_version, F.count_if(starts_version).over(oldest_first)
                ).cast("int"),
                "known_until": F.last(F.when(is_change, F.col("sent_at")), True).over(
                    newer_events_window
                ),
                "end_reason": F.last(F.when(is_change, end_reason), True).over(
                    newer_events_window
                ),
                # update_id order may differ from sent_at order, so any newer message may be first.
                "outdated_at": F.min("sent_at").over(newer_events_window),
                "final_close": F.first(bar_state()["close"]).over(newest_first),
            }
        )
        .drop("changes")
    )
