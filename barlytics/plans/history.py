"""Queries for the bar table's version history and for reconciling its sources."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.jobs.reconcile import reconcile
from barlytics.jobs.refresh import BarHistory
from barlytics.operators import hindsight
from barlytics.operators.cleaning import (
    BAR_KEY,
    is_valid_trade,
    valid_bars,
    valid_trades,
)
from barlytics.operators.history import (
    build_bar_events,
    bar_versions,
    prune_history_for_lookup,
    with_known_bar,
)
from barlytics.operators.reconciliation import find_mismatch_runs, reconcile_bars
from barlytics.plans.inputs import (
    load_raw_bars,
    resolve_output_path,
    load_partitioned_bars,
    get_or_create_bar_store,
)
from barlytics.scratch import stage
from barlytics.shuffles import repartition_by_range
from barlytics.sources.bar_files import accepted_bars, parse_lines
from barlytics.sources.tables import read_table

log = logging.getLogger(__name__)


def bar_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every version of each bar with its validity interval (SCD Type 2)."""
    history = BarHistory(spark, resolve_output_path(spark, output_dir, "bar_history"))
    history.initialize(*load_partitioned_bars(spark, data_dir), clustered=True)
    history.merge(read_table(spark, data_dir, "bar_updates"))
    return history.versions()


def trades_with_known_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time join each trade to the latest completed bar as known at trade time."""
    known_bar = F.col("known_bar")
    return with_known_bar(*_load_trades_and_events(spark, data_dir)).select(
        "trade_id",
        "ticker",
        F.col("ts").alias("trade_ts"),
        "price",
        *(known_bar[name].alias(f"bar_{name}") for name in ("ts", "close")),
        *(known_bar[name].alias(name) for name in ("update_id", "final_close")),
    )


def look_ahead_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per ticker and day, the trades whose final bar differs from the point-in-time bar."""
    return hindsight.daily_look_ahead_exposure(
        hindsight.with_known_and_final_bars(*_load_trades_and_events(spark, data_dir))
    )


def bar_settling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live bars still missing or provisional from one minute to one day after they close."""
    updates_df = read_table(spark, data_dir, "bar_updates")
    affected_bars_df = load_raw_bars(spark, data_dir).join(
        updates_df, BAR_KEY, "left_semi"
    )
    return hindsight.settling_counts(
        bar_versions(build_bar_events(valid_bars(affected_bars_df), updates_df))
    )


def restated_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical signals added or removed by vendor corrections."""
    bars_df = stage(
        valid_bars(repartition_by_range(load_raw_bars(spark, data_dir), *BAR_KEY))
    )
    events_df = stage(
        build_bar_events(bars_df, read_table(spark, data_dir, "bar_updates"))
    )
    return hindsight.restated_signals(events_df)


def bar_store_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 4,
    keep: int = 3,
) -> DataFrame:
    """Merge updates in ``deliveries`` batches, then retain and summarize ``keep`` versions."""
    store = get_or_create_bar_store(spark, data_dir, output_dir)
    sent_date = F.to_date("sent_at")
    updates_df = read_table(spark, data_dir, "bar_updates")
    dates = sorted(
        date for (date,) in updates_df.select(sent_date).distinct().collect()
    )
    for batch_index in range(deliveries):
        batch_dates = [
            date
            for index, date in enumerate(dates)
            if deliveries * index // len(dates) == batch_index
        ]
        store.merge(
            updates_df.where(sent_date.isin(batch_dates)), version=batch_index + 1
        )
    if orphaned_dirs := store.expire(keep):
        log.warning(
            "earlier runs left folders that can be deleted: %s",
            ", ".join(orphaned_dirs),
        )
    return store.daily_summaries()


def delivery_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile delivered and stored bars, counting missing, extra and mispriced bars per day."""
    stored_df = valid_bars(load_raw_bars(spark, data_dir))
    delivered_df = _load_delivered_bars(spark, data_dir)
    return reconcile(
        stored_df, delivered_df, resolve_output_path(spark, output_dir, "breaks")
    )


def delivery_break_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive delivered-vs-stored mismatches into runs, with any common price factor."""
    stored_df = valid_bars(load_raw_bars(spark, data_dir))
    delivered_df = _load_delivered_bars(spark, data_dir)
    return find_mismatch_runs(stage(reconcile_bars(stored_df, delivered_df)))


def delivery_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the bar store from raw lines; historical bars and feed updates take precedence."""
    store = get_or_create_bar_store(spark, data_dir, output_dir)
    store.merge(read_table(spark, data_dir, "bar_updates"))
    store.backfill(stage(_load_delivered_bars(spark, data_dir)))
    return store.read()


def _load_delivered_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = read_table(spark, data_dir, "bar_lines")
    return accepted_bars(parse_lines(lines_df), lines_df.count())


def _load_trades_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the valid trades and the events of every bar they could match in an as-of lookup."""
    trades_df, updates_df = (
        read_table(spark, data_dir, name) for name in ("trades", "bar_updates")
    )
    pruned_bars_df = prune_history_for_lookup(
        load_raw_bars(spark, data_dir), updates_df, trades_df.where(is_valid_trade())
    )
    return valid_trades(trades_df), build_bar_events(
        valid_bars(pruned_bars_df), updates_df
    )
