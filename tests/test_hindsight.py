"""Tests for look-ahead bias and bar settling times on hand-checked synthetic feeds."""

from barlytics.operators.hindsight import (
    daily_look_ahead_exposure,
    restated_signals,
    settling_counts,
    with_known_and_final_bars,
)
from barlytics.operators.history import build_bar_events, bar_versions
from barlytics.scratch import stage
from tests.support import create_bars_df, create_df
from tests.test_history import TRADE_SCHEMA, at, make_bar, create_updates_df, message

MINUTES_PER_DAY = 24 * 60


def test_classifies_each_look_ahead_cause(spark):
    messages = [
        message(1, 12, "A", 5, 11.0),
        message(2, 15, "A", 10, 12.0),
        message(3, 18, "A", 10, 12.5),
        message(4, 20, "A", 15, 99.0),
        message(5, 23, "A", 15, None),
        message(6, 30, "NEW", 0, 1.0),
    ]
    expected = {
        ("A", 4): (None, None, None),
        ("A", 5): (10.0, 10.0, None),
        ("A", 10): (10.0, 11.0, "late"),
        ("A", 12): (11.0, 11.0, None),
        ("A", 17): (12.0, 12.5, "corrected"),
        ("A", 22): (99.0, 12.5, "withdrawn"),
        ("A", 23): (12.5, 12.5, None),
        ("NEW", 29): (None, 1.0, "late"),
    }
    trades = [
        (trade_id, ticker, at(minute))
        for trade_id, (ticker, minute) in enumerate(expected)
    ]
    events_df = build_bar_events(
        create_bars_df(spark, [make_bar("A", 0, 10.0)]),
        create_updates_df(spark, messages),
    )
    comparison_df = stage(
        with_known_and_final_bars(create_df(spark, trades, TRADE_SCHEMA), events_df)
    )
    result_df = comparison_df.orderBy("trade_id").select(
        "known_bar.close", "final_bar.close", "cause"
    )
    assert result_df.collect() == list(expected.values())
    assert sorted(
        daily_look_ahead_exposure(comparison_df).drop("trade_date").collect()
    ) == [
        ("A", 7, 1, 1, 1, 86.5),
        ("NEW", 1, 1, 0, 0, None),
    ]


def test_bar_settles_at_last_effective_update(spark):
    on_time = [message(1, 6, "A", 0, 1.0), message(9, 500, "A", 0, 1.0)]
    corrected = [message(2, 10, "A", 5, 1.0), message(3, 15, "A", 5, 2.0)]
    late_then_withdrawn = [message(4, 17, "A", 10, 1.0), message(8, 76, "A", 10, None)]
    excluded = [message(5, 20, "A", -5, 3.0), message(6, 20, "NEVER", 0, None)]
    updates_df = create_updates_df(
        spark, on_time + corrected + late_then_withdrawn + excluded
    )
    versions_df = bar_versions(
        build_bar_events(create_bars_df(spark, [make_bar("A", -5, 1.0)]), updates_df)
    )
    assert sorted(settling_counts(versions_df).collect()) == [
        ("A", 1, 1, 1, 1),
        ("A", 5, 0, 1, 2),
        ("A", 60, 0, 1, 2),
        ("A", MINUTES_PER_DAY, 0, 0, 3),
    ]
