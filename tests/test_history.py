"""Tests for bar versions and point-in-time lookups, checked against a sequential message replay."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from barlytics.operators.cleaning import valid_bars
from barlytics.operators.history import (
    build_bar_events,
    get_bars_as_of,
    prune_history_for_lookup,
    with_known_bar,
)
from barlytics.operators.intervals import (
    find_last_covering_range,
    with_max_active_value,
)
from barlytics.plans.history_sql import BAR_VERSION_HISTORY
from barlytics.scratch import stage
from barlytics.session import setting
from barlytics.sources.tables import SCHEMAS, read_table
from tests.support import (
    create_bars_df,
    create_df,
    task_rows,
)

TRADE_SCHEMA = "trade_id bigint, ticker string, ts timestamp_ntz"
VALIDITY_INTERVAL_SCHEMA = (
    "ticker string, since timestamp_ntz, until timestamp_ntz, value bigint"
)


def at(minutes: float) -> datetime:
    return datetime(2021, 9, 1, 9) + timedelta(minutes=minutes)


def make_bar(ticker: str, bar_minute: float, close: float | None) -> tuple:
    return ticker, at(bar_minute), close, close, close, close, 1


def message(
    update_id: int,
    sent_minute: float,
    ticker: str,
    bar_minute: float,
    close: float | None,
) -> tuple:
    """Build an update with all OHLC prices set to `close`, or a withdrawal if it is None."""
    return (
        update_id,
        at(sent_minute),
        *make_bar(ticker, bar_minute, close),
        close is None,
    )


def create_updates_df(spark, messages: list[tuple]):
    return create_df(spark, messages, SCHEMAS["bar_updates"])


def replay_updates(bars: list[tuple], messages: list[tuple], as_of: datetime) -> dict:
    """Replay messages sent at or before `as_of`, mapping (ticker, ts) to (close, update_id)."""
    snapshot = {(ticker, ts): (close, None) for ticker, ts, *_, close, _ in bars}
    for update_id, sent_at, ticker, ts, *_, close, _, withdrawn in sorted(
        set(messages)
    ):
        if sent_at <= as_of:
            snapshot[ticker, ts] = close, update_id
            if withdrawn:
                del snapshot[ticker, ts]
    return snapshot


@pytest.fixture(scope="module")
def unruly(spark):
    """Build a feed with many withdrawals and reinserts, and update IDs out of send-time order."""
    rng = random.Random(3)
    bars = [
        make_bar(ticker, -5 * n, float(n))
        for ticker in ("HOT", "CALM")
        for n in range(1, 40)
    ]
    messages = []
    for update_id in rng.sample(range(-500, 500), 400):
        ticker, bar_minute = rng.choice(
            ["HOT"] * 6 + ["CALM", "NEW"]
        ), 5 * rng.randrange(-3, 40)
        sent_minute = bar_minute + rng.choice([0, 5, 5, 6, 20, 90, 200])
        close = rng.choice([None, None, 1.0, 2.0])
        messages.append(message(update_id, sent_minute, ticker, bar_minute, close))
    # Withdraw all recent bars at once late in the day, re-exposing a bar that spans many segments.
    messages += [message(1000 + n, 300, "HOT", 5 * n, None) for n in range(1, 40)]
    messages += [message(2000, 10, "HOT", 0, 7.0), message(2001, 380, "HOT", 0, None)]
    messages += messages[:30]
    return (
        bars,
        messages,
        stage(
            build_bar_events(
                create_bars_df(spark, bars), create_updates_df(spark, messages)
            )
        ),
    )


@pytest.mark.parametrize("minutes", [-100, 20, 300, 999])
def test_as_of_snapshot_matches_replay(unruly, minutes):
    bars, messages, events_df = unruly
    snapshot_df = get_bars_as_of(events_df, at(minutes)).select(
        "ticker", "ts", "close", "update_id"
    )
    expected = replay_updates(bars, messages, at(minutes))
    assert sorted(snapshot_df.collect()) == sorted(
        key + value for key, value in expected.items()
    )


@pytest.mark.parametrize("limit", [10**6, 40])
def test_point_in_time_join_matches_replay_for_each_trade(spark, unruly, capsys, limit):
    bars, messages, events_df = unruly
    lookups = [("HOT", at(n / 2)) for n in range(-20, 840)] + [("HOT", at(100))] * 200
    lookups += [
        (ticker, at(n))
        for ticker in ("CALM", "NEW", "NONE")
        for n in range(-10, 400, 5)
    ]
    trades = [(index, *lookup) for index, lookup in enumerate(lookups)]
    with task_rows(spark, limit):
        joined_df = with_known_bar(create_df(spark, trades, TRADE_SCHEMA), events_df)
    joined_df.explain()
    assert not any(map(capsys.readouterr().out.count, ["NestedLoop", "Cartesian"]))

    final_snapshot = replay_updates(bars, messages, datetime.max)
    for row, (trade_id, ticker, ts) in zip(
        sorted(joined_df.collect()), trades, strict=True
    ):
        snapshot, actual = replay_updates(bars, messages, ts), row.known_bar
        completed_keys = (
            key for key in snapshot if ts - key[1] >= timedelta(minutes=5)
        )
        key = max((key for key in completed_keys if key[0] == ticker), default=None)
        expected = key and (key[1], *snapshot[key], final_snapshot.get(key, [None])[0])
        assert row.trade_id == trade_id
        assert (
            actual and (actual.ts, actual.close, actual.update_id, actual.final_close)
        ) == expected


def test_prunes_history_at_last_day_whose_final_bar_is_never_withdrawn(spark):
    minutes_per_day = 24 * 60
    bars = [
        make_bar(ticker, n * minutes_per_day + offset, 1.0)
        for ticker in "ABC"
        for n in range(4)
        for offset in (0, 5)
    ]
    withdrawal_df = create_updates_df(
        spark, [message(1, 9 * minutes_per_day, "A", 2 * minutes_per_day + 5, None)]
    )
    trades_df = create_df(
        spark, [(1, "A", at(3 * minutes_per_day + 9)), (2, "B", at(0))], TRADE_SCHEMA
    )
    pruned_df = prune_history_for_lookup(
        create_bars_df(spark, bars), withdrawal_df, trades_df
    )
    assert sorted(pruned_df.collect()) == bars[3:16]


def test_rows_with_same_timestamp_are_spread_across_partitions(spark):
    trades_df = create_df(
        spark,
        [(n, "HOT", at(5)) for n in range(600)] + [(-1, "HOT", None)],
        TRADE_SCHEMA,
    )
    intervals_df = create_df(
        spark,
        [("HOT", at(0), None, 1), ("HOT", at(0), at(5), 2)],
        VALIDITY_INTERVAL_SCHEMA,
    )
    with task_rows(spark, 100), setting(spark, "spark.sql.adaptive.enabled", False):
        result_df = with_max_active_value(trades_df, intervals_df, "top")
        values, partition_ids = zip(
            *result_df.selectExpr("top", "spark_partition_id()").collect()
        )
    assert (values.count(1), values.count(None)) == (600, 1)
    assert len(set(partition_ids)) > 2


@given(st.lists(st.tuples(st.integers(0, 37), st.integers(0, 37))), st.integers(0, 37))
def test_finds_last_covering_range(ranges, size):
    starts, stops = np.array(ranges, int).reshape(-1, 2).clip(max=size).T
    expected = [
        max(np.flatnonzero((starts <= n) & (n < stops)), default=-1)
        for n in range(size)
    ]
    assert find_last_covering_range(starts, stops, size).tolist() == expected
