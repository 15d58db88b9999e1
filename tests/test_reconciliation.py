"""Tests for reconciling delivered bars against stored history, with hand-computed results."""

from datetime import date, datetime

import pytest

from barlytics import cli
from barlytics.jobs.reconcile import reconcile
from barlytics.operators.reconciliation import find_mismatch_runs, reconcile_bars
from tests.awkward import bar_line, five_minute_timestamps, generate_random_walk
from tests.support import create_bars_df, task_rows


def make_bar(
    ticker: str, day: int, minute: int, high: float, close: float, volume: int
) -> tuple:
    return ticker, datetime(2021, 9, day, 10, minute), 200.0, high, 200.0, close, volume


# The 0.5% tolerance on a price of 200 is exactly 1, so a difference of 1 is not a price break.
STORED_BARS = [
    *(make_bar("A", 1, minute, 200.0, 200.0, 1) for minute in (0, 5, 10, 15)),
    make_bar("A", 2, 0, 200.0, -200.0, 7),
    make_bar("A", 2, 5, 200.0, 0.0, -1),
    make_bar("a", 1, 0, 200.0, 200.0, 3),
]
DELIVERED_BARS = [
    make_bar("A", 1, 0, 201.0, 199.0, 10),
    make_bar("A", 1, 5, 201.0000001, 200.0, 10),
    make_bar("A", 1, 10, 200.0, 200.0, 10),
    make_bar("A", 1, 20, 200.0, 500.0, 10),
    make_bar("A", 2, 0, 200.0, -200.5, 7),
    make_bar("A", 2, 5, 200.0, 0.25, 0),
    make_bar("B", 1, 0, 200.0, 200.0, 5),
]
EXPECTED_DISCREPANCIES = [
    ("A", date(2021, 9, 1), 1, 1, 3, 1, 1.0, 4, 40),
    ("A", date(2021, 9, 2), 0, 0, 2, 1, 0.5, 6, 7),
    ("B", date(2021, 9, 1), 0, 1, 0, 0, None, 0, 5),
    ("a", date(2021, 9, 1), 1, 0, 0, 0, None, 3, 0),
]


def test_counts_each_bar_once_and_keeps_both_sides_of_mismatches(spark, tmp_path):
    stored_df = create_bars_df(spark, STORED_BARS)
    breaks_path = str(tmp_path / "breaks")
    daily_rows = sorted(
        reconcile(
            stored_df, create_bars_df(spark, DELIVERED_BARS), breaks_path
        ).collect()
    )
    assert daily_rows == EXPECTED_DISCREPANCIES
    assert sum(row.stored_only + row.matched_bars for row in daily_rows) == len(
        STORED_BARS
    )
    assert sum(row.delivered_only + row.matched_bars for row in daily_rows) == len(
        DELIVERED_BARS
    )

    columns = "ticker", "minute(ts)", "finding", "stored_close", "delivered_close"
    assert sorted(spark.read.parquet(breaks_path).selectExpr(*columns).collect()) == [
        ("A", 5, "price_break", 0.0, 0.25),
        ("A", 5, "price_break", 200.0, 200.0),
        ("A", 15, "stored_only", 200.0, None),
        ("A", 20, "delivered_only", None, 500.0),
        ("B", 0, "delivered_only", None, 200.0),
        ("a", 0, "stored_only", 200.0, None),
    ]


def test_cli_reconciles_raw_files(spark, tmp_path):
    stored_dir, input_dir, output_dir = (
        tmp_path / name for name in ("stored", "data", "output")
    )
    create_bars_df(spark, STORED_BARS).write.parquet(str(stored_dir))
    input_dir.mkdir()
    for index, bar in enumerate(DELIVERED_BARS):
        (input_dir / f"{bar[0]}_{index}.txt").write_text(bar_line(bar))
    cli.main(["reconcile", str(stored_dir), str(input_dir), str(output_dir)])
    assert (
        sorted(spark.read.parquet(str(output_dir / "daily_findings")).collect())
        == EXPECTED_DISCREPANCIES
    )


@pytest.mark.parametrize("limit", [1000, 12])
def test_groups_mismatches_into_runs_and_detects_split_factor(spark, limit):
    def scale_prices(bars: list[tuple], factor: float) -> list[tuple]:
        return [
            (*bar[:2], *(price * factor for price in bar[2:6]), bar[6]) for bar in bars
        ]

    timestamps = five_minute_timestamps(70)
    bars = generate_random_walk("A", timestamps)
    split_run = scale_prices(bars[:30], 0.5)
    short_run = scale_prices(bars[31:33], 2)
    mixed_factor_run = scale_prices(bars[50:52], 2) + scale_prices(bars[52:54], 3)
    delivered = [*split_run, bars[30], *short_run, *mixed_factor_run, *bars[54:]]
    with task_rows(spark, limit):
        runs_df = find_mismatch_runs(
            reconcile_bars(
                create_bars_df(spark, bars[:69]), create_bars_df(spark, delivered)
            )
        )
    assert runs_df.orderBy("first_ts").drop("ticker").collect() == [
        ("price_break", timestamps[0], timestamps[29], 30, 0.5),
        ("price_break", timestamps[31], timestamps[32], 2, None),
        ("stored_only", timestamps[33], timestamps[49], 17, None),
        ("price_break", timestamps[50], timestamps[53], 4, None),
        ("delivered_only", timestamps[69], timestamps[69], 1, None),
    ]
