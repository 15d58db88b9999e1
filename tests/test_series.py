"""Test that splitting a long series bounds the work per task without changing results."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from barlytics import scratch
from barlytics.functions.recurrences import (
    AverageTrueRange,
    Ema,
    ParabolicSar,
    TrailingMoments,
)
from barlytics.operators import segments
from barlytics.operators.series import Series
from tests.awkward import FIRST_DAY, five_minute_timestamps, generate_random_walk
from tests.support import assert_same_rows, create_bars_df, task_rows


@pytest.fixture(scope="module")
def bars(spark):
    lengths = {"HOT": 900, "WARM": 400, "COLD": 30}
    rows = [
        bar
        for ticker, n in lengths.items()
        for bar in generate_random_walk(ticker, five_minute_timestamps(n))
    ]
    return create_bars_df(spark, rows)


def assert_split_matches_unsplit(spark, df, rows_per_task, transform, keys=None):
    expected_df = transform(Series.bounded(df, keys))
    with task_rows(spark, rows_per_task):
        split_series = Series.of(df, keys)
        assert split_series.long is not None
        assert_same_rows(transform(split_series), expected_df, tolerance=0)


def test_only_series_above_row_limit_are_split(spark, bars):
    with task_rows(spark, 400):
        assert Series.of(bars).long.select("ticker").distinct().collect() == [("HOT",)]
    assert Series.of(bars).long is None


def test_subsecond_burst_is_split_into_balanced_segments(spark):
    burst = generate_random_walk(
        "HOT", [FIRST_DAY + timedelta(microseconds=n) for n in range(20_000)]
    )
    segmented_df = segments.assign_segment_ids(
        create_bars_df(spark, burst), ["ticker"], "ts", 1000
    )
    segment_ids = segmented_df.toPandas().sort_values("ts")[segments.SEGMENT]
    assert segment_ids.is_monotonic_increasing
    assert segment_ids.value_counts().max() < 2000


@pytest.mark.parametrize("limit", [6, 200])
def test_window_frames_span_any_number_of_segments(spark, bars, limit):
    def build_window_columns(window):
        total = F.sum("volume").over(window.rowsBetween(-25, 10))
        return {"total": total, "next_ts": F.lead("ts").over(window)}

    assert_split_matches_unsplit(
        spark,
        bars,
        limit,
        lambda series: series.with_windows(
            build_window_columns, before=25, after=10
        ).rows,
    )


def test_transforms_handle_empty_segments_after_filter(spark, bars):
    def transform(series):
        filtered = series.with_row_numbers("bar_no").where(F.col("bar_no") % 130 == 0)
        lagged = filtered.with_windows(
            lambda w: {"last_no": F.lag("bar_no").over(w)}, before=1
        )
        sparse_volume = F.when(F.col("bar_no") == 260, F.col("volume"))
        with_running_max = lagged.with_running_maxima({"peak": sparse_volume})
        return with_running_max.with_running_sums({"total": sparse_volume}).rows

    assert_split_matches_unsplit(spark, bars, 40, transform)


def test_recurrences_exactly_match_sequential_scan(spark, bars):
    recurrences = [Ema(200), AverageTrueRange(), ParabolicSar(), TrailingMoments(120)]
    assert_split_matches_unsplit(
        spark, bars, 500, lambda s: s.with_recurrences(*recurrences).rows
    )


def test_parabolic_sar_converges_when_state_depends_on_trend_start(spark):
    timestamps = five_minute_timestamps(600)
    uptrend = [
        ("UP", ts, 60.0 + n, 61.0 + n, 60.0 + n, 61.0 + n, 1)
        for n, ts in enumerate(timestamps)
    ]
    bars_df = create_bars_df(
        spark, generate_random_walk("UP", timestamps[:50]) + uptrend[50:]
    )
    sar = ParabolicSar()
    assert_split_matches_unsplit(
        spark, bars_df, 300, lambda s: s.with_recurrences(sar).rows
    )


def test_recurrences_converge_in_one_pass_on_typical_prices(spark, monkeypatch):
    calls = []
    original_summarize_scan = segments.summarize_scan

    def summarize_scan_spy(*args, **kwargs):
        calls.append(args)
        return original_summarize_scan(*args, **kwargs)

    monkeypatch.setattr(segments, "summarize_scan", summarize_scan_spy)
    bars_df = scratch.stage(
        create_bars_df(
            spark, generate_random_walk("HOT", five_minute_timestamps(80_000))
        )
    )
    recurrences = [Ema(200), AverageTrueRange(), ParabolicSar()]
    assert_split_matches_unsplit(
        spark, bars_df, 30_000, lambda s: s.with_recurrences(*recurrences).rows
    )
    assert len(calls) == 1


def test_final_states_do_not_depend_on_the_split(spark, bars):
    def explode_final_states(series):
        return series.final_states(Ema(8), ParabolicSar()).select(
            "ticker", F.posexplode("state")
        )

    assert_split_matches_unsplit(spark, bars, 500, explode_final_states)


def test_composite_keys_work_with_broadcast_disabled(spark, bars, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 0)
    timeframe_bars_df = bars.withColumn("timeframe", F.lit("5Min"))
    assert_split_matches_unsplit(
        spark, timeframe_bars_df, 100, lambda s: s.with_row_numbers("bar_no").rows
    )
