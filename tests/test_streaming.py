"""Test that streaming jobs match batch results, even after failures and restarts."""

import os
import random
import time
from datetime import timedelta
from itertools import batched

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from barlytics.functions.candles import PRICE_ACTION
from barlytics.functions.signals import Squeeze
from barlytics.operators.basket import with_daily_context
from barlytics.operators.history import build_bar_events, bar_versions
from barlytics.operators.patterns import with_patterns
from barlytics.operators.resample import roll_up, trades_to_bars
from barlytics.operators.series import Series
from barlytics.session import setting
from barlytics.sources.tables import SCHEMAS
from barlytics.streaming import base, signals
from tests.awkward import FEED_DAY, FIRST_DAY, generate_random_walk
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_bars_df,
    failing_once,
)

SECONDS_PER_MONTH = timedelta(days=30).total_seconds()
MAX_BYTES_BY_TABLE = {"bar_updates": 1000, "trades": 2**20}
TIMES = [FIRST_DAY + timedelta(hours=5 * step) for step in range(700)]
HISTORY, LIVE = (
    generate_random_walk("SPY", TIMES)[:202],
    generate_random_walk("SPY", TIMES)[202:],
)
LIVE += generate_random_walk("GLD", TIMES[:330])


def catch_up(job, module, feeds, stop_once):
    if stop_once:
        with failing_once(module, "compact_periodically"), pytest.raises(
            StreamingQueryException
        ):
            job.catch_up(*feeds)
    job.catch_up(*feeds)


def run_micro_batches(job, module, **batches_by_table):
    """Run the job on each table's batches in order. The second batch fails once after its writes.

    Each batch is split into files, each with an mtime one month earlier than the previous file's.
    Bar updates exceed the byte limit, and a single ticker's updates span many Arrow batches.
    """
    spark = job.spark
    input_dirs = {name: f"{job.folder.path}-{name}" for name in batches_by_table}
    mtime = time.time()
    for batch_index, table_batches in enumerate(zip(*batches_by_table.values())):
        for name, rows in zip(batches_by_table, table_batches):
            os.makedirs(input_dirs[name], exist_ok=True)
            for part, chunk in enumerate(batched(rows, len(rows) // 3 + 1)):
                path = f"{input_dirs[name]}/{batch_index}-{part}.parquet"
                mtime = mtime - SECONDS_PER_MONTH
                pq.write_table(create_arrow_table(chunk, SCHEMAS[name]), path)
                os.utime(path, (mtime, mtime))
        feeds = [
            base.read_feed(spark, input_dirs[name], name, MAX_BYTES_BY_TABLE[name])
            for name in batches_by_table
        ]
        with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 64):
            catch_up(job, module, feeds, stop_once=batch_index == 1)
    return job.result()


def split_round_robin(rows):
    rows = random.Random(3).sample(rows, len(rows))
    return [rows[start::3] for start in range(3)]


@pytest.fixture(autouse=True)
def compact_often(monkeypatch):
    monkeypatch.setattr(base, "BATCHES_PER_COMPACTION", 2)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def message(id_offset, ticker, ts, *ohlcv, withdrawn=False, sent_at=FEED_DAY):
    return (
        2**60 + id_offset,
        sent_at,
        ticker,
        ts,
        *(ohlcv or (1.0, 2.0, 1.0, 2.0, 1)),
        withdrawn,
    )


def run_on_live_bars(job, history=HISTORY):
    """Run a job on the live bars, mixed with five messages that it must reject."""
    if history:
        job.start_from(create_bars_df(job.spark, history))
    valid_messages = [
        message(10 * n, *bar)
        for n, bar in enumerate(sorted(LIVE, key=lambda bar: bar[1]))
    ]
    invalid_messages = [
        message(1, "SPY", HISTORY[-1][1] if history else None),
        message(2, "SPY", TIMES[-1], withdrawn=True),
        message(3, "SPY", TIMES[-1], 1.0, 2.0, 1.0, float("nan"), 1),
    ]
    batches = [
        valid_messages[:1] + invalid_messages,
        valid_messages[1:450],
        valid_messages[449:] + [message(4, *LIVE[0])],
    ]
    return run_micro_batches(job, signals, bar_updates=batches)


def filter_live_rows(df, *columns):
    live_df = create_bars_df(df.sparkSession, LIVE)
    return df.join(live_df, ["ticker", "ts"], "left_semi").select(*columns)


def test_squeeze_alerts_are_emitted_on_each_state_change(spark, folder):
    alerts_df = run_on_live_bars(signals.SqueezeAlerts(spark, folder))
    assert {row.alert for row in alerts_df.collect()} == {"entered", "fired"}
    series = Series.of(create_bars_df(spark, HISTORY + LIVE)).with_recurrences(
        *Squeeze().recurrences()
    )
    transitions_df = series.rows.select("*", Squeeze().states()).where(
        "is_on != was_on"
    )
    expected_df = transitions_df.withColumn(
        "alert", F.expr("if(is_on, 'entered', 'fired')")
    )
    assert_same_rows(
        alerts_df, filter_live_rows(expected_df, *alerts_df.columns), tolerance=0
    )


def test_pattern_alerts_detect_patterns_across_batch_boundaries(spark, folder):
    job = signals.PatternAlerts(spark, folder)
    alerts_df = run_on_live_bars(job, history=None).select("ticker", "ts", "pattern")
    flagged_df = with_patterns(create_bars_df(spark, LIVE), *PRICE_ACTION)
    pattern_names = [pattern.name for pattern in PRICE_ACTION]
    unpivoted_df = flagged_df.unpivot(
        ["ticker", "ts"], pattern_names, "pattern", "found"
    )
    assert_same_rows(alerts_df, unpivoted_df.where("found").drop("found"))
    with pytest.raises(RuntimeError, match="already run"):
        job.start_from(create_bars_df(spark, HISTORY))


def test_basket_status_uses_prior_day_pulse(spark, folder):
    status_df = run_on_live_bars(signals.BasketStatus(spark, folder))
    context_df = with_daily_context(create_bars_df(spark, HISTORY + LIVE))
    next_day = F.date_add("trade_date", 1).alias("trade_date")
    pulse = F.col("daily_market_pulse").alias("prior_day_pulse")
    pulses_df = context_df.select("ticker", next_day, pulse)
    expected_df = context_df.join(
        pulses_df.distinct(), ["ticker", "trade_date"], "left"
    ).fillna(False)
    assert status_df.select("prior_day_pulse").distinct().count() == 2
    assert_same_rows(status_df, filter_live_rows(expected_df, *status_df.columns))
