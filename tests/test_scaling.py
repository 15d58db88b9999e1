"""Test that task, shuffle and output sizes stay bounded on large inputs."""

import gzip
import re
from datetime import datetime, timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barlytics import cli, joins
from barlytics.operators import history, prediction
from barlytics.operators.market import intraday_breadth
from barlytics.operators.resample import stack_timeframes
from barlytics.operators.series import Series
from barlytics.plans import bars, market
from barlytics.plans.inputs import load_partitioned_bars
from barlytics.shuffles import ROWS_PER_TASK_SETTING
from barlytics.sources.partitioning import monthly_partitioning
from barlytics.sources.store import KeyedTable
from barlytics.sources.tables import BAR_SCHEMA, SCHEMAS
from tests.awkward import bar_line, five_minute_timestamps, generate_random_walk
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_bars_df,
    create_df,
    task_rows,
)

TIMES = five_minute_timestamps(30)
BARS = [bar for ticker in "AB" for bar in generate_random_walk(ticker, TIMES)]

# One ticker with six 5-minute bars per day, then a final day of 1-minute bars in the same slots.
MULTI_DAY_TIMES = [
    TIMES[0] + timedelta(days=day, minutes=5 * n) for day in range(21) for n in range(6)
]
DENSE_DAY_TIMES = [TIMES[0] + timedelta(days=21, minutes=n) for n in range(30)]
HISTORY = [
    (*bar[:-1], 100)
    for bar in generate_random_walk("A", [*MULTI_DAY_TIMES, *DENSE_DAY_TIMES])
]


@pytest.fixture(scope="module")
def one_history(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("history")
    superseded_bars = [(*bar[:2], 1.0, 1.0, 1.0, 1.0, 1) for bar in HISTORY[::7]]
    raw_bars = [
        (bar_id, *bar) for bar_id, bar in enumerate([*superseded_bars, *HISTORY])
    ]
    pq.write_table(
        create_arrow_table(raw_bars, SCHEMAS["bars"]), data_dir / "bars.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tables")
    raw_bars = [(bar_id, *bar) for bar_id, bar in enumerate([*BARS, *BARS[:10]])]
    for name, rows in ("bars", raw_bars), ("output_files", [("A.csv", 0, TIMES[0])]):
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def small_tasks(spark):
    """Return a session with 10 rows per task, so the 70 input rows need seven tasks."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, 10)
    return session


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(df) -> list[int]:
    return [
        int(count)
        for count in re.findall(r"Exchange \w+\(.*, (\d+)\), ", get_executed_plan(df))
    ]


def count_non_empty_partitions(df) -> int:
    return len(
        {row.task for row in df.withColumn("task", F.spark_partition_id()).collect()}
    )


def create_withdrawals_df(spark, *withdrawn_bars: tuple):
    rows = [
        (message_id, TIMES[-1], *bar, True)
        for message_id, bar in enumerate(withdrawn_bars)
    ]
    return create_df(spark, rows, SCHEMAS["bar_updates"])


def test_clustered_rows_are_written_without_repartitioning(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), BAR_SCHEMA, ["ticker", "ts"], monthly_partitioning()
    )
    bars_df = create_bars_df(spark, BARS)
    table.initialize(bars_df.repartitionByRange(2, "ticker"), clustered=True)
    assert len(list(tmp_path.rglob("*.parquet"))) == 2
    assert_same_rows(table.read(), bars_df, tolerance=0)


def test_multiple_horizons_are_scored_across_arrow_batches(small_tasks):
    small_tasks.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rows = [
        (day, n, n * n, -n if n else None)
        for day in range(9)
        for n in (0.0, 1.0, 1.0, 3.0)
    ]
    observations_df = create_df(
        small_tasks, rows, "day bigint, x double, soon double, late double"
    )
    scores_df = prediction.cross_section_correlations(
        observations_df, ["x"], 3, ["day"], {"soon": 1, "late": 5}
    )
    expected = [
        (day, "x", *result)
        for day in range(9)
        for result in ((1, 4, 1.0), (5, 3, -1.0))
    ]
    assert sorted(scores_df.collect()) == expected


def test_compress_option_gzips_feature_csv_files(spark, tmp_path):
    (tmp_path / "A_5min.txt").write_text(bar_line(BARS[0]))
    cli.main(["run", str(tmp_path), str(tmp_path / "output"), "--compress"])
    (file,) = tmp_path.glob("output/ticker=A/*.csv.gz")
    assert len(gzip.decompress(file.read_bytes()).splitlines()) == 7


def test_derive_timeframes_sizes_shuffle_by_row_count(spark, small_tasks, tables):
    derived_df = bars.derive_timeframes(small_tasks, tables)
    assert get_shuffle_partition_counts(derived_df) == [7]
    assert_same_rows(derived_df, bars.derive_timeframes(spark, tables), tolerance=0)


def test_filtered_joins_are_exact_despite_hash_collisions(spark):
    left_df = create_df(spark, [(n,) for n in (None, 1, 2, *range(2000))], "id bigint")
    right_df = create_df(
        spark, [(n,) for n in (None, 2, *range(0, 3000, 2))], "id bigint"
    )
    for block_bits in 1, 19:
        with mock.patch.multiple(joins, MAX_BROADCAST_KEYS=0, _BLOCK_BITS=block_bits):
            for join, how in (joins.matching, "left_semi"), (
                joins.unmatched,
                "left_anti",
            ):
                assert_same_rows(
                    join(left_df, right_df, ["id"]), left_df.join(right_df, "id", how)
                )


def test_possible_matches_have_no_false_negatives_and_exclude_null_keys(spark):
    left_df = create_df(spark, [(n,) for n in (None, *range(2000))], "id bigint")
    right_df = create_df(
        spark, [(n,) for n in (None, 2, *range(0, 3000, 2))], "id bigint"
    )
    for block_bits in 1, 19:
        with mock.patch.object(joins, "_BLOCK_BITS", block_bits):
            flagged_rows = joins.flag_possible_matches(
                left_df, right_df, ["id"], "may_match"
            ).collect()
        candidate_keys = {key for key, may_match in flagged_rows if may_match}
        assert len(flagged_rows) == 2001
        assert set(range(0, 2000, 2)) <= candidate_keys <= set(range(2000))


def test_relative_volume_spikes_sizes_shuffle_by_row_count(small_tasks, tables):
    assert get_shuffle_partition_counts(
        bars.relative_volume_spikes(small_tasks, tables)
    ) == [7]


def test_intraday_breadth_sizes_shuffle_by_row_count(small_tasks, tables):
    assert (
        get_shuffle_partition_counts(market.intraday_breadth(small_tasks, tables))[-1]
        == 7
    )


def test_large_update_batch_revises_only_matching_bars(spark):
    with mock.patch.object(joins, "MAX_BROADCAST_KEYS", 0):
        events_df = history.build_bar_events(
            create_bars_df(spark, BARS), create_withdrawals_df(spark, BARS[3])
        )
    assert "bit_or" in get_executed_plan(events_df)
    end_times = [
        row.known_until or datetime.max
        for row in history.bar_versions(events_df).collect()
    ]
    assert sorted(end_times) == [TIMES[-1], *[datetime.max] * 59]


def test_bars_are_cleaned_and_clustered_in_one_shuffle(small_tasks, tables):
    cleaned_df, _ = load_partitioned_bars(small_tasks, tables)
    assert get_shuffle_partition_counts(cleaned_df) == [7]
    assert_same_rows(
        cleaned_df.drop("bar_id", "versions"),
        create_bars_df(small_tasks, BARS),
        tolerance=0,
    )


def test_derive_timeframes_splits_single_ticker_across_partitions(
    small_tasks, one_history
):
    expected = stack_timeframes(create_bars_df(small_tasks, HISTORY)).rows.toArrow()
    derived_df = bars.derive_timeframes(small_tasks, one_history)
    assert count_non_empty_partitions(derived_df) > 5
    assert_same_rows(derived_df, expected, tolerance=0)
    with task_rows(small_tasks, 20):
        assert_same_rows(
            bars.derive_timeframes(small_tasks, one_history), expected, tolerance=0
        )


def test_relative_volume_spikes_splits_single_ticker_across_partitions(
    small_tasks, one_history
):
    expected = [("A", ts, 500, 100.0, 5.0) for ts in DENSE_DAY_TIMES[::5]]
    spikes_df = bars.relative_volume_spikes(small_tasks, one_history)
    assert count_non_empty_partitions(spikes_df) > 2
    assert sorted(spikes_df.collect()) == expected
    with task_rows(small_tasks, 29):
        assert (
            sorted(bars.relative_volume_spikes(small_tasks, one_history).collect())
            == expected
        )


def test_intraday_breadth_partitions_by_ticker_and_day(small_tasks, one_history):
    expected = intraday_breadth(create_bars_df(small_tasks, HISTORY)).toArrow()
    breadth_df = market.intraday_breadth(small_tasks, one_history)
    assert re.findall(
        r"hashpartitioning\(ticker#\d+, (\w+)", get_executed_plan(breadth_df)
    ) == ["_day"]
    assert_same_rows(breadth_df, expected, tolerance=0)
    with task_rows(small_tasks, 20):
        assert_same_rows(
            market.intraday_breadth(small_tasks, one_history), expected, tolerance=0
        )


def test_observations_are_shuffled_in_batches_without_data_loss(small_tasks):
    timestamps = [None, *MULTI_DAY_TIMES[::6], *DENSE_DAY_TIMES[:7]]
    rows = [
        ("1D", ts, x, -x if x else None)
        for x in (0.0, 1.0, 1.0, 1e300)
        for ts in timestamps
    ]
    observations_df = create_df(
        small_tasks,
        rows,
        "timeframe string, ts timestamp_ntz, x double, outcome double",
    )
    with mock.patch.object(
        type(observations_df), "groupBy", autospec=True
    ) as mock_group_by:
        prediction.cross_section_correlations(
            observations_df.coalesce(1), ["x"], 3, size=20
        )
    assert mock_group_by.call_args.args[0].count() == 2
    scores = prediction.cross_section_correlations(observations_df, ["x"], 3).collect()
    assert len(scores) == len(timestamps)
    assert {row.ts: row[2:] for row in scores} == dict.fromkeys(
        timestamps, ("x", 3, -1.0)
    )


def test_large_anti_join_compares_only_keys_and_sizes_shuffle_by_row_count(small_tasks):
    small_tasks.conf.set(ROWS_PER_TASK_SETTING, 2)
    new_bars = [*BARS[:3], BARS[0], ("A", None, *BARS[0][2:])]
    incoming_df, stored_df = (
        create_bars_df(small_tasks, [*extra_bars, *BARS[3:]])
        for extra_bars in (new_bars, new_bars[-1:])
    )
    with mock.patch.object(joins, "stage", side_effect=joins.stage) as mock_stage:
        unmatched_df = joins.anti_join_large(incoming_df, stored_df, ["ticker", "ts"])
    (keys_df,) = mock_stage.call_args.args
    assert (keys_df.columns, set(get_shuffle_partition_counts(keys_df))) == (
        ["ticker", "ts"],
        {8},
    )
    assert_same_rows(unmatched_df, create_bars_df(small_tasks, new_bars), tolerance=0)
