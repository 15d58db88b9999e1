"""Tests for physical plan properties and the storage location of intermediate results."""

import re

import pytest
from barlytics.operators.resample import stack_timeframes
from barlytics.plans import bars, market, patterns
from barlytics.plans.inputs import load_clean_series
from barlytics.scratch import broadcast_if_small, scratch_path, stage
from tests.support import task_rows


def get_physical_plan(df, capsys) -> str:
    df.explain("simple")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query, python_steps",
    [
        (bars.derive_timeframes, 0),
        (patterns.price_action, 0),
        (bars.bar_grid_fill, 0),
        (bars.bar_quality_report, 0),
    ],
)
def test_cleaning_and_computation_share_one_shuffle(
    spark, small_dir, capsys, query, python_steps
):
    plan = get_physical_plan(query(spark, small_dir), capsys)
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert plan.count("InArrow") == python_steps


def test_long_series_adds_no_extra_shuffle_for_short_series(spark, small_dir, capsys):
    with task_rows(spark, 300):
        stacked = stack_timeframes(load_clean_series(spark, small_dir))
    assert stacked.long is not None
    plan = get_physical_plan(stacked.short.groupBy(*stacked.keys).count(), capsys)
    assert plan.index("Union") < plan.index("Exchange")


def test_top_movers_applies_partial_limit_before_shuffle(spark, small_dir, capsys):
    assert "10, Partial" in get_physical_plan(
        market.top_movers(spark, small_dir), capsys
    )


def test_broadcasts_only_tables_with_small_row_counts(spark):
    df = spark.range(3)
    assert broadcast_if_small(df, 10**9) is df
    assert broadcast_if_small(df) is not df


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert scratch_path(session, "anything").startswith(str(tmp_path))
    assert all(str(tmp_path) in path for path in stage(session.range(3)).inputFiles())
