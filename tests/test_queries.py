"""Tests that compare each named query with its reference SQL implementation."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from barlytics.cli import named_queries
from barlytics.operators.series import DEFAULT_MAX_TASK_ROWS
from tests.support import assert_same_rows, run_sql, task_rows

QUERIES = named_queries()
QUERIES_WITHOUT_SQL = {
    name for name, query in QUERIES.items() if query.__module__.endswith(".models")
}
QUERIES_WITHOUT_SQL |= {"return_quantiles", "coverage_counts"}
QUERIES_WITH_SQL = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]

# Together, these queries cover every way of combining processing steps on a long series.
ORDER_SENSITIVE_QUERIES = [
    "bar_quality_report",
    "bad_prints",
    "bar_grid_fill",
    "patterns_newest_first",
    "pulse_runs",
    "squeeze_episodes",
    "ema_crossovers",
    "sar_trend_legs",
    "pulse_strategy_performance",
    "delivery_break_runs",
]

ALWAYS_RUN_ON_SAMPLES = ["all_candle_patterns", "correlation_clusters"]


class QueryCase(NamedTuple):
    name: str
    folder: str
    """Name of the fixture that provides the input directory."""
    task_rows: int = DEFAULT_MAX_TASK_ROWS


CASES = [
    *(QueryCase(name, "awkward_dir") for name in QUERIES_WITH_SQL),
    *(
        QueryCase(name, "awkward_dir", task_rows=600)
        for name in ORDER_SENSITIVE_QUERIES
    ),
    *(QueryCase(name, "data_dir") for name in ALWAYS_RUN_ON_SAMPLES),
    *(
        pytest.param(QueryCase(name, "data_dir"), marks=pytest.mark.exhaustive)
        for name in QUERIES_WITH_SQL
        if name not in ALWAYS_RUN_ON_SAMPLES
    ),
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since each is too small to keep all cores busy."""

    def run_case(case, input_dir):
        session = spark.newSession()
        with task_rows(session, case.task_rows):
            return QUERIES[case.name](session, input_dir).toArrow()

    items = (
        item
        for item in request.session.items
        if item.function is test_query_matches_sql
    )
    cases = [item.callspec.params["case"] for item in items]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_case, case, request.getfixturevalue(case.folder))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=lambda case: "-".join(map(str, case)))
def test_query_matches_sql(request, results, case):
    sql_module = importlib.import_module(f"{QUERIES[case.name].__module__}_sql")
    expected = run_sql(
        request.getfixturevalue(case.folder), getattr(sql_module, case.name.upper())
    )
    assert expected.num_rows
    assert_same_rows(results.pop(case).result(), expected)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
