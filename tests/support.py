"""Helpers for building small test inputs and comparing tables."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barlytics.operators.series import MAX_TASK_ROWS_SETTING
from barlytics.sources.tables import BAR_SCHEMA, SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(rows: list[tuple], ddl: str) -> pa.Table:
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, ddl), ddl)


def create_bars_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, rows, BAR_SCHEMA)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@contextmanager
def failing_once(owner: object, name: str) -> Iterator[None]:
    """Patch a function to raise on its next call only, simulating a job interruption."""
    original = getattr(owner, name)
    call_counter = itertools.count()

    def fail_first_call(*args):
        if next(call_counter) == 0:
            raise InterruptedError(f"stopped before {name}")
        return original(*args)

    with mock.patch.object(owner, name, fail_first_call):
        yield


@cache
def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir`` and return the result."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(statement).to_arrow_table()


@contextmanager
def task_rows(spark: SparkSession, limit: int) -> Iterator[None]:
    """Temporarily set the per-task row limit so series with more than ``limit`` rows are split."""
    spark.conf.set(MAX_TASK_ROWS_SETTING, str(limit))
    try:
        yield
    finally:
        spark.conf.unset(MAX_TASK_ROWS_SETTING)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows, ignoring row order; floats match within tolerance."""
    actual, expected = (_sort_for_comparison(table) for table in (actual, expected))
    got, want = (
        (t.num_rows, [(f.name, f.type) for f in t.schema]) for t in (actual, expected)
    )
    assert got == want, f"{got}\ninstead of\n{want}"
    for field in actual.schema:
        got, want = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            is_equal = np.isclose(
                got, want, rtol=tolerance, atol=tolerance, equal_nan=True
            )
            is_equal &= np.equal(got.is_null(), want.is_null())
        else:
            is_equal = np.array(
                [a == b for a, b in zip(got.to_pylist(), want.to_pylist())], bool
            )
        mismatches = np.flatnonzero(~is_equal)
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:3]).to_pylist()}\ninstead of\n"
            f"{expected.take(mismatches[:3]).to_pylist()}"
        )


def _sort_for_comparison(table: DataFrame | pa.Table) -> pa.Table:
    """Sort by key columns first, then by the boolean and double columns rounding could affect."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = sorted(
        table.schema, key=lambda f: (f.type == pa.float64(), f.type == pa.bool_())
    )
    return table.sort_by([(field.name, "ascending") for field in fields])
