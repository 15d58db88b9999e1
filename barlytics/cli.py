"""The command line: ``python -m barlytics <command>``, or the same arguments to spark-submit."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barlytics.jobs import batch
from barlytics.jobs import reconcile as reconciliation
from barlytics.paths import Location
from barlytics.plans import (
    bars,
    basket,
    history,
    indicators,
    maintenance,
    market,
    models,
    patterns,
    research,
    signals,
)
from barlytics.session import create_local_session
from barlytics.sources.bar_files import read_bar_files
from barlytics.sources.tables import BAR_SCHEMA, write_table
from barlytics.streaming.revisions import FileIngest

_PLAN_MODULES = (
    bars,
    indicators,
    patterns,
    basket,
    signals,
    market,
    research,
    models,
    maintenance,
    history,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of :mod:`barlytics.plans`."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the basket sheet and each ticker's feature sheet from raw files."""
    folders = options.data, options.output
    batch.run_batch(
        spark, *folders, options.tickers_per_wave, options.renew, options.compress
    )


def trend_sheets(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write each ticker's one-timeframe trend sheet from raw files."""
    batch.export_trend_sheets(spark, options.data, options.output)


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert raw files into one Parquet table of bars."""
    batch.ingest_bar_files(spark, options.data, options.output)


def reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare raw files with a Parquet table of bars; write the breaks and daily findings."""
    stored = spark.read.schema(BAR_SCHEMA).parquet(
        Location(spark, options.stored).literal
    )
    delivered = read_bar_files(spark, options.data)
    output = Location(spark, options.output)
    findings = reconciliation.reconcile(stored, delivered, (output / "breaks").path)
    write_table(findings, (output / "daily_findings").path)


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add raw files to a stored bar table as they arrive."""
    FileIngest(spark, options.output).watch(
        options.data, options.every
    ).awaitTermination()


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of Parquet tables, and write its result."""
    function = named_queries()[options.name]
    writes = "output_dir" in inspect.signature(function).parameters
    result = function(
        spark, options.data, **({"output_dir": options.output} if writes else {})
    )
    write_table(
        result, (Location(spark, options.output) / f"{options.name}.parquet").path
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barlytics", description="Analyse market price bars."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(action: Callable, **first: dict) -> argparse.ArgumentParser:
        command = commands.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        for name, details in first.items():
            command.add_argument(name, **details)
        command.add_argument("data", help="the folder to read")
        command.add_argument("output", help="the folder to write to")
        command.set_defaults(action=action)
        return command

    batch_run = add(run)
    batch_run.add_argument(
        "--tickers-per-wave", type=int, default=batch.TICKERS_PER_WAVE
    )
    batch_run.add_argument(
        "--renew", action="store_true", help="replace finished sheets"
    )
    batch_run.add_argument(
        "--compress", action="store_true", help="gzip the feature sheets"
    )
    add(trend_sheets)
    add(ingest)
    add(reconcile, stored={"help": "the table to compare with, as ingest writes it"})
    add(watch).add_argument(
        "--every", help="keep polling, at an interval such as '30 seconds'"
    )
    add(
        query,
        name={
            "choices": named_queries(),
            "metavar": "name",
            "help": "see the list command",
        },
    )
    commands.add_parser("list", help="List the named queries.").set_defaults(
        action=None
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    if options.action is None:
        for name, function in named_queries().items():
            print(f"{name:28} {inspect.getdoc(function)}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("barlytics").setLevel(logging.INFO)
    # Under spark-submit the master and all settings are given; otherwise use this machine.
    submitted = "PYSPARK_GATEWAY_PORT" in os.environ or SparkSession.getActiveSession()
    spark = (
        SparkSession.builder.getOrCreate()
        if submitted
        else create_local_session(os.cpu_count())
    )
    options.action(spark, options)
