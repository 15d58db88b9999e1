"""Schemas, readers and writers for the Parquet tables in a data directory."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from barlytics.paths import WRITE_MARKER_OPTION, Location

MAX_BYTES_PER_BATCH = 64 * 2**20

_UNLIMITED_FILE_AGE = f"{1000 * 365}d"
_BAR_VALUES_SCHEMA = "open double, high double, low double, close double, volume bigint"

BAR_SCHEMA = f"ticker string, ts timestamp_ntz, {_BAR_VALUES_SCHEMA}"

SCHEMAS = {
    "bars": f"bar_id bigint, {BAR_SCHEMA}",
    "bar_lines": "file_name string, line_no bigint, line_text string",
    "bar_updates": f"update_id bigint, sent_at timestamp_ntz, {BAR_SCHEMA}, withdrawn boolean",
    "trades": "trade_id bigint, ticker string, ts timestamp_ntz, price double, shares bigint",
    "candle_exports": (
        "export_id bigint, row_no bigint, symbol string, "
        "first_px string, max_px string, min_px string, last_px string"
    ),
    "vwap_anchors": "anchor_id bigint, ticker string, anchor_ts timestamp_ntz, remark string",
    "output_files": "file_name string, size_bytes bigint, modified_at timestamp_ntz",
    "comparison_rules": "rule_id bigint, rule_name string, left_column string, right_column string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    path = Location(spark, data_dir) / f"{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(path.literal)


def create_ticker_df(spark: SparkSession, tickers: Iterable[str]) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"ticker": pa.array(sorted(tickers), pa.string())})
    )


def create_file_stream_reader(
    spark: SparkSession, schema: str, max_bytes: int | None
) -> DataStreamReader:
    """Create a file stream reader with no effective file age limit.

    By default, Spark skips files more than a week older than the newest one.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    return (
        reader if max_bytes is None else reader.option("maxBytesPerTrigger", max_bytes)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table unless a previous run completed it, then read it back."""
    table_path = Location(df.sparkSession, path)
    table_path.write_once(df.write.option(WRITE_MARKER_OPTION, False).parquet)
    return df.sparkSession.read.schema(df.schema).parquet(table_path.literal)
