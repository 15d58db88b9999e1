"""Input loaders and output path helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.jobs.refresh import BarStore
from barlytics.operators.cleaning import BAR_KEY, closing_bars, valid_bars, valid_series
from barlytics.operators.series import Series
from barlytics.paths import Location
from barlytics.scratch import scratch_path
from barlytics.settings import BAR_VALUES, BASKET
from barlytics.shuffles import repartition_by_range
from barlytics.sources.partitioning import Partitioning
from barlytics.sources.tables import read_table


def load_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vendor's raw historical bars, including invalid and duplicate rows."""
    return read_table(spark, data_dir, "bars")


def load_clean_series(spark: SparkSession, data_dir: str, *columns: str) -> Series:
    """Load the clean bars as one series per ticker, selecting only ``columns`` if given."""
    return valid_series(load_raw_bars(spark, data_dir)).select(*(columns or BAR_VALUES))


def load_partitioned_series(
    spark: SparkSession, data_dir: str, partition_key: str
) -> Series:
    """Load the clean bars as one series per ticker and ``partition_key``, such as the day."""
    return valid_series(load_raw_bars(spark, data_dir), [partition_key])


def load_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean bars, clustered by ticker so time aggregations avoid a second shuffle."""
    return load_clean_series(spark, data_dir).rows


def load_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the closing bars, a cheaper input for queries that only need each day's close."""
    return closing_bars(load_raw_bars(spark, data_dir))


def load_basket_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean bars for the basket tickers."""
    basket_bars_df = load_raw_bars(spark, data_dir).where(F.col("ticker").isin(*BASKET))
    return valid_bars(basket_bars_df).select("ticker", "ts", *BAR_VALUES)


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return ``<output_dir>/<name>``, or a scratch path if ``output_dir`` is not set."""
    return (
        (Location(spark, output_dir) / name).path
        if output_dir
        else scratch_path(spark, name)
    )


def load_partitioned_bars(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Partitioning]:
    """Return the clean bars and a partitioning sized for them.

    Deduplication and clustering share a single shuffle.
    """
    raw_df = load_raw_bars(spark, data_dir)
    partitioning = Partitioning.sized_for(raw_df)
    partitioned_df = repartition_by_range(
        raw_df.withColumn("place", partitioning.number()), "place", *BAR_KEY
    )
    return valid_bars(partitioned_df, within=["place"]), partitioning


def get_or_create_bar_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> BarStore:
    """Return the bar store in ``output_dir``, initializing it with the clean bars if it is new."""
    store = BarStore(spark, resolve_output_path(spark, output_dir, "bar_store"))
    if not store.versions():
        store.initialize(*load_partitioned_bars(spark, data_dir), clustered=True)
    return store
