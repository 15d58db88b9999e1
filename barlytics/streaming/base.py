"""Shared feed readers, directory layout and startup logic for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barlytics.paths import Location
from barlytics.session import setting
from barlytics.sources.store import AppendTable, KeyedTable
from barlytics.sources.tables import (
    MAX_BYTES_PER_BATCH,
    SCHEMAS,
    create_file_stream_reader,
)

BATCHES_PER_COMPACTION = 100

_PARTITIONS = "spark.sql.shuffle.partitions"


def read_feed(
    spark: SparkSession, folder: str, table: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream ``trades`` or ``bar_updates`` Parquet files from a directory, regardless of file age.

    A backlog of trades is processed in micro-batches of about ``max_bytes``. A backlog of bar
    updates is read in one batch, because order matters and Spark can only split it by file time.
    """
    reader = create_file_stream_reader(
        spark, SCHEMAS[table], None if table == "bar_updates" else max_bytes
    )
    return reader.parquet(Location(spark, folder).literal)


class LiveJob(ABC):
    """Base class for a streaming query and the tables it maintains."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        num_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query, with ``every`` as its trigger interval (e.g. ``"10 seconds"``).

        Without an interval, the query stops after processing the available data. Micro-batches are
        usually small, so ``num_partitions`` defaults to one shuffle partition per core rather than
        the session's setting for batch jobs.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(*streams).trigger(**trigger)
        num_partitions = num_partitions or self.spark.sparkContext.defaultParallelism
        with setting(self.spark, _PARTITIONS, num_partitions):
            return writer.option("checkpointLocation", self._path("checkpoint")).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(*streams).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's main output table."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer, without a trigger or checkpoint location."""

    def _path(self, name: str) -> str:
        return (self.folder / name).path


def compact_periodically(batch: int, *tables: AppendTable | KeyedTable) -> None:
    """Compact the tables every ``BATCHES_PER_COMPACTION`` batches to limit small files.

    Replaced files are not cleaned up until the next compaction, giving readers time to finish.
    """
    if (batch + 1) % BATCHES_PER_COMPACTION == 0:
        for table in tables:
            table.release()
            table.compact()
