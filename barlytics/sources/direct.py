"""Direct file access from executors, for files that Spark's readers cannot open.

Spark's readers skip names that start with a dot or an underscore, and fail on names with a colon.
Arrow's file systems have no such restrictions. They support shared mounts, HDFS and the common
object stores, using credentials from the executor environment rather than the Hadoop configuration.
"""

from __future__ import annotations

import io
import logging
import shutil
from codecs import BOM_UTF8
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.paths import Location

log = logging.getLogger(__name__)

RANGE_BYTES = 2**24

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3"}
_RANGES_PER_TASK = 8


class DirectFolder(NamedTuple):
    """A directory that executors access through Arrow instead of Spark."""

    uri: str

    @classmethod
    def of(cls, folder: Location) -> DirectFolder | None:
        """Wrap ``folder``, or return None if Arrow lacks the support, libraries or permissions."""
        scheme, authority, path = folder.uri_parts
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
        try:
            filesystem, path = fs.FileSystem.from_uri(uri)
            filesystem.get_file_info(path)
        except (pa.ArrowException, OSError) as error:
            log.warning("tasks cannot open %s themselves: %s", folder.path, error)
            return None
        return cls(uri)

    def open(self, name: str) -> io.BufferedReader:
        filesystem, path = self._locate(name)
        return io.BufferedReader(filesystem.open_input_file(path), 2**16)

    def read_lines(
        self,
        spark: SparkSession,
        file_sizes: Mapping[str, int],
        range_bytes: int = RANGE_BYTES,
    ) -> DataFrame:
        """Read uncompressed files as ``file_name, line_text`` rows, split into byte ranges."""

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for name, start in (
                row.values() for batch in batches for row in batch.to_pylist()
            ):
                with self.open(name) as file:
                    lines = pa.array(
                        _read_lines_in_range(file, start, start + range_bytes),
                        pa.binary(),
                    )
                yield pa.record_batch(
                    {"name": pa.repeat(name, len(lines)), "line": lines}
                )

        files = pa.table({"name": list(file_sizes), "size": list(file_sizes.values())})
        offsets = F.sequence(
            F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes)
        )
        num_partitions = sum(file_sizes.values()) // (range_bytes * _RANGES_PER_TASK)
        return (
            spark.createDataFrame(files, "name string, size bigint")
            .select("name", F.explode(offsets))
            .repartition(max(num_partitions, spark.sparkContext.defaultParallelism))
            .mapInArrow(read_ranges, "name string, line binary")
            .select("name", F.col("line").cast("string"))
            .toDF("file_name", "line_text")
        )

    def copy(
        self, spark: SparkSession, name_map: Mapping[str, str], target: DirectFolder
    ) -> None:
        """Copy each file atomically to ``target``, renaming it according to ``name_map``."""

        def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for old_name, new_name in (row.values() for row in batch.to_pylist()):
                    filesystem, temp_path = target._locate(f"_draft-{uuid4().hex}")
                    with self.open(old_name) as source, filesystem.open_output_stream(
                        temp_path
                    ) as stream:
                        shutil.copyfileobj(source, stream)
                    filesystem.move(temp_path, target._locate(new_name)[1])
                yield batch

        files_df = spark.createDataFrame(
            pa.table({"old": list(name_map), "new": list(name_map.values())})
        )
        repartitioned_df = files_df.repartition(spark.sparkContext.defaultParallelism)
        repartitioned_df.mapInArrow(copy_files, files_df.schema).write.format(
            "noop"
        ).mode("append").save()

    def touch(self, names_df: DataFrame) -> None:
        """Create an empty file on the executors for each name in a single-column DataFrame.

        Existing files are left unchanged.
        """

        def touch_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, folder = fs.FileSystem.from_uri(self.uri)
            for batch in batches:
                paths = [f"{folder}/{name}" for name in batch.column(0).to_pylist()]
                for parent in {path.rpartition("/")[0] for path in paths}:
                    filesystem.create_dir(parent)
                for file_info in filesystem.get_file_info(paths):
                    if file_info.type == fs.FileType.NotFound:
                        filesystem.open_output_stream(
                            file_info.path, compression=None
                        ).close()
                yield batch

        files_df = names_df.toDF("name")
        files_df.mapInArrow(touch_files, files_df.schema).write.format("noop").mode(
            "append"
        ).save()

    def _locate(self, name: str) -> tuple[fs.FileSystem, str]:
        filesystem, path = fs.FileSystem.from_uri(self.uri)
        return filesystem, f"{path}/{name}"


def _read_lines_in_range(file: io.BufferedReader, start: int, stop: int) -> list[bytes]:
    """Return the complete lines that begin within the byte range ``[start, stop)``."""
    if start:
        file.seek(start - 1)
        file.readline()
    content = file.read(max(stop - file.tell(), 0))
    if content and not content.endswith(b"\n"):
        content += file.readline()
    return (content if start else content.removeprefix(BOM_UTF8)).splitlines()
