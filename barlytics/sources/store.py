"""Parquet tables with atomic batch commits, for incremental and streaming jobs.

Each batch is written to a new directory and becomes visible only when a new manifest lists it.
Committed files are immutable. As a result, jobs can be safely retried after a failure at any point,
updates write only the changed rows, and opening a table does not slow down as its history grows.
Concurrent writers are not supported.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlytics.joins import unmatched
from barlytics.paths import Location
from barlytics.sources.partitioning import Partitioning

BATCH_COLUMN = "_batch"
DELETED_COLUMN = "_deleted"

_PARTITION_COLUMN = "part"
_NULL_TIME_PARTITION = -1
_FOLDER_PREFIXES = ("batch-", "snapshot-")


class UnknownVersionError(LookupError):
    """Raised when the requested batch has expired or has not been written yet."""


class _Manifest(NamedTuple):
    """A table version, listing its data directories (one per batch and partition)."""

    version: int = 0
    last_batch: int = -1
    base: Sequence[str] = ()
    recent: Sequence[str] = ()
    """Directories of batches not yet compacted into the base."""
    base_batch: int = 0
    """The latest batch compacted into the base."""
    partitioning: dict | None = None


class _BatchedTable:
    """Base class for tables made up of committed batches.

    Rows are sorted by ``sort_by`` to enable data skipping. ``partitioning`` applies only to new
    tables; existing tables use the spec in their manifest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sort_by: Sequence[str] = (),
        partitioning: Partitioning | None = None,
    ):
        self.folder = Location(spark, path)
        self.schema = StructType.fromDDL(f"{schema}, {BATCH_COLUMN} bigint")
        self.sort_by = list(sort_by)
        self._known = _Manifest(partitioning=partitioning and partitioning._asdict())

    @property
    def partitioning(self) -> Partitioning | None:
        spec = self._manifest().partitioning
        return spec and Partitioning(**spec)

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return self._manifest().last_batch

    def release(self) -> list[str]:
        """Clean up directories orphaned by compaction or failed writes.

        Only directories written by this run are deleted. The paths of the others are returned, and
        are also safe to delete. DataFrames created before the compaction become invalid.
        """
        manifest = self._manifest()
        active_dirs = {*manifest.base, *manifest.recent}
        active_roots = {name.partition("/")[0] for name in active_dirs}
        orphaned_dirs = []
        for name in self.folder.folder_names() if self.folder.exists() else []:
            if name in active_roots and name not in active_dirs:
                subdirs = (
                    f"{name}/{subdir}" for subdir in (self.folder / name).folder_names()
                )
                orphaned_dirs += [
                    self.folder / subdir
                    for subdir in subdirs
                    if subdir not in active_dirs
                ]
            elif name not in active_roots and name.startswith(_FOLDER_PREFIXES):
                orphaned_dirs.append(self.folder / name)
        return [folder.path for folder in orphaned_dirs if not folder.remove_if_own()]

    def _manifest(self) -> _Manifest:
        """Return the latest manifest.

        Versions are contiguous, so an exponential search finds it without listing the directory.
        """
        version, step = self._known.version, 1
        while step:
            if self._manifest_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._known.version:
            manifest_fields = json.loads(self._manifest_file(version).read_text())
            self._known = self._known._replace(**manifest_fields)
        return self._known

    def _manifest_file(self, version: int) -> Location:
        return self.folder / "_manifests" / f"{version:010d}.json"

    def _commit(self, manifest: _Manifest, **changes) -> None:
        new_manifest = manifest._replace(version=manifest.version + 1, **changes)
        self._manifest_file(new_manifest.version).create(
            json.dumps(new_manifest._asdict())
        )

    def _read(self, dir_names: Sequence[str]) -> DataFrame:
        paths = ((self.folder / name).literal for name in dir_names)
        return self.folder.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _opened(self, near: DataFrame | None, onward: bool = False) -> _Manifest:
        """Return the manifest, pruned to the partitions that the rows of ``near`` map to."""
        manifest = self._manifest()
        partitioning = self.partitioning
        stored_ids = {
            _parse_partition_id(name) for name in (*manifest.base, *manifest.recent)
        } - {None}
        if near is None or not stored_ids:
            return manifest
        partitions_df = (
            near.select(partitioning.number().alias(_PARTITION_COLUMN))
            .dropna()
            .distinct()
        )
        selected_ids = {part_id for (part_id,) in partitions_df.collect()}
        if onward:
            selected_ids = set(
                filter(partitioning.onward_from(selected_ids), stored_ids)
            )
        selected_ids.add(None)
        base = _filter_by_partitions(manifest.base, selected_ids)
        recent = _filter_by_partitions(manifest.recent, selected_ids)
        return manifest._replace(base=base, recent=recent)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        batch: int,
        partitioning: Partitioning | None,
        clustered: bool = False,
    ) -> list[str]:
        name = f"{kind}-{batch:010d}-{uuid4().hex}"
        target = (self.folder / name).claim()
        df = df.withColumn(BATCH_COLUMN, F.lit(batch)) if kind == "batch" else df
        df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        if partitioning is None:
            df = df.sortWithinPartitions(*self.sort_by) if self.sort_by else df
            df.write.parquet(target.path)
            return [name]
        partition = F.coalesce(partitioning.number(), F.lit(_NULL_TIME_PARTITION))
        df = df.withColumn(_PARTITION_COLUMN, partition)
        df = df if clustered else df.hint("rebalance", _PARTITION_COLUMN)
        df = df.sortWithinPartitions(_PARTITION_COLUMN, *self.sort_by)
        df.write.partitionBy(_PARTITION_COLUMN).parquet(target.path)
        return [f"{name}/{partition}" for partition in target.folder_names()]


class AppendTable(_BatchedTable):
    """An append-only table. Batches are written unpartitioned, then partitioned on compaction."""

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows as the next batch. The write is idempotent for a given ``batch`` ID."""
        manifest = self._manifest()
        batch = manifest.last_batch + 1 if batch is None else batch
        if batch > manifest.last_batch:
            new_dirs = self._write(df, "batch", batch, partitioning=None)
            self._commit(
                manifest, last_batch=batch, recent=[*manifest.recent, *new_dirs]
            )

    def read(self) -> DataFrame:
        """Return a snapshot of all rows. Batches committed later are not visible in it."""
        return self.read_with_batch().drop(BATCH_COLUMN)

    def read_with_batch(self, near: DataFrame | None = None) -> DataFrame:
        """Return rows with their batch ID, pruning to the partitions of ``near`` where possible."""
        manifest = self._opened(near)
        return self._read([*manifest.base, *manifest.recent])

    def read_batch(self, batch: int) -> DataFrame:
        """Return the rows added by ``batch``. Until compaction, only its directory is scanned."""
        manifest = self._manifest()
        batch_dirs = [
            name for name in manifest.recent if _parse_batch_id(name) == batch
        ]
        return (
            self._read(batch_dirs or manifest.base)
            .where(F.col(BATCH_COLUMN) == batch)
            .drop(BATCH_COLUMN)
        )

    def compact(self) -> None:
        """Merge recent batches into the affected partitions, or one directory if unpartitioned."""
        manifest = self._manifest()
        partitioning = self.partitioning
        if len(manifest.recent) > 1:
            affected_dirs = (
                self._opened(near=self._read(manifest.recent)).base
                if partitioning
                else []
            )
            df = self._read([*affected_dirs, *manifest.recent])
            new_dirs = self._write(df, "snapshot", manifest.last_batch, partitioning)
            self._commit(
                manifest,
                base=[*sorted({*manifest.base} - {*affected_dirs}), *new_dirs],
                recent=[],
            )


class KeyedTable(_BatchedTable):
    """A merge-on-read table with one row per key, stored as a base plus last-write-wins deltas.

    Supports time travel to any batch since the base. Partitioning must depend only on the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
    ):
        super().__init__(
            spark, path, f"{schema}, {DELETED_COLUMN} boolean", keys, partitioning
        )
        self.keys = list(keys)

    def initialize(
        self,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        clustered: bool = False,
    ) -> None:
        """Write the base as batch 0 if none exists, optionally overriding the partitioning."""
        if partitioning and self.last_batch() < 0:
            self._known = self._known._replace(partitioning=partitioning._asdict())
        self.merge(df, batch=0, clustered=clustered)

    def merge(
        self, changes_df: DataFrame, batch: int | None = None, clustered: bool = False
    ) -> None:
        """Upsert rows, at most one per key. Rows with ``DELETED_COLUMN`` true delete their key.

        The write is idempotent for a given ``batch`` ID. Set ``clustered`` to skip the shuffle when
        each task already holds long runs of rows from only a few table partitions.
        """
        manifest = self._manifest()
        batch = manifest.last_batch + 1 if batch is None else batch
        if batch <= manifest.last_batch:
            return
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, F.lit(False))
        new_dirs = self._write(changes_df, "batch", batch, self.partitioning, clustered)
        if manifest.last_batch < 0:
            self._commit(manifest, last_batch=batch, base=new_dirs, base_batch=batch)
        else:
            self._commit(
                manifest, last_batch=batch, recent=[*manifest.recent, *new_dirs]
            )

    def readable_batches(self) -> range:
        """Return the range of batch IDs still available for time travel."""
        manifest = self._manifest()
        oldest_batch = max([manifest.base_batch, *map(_parse_batch_id, manifest.base)])
        return range(oldest_batch, manifest.last_batch + 1)

    def read(
        self,
        near: DataFrame | None = None,
        onward: bool = False,
        batch: int | None = None,
    ) -> DataFrame:
        """Return the snapshot as of ``batch``, or the latest snapshot by default.

        ``near`` prunes the scan to the partitions that its rows map to. ``onward`` also includes
        later partitions in the same ticker buckets.
        """
        if batch is not None:
            self._check_readable(batch)
        manifest = self._opened(near, onward)
        delta_dirs = [
            name
            for name in manifest.recent
            if batch is None or _parse_batch_id(name) <= batch
        ]
        return self._current(manifest.base, delta_dirs).drop(
            BATCH_COLUMN, DELETED_COLUMN
        )

    def changes_after(self, batch: int) -> DataFrame:
        """Return each key's latest upsert or tombstone after ``batch``, without reading the base."""
        self._check_readable(batch)
        delta_dirs = [
            name for name in self._manifest().recent if _parse_batch_id(name) > batch
        ]
        return self._newest(delta_dirs).drop(BATCH_COLUMN)

    def log(self, near: DataFrame | None = None, after: int | None = None) -> DataFrame:
        """Return the raw change log with ``BATCH_COLUMN``, including superseded rows and tombstones.

        No join is needed, so each file is read once. ``near`` prunes the scan to the partitions that
        its rows map to. ``after`` must be a readable batch, and selects only later batches.
        """
        manifest = self._opened(near)
        if after is None:
            return self._read([*manifest.base, *manifest.recent])
        self._check_readable(after)
        return self._read(
            [name for name in manifest.recent if _parse_batch_id(name) > after]
        )

    def compact(self, keep: int = 1) -> None:
        """Merge deltas into the base, retaining only the latest ``keep`` batches for time travel.

        Only partitions affected by those deltas are rewritten.
        """
        if keep < 1:
            raise ValueError("the newest state is always kept")
        manifest = self._manifest()
        cutoff_batch = manifest.last_batch - keep + 1
        if cutoff_batch > manifest.base_batch:
            delta_dirs = [
                name
                for name in manifest.recent
                if _parse_batch_id(name) <= cutoff_batch
            ]
            affected_dirs = _filter_by_partitions(
                manifest.base, set(map(_parse_partition_id, delta_dirs))
            )
            df = self._current(affected_dirs, delta_dirs)
            new_dirs = (
                self._write(df, "snapshot", cutoff_batch, self.partitioning)
                if delta_dirs
                else []
            )
            base_dirs = [*sorted({*manifest.base} - {*affected_dirs}), *new_dirs]
            self._commit(
                manifest,
                base=base_dirs,
                recent=manifest.recent[len(delta_dirs) :],
                base_batch=cutoff_batch,
            )

    def repartition(self, partitioning: Partitioning) -> None:
        """Rewrite the latest snapshot with a new partition spec, e.g. after the table has grown."""
        manifest = self._manifest()
        if manifest.last_batch < 0:
            raise UnknownVersionError(f"{self.folder.path} has not been written yet")
        df = self._current(manifest.base, manifest.recent)
        spec = partitioning._asdict()
        base_dirs = self._write(df, "snapshot", manifest.last_batch, partitioning)
        self._commit(
            manifest,
            base=base_dirs,
            recent=[],
            base_batch=manifest.last_batch,
            partitioning=spec,
        )

    def _check_readable(self, batch: int) -> None:
        if batch not in (readable := self.readable_batches()):
            reason = "has expired" if batch < readable.start else "has not been written"
            raise UnknownVersionError(f"version {batch} of {self.folder.path} {reason}")

    def _current(
        self, base_dirs: Sequence[str], delta_dirs: Sequence[str]
    ) -> DataFrame:
        """Apply deltas to the base. Unchanged partitions skip the join regardless of delta size."""
        affected_dirs = _filter_by_partitions(
            base_dirs, set(map(_parse_partition_id, delta_dirs))
        )
        df = self._read(sorted({*base_dirs} - {*affected_dirs}))
        if delta_dirs:
            unchanged_df = unmatched(
                self._read(affected_dirs), self._read(delta_dirs), self.keys
            )
            df = df.unionByName(unchanged_df).unionByName(self._newest(delta_dirs))
        return df.where(~F.col(DELETED_COLUMN))

    def _newest(self, dir_names: Sequence[str]) -> DataFrame:
        changes_df = self._read(dir_names)
        if len(set(map(_parse_partition_id, dir_names))) == len(dir_names):
            return changes_df
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(BATCH_COLUMN))
        )
        return (
            changes_df.withColumn("_age", row_num)
            .where(F.col("_age") == 1)
            .drop("_age")
        )


def _parse_batch_id(name: str) -> int:
    return int(name.split("-")[1])


def _parse_partition_id(name: str) -> int | None:
    part_id = name.partition("=")[2]
    return int(part_id) if part_id else None


def _filter_by_partitions(
    dir_names: Sequence[str], partition_ids: set[int | None]
) -> list[str]:
    return [name for name in dir_names if _parse_partition_id(name) in partition_ids]
