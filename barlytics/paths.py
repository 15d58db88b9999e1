"""Path utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Container, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
# Writer option that makes Spark create the success marker after a job's last file is written.
WRITE_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Paths owned by this run, which did not exist when they were claimed.
_claimed_paths: set[str] = set()


@dataclass(frozen=True)
class Location:
    """A file or directory on a local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def _raw_system(self):
        """The file system without the local checksum layer, which fails on names with a colon."""
        fs = self._file_system
        return fs.getRaw() if fs.getUri().getScheme() == "file" else fs

    @property
    def parent(self) -> Location:
        qualified_path = self._file_system.makeQualified(self._hadoop_path)
        return Location(self.spark, qualified_path.getParent().toString())

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, for Spark's readers."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    @property
    def uri_path(self) -> str:
        """The absolute, percent-encoded path, as it appears in ``_metadata.file_path``."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().getRawPath()

    @property
    def uri_parts(self) -> tuple[str, str, str]:
        """The scheme, the authority and the absolute, unencoded path."""
        uri = self._file_system.makeQualified(self._hadoop_path).toUri()
        return uri.getScheme(), uri.getRawAuthority() or "", uri.getPath()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def file_names(self, include: Container[str] | None = None) -> list[str]:
        """List the file names directly in this directory, optionally limited to ``include``.

        The directory must exist. Names are fetched from the JVM in bulk, so excluded entries cost
        no extra Py4J calls.
        """
        statuses, jvm = self._entries(), self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        matches = (
            (i, name)
            for i, name in enumerate(names)
            if include is None or name in include
        )
        return sorted(name for i, name in matches if statuses[i].isFile())

    def size(self) -> int:
        return self._file_system.getFileStatus(self._hadoop_path).getLen()

    def folder_names(self) -> list[str]:
        """List the names of the immediate subdirectories. This directory must exist."""
        return sorted(
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )

    def walk(self, skip_prefixes: tuple[str, ...] = ()) -> Iterator[tuple[str, int]]:
        """Recursively yield each file's relative path and size.

        Directories whose names start with any of ``skip_prefixes`` are skipped.
        """
        for entry in self._entries():
            name = entry.getPath().getName()
            if entry.isFile():
                yield name, entry.getLen()
            elif not name.startswith(skip_prefixes):
                yield from (
                    (f"{name}/{path}", size)
                    for path, size in (self / name).walk(skip_prefixes)
                )

    def finished_folders(self, glob: str) -> list[str]:
        """List the relative paths of directories that match ``glob`` and have a success marker."""
        pattern = Location(self.spark, self.literal) / glob / SUCCESS_MARKER
        markers = self._file_system.globStatus(pattern._hadoop_path) or ()
        split_paths = (marker.getPath().toString().split("/") for marker in markers)
        return sorted(
            "/".join(parts[-glob.count("/") - 2 : -1]) for parts in split_paths
        )

    def is_finished(self) -> bool:
        return (self / SUCCESS_MARKER).exists()

    def mark_finished(self) -> None:
        self._file_system.createNewFile((self / SUCCESS_MARKER)._hadoop_path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def claim(self) -> Location:
        """Register a path that does not exist yet as owned by this run, allowing its deletion."""
        if self.exists():
            raise FileExistsError(self.path)
        _claimed_paths.add(self.path)
        return self

    def remove_if_own(self) -> bool:
        """Delete this path if this run claimed it or its parent; return whether it was deleted."""
        is_owned = not _claimed_paths.isdisjoint(
            [self.path, self.path.rpartition("/")[0]]
        )
        if is_deleted := is_owned and self._file_system.delete(self._hadoop_path, True):
            _claimed_paths.discard(self.path)
        return is_deleted

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._file_system.deleteOnExit(self._hadoop_path)

    @contextmanager
    def temporary_folder(self) -> Iterator[Location]:
        """Create a new directory that is deleted when the context exits."""
        self.make_temporary_folder()
        try:
            yield self
        finally:
            self._file_system.delete(self._hadoop_path, True)
            self._file_system.cancelDeleteOnExit(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def publish_as(self, target: Location) -> None:
        """Move this fully written directory to ``target``, unless that has a success marker.

        Partial output from an interrupted run is moved to a backup path. The marker is written
        last because the move may not be atomic.
        """
        if target.is_finished():
            return
        if target.exists():
            backup = target.parent / f"_unfinished-{uuid4().hex}"
            log.warning(
                "%s was left half-written; keeping it as %s", target.path, backup.path
            )
            target.move_to(backup)
        self.move_to(target.claim())
        target.mark_finished()

    def write_once(self, write_fn: Callable[[str], None]) -> None:
        """Run ``write_fn`` on a staging path and publish it here, unless already published."""
        if self.is_finished():
            log.warning("%s is finished already, and stays as it is", self.path)
            return
        with (self.parent / f"_drafts-{uuid4().hex}").temporary_folder() as staging_dir:
            write_fn((staging_dir / "draft").path)
            (staging_dir / "draft").publish_as(self)

    def read_text(self, max_bytes: int = 2**30) -> str:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return stream.readNBytes(max_bytes).decode("utf-8-sig", "replace")

    def create(self, text: str) -> None:
        """Atomically write ``text`` to a small new file."""
        with self._new_file() as stream:
            stream.write(text.encode())

    def copy_to(self, target: Location) -> None:
        """Atomically copy this file to a new file at ``target``."""
        with closing(self._raw_system.open(self._hadoop_path)) as source:
            with target._new_file() as stream:
                source.transferTo(stream)

    def touch(self) -> None:
        """Create an empty file if it does not already exist."""
        self._raw_system.createNewFile(self._hadoop_path)

    @contextmanager
    def _new_file(self) -> Iterator:
        temp_file = self.parent / f"_draft-{uuid4().hex}"
        with closing(self._file_system.create(temp_file._hadoop_path)) as stream:
            yield stream
        temp_file.move_to(self)

    def _entries(self):
        if not self.exists():
            raise FileNotFoundError(f"there is no folder {self.path}")
        return self._file_system.listStatus(self._hadoop_path)
