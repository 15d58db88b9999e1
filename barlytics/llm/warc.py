"""Read and write ``.warc.zst`` web archives on any file system that Spark supports."""

import base64
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barlytics.llm import warc_format
from barlytics.llm.arrays import split_batches_by_size
from barlytics.llm.frames import text_or_empty
from barlytics.llm.warc_format import (
    MAX_RECORD_BYTES,
    ArchiveError,
    FileBytes,
    FrameRange,
    Record,
)
from barlytics.paths import WRITE_MARKER_OPTION, Location
from barlytics.scratch import broadcast_if_small, scratch_path, stage, temporary_scratch
from barlytics.sources.direct import DirectFolder

SUFFIX = ".warc.zst"
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 2**25
SPLIT_BYTES = 2**26

# Directories that hold uncommitted writes, and paths that Spark's readers skip or fail on.
_WORK_FOLDERS = ("_temporary", "_drafts-", "_unfinished-")
_AWKWARD = re.compile(r"(^|/)[._]|:")
_BATCH_BYTES = 2**20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RUN_SCHEMA = pa.schema(
    {"name": pa.string()} | dict.fromkeys(FrameRange._fields, pa.int64())
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the ``.warc.zst`` files at or under ``path`` into one row per record.

    Each row has the ``archive`` path, the ``offset`` and ``length`` of its frame, ``headers`` keyed
    by lowercase name, the ``http_head`` for HTTP messages, and the ``payload``. A record is invalid
    if it is malformed, lacks a header required for its type, fails its block digest check or
    exceeds ``max_record_bytes``. An invalid record fails the job if ``strict`` is set, and otherwise
    produces a row with an ``error``. An empty file or directory produces no rows.

    Files that Spark would skip or reject because of their names are read too. Files larger than
    ``split_bytes`` are split across tasks, each holding one frame in memory at a time. This requires
    a file system that :mod:`barlytics.sources.direct` can open. On other file systems, each task
    loads a whole archive, and an archive over 2 GB fails the job.
    """
    root, decode = Location(spark, path), partial(
        _decode_archive, strict, max_record_bytes
    )
    if root.is_file():
        root, sizes = root.parent, {path.rpartition("/")[2]: root.size()}
    else:
        sizes = {
            name: size
            for name, size in root.walk(_WORK_FOLDERS)
            if name.endswith(SUFFIX)
        }
    split_names = {
        name
        for name, size in sizes.items()
        if size > split_bytes or _AWKWARD.search(name)
    }
    if split_names and (direct_folder := DirectFolder.of(root)):
        records = _read_split_archives(
            spark, direct_folder, sorted(split_names), split_bytes, decode
        )
        return records.union(
            _read_whole_archives(root, sorted(sizes.keys() - split_names), decode)
        )
    return _read_whole_archives(root, sorted(sizes), decode)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row to archives in a new directory.

    The write is atomic: an interrupted write can be retried, and a completed one is not overwritten.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated. The page with the largest
    ID is stored as a ``response``, and the others as ``revisit`` records that refer to it. The ID is
    written to the ``WARC-Page-ID`` header.

    Null ``html`` is treated as empty, and long values are never truncated. A null ``url`` becomes
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. A null ID sorts
    lowest and its header is omitted. Duplicate rows produce duplicate records. Other columns are
    ignored.

    Pages are shuffled only if there are too many distinct duplicated payloads to broadcast their
    digests. In that case, skewed digests are split across several tasks.
    """
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload,
        F.sha1(payload),
    ).toDF("page_id", "url", "payload", "digest")
    responses = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write(temp_path: str) -> None:
        # Stage first: Spark cannot split a skewed key in a join that directly follows an aggregate.
        archives = (
            captures.join(broadcast_if_small(stage(responses)), "digest", "left")
            .mapInArrow(
                partial(_encode_archives, date, archive_bytes), "archive binary"
            )
            .select(F.col("archive").cast("string"))
        )
        # The text writer copies bytes verbatim and commits each task's files once, even on retries.
        writer = archives.write.option("maxRecordsPerFile", 1).option(
            WRITE_MARKER_OPTION, False
        )
        writer.text(temp_path, compression="none", lineSep="\n")
        _name_archives(Location(pages.sparkSession, temp_path))

    with temporary_scratch(pages.sparkSession):
        Location(pages.sparkSession, folder).write_once(write)


def _name_archives(folder: Location) -> None:
    def rename(name: str) -> None:
        (folder / name).move_to(folder / (name.removesuffix(".txt") + SUFFIX))

    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                rename, [name for name in folder.file_names() if name.endswith(".txt")]
            )
        )


def _read_whole_archives(
    root: Location, names: list[str], decode: Callable
) -> DataFrame:
    """Read archives with ``binaryFile``, using scratch copies of files that Spark would skip."""
    spark, files, original_paths = root.spark, [], {}
    for name in names:
        files.append(root / name)
        if _AWKWARD.search(name):
            files[-1] = Location(spark, scratch_path(spark, "archive"))
            original_paths[files[-1].path.rpartition("/")[2]] = (root / name).path
            (root / name).copy_to(files[-1])

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                path = original_paths.get(path.rpartition("/")[2], path)
                yield from decode(path, memoryview(content.as_buffer()).cast("B"))

    files_df = spark.read.load([file.literal for file in files], "binaryFile")
    return files_df.select("path", "content").mapInArrow(
        decode_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_split_archives(
    spark: SparkSession,
    folder: DirectFolder,
    names: list[str],
    size: int,
    decode: Callable,
) -> DataFrame:
    """Plan splits from frame headers in one task per archive, then decode one split per task."""

    def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            with folder.open(name) as file:
                splits = warc_format.split_frames(FileBytes(file), size)
                rows = [{"name": name} | split._asdict() for split in splits]
            yield pa.RecordBatch.from_pylist(rows, _RUN_SCHEMA)

    def decode_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, *split in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with folder.open(name) as file:
                yield from decode(
                    f"{folder.uri}/{name}", FileBytes(file), FrameRange(*split)
                )

    archives = spark.createDataFrame(pa.table({"name": names})).repartition(len(names))
    splits = stage(archives.mapInArrow(plan_splits, from_arrow_schema(_RUN_SCHEMA)))
    return splits.repartition(splits.count()).mapInArrow(
        decode_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


def _decode_archive(
    strict: bool,
    max_record_bytes: int,
    path: str,
    archive: warc_format.Archive,
    frames: FrameRange | None = None,
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in warc_format.read_records(archive, max_record_bytes, frames):
        if strict and record.error:
            raise ArchiveError(f"{path}, at byte {record.offset}: {record.error}")
        buffer.append(record)
        if (
            buffered_bytes := buffered_bytes
            + record.length
            + len(record.payload or b"")
        ) >= _BATCH_BYTES:
            yield _record_batch(path, buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _record_batch(path, buffer)


def _record_batch(path: str, records: list[Record]) -> pa.RecordBatch:
    return pa.record_batch(
        [[path] * len(records), *map(list, zip(*records))], _RECORD_SCHEMA
    )


def _encode_archives(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode a partition as archives, using a compression dictionary trained on its first batch."""
    formatted_batches = (
        [_format_page_record(date, **page) for page in batch.to_pylist()]
        for batch in split_batches_by_size(batches, "payload", _BATCH_BYTES)
    )
    if first_batch := next(formatted_batches, None):
        dictionary, encoder = warc_format.train_encoder(first_batch)
        frames = map(
            encoder.compress, chain(first_batch, chain.from_iterable(formatted_batches))
        )
        # The text writer appends a newline to each file. A skippable frame makes readers ignore it.
        trailer = warc_format.skippable_frame_header(len(b"\n"))
        while body := _take_bytes(frames, archive_bytes):
            yield pa.record_batch({"archive": [b"".join([dictionary, *body, trailer])]})


def _take_bytes(chunks: Iterable[bytes], bytes_needed: int) -> list[bytes]:
    taken = []
    for chunk in chunks:
        taken.append(chunk)
        if (bytes_needed := bytes_needed - len(chunk)) <= 0:
            break
    return taken


def _format_page_record(
    date: str,
    digest: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    response_id: int | None,
) -> bytes:
    is_revisit = response_id not in (None, page_id)
    target_uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(response_id, digest) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    return warc_format.format_record(headers, block)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"
