"""Tests for WARC round trips, third-party layouts and corrupt input. All records are synthetic."""

import io
import struct
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256

import pytest
import zstandard
from pyspark.errors import PythonException

from barlytics import scratch
from barlytics.llm import warc
from barlytics.llm.queries import archive_round_trip
from barlytics.llm.warc import read_archives, write_archives
from barlytics.llm.warc_format import read_records
from barlytics.sources.direct import DirectFolder
from tests.llm.plain import generate_text
from tests.support import failing_once, create_df

PAGE_SCHEMA = "page_id bigint, url string, html string, digest string, payload bigint"
WARC_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\n"
    b"WARC-Target-URI: http://example.com/\r\n"
    b"WARC-Date: 2021-09-01T00:00:00Z\r\nNote: folded\r\n\tline\r\nContent-Length: 5\r\n\r\n"
    b"hello\r\n\r\n"
)


def test_write_read_round_trips_pages(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    adversarial_html = "\r\n\r\nWARC/1.1\r\n\0" + generate_text(0, 200_000)
    rows = [
        (n, f"http://example.com/{n}", generate_text(n, 150)) for n in range(100, 300)
    ]
    rows += [
        (1, None, large_html),
        (3, "a b\r\nX: y", large_html),
        (2, "", large_html),
        (None, None, large_html),
    ]
    rows += [
        (4, None, small_html),
        (5, None, small_html),
        (6, None, None),
        (6, None, None),
        (7, "", adversarial_html),
    ]
    pages_df = create_df(spark, [(*row, "", 0) for row in rows], PAGE_SCHEMA)
    write_archives(pages_df, str(tmp_path / "crawl"), archive_bytes=20_000)
    records = read_archives(spark, str(tmp_path)).collect()

    actual = Counter(
        (r.headers.get("warc-page-id", "None"), r.payload.decode()) for r in records
    )
    expected = (
        (str(n), "" if n in (1, 2, None) else html or "") for n, _, html in rows
    )
    assert actual == Counter(expected)
    (response_headers,) = (
        r.headers for r in records if r.headers.get("warc-page-id") == "3"
    )
    revisit_refs = [
        r.headers["warc-refers-to"]
        for r in records
        if r.headers["warc-type"] == "revisit"
    ]
    assert revisit_refs == [response_headers["warc-record-id"]] * 3
    assert response_headers["warc-target-uri"] == "a%20b%0D%0AX:%20y"

    archives = [path.read_bytes() for path in tmp_path.glob("crawl/*.warc.zst")]
    archives_with_dictionary = [
        data for data in archives if data.startswith(b"\x5d\x2a\x4d\x18")
    ]
    assert len(archives_with_dictionary) > 1
    for data in archives_with_dictionary:
        dictionary = zstandard.decompress(
            data[8 : 8 + int.from_bytes(data[4:8], "little")]
        )
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        decompressed = decompressor.stream_reader(
            io.BytesIO(data), read_across_frames=True
        ).read()
        assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.endswith(
            b"\r\n\r\n"
        )


def test_revisit_resolves_to_referenced_response_payload(spark, tmp_path):
    rows = [(page_id, None, "x" * 1000, "", 0) for page_id in (1, 2, 2)]
    create_df(spark, rows, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    size_and_digest = 1000, sha1(b"x" * 1000).hexdigest()
    expected = [
        (1, *size_and_digest, "revisit", 2),
        *[(2, *size_and_digest, "response", None)] * 2,
    ]
    assert sorted(archive_round_trip(spark, str(tmp_path)).collect()) == expected


def test_skewed_payload_is_split_across_tasks_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    columns = "id AS page_id", "'' AS url", "repeat(string(id DIV 400), 1000) AS html"
    write_archives(
        session.range(0, 400, 1, 4).selectExpr(*columns), str(tmp_path / "crawl")
    )

    archives = [
        list(read_records(path.read_bytes())) for path in tmp_path.glob("crawl/*.zst")
    ]
    assert list(map(len, archives)) == [100] * 4
    records_with_payload = [
        record for records in archives for record in records if record.payload
    ]
    assert [record.headers["warc-page-id"] for record in records_with_payload] == [
        "399"
    ]


def test_reads_uncompressed_dictionary_extension_frames_and_frames_without_content_size():
    samples = [WARC_RECORD + generate_text(seed, 30).encode() for seed in range(100)]
    dictionary = zstandard.train_dictionary(1000, samples)
    record_frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(WARC_RECORD)
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    first, second = read_records(
        dictionary_frame
        + record_frame
        + struct.pack("<II", 0x184D2A53, 2)
        + b".."
        + record_frame
    )
    assert first[:2] == (len(dictionary_frame), len(record_frame))
    assert (second.payload, second.headers["note"]) == (b"hello", "folded line")


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.0", b"WARC/9", "version"),
        (b"Length: 5", b"Length: 4", "Content-Length"),
        (b"Length: 5", b"Length: 50", "Content-Length"),
        (b"Length: 5", b"Length: -5", "content-length"),
        (b"WARC-Date", b"Date", "warc-date"),
        (b"WARC-Target-URI", b"Target", "warc-target-uri"),
        (b"resource", b"revisit", "warc-profile"),
        (b"resource", b"continuation", "warc-segment-origin-id"),
        (b"Note:", b"Note", "header line"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + WARC_RECORD, "Content-Length"),
        (b"hello", b"x" * 300_000, "more than 1000 bytes"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_malformed_record_does_not_affect_next_record(old, new, complaint):
    archive = zstandard.compress(WARC_RECORD.replace(old, new)) + zstandard.compress(
        WARC_RECORD
    )
    malformed, valid = read_records(archive, max_record_bytes=1000)
    assert complaint in malformed.error
    assert (valid.error, valid.payload) == (None, b"hello")


@pytest.mark.parametrize(
    "digest, is_checked",
    [
        (b"sha1:" + b32encode(sha1(b"hello").digest()), True),
        (b"sha256:" + b32encode(sha256(b"hello").digest()), True),
        (b"SHA-256:" + sha256(b"hello").hexdigest().encode(), True),
        (b"unheard-of:1234", False),
    ],
)
def test_block_digest_detects_altered_content(digest, is_checked):
    record = WARC_RECORD.replace(b"Note:", b"WARC-Block-Digest: %s\r\nNote:" % digest)
    frames = map(zstandard.compress, (record, record.replace(b"hello", b"jello")))
    intact, altered = read_records(b"".join(frames))
    assert (intact.error, intact.payload) == (None, b"hello")
    assert ("WARC-Block-Digest" in (altered.error or "")) == is_checked


def test_reports_corrupt_frames():
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(WARC_RECORD)
    bad_checksum_frame = valid_frame[:-1] + bytes([valid_frame[-1] ^ 1])
    for corrupt_frame in (
        bad_checksum_frame,
        b"junk" * 9,
        *(valid_frame[:size] for size in range(1, len(valid_frame))),
    ):
        assert [
            record.error is None for record in read_records(valid_frame + corrupt_frame)
        ] == [True, False]


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes((zstandard.compress(WARC_RECORD) * 2)[:-3])
    errors = [
        row.error for row in read_archives(spark, str(tmp_path), strict=False).collect()
    ]
    assert errors == [None, "the archive ends inside a frame"]
    with pytest.raises(PythonException, match="cut.warc.zst, at byte"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "crawl"))
    assert read_archives(spark, str(tmp_path / "crawl")).collect() == []


@pytest.mark.parametrize("opens_directly", [True, False])
def test_reads_archives_with_hidden_or_special_character_names(
    spark, tmp_path, monkeypatch, opens_directly
):
    if not opens_directly:
        monkeypatch.setattr(DirectFolder, "of", lambda folder: None)
    names = [f"{name}.warc.zst" for name in (".b", "10:30", "_a", "_old/c", "d[1]")]
    for name in *names, "_drafts-1/draft/unfinished.warc.zst":
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(zstandard.compress(WARC_RECORD))
    archive_paths = [
        row.archive for row in read_archives(spark, str(tmp_path)).collect()
    ]
    assert (
        sorted(path.partition(f"{tmp_path.name}/")[2] for path in archive_paths)
        == names
    )
    assert read_archives(spark, str(tmp_path / "_a.warc.zst")).count() == 1


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    pages_df = create_df(
        spark, [(n, "", generate_text(n, 150), "", 0) for n in range(200)], PAGE_SCHEMA
    )
    write_archives(pages_df.repartition(2), str(tmp_path / "crawl"))
    # Concatenate two archives, each with its own dictionary, and append a truncated frame.
    archives = [path.read_bytes() for path in tmp_path.glob("crawl/*.zst")]
    (combined_path := tmp_path / "joined.warc.zst").write_bytes(
        b"".join(archives) + archives[0][:20]
    )
    unsplit_df, split_df = (
        read_archives(spark, str(combined_path), False, split_bytes=n)
        for n in (10**9, 9000)
    )
    records = unsplit_df.drop("archive").collect()
    assert [record.error is None for record in records] == [True] * 200 + [False]
    assert sorted(split_df.drop("archive").collect()) == records
    assert split_df.selectExpr("spark_partition_id()").distinct().count() > 5


def test_write_interrupted_before_rename_can_be_retried(spark, tmp_path):
    pages_df = create_df(spark, [(1, "", "text", "", 0)], PAGE_SCHEMA)
    output_dir = tmp_path / "crawl"
    with failing_once(warc, "_name_archives"), pytest.raises(InterruptedError):
        write_archives(pages_df, str(output_dir))
    assert not output_dir.exists()
    for _ in range(2):
        write_archives(pages_df, str(output_dir))
    assert read_archives(spark, str(tmp_path)).count() == 1
