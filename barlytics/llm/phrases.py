"""Count frequent phrases exactly, without shuffling the text of rare ones.

Nearly all n-grams in a corpus are rare, and as text they take up ten times the corpus size, so they
are shuffled as Rabin-Karp fingerprints instead:

1. Texts are dictionary-encoded in single-language blocks, as a vocabulary and an array of word ids.
2. Polynomial prefix hashes give every n-gram in a block its fingerprint. N-grams with the same
   fingerprint and words are combined into one entry: fingerprint, count, and a pointer to an
   occurrence.
3. Entries are shuffled as packed arrays into fingerprint buckets, where their counts are summed.
4. Entries with frequent fingerprints are cogrouped with their blocks and decoded to text. The final
   aggregation groups by that text, so hash collisions cost time but do not affect the result.

Even a very common phrase has only one entry per block, and a bucket buffers entries only until
their fingerprint is known to be frequent.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import RaggedArray, find_equal_runs, sizes_to_offsets
from barlytics.llm.frames import text_or_empty
from barlytics.llm.symbols import WordSequences, mix64
from barlytics.scratch import broadcast_if_small, stage, stage_result

UNKNOWN_LANGUAGE = "und"

# Characters that end a text segment; phrases never span them.
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_SEPARATOR = b"."
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + _SEGMENT_DELIMITERS,
    string.ascii_lowercase.encode() + b" " + _SEPARATOR * len(_SEGMENT_DELIMITERS),
)
# Knuth's 64-bit multiplier. It is odd, so its powers are invertible modulo 2**64.
_HASH_BASE = 6364136223846793005
_BUCKET_ENTRIES = 2**20
_BUCKETS_PER_CORE = 8
_MAX_BUFFER_BYTES = 2**25
_ENTRY_FIELDS = ("fingerprints", "pointers", "counts")
_BLOCK_SCHEMA = "lang string, n_words bigint, vocabulary binary, numbers binary"
_POINTER_SCHEMA = "block bigint, pointers binary, counts binary"


@dataclass(frozen=True)
class PhraseCountConfig:
    """Phrase counting settings. The last two affect only memory use and speed."""

    min_count: int = 30
    max_words: int = 4
    block_bytes: int = 2**23
    fingerprint_bits: int = 32
    """Fingerprint width within a bucket. Larger inputs use more buckets, not larger ones."""

    def __post_init__(self):
        if min(self.min_count, self.max_words, self.block_bytes) < 1:
            raise ValueError("counts and sizes must be at least 1")
        if not 0 <= self.fingerprint_bits <= 32:
            raise ValueError("a bucket's fingerprints have 0 to 32 bits")


def frequent_phrases(
    documents: DataFrame, counting: PhraseCountConfig = PhraseCountConfig()
) -> DataFrame:
    """Return ``lang, phrase, occurrences`` for all frequent phrases, including single words.

    Each ``text`` is lowercased (ASCII only), split into segments on line breaks and ``.,;:!?``,
    then split into words on spaces and tabs. Phrases may overlap but never span segments, and their
    words are joined by a single space. ``lang_words`` is the total word count for the language.

    A null ``lang`` becomes ``und``. Null and empty texts have no words, and empty input returns no
    rows. Duplicate rows are counted each time, and other columns are ignored. A long text is split
    across blocks, but each segment must fit in a task's memory.
    """
    return stage_result(
        documents.sparkSession, partial(_count_phrases, documents, counting)
    )


def _count_phrases(documents: DataFrame, counting: PhraseCountConfig) -> DataFrame:
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    blocks = stage(
        documents.select(
            lang.alias("lang"), text_or_empty().cast("binary").alias("text")
        )
        .mapInArrow(partial(_make_blocks, counting.block_bytes), _BLOCK_SCHEMA)
        .withColumn("block", F.monotonically_increasing_id())
    )
    lang_totals = stage(
        blocks.groupBy("lang").agg(F.sum("n_words").alias("lang_words"))
    )
    total_words = lang_totals.agg(F.sum("lang_words")).first()[0] or 0
    # Each block emits a row per bucket, so use only as many buckets as memory and parallelism need.
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    buckets = max(
        math.ceil(total_words / _BUCKET_ENTRIES), num_cores * _BUCKETS_PER_CORE
    )
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def filter_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in filter_frequent_entries(batches, counting.min_count):
            yield entries.drop_columns(["bucket", "fingerprints"])

    def find_frequent_pointers(length: int) -> DataFrame:
        entries = blocks.mapInArrow(
            partial(_fingerprint_blocks, length, buckets, counting.fingerprint_bits),
            f"bucket int, fingerprints binary, {_POINTER_SCHEMA}",
        )
        # Buckets are equal in size, so assign them round-robin; hash partitioning would cause skew.
        partitioned = entries.repartitionById(num_partitions, F.col("bucket"))
        frequent_entries = partitioned.groupBy("bucket").applyInArrow(
            filter_bucket, _POINTER_SCHEMA
        )
        return frequent_entries.withColumn("length", F.lit(length))

    # Stage each n-gram length separately, so only one length's shuffle data is on disk at a time.
    lengths = range(1, counting.max_words + 1)
    pointers = reduce(
        DataFrame.union, (stage(find_frequent_pointers(length)) for length in lengths)
    )
    return (
        blocks.groupBy("block")
        .cogroup(pointers.groupBy("block"))
        .applyInArrow(_decode_phrases, "lang string, phrase binary, occurrences bigint")
        .groupBy("lang", F.col("phrase").cast("string").alias("phrase"))
        .agg(F.sum("occurrences").alias("occurrences"))
        .where(F.col("occurrences") >= counting.min_count)
        .join(broadcast_if_small(lang_totals), "lang")
    )


def _make_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer texts by language, flushing the largest buffer when the total reaches ``block_bytes``."""
    buffers = defaultdict(bytearray)
    buffered_bytes = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            for chunk in _split_at_separators(
                text.as_py().translate(_NORMALIZATION_TABLE) + _SEPARATOR, block_bytes
            ):
                buffers[lang] += chunk
                buffered_bytes += len(chunk)
                while buffered_bytes >= block_bytes:
                    largest_lang = max(buffers, key=lambda name: len(buffers[name]))
                    buffered_bytes -= len(buffers[largest_lang])
                    yield _encode_block(largest_lang, buffers.pop(largest_lang))
    yield from (_encode_block(lang, text) for lang, text in buffers.items())


def _split_at_separators(text: bytes, chunk_bytes: int) -> Iterator[bytes]:
    """Split separator-terminated text after separators, into chunks of about ``chunk_bytes``."""
    start = 0
    while start < len(text):
        stop = text.index(_SEPARATOR, min(start + chunk_bytes, len(text) - 1)) + 1
        yield text[start:stop]
        start = stop


def _encode_block(lang: str, text: bytearray) -> pa.RecordBatch:
    """Dictionary-encode words in order of first appearance. The separator is a word with id 0."""
    words = _split(
        (_SEPARATOR + text).replace(_SEPARATOR, b" %b " % _SEPARATOR)
    ).dictionary_encode()
    word_ids = words.indices.to_numpy().astype("<u4")
    return pa.record_batch(
        {
            "lang": [lang],
            "n_words": [np.count_nonzero(word_ids)],
            "vocabulary": [
                zstandard.compress(b" ".join(words.dictionary.to_pylist()), 1)
            ],
            "numbers": [zstandard.compress(word_ids, 1)],
        }
    )


def _decode_block(block: dict) -> tuple[bytes, np.ndarray]:
    word_ids = np.frombuffer(zstandard.decompress(block["numbers"]), "<u4")
    return zstandard.decompress(block["vocabulary"]), word_ids


def _split(text: bytes) -> pa.Array:
    words = pc.split_pattern(pa.array([text], pa.binary()), " ").flatten()
    return words.filter(pc.greater(pc.binary_length(words), 0))


def window_fingerprints(codes: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial rolling hash of each window of ``length`` codes, using prefix sums."""

    def compute_powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.full(count, base, np.uint64))

    prefix_sums = np.cumulative_sum(
        codes * compute_powers(_HASH_BASE, len(codes)), include_initial=True
    )
    window_sums = prefix_sums[length:] - prefix_sums[:-length]
    return window_sums * compute_powers(pow(_HASH_BASE, -1, 2**64), len(window_sums))


def _fingerprint_blocks(
    length: int, buckets: int, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's entries for n-grams of ``length`` words, packed into one row per bucket."""
    for block in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        vocabulary, word_ids = _decode_block(block)
        codes = WordSequences(RaggedArray.of(pa.array([vocabulary]))).codes().values
        codes ^= np.uint64(xxhash.xxh3_64_intdigest(block["lang"].encode()))
        separator_counts = sizes_to_offsets(word_ids == 0)
        starts = np.flatnonzero(separator_counts[length:] == separator_counts[:-length])
        hashes = mix64(window_fingerprints(codes[word_ids], length)[starts])
        keys = (hashes >> 32) * buckets >> 32 << 32 | hashes & (2**bits - 1)

        order = keys.argsort()
        keys, starts = keys[order], starts[order]
        run_starts, run_ends = find_equal_runs(
            keys, *(word_ids[i:][starts] for i in range(length))
        )
        keys = keys[run_starts]
        bucket_starts, bucket_ends = find_equal_runs(keys >> 32)
        offsets = sizes_to_offsets(bucket_ends - bucket_starts)
        yield pa.record_batch(
            {
                "bucket": (keys[bucket_starts] >> 32).astype(np.int32),
                "fingerprints": _pack_uint32(keys, offsets),
                "block": np.full(len(bucket_starts), block["block"]),
                "pointers": _pack_uint32(starts[run_starts], offsets),
                "counts": _pack_uint32(run_ends - run_starts, offsets),
            }
        )


def filter_frequent_entries(
    batches: Iterable[pa.RecordBatch],
    min_count: int,
    held_bytes: int = _MAX_BUFFER_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield the entries of one bucket whose fingerprint count reaches ``min_count`` across blocks."""
    buffer = []
    buffered_bytes = 0
    known_frequent = np.empty(0, np.uint32)
    for batch in batches:
        if buffered_bytes > held_bytes:
            entries = pa.concat_batches(buffer)
            is_frequent, known_frequent = _flag_frequent_entries(
                entries, min_count, known_frequent
            )
            yield _filter_entries(entries, is_frequent)
            buffer = [_filter_entries(entries, ~is_frequent)]
            buffered_bytes = 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    entries = pa.concat_batches(buffer)
    yield _filter_entries(
        entries, _flag_frequent_entries(entries, min_count, known_frequent)[0]
    )


def _flag_frequent_entries(
    entries: pa.RecordBatch, min_count: int, known_frequent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of frequent entries and the updated ``known_frequent`` fingerprints."""
    fingerprints, inverse = np.unique(
        _unpack_uint32(entries["fingerprints"]).values, return_inverse=True
    )
    totals = np.bincount(inverse, _unpack_uint32(entries["counts"]).values)
    is_frequent = (totals >= min_count) | np.isin(fingerprints, known_frequent)
    return is_frequent[inverse], np.union1d(known_frequent, fingerprints[is_frequent])


def _filter_entries(entries: pa.RecordBatch, mask: np.ndarray) -> pa.RecordBatch:
    offsets = sizes_to_offsets(mask)[_unpack_uint32(entries["counts"]).offsets]
    for name in _ENTRY_FIELDS:
        values = _pack_uint32(_unpack_uint32(entries[name]).values[mask], offsets)
        entries = entries.set_column(entries.schema.get_field_index(name), name, values)
    return entries.filter(np.diff(offsets) > 0)


def _decode_phrases(blocks: pa.Table, entries: pa.Table) -> pa.Table:
    """Resolve each of a block's entries to its phrase text and occurrence count."""
    (block,) = blocks.to_pylist()
    vocabulary, word_ids = _decode_block(block)
    vocabulary, phrases, counts = _split(vocabulary), [], []
    for length in entries["length"].unique().to_pylist():
        length_entries = entries.filter(pc.equal(entries["length"], length))
        starts = _unpack_uint32(length_entries["pointers"].combine_chunks()).values
        words = (vocabulary.take(word_ids[starts + i]) for i in range(length))
        phrases.append(pc.binary_join_element_wise(*words, b" "))
        counts.append(
            _unpack_uint32(length_entries["counts"].combine_chunks()).values.astype(
                np.int64
            )
        )
    phrases = pa.chunked_array(phrases, pa.binary())
    counts = pa.chunked_array(counts, pa.int64())
    lang = pa.repeat(block["lang"], len(phrases))
    return pa.table({"lang": lang, "phrase": phrases, "occurrences": counts})


def _pack_uint32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the low 32 bits of ``values`` into one binary value per pair of adjacent offsets."""
    return RaggedArray(values.astype("<u4"), offsets).to_binary()


def _unpack_uint32(column: pa.Array) -> RaggedArray:
    return RaggedArray.of(column, "<u4")
