"""Group narrow rows for NumPy processing, shuffling them as compressed Arrow batches.

In row format, every number takes eight bytes and compresses poorly next to values from other
columns. Columnar batches are much smaller, and Spark moves and sorts one record per batch.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlytics.shuffles import cluster_if_large, get_rows_per_task

_BUCKET = "_bucket"
_PARCEL_SCHEMA = f"{_BUCKET} bigint, size bigint, content binary"
_BUCKETS_PER_TASK = 4
_CODEC = "zstd"
_WORD_BYTES = 8


def apply_in_buckets(
    df: DataFrame,
    row_count: int,
    keys: Sequence[str | Column],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Hash-partition rows into buckets by ``keys`` and apply ``func`` to each unordered bucket.

    The bucket count scales with the estimated ``row_count``, keeping bucket size roughly constant.
    """
    rows_per_bucket = get_rows_per_task(df.sparkSession)
    arrow_schema = to_arrow_schema(df.schema)

    def compress_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch(batches, rows_per_bucket * _BUCKETS_PER_TASK):
            table = table.sort_by(_BUCKET)
            bucket_ids, starts = np.unique(table[_BUCKET].to_numpy(), return_index=True)
            (batch,) = (
                table.drop_columns(_BUCKET)
                .cast(arrow_schema)
                .combine_chunks()
                .to_batches()
            )
            spans = pairwise([*starts, len(batch)])
            sizes, payloads = zip(
                *(_compress(batch[start:stop]) for start, stop in spans)
            )
            yield pa.record_batch(
                {_BUCKET: bucket_ids, "size": sizes, "content": payloads}
            )

    def decompress_and_apply(table: pa.Table) -> pa.Table:
        compressed = zip(table["size"].to_pylist(), table["content"].to_pylist())
        batches = [
            _decompress(size, payload, arrow_schema) for size, payload in compressed
        ]
        return func(pa.Table.from_batches(batches).combine_chunks())

    bucket_id = F.pmod(
        F.xxhash64(*keys), F.lit(max(math.ceil(row_count / rows_per_bucket), 1))
    )
    return (
        df.withColumn(_BUCKET, bucket_id)
        .mapInArrow(compress_buckets, _PARCEL_SCHEMA)
        .transform(cluster_if_large, row_count // _BUCKETS_PER_TASK, _BUCKET)
        .groupBy(_BUCKET)
        .applyInArrow(decompress_and_apply, schema)
    )


def _rebatch(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Combine batches into non-empty tables of roughly ``target_rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _compress(batch: pa.RecordBatch) -> tuple[int, bytes]:
    # Byte shuffle: group bytes of equal significance, since the high-order bytes rarely vary.
    words = np.frombuffer(batch.serialize(), np.uint8).reshape(-1, _WORD_BYTES)
    return words.size, pa.compress(words.T.tobytes(), _CODEC, asbytes=True)


def _decompress(size: int, payload: bytes, schema: pa.Schema) -> pa.RecordBatch:
    planes = np.frombuffer(pa.decompress(payload, size, _CODEC), np.uint8).reshape(
        _WORD_BYTES, -1
    )
    return pa.ipc.read_record_batch(pa.py_buffer(planes.T.tobytes()), schema)
