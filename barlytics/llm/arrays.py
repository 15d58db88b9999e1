"""NumPy views of Arrow batches for vectorized text processing within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat buffer: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(strings: pa.Array, dtype: np.dtype | str = "u1") -> RaggedArray:
        """Build a ragged array from an Arrow string or binary array. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return RaggedArray(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def rows(self, start: int, stop: int) -> RaggedArray:
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_binary(self) -> pa.Array:
        buffers = map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values))
        rows = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, [None, *buffers]
        )
        return rows.cast(pa.binary())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, stop)`` into one array."""
    offsets = sizes_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of true values."""
    bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return bounds[::2], bounds[1::2]


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` in ``column``. Oversized rows are yielded alone."""
    for batch in batches:
        offsets, start = _byte_offsets(batch[column]), 0
        while start < len(batch):
            stop = max(
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
                start + 1,
            )
            yield batch[start:stop]
            start = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, column: str, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are already sorted by ``key``, keeping each key in a single batch.

    A batch ends at the first key change after ``column`` has accumulated ``min_bytes``.
    """
    pending, pending_bytes, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        offsets = _byte_offsets(batch[column])
        cursor = 0
        starts = find_equal_runs(keys)[0][int(keys[0] == last_key) :]
        for start in starts.tolist():
            if pending_bytes + offsets[start] - offsets[cursor] >= min_bytes:
                yield pa.concat_batches([*pending, batch[cursor:start]])
                pending, pending_bytes, cursor = [], 0, start
        pending.append(batch[cursor:])
        pending_bytes += offsets[-1] - offsets[cursor]
        last_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)


def _byte_offsets(strings: pa.Array) -> np.ndarray:
    return sizes_to_offsets(pc.binary_length(strings).fill_null(0).to_numpy())
