"""Remove every occurrence of long repeated byte strings, using suffix arrays.

:mod:`barlytics.llm.repeats` groups candidate duplicate passages into blocks. For each block, a
sparse suffix array is built over positions sampled by content, so equal windows contain a sample at
the same offset. Two windows are then equal if their sampled suffixes fall in the same longest common
prefix (LCP) interval and the bytes preceding those suffixes also match.
"""

from dataclasses import replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import find_equal_runs
from barlytics.llm.frames import given, bind_once, text_or_empty, restore_input_columns
from barlytics.llm.repeats import (
    BLOCK_BYTES,
    MatchFlags,
    RepeatSearch,
    window_start_mask,
    with_repeated_spans,
)
from barlytics.llm.suffix_array import suffix_array
from barlytics.llm.symbols import ByteSequences, ngram_hashes, minimizers

WINDOW_BYTES = 400
# About fifty short words. Repeats this long are boilerplate rather than common phrases.
PASSAGE_BYTES = 250

_MAX_SAMPLE_GAP = 64
_SAMPLE_GRAM = 4
_COMPARED_BYTES = 2**20


def remove_repeated_bytes(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    block_bytes: int = BLOCK_BYTES,
    flag_window: int | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a sequence of ``window`` bytes that occurs more than once.

    Matches may overlap and may occur within one ``text``, but never span texts. They are computed on
    the original input, not on the text left after removal. Every row is returned with three new
    columns, which replace any of the same name: ``removed_spans`` (half-open byte ranges),
    ``kept_bytes``, and ``kept_text``, which also drops partial characters at span boundaries. If
    ``flag_window`` is set, ``flagged_spans`` lists what that window size would remove, for review.

    Null text is treated as empty. A ``doc_id`` column is required, but it may be null or non-unique;
    identical rows count as duplicates of each other. Long text is matched in chunks, but must fit in
    the memory of the task that reads it.
    """
    search = RepeatSearch(
        ByteSequences,
        window,
        _match_repeated_bytes,
        rows_repeat_each_other=True,
        block_bytes=block_bytes,
    )
    spans = F.col("spans")
    pieces = bind_once(
        text_or_empty(given("text")).cast("binary"),
        lambda data: _split_around_spans(data, spans),
    )
    flag_searches = (
        {"flagged_spans": replace(search, window=flag_window)} if flag_window else {}
    )
    return restore_input_columns(
        with_repeated_spans(documents, spans=search, **flag_searches),
        removed_spans=spans,
        kept_bytes=F.array_join(pieces, "").cast("binary"),
        kept_text=F.array_join(F.transform(pieces, _trim_partial_utf8), ""),
        **{name: F.col(name) for name in flag_searches},
    )


def _split_around_spans(data: Column, spans: Column) -> Column:
    """Return the pieces of ``data`` outside the spans, as strings that may not be valid UTF-8."""
    starts = F.array_prepend(spans["stop"].cast("array<int>"), 0)
    stops = F.array_append(spans["start"].cast("array<int>"), F.length(data))
    return F.zip_with(
        starts,
        stops,
        lambda start, stop: data.substr(start + 1, stop - start).cast("string"),
    )


def _trim_partial_utf8(piece: Column) -> Column:
    trimmed = F.btrim(F.make_valid_utf8(piece), F.lit("\N{REPLACEMENT CHARACTER}"))
    return F.coalesce(F.try_validate_utf8(piece), trimmed)


class _SortedStrings:
    """The ranks and LCP array of the rows ``strings[samples]``, given their sorted ``order``."""

    def __init__(self, strings: np.ndarray, samples: np.ndarray, order: np.ndarray):
        self._places = np.argsort(order)
        self._shared = np.zeros(len(order), np.int32)
        chunk_rows = max(_COMPARED_BYTES // strings.shape[1], 1)
        for start in range(1, len(order), chunk_rows):
            rows = strings[samples[order[start - 1 : start + chunk_rows]]]
            mismatches = rows[1:] != rows[:-1]
            lcp = np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1]
            )
            self._shared[start : start + chunk_rows] = lcp

    def intervals(self, sample_indices: np.ndarray, length: int) -> np.ndarray:
        """Return each given sample's LCP interval id. Ids match if the first ``length`` bytes do."""
        return np.cumsum(self._shared < length)[self._places[sample_indices]]


def _match_repeated_bytes(passages: ByteSequences, window: int) -> MatchFlags:
    data = passages.codes().values
    ngram_size = min(_SAMPLE_GRAM, window)
    max_gap = min(_MAX_SAMPLE_GAP, window - ngram_size + 1)
    padded = np.pad(data, (max_gap, window + 2 * max_gap))
    text = padded[max_gap:]
    minimizer_positions = minimizers(ngram_hashes(text, ngram_size), max_gap)[
        : len(data)
    ]
    run_starts, run_stops = find_equal_runs(minimizer_positions)
    samples = minimizer_positions[run_starts]

    order = _sort_sampled_suffixes(text, samples, max_gap + ngram_size)
    suffix_lcp = _SortedStrings(sliding_window_view(text, window), samples, order)
    reversed_prefixes = sliding_window_view(padded, max_gap)[:, ::-1]
    prefix_lcp = _SortedStrings(
        reversed_prefixes, samples, np.argsort(_as_strings(reversed_prefixes[samples]))
    )

    repeated = window_start_mask(passages.offsets, window)
    seen_before = repeated.copy()
    for offset in range(max_gap):
        starts = samples - offset
        sample_indices = np.flatnonzero((starts >= run_starts) & (starts < run_stops))
        sample_indices = sample_indices[repeated[starts[sample_indices]]]
        if len(sample_indices):
            content_keys = suffix_lcp.intervals(sample_indices, window - offset) << 32
            content_keys |= prefix_lcp.intervals(sample_indices, offset)
            key_order = np.argsort(content_keys)
            group_starts, group_stops = find_equal_runs(content_keys[key_order])
            first_occurrences = np.minimum.reduceat(
                starts[sample_indices[key_order]], group_starts
            )
            seen_before[first_occurrences] = False
            repeated[first_occurrences] = group_stops - group_starts > 1
    return MatchFlags(removed=repeated, seen_before=seen_before)


def _sort_sampled_suffixes(
    text: np.ndarray, samples: np.ndarray, width: int
) -> np.ndarray:
    """Return the sort order of the suffixes that start at the sampled positions.

    The ``width`` bytes at a sample determine the next sample's position and extend past it. Encoding
    those bytes as one symbol therefore gives a much shorter sequence with the same suffix order.
    """
    phrases = _as_strings(sliding_window_view(text, width)[samples])
    return suffix_array(np.unique(phrases, return_inverse=True)[1])


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
