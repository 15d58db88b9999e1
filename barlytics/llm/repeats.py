"""Group all occurrences of each repeated window into blocks small enough for one task to index.

An index of the whole corpus does not fit on one machine, and shuffling every window would move many
times the corpus size. Instead, the corpus is partitioned into independent blocks, in rounds of four
steps:

1. Each window selects one of its substrings as its *anchor* (a minimizer), based only on content.
   Equal windows select equal anchors, as do most adjacent windows, so one row per run is enough.
2. Windows whose anchor occurs only once are unique. Every other anchor is assigned a *home*, which
   is a partition key derived from one of the text segments where it occurs.
3. Adjacent windows with the same home are extracted as one passage. Passages with the same home
   form a block, and a matcher compares their actual content.
4. A skewed home, such as that of a licence text, is salted into multiple blocks. Each block
   forwards only its first occurrence of every window to the next round, which uses longer anchors.

Hashes only determine which passages are compared, so collisions affect run time but not the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import (
    RaggedArray,
    find_equal_runs,
    split_batches_by_size,
    find_true_runs,
    rebatch_by_key,
)
from barlytics.llm.frames import (
    DOCUMENT_KEY,
    array_sum,
    document_key,
    bind_once,
    text_or_empty,
    add_working_columns,
)
from barlytics.llm.symbols import (
    MAX_MINIMIZER_WINDOW,
    ByteSequences,
    WordSequences,
    ngram_hashes,
    minimizers,
)
from barlytics.scratch import broadcast_if_small, stage, stage_result

BLOCK_BYTES = 2**18

_BLOCK_PASSAGES = 128
_CHUNK_SYMBOLS = 2**17
_PASSAGE_KEY = [*DOCUMENT_KEY, "start"]
_KEY_SCHEMA = "doc_order bigint, text_hash bigint, start bigint"
_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


class MatchFlags(NamedTuple):
    """Matcher output for a block: two flags per symbol, describing the window that starts there."""

    removed: np.ndarray
    seen_before: np.ndarray


@dataclass(frozen=True)
class RepeatSearch:
    """Settings for finding repeats of ``window`` symbols. ``match`` gets passages in document order."""

    symbols: type[ByteSequences] | type[WordSequences]
    window: int
    match: Callable[[ByteSequences | WordSequences, int], MatchFlags]
    rows_repeat_each_other: bool
    """Whether rows with the same id and text count as duplicates rather than as one document."""
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if self.window < 2 or self.block_bytes < 1:
            raise ValueError(
                "a window takes at least two symbols, and a block at least one byte"
            )


@dataclass(frozen=True)
class _Round:
    spread: int
    """Number of candidate substrings from which a window selects its anchor."""
    stretch: int = 8192
    """Number of windows in the text segment that defines a home."""
    min_passages: int = 4
    """Minimum passages per block when splitting a home, which guarantees termination."""

    def finer(self) -> "_Round":
        next_round = replace(self, min_passages=2 * self.min_passages)
        if self.spread > 1:
            return replace(next_round, spread=max(self.spread // 16, 1))
        return replace(next_round, stretch=max(self.stretch // 16, 1))


def with_repeated_spans(documents: DataFrame, **searches: RepeatSearch) -> DataFrame:
    """Return the wrapped documents with one column per search, holding its sorted, merged spans."""
    joined_df = add_working_columns(documents, *document_key())
    empty_spans = F.array().cast(_SPANS_TYPE)
    for name, search in searches.items():
        spans_df = stage_result(
            documents.sparkSession, partial(_spans_by_document, documents, search)
        )
        joined_df = joined_df.join(
            spans_df.toDF(*DOCUMENT_KEY, name), DOCUMENT_KEY, "left"
        )
    return joined_df.withColumns(
        {name: F.coalesce(name, empty_spans) for name in searches}
    )


def total_span_length(spans: Column) -> Column:
    return array_sum(F.transform(spans, lambda span: span["stop"] - span["start"]))


def _spans_by_document(documents: DataFrame, search: RepeatSearch) -> DataFrame:
    text = text_or_empty().cast("binary").alias("text")
    passages_df = documents.select(
        *document_key(), F.lit(0).cast("bigint").alias("start"), text
    )
    current = _Round(spread=min(search.window * 3 // 5 + 1, MAX_MINIMIZER_WINDOW))
    span_dfs = []
    while not span_dfs or not passages_df.isEmpty():
        round_df = stage_result(
            documents.sparkSession, partial(_run_round, passages_df, search, current)
        )
        span_dfs.append(round_df.where(F.col("stop").isNotNull()).drop("text"))
        passages_df = round_df.where(F.col("text").isNotNull()).drop("stop")
        current = current.finer()
    spans = _merge_spans(F.collect_set(F.struct("start", "stop"))).alias("spans")
    return reduce(DataFrame.union, span_dfs).groupBy(*DOCUMENT_KEY).agg(spans)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and stops sorted independently, a gap occurs where a start exceeds the previous stop.
    """

    def merge_sorted(bounds: Column) -> Column:
        def follows_gap(index: Column) -> Column:
            has_gap = F.get(bounds, index)["start"] > F.get(bounds, index - 1)["stop"]
            return F.coalesce(has_gap, F.lit(True))

        starts = F.filter(bounds, lambda _, index: follows_gap(index))["start"]
        stops = F.filter(bounds, lambda _, index: follows_gap(index + 1))["stop"]
        return F.arrays_zip(starts, stops).cast(_SPANS_TYPE)

    bounds = F.arrays_zip(F.sort_array(spans["start"]), F.sort_array(spans["stop"]))
    return bind_once(bounds.cast(_SPANS_TYPE), merge_sorted)


def _run_round(sources: DataFrame, search: RepeatSearch, current: _Round) -> DataFrame:
    """Run one round. Rows with ``stop`` are spans to remove; rows with ``text`` feed the next round."""
    runs_df = stage_result(
        sources.sparkSession, partial(_find_shared_runs, sources, search, current)
    )
    passages_df = stage(
        sources.join(runs_df, _PASSAGE_KEY).mapInArrow(
            partial(_extract_passages, search, current),
            f"{_KEY_SCHEMA}, home bigint, size bigint, text binary",
        )
    )
    target_blocks = F.greatest(
        F.sum("size") / search.block_bytes, F.count("*") / _BLOCK_PASSAGES
    )
    num_blocks = F.least(target_blocks, F.count("*") / current.min_passages)
    homes_df = passages_df.groupBy("home").agg(F.ceil(num_blocks).alias("blocks"))
    skewed_df = broadcast_if_small(stage(homes_df.where(F.col("blocks") > 1)))
    salt = F.pmod(F.xxhash64(*_PASSAGE_KEY), F.col("blocks"))
    return (
        passages_df.join(skewed_df, "home", "left")
        .withColumns({"block": F.xxhash64("home", salt), "crowded": salt.isNotNull()})
        .select(*_PASSAGE_KEY, "text", "block", "crowded")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(
            partial(_match_blocks, search), f"{_KEY_SCHEMA}, stop bigint, text binary"
        )
    )


def _find_shared_runs(
    sources: DataFrame, search: RepeatSearch, current: _Round
) -> DataFrame:
    """Return each source text's ``runs`` of windows with a repeated anchor, and each run's home."""
    schema = f"{_KEY_SCHEMA}, first int, windows int, anchor bigint, occurrences int"
    anchors_df = stage(
        sources.mapInArrow(partial(_find_anchors, search, current), schema)
    )
    segment_hash = F.xxhash64(*_PASSAGE_KEY, F.floor(F.col("first") / current.stretch))
    # Staged because Spark cannot split a skewed key in a join that directly follows an aggregation.
    homes_df = stage(
        anchors_df.groupBy("anchor")
        .agg(F.min(segment_hash).alias("home"), F.sum("occurrences").alias("total"))
        .where(F.col("total") > 1)
    )
    runs = F.sort_array(F.collect_set(F.struct("first", "windows", "home"))).alias(
        "runs"
    )
    return anchors_df.join(homes_df, "anchor").groupBy(*_PASSAGE_KEY).agg(runs)


def _find_anchors(
    search: RepeatSearch, current: _Round, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run of consecutive windows with the same anchor."""
    window = search.window
    for batch in split_batches_by_size(batches, "text", _CHUNK_SYMBOLS):
        codes = search.symbols(RaggedArray.of(batch["text"])).codes()
        for chunk_start in range(0, len(codes.values) - window + 1, _CHUNK_SYMBOLS):
            chunk = RaggedArray(
                codes.values[chunk_start:][: _CHUNK_SYMBOLS + window - 1],
                codes.offsets - chunk_start,
            )
            hashes = ngram_hashes(chunk.values, window - current.spread + 1)
            anchor_positions = minimizers(hashes, current.spread)
            rows, starts, stops = _runs_within_texts(chunk, anchor_positions, window)
            anchors = hashes[anchor_positions[starts]].view(np.int64)
            first_windows = starts - chunk.offsets[rows]
            # Merge runs, since periodic text selects the same anchor at many consecutive positions.
            group_starts, group_stops = find_equal_runs(
                rows, anchors, first_windows // current.stretch
            )
            yield _build_keyed_batch(
                batch,
                rows[group_starts],
                first=first_windows[group_starts].astype(np.int32),
                windows=(stops[group_stops - 1] - starts[group_starts]).astype(
                    np.int32
                ),
                anchor=anchors[group_starts],
                occurrences=(group_stops - group_starts).astype(np.int32),
            )


def _runs_within_texts(
    texts: RaggedArray, anchor_positions: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start and stop of each run of windows with the same anchor position.

    Windows that cross a text boundary are excluded.
    """
    is_run_start = np.append(True, anchor_positions[1:] != anchor_positions[:-1])
    is_run_start[
        texts.offsets[(texts.offsets > 0) & (texts.offsets < len(anchor_positions))]
    ] = True
    starts = np.flatnonzero(is_run_start)
    rows = texts.row_of(starts)
    stops = np.minimum(
        np.append(starts[1:], len(anchor_positions)),
        texts.offsets[rows + 1] - window + 1,
    )
    is_nonempty = stops > starts
    return rows[is_nonempty], starts[is_nonempty], stops[is_nonempty]


def _extract_passages(
    search: RepeatSearch, current: _Round, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the text of each contiguous sequence of runs with the same home."""
    for batch in split_batches_by_size(batches, "text", 8 * _CHUNK_SYMBOLS):
        texts = RaggedArray.of(batch["text"])
        symbols = search.symbols(texts)
        rows = np.repeat(
            np.arange(len(batch)), batch["runs"].value_lengths().to_numpy()
        )
        first_windows, window_counts, homes = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        cumulative_gaps = first_windows + window_counts - np.cumsum(window_counts)
        group_starts, group_stops = find_equal_runs(
            rows, homes, cumulative_gaps, first_windows // current.stretch
        )
        rows = rows[group_starts]
        starts = first_windows[group_starts]
        stops = (first_windows + window_counts)[group_stops - 1]
        row_offsets = symbols.offsets[rows]
        byte_starts, byte_stops = symbols.byte_ranges(
            row_offsets + starts, row_offsets + stops + search.window - 1
        )
        text = _slice_texts(texts, byte_starts, byte_stops)
        yield _build_keyed_batch(
            batch,
            rows,
            starts,
            home=homes[group_starts],
            size=byte_stops - byte_starts,
            text=text,
        )


def _match_blocks(
    search: RepeatSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the matcher on each block, batching small blocks together."""
    for block in rebatch_by_key(batches, "block", "text", search.block_bytes):
        block = block.sort_by([(name, "ascending") for name in _PASSAGE_KEY])
        if not search.rows_repeat_each_other:
            block = block.take(
                find_equal_runs(*(block[name].to_numpy() for name in _PASSAGE_KEY))[0]
            )
        texts = RaggedArray.of(block["text"])
        symbols = search.symbols(texts)
        matches = search.match(symbols, search.window)

        rows, starts, stops = _covered_spans(
            RaggedArray(matches.removed, symbols.offsets), search.window
        )
        stops = block["start"].to_numpy()[rows] + stops
        yield _build_keyed_batch(
            block, rows, starts, stop=stops, text=pa.nulls(len(rows), pa.binary())
        )

        is_skewed = np.repeat(np.asarray(block["crowded"]), np.diff(symbols.offsets))
        is_unresolved = (
            is_skewed
            & window_start_mask(symbols.offsets, search.window)
            & ~matches.seen_before
        )
        rows, starts, stops = _covered_spans(
            RaggedArray(is_unresolved, symbols.offsets), search.window
        )
        row_offsets = symbols.offsets[rows]
        text = _slice_texts(
            texts, *symbols.byte_ranges(row_offsets + starts, row_offsets + stops)
        )
        yield _build_keyed_batch(
            block, rows, starts, stop=pa.nulls(len(rows), pa.int64()), text=text
        )


def window_start_mask(offsets: np.ndarray, window: int) -> np.ndarray:
    """Mark the symbols where a full window starts. Assumes no passage is shorter than a window."""
    window_counts = np.diff(offsets) - window + 1
    run_lengths = np.column_stack(
        [window_counts, np.full_like(window_counts, window - 1)]
    )
    return np.repeat(np.tile([True, False], len(window_counts)), run_lengths.ravel())


def _covered_spans(flags: RaggedArray, window: int) -> tuple[np.ndarray, ...]:
    """Return the row and row-relative start and stop of the span each run of flagged windows covers."""
    starts, stops = find_true_runs(flags.values)
    rows = flags.row_of(starts)
    return rows, starts - flags.offsets[rows], stops - flags.offsets[rows] + window - 1


def _slice_texts(texts: RaggedArray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    data = texts.values.tobytes()
    bounds = zip(starts.tolist(), stops.tolist())
    return pa.array([data[start:stop] for start, stop in bounds], pa.binary())


def _build_keyed_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    start_offset: np.ndarray | int = 0,
    **columns,
) -> pa.RecordBatch:
    """Build a batch from the keys of ``rows`` and ``columns``, adding ``start_offset`` to ``start``."""
    keys = {name: batch[name].to_numpy()[rows] for name in _PASSAGE_KEY}
    return pa.record_batch(keys | {"start": keys["start"] + start_offset} | columns)
