"""Deduplicate word sequences with relative Lempel-Ziv parsing, keeping the first occurrence.

Each passage is factorized greedily against a reference: the preceding text in its block, indexed
by a suffix array (Kuruppu, Puglisi and Zobel, 2010). :mod:`barlytics.llm.repeats` routes each
part of a document to the block that can contain its earlier occurrences. A factor at least as long
as the window is a duplicate span. A greedy parse can split a repeat, so windows that cross factor
boundaries are checked as well.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import ranges
from barlytics.llm.frames import given, text_or_empty, restore_input_columns
from barlytics.llm.repeats import (
    BLOCK_BYTES,
    MatchFlags,
    RepeatSearch,
    with_repeated_spans,
)
from barlytics.llm.symbols import WordSequences

WINDOW_WORDS = 20


def remove_later_copies(
    documents: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    An earlier occurrence has a smaller ``doc_id`` or starts earlier in the same ``text``. Windows
    are matched against the original input, not the deduplicated text. Every row is returned with
    three additional columns, which replace any of the same name: ``n_words``, ``removed_spans``
    (half-open ranges of zero-based word indices) and ``kept_text`` (the remaining words, joined by
    single spaces).

    Null or blank text has no words. Null ids sort last, and different texts that share an id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    Long texts are matched in chunks, but each must fit in the memory of the task that reads it.
    """
    search = RepeatSearch(
        WordSequences,
        window,
        _match_repeated_words,
        rows_repeat_each_other=False,
        block_bytes=block_bytes,
    )
    remove_spans_udf = F.arrow_udf(_remove_spans, "n_words bigint, text binary")
    spans_df = with_repeated_spans(documents, spans=search)
    return restore_input_columns(
        spans_df.withColumn(
            "kept",
            remove_spans_udf(text_or_empty(given("text")).cast("binary"), "spans"),
        ),
        n_words=F.col("kept.n_words"),
        removed_spans=F.col("spans"),
        kept_text=F.col("kept.text").cast("string"),
    )


class LongestMatchIndex:
    """An index for finding the longest earlier match at any position in a sequence.

    Symbols are small non-negative integers, and the last one must be a unique sentinel. Among all
    earlier suffixes, the longest match is the nearest one on either side in the suffix array.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        # A missing neighbour is -1, which indexes the sentinel and so never matches.
        prev_smaller = [-1] * len(symbols)
        next_smaller = [-1] * len(symbols)
        stack = [-1]
        for position in _build_suffix_array(symbols).tolist():
            while stack[-1] > position:
                next_smaller[stack.pop()] = position
            prev_smaller[position] = stack[-1]
            stack.append(position)
        self._neighbours = prev_smaller, next_smaller

    def factor_stops(self) -> Iterator[int]:
        """Yield the end offset of each greedy factor. An unseen symbol is its own factor."""
        symbols, (prev_smaller, next_smaller) = self.symbols.tolist(), self._neighbours
        start, sentinel_index = 0, len(symbols) - 1
        while start < sentinel_index:
            stop = start + 1
            for source in prev_smaller[start], next_smaller[start]:
                match_stop, distance = start, start - source
                while symbols[match_stop] == symbols[match_stop - distance]:
                    match_stop += 1
                if match_stop > stop:
                    stop = match_stop
            yield stop
            start = stop
        yield sentinel_index + 1

    def occurring_earlier(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the ``starts`` whose next ``length`` symbols also occur at an earlier position."""
        starts = starts[starts < len(self.symbols) - 1]
        sources = np.concatenate(
            [np.array(neighbours)[starts] for neighbours in self._neighbours]
        )
        starts = np.tile(starts, 2)
        for offset in range(length):
            is_match = self.symbols[starts + offset] == self.symbols[sources + offset]
            starts, sources = starts[is_match], sources[is_match]
        return starts


def _match_repeated_words(words: WordSequences, window: int) -> MatchFlags:
    word_ids = words.numbers()
    passage_indices = np.arange(len(words.offsets) - 1)
    # A unique separator after each passage stops factors from crossing passage boundaries.
    match_index = LongestMatchIndex(
        np.insert(word_ids, words.offsets[1:], word_ids.max() + 1 + passage_indices)
    )
    stops = np.fromiter(match_index.factor_stops(), np.int64)
    starts = np.append(0, stops[:-1])
    crossing_starts = np.maximum(stops - window + 1, starts)

    is_repeated = np.zeros(len(match_index.symbols), bool)
    is_repeated[ranges(starts, crossing_starts)] = True
    is_repeated[
        match_index.occurring_earlier(ranges(crossing_starts, stops), window)
    ] = True
    is_repeated = np.delete(is_repeated, words.offsets[1:] + passage_indices)
    return MatchFlags(removed=is_repeated, seen_before=is_repeated)


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling."""
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    while True:
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) > 0)
        if ranks[order[-1]] == len(symbols):
            return order
        prefix_length *= 2


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    word_counts, kept_texts = [], []
    for text, removed_spans in zip(texts, spans):
        words = text.as_py().split()
        kept_words = []
        cursor = 0
        for span in removed_spans.as_py():
            kept_words += words[cursor : span["start"]]
            cursor = span["stop"]
        word_counts.append(len(words))
        kept_texts.append(b" ".join(kept_words + words[cursor:] if cursor else words))
    fields = [pa.array(word_counts, pa.int64()), pa.array(kept_texts, pa.binary())]
    return pa.StructArray.from_arrays(fields, ["n_words", "text"])
