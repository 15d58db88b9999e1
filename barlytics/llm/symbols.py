"""Byte-level and word-level tokenization of texts, with n-gram hashes and minimizers."""

import numpy as np
import xxhash

from barlytics.llm.arrays import RaggedArray, sizes_to_offsets

MAX_MINIMIZER_WINDOW = 2**12

# SplitMix64 constants.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class ByteSequences:
    """A batch of texts tokenized into bytes."""

    def __init__(self, texts: RaggedArray):
        self._data, self.offsets = texts

    def codes(self) -> RaggedArray:
        return RaggedArray(self._data, self.offsets)

    def byte_ranges(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, stops


class WordSequences:
    """A batch of texts tokenized into words by splitting on ASCII whitespace."""

    def __init__(self, texts: RaggedArray):
        self._data = data = texts.values
        self._in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[texts.offsets] = False
        self._starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self._stops = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self._starts, texts.offsets)

    def codes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        padded = np.append(self._data, np.zeros(8, np.uint8))
        sizes = self._stops - self._starts
        uint64_view = np.ndarray(len(self._data), "<u8", padded, strides=(1,))
        hashes = sizes.astype(np.uint64) * _GOLDEN
        pending = slice(None)
        for byte_offset in range(0, _LONG_WORD_BYTES, 8):
            masks = _LOW_BYTE_MASKS[np.minimum(sizes[pending] - byte_offset, 8)]
            chunks = uint64_view[self._starts[pending] + byte_offset] & masks
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = np.flatnonzero(sizes > byte_offset + 8)
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                padded[self._starts[index] : self._stops[index]]
            )
        return RaggedArray(hashes, self.offsets)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words and return each word's index in this batch's vocabulary."""
        words = RaggedArray(
            self._data[self._in_word], sizes_to_offsets(self._stops - self._starts)
        )
        return words.to_binary().dictionary_encode().indices.to_numpy()

    def byte_ranges(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty word ranges to byte ranges in the text buffer."""
        return self._starts[starts], self._stops[stops - 1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def ngram_hashes(codes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a polynomial hash of each n-gram of codes by repeatedly doubling the window."""
    hashes, span = codes * np.uint64(_GOLDEN), 1
    while span < ngram_size:
        step = min(span, ngram_size - span)
        extended = hashes[:-step] * pow(_GOLDEN, span, 2**64)
        extended += hashes[step:]
        hashes, span = extended, span + step
    return hashes


def minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimizer position for each sliding window of ``window_size`` hashes.

    The minimizer is the leftmost hash with the smallest high bits. It depends only on the values in
    the window, so adjacent windows usually share one.
    """
    positions = np.empty(len(hashes) - window_size + 1, np.int32)
    chunk_size = 2**16 - MAX_MINIMIZER_WINDOW
    for start in range(0, len(positions), chunk_size):
        keys = (hashes[start : start + chunk_size + window_size - 1] >> 48).astype(
            np.uint32
        ) << 16
        keys |= np.arange(len(keys), dtype=np.uint32)
        span = 1
        while span < window_size:
            shift = min(span, window_size - span)
            keys = np.minimum(keys[:-shift], keys[shift:])
            span = span + shift
        positions[start : start + chunk_size] = (keys & 0xFFFF) + start
    return positions
