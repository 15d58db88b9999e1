"""Shingle sets and their circulant MinHash signatures (Li and Li, *C-MinHash*, 2021).

Classic MinHash needs one permutation per signature coordinate. C-MinHash needs only two: the first
randomizes the set's elements, and the second is circularly shifted by one position per coordinate
to produce the whole signature.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from barlytics.llm.arrays import RaggedArray
from barlytics.llm.symbols import WordSequences, ngram_hashes, mix64

BAND_ROWS = 6

_UNIVERSE_SIZE = 2**20
_SHINGLES_PER_STEP = 512


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit fingerprints of each text's ``width``-word shingles.

    ASCII letters are lowercased. A text with fewer words yields one shingle, or none if blank.
    """
    words = WordSequences(RaggedArray.of(pc.ascii_lower(texts))).codes()
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    fingerprints = mix64(ngram_hashes(padded, width))
    starts = words.offsets[:-1] + np.arange(len(texts)) * (width - 1)
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    return [
        _sorted_unique(fingerprints[start : start + n])
        for start, n in zip(starts.tolist(), counts.tolist())
    ]


def required_bands(threshold: float, false_negative_rate: float) -> int:
    """Return the number of LSH bands needed to meet ``false_negative_rate`` at the threshold."""
    if threshold == 1:
        return 1
    return math.ceil(
        math.log(false_negative_rate) / math.log1p(-(threshold**BAND_ROWS))
    )


class CirculantMinHash:
    """Compute signatures of length ``bands * BAND_ROWS``, deterministically across tasks."""

    def __init__(self, bands: int, seed: int = 0):
        rng = np.random.RandomState(seed)
        self.bands = bands
        self._scatter = rng.permutation(_UNIVERSE_SIZE).astype(np.int32)
        permutation = rng.permutation(_UNIVERSE_SIZE).astype(np.int32)
        signature_length = bands * BAND_ROWS
        # Row i holds the hash value of i under each circular shift of the second permutation.
        self._shifted = sliding_window_view(
            np.append(permutation, permutation[: signature_length - 1]),
            signature_length,
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        permuted_indices = self._scatter[
            (shingles & (_UNIVERSE_SIZE - 1)).view(np.int64)
        ]
        min_hashes = np.full(self._shifted.shape[1], _UNIVERSE_SIZE, np.int32)
        for start in range(0, len(permuted_indices), _SHINGLES_PER_STEP):
            hashes = self._shifted[permuted_indices[start : start + _SHINGLES_PER_STEP]]
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return min_hashes

    def band_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket key per set and band, hashed from the band's index and values."""
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        keys = mix64(np.arange(self.bands, dtype=np.uint64))
        for row in range(BAND_ROWS):
            keys = mix64(keys + signatures[:, row::BAND_ROWS])
        return keys.view(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
