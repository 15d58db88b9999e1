"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Each leaf packs the rank of the pair starting at its position (high bits) with that position (low
bits), so the minimum at the root is the leftmost merge of the lowest rank. A merge updates three
leaves, so a word of n symbols takes O(n log n) steps no matter how repetitive it is.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

from barlytics.llm.arrays import RaggedArray, ranges

_DELETED = -1
_MAX_LOCKSTEP_HEIGHT = 8
_LOCKSTEP_LEAVES = 2**16


class MergeTable:
    """The merge rules of a BPE model, mapping each pair of token ids to its rank and merged id."""

    def __init__(self, rules: Mapping[tuple[int, int], tuple[int, int]]):
        pairs = sorted(rules, key=rules.get)
        self._pairs = pd.Index(
            [left << 32 | right for left, right in pairs], dtype=np.int64
        )
        self._results = np.array([rules[pair][1] for pair in pairs], np.int64)

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Apply merges until no mergeable pair remains, and return each word's token ids."""
        symbols = words.values.astype(np.int32)
        starts = words.offsets[:-1]
        stops = words.offsets[1:]
        # Each tree has more leaves than its word has symbols, so padding separates adjacent words.
        heights = np.frexp(words.sizes)[1]
        for height in range(2, _MAX_LOCKSTEP_HEIGHT + 1):
            word_indices, batch_size = (
                np.flatnonzero(heights == height),
                _LOCKSTEP_LEAVES >> height,
            )
            for batch in (
                word_indices[offset : offset + batch_size]
                for offset in range(0, len(word_indices), batch_size)
            ):
                positions = ranges(starts[batch], stops[batch])
                symbol_mask = (
                    np.arange(2**height) < (stops[batch] - starts[batch])[:, None]
                ).ravel()
                padded = np.full(len(symbol_mask), _DELETED)
                padded[symbol_mask] = symbols[positions]
                self._merge_in_lockstep(padded, height)
                symbols[positions] = padded[symbol_mask]
        if len(long_words := np.flatnonzero(heights > _MAX_LOCKSTEP_HEIGHT)):
            ranks = dict(zip(self._pairs.tolist(), range(len(self._pairs))))
            for start, stop in zip(starts[long_words], stops[long_words]):
                symbols[start:stop] = self._merge_alone(symbols[start:stop], ranks)
        token_positions = np.flatnonzero(symbols != _DELETED)
        return RaggedArray(
            symbols[token_positions].astype("<u4"),
            np.searchsorted(token_positions, words.offsets),
        )

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, len(self._pairs), ranks) << 32 | positions

    def _levels(self, symbols: np.ndarray, height: int) -> list[np.ndarray]:
        """Build the levels of concatenated segment trees of equal height, from the leaves up."""
        levels = [self._leaves(symbols, np.roll(symbols, -1), np.arange(len(symbols)))]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        return levels

    def _merge_in_lockstep(self, symbols: np.ndarray, height: int) -> None:
        """Merge a batch of short words in place, applying one merge per active word per step."""
        levels = self._levels(symbols, height)
        no_merge = len(self._pairs) << 32
        prev_pos = np.arange(-1, len(symbols) - 1)
        next_pos = np.arange(1, len(symbols) + 1)
        prev_pos[0] = len(symbols) - 1
        active_words = np.flatnonzero(levels[-1] < no_merge)
        while len(active_words):
            roots = levels[-1][active_words]
            pos = roots & 0xFFFFFFFF
            merged_ids = self._results[roots >> 32]
            left, deleted_pos = prev_pos[pos], next_pos[pos]
            right = next_pos[deleted_pos]
            symbols[pos], symbols[deleted_pos], next_pos[pos], prev_pos[right] = (
                merged_ids,
                _DELETED,
                right,
                pos,
            )
            for nodes, values in (
                (deleted_pos, no_merge),
                (left, self._leaves(symbols[left], merged_ids, left)),
                (pos, self._leaves(merged_ids, symbols[right], pos)),
            ):
                levels[0][nodes] = values
                for child_level, level in pairwise(levels):
                    values = np.minimum(values, child_level[nodes ^ 1])
                    nodes = nodes >> 1
                    level[nodes] = values
            active_words = active_words[levels[-1][active_words] < no_merge]

    def _merge_alone(self, word: np.ndarray, ranks: dict[int, int]) -> list[int]:
        """Merge one long word in pure Python, since its many steps would be slow in NumPy."""
        height = len(word).bit_length()
        no_rank = len(ranks)
        padded = np.append(word, np.full(2**height - len(word), _DELETED))
        levels = [level.tolist() for level in self._levels(padded, height)]
        symbols = padded.tolist()
        next_pos = list(range(1, len(padded) + 1))
        prev_pos = [len(padded) - 1, *range(len(padded) - 1)]
        while (root := levels[-1][0]) >> 32 < no_rank:
            pos = root & 0xFFFFFFFF
            deleted_pos = next_pos[pos]
            symbols[pos], symbols[deleted_pos] = (
                int(self._results[root >> 32]),
                _DELETED,
            )
            next_pos[pos], prev_pos[next_pos[deleted_pos]] = next_pos[deleted_pos], pos
            for node, right in (
                (deleted_pos, deleted_pos),
                (prev_pos[pos], pos),
                (pos, next_pos[pos]),
            ):
                value = (
                    ranks.get(symbols[node] << 32 | symbols[right], no_rank) << 32
                    | node
                )
                levels[0][node] = value
                for child_level, level in pairwise(levels):
                    value = min(value, child_level[node ^ 1])
                    node = node >> 1
                    if level[node] == value:
                        break
                    level[node] = value
        return symbols[: len(word)]
