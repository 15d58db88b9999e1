"""Naive reference implementations of the text operators, and a synthetic text generator."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words, some accented. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    syllables = ["an", "bé", "co", "du", "el", "fi", "gö", "hu", "is", "ja", "ko", "lu"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    runs = groupby(enumerate(sorted(positions)), key=lambda item: item[1] - item[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(items) for _, items in runs)]


def find_repeated_word_positions(
    texts: list[str | None], window_size: int
) -> list[set[int]]:
    """Return, for each text, the word positions covered by a previously seen n-gram."""
    seen = set()
    positions_by_text = [set() for _ in texts]
    for words, positions in zip(map(words_of, texts), positions_by_text):
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen:
                positions.update(range(start, start + window_size))
            seen.add(ngram)
    return positions_by_text


def find_repeated_byte_spans(
    texts: list[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return, for each text, the byte spans covered by windows that occur more than once in the corpus."""

    def hash_windows(text: str | None) -> list[int]:
        data = (text or "").encode()
        return [
            hash(data[pos : pos + window_size])
            for pos in range(len(data) - window_size + 1)
        ]

    hashes_by_text = list(map(hash_windows, texts))
    counts = Counter(window_hash for hashes in hashes_by_text for window_hash in hashes)
    spans_by_text = [[] for _ in texts]
    for hashes, spans in zip(hashes_by_text, spans_by_text):
        for pos in (
            pos for pos, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] >= pos else pos,
                    pos + window_size,
                )
            )
    return spans_by_text


def remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    for start, stop in reversed(spans):
        data = data[:start] + data[stop:]
    return data


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def find_near_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int, threshold: str
) -> list[tuple]:
    """Return ``doc_id, n_shingles, component_id, kept`` rows using all-pairs Jaccard similarity."""
    shingles = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    roots = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap * denominator >= numerator * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_root, max_root = sorted([roots[a], roots[b]])
            if min_root != max_root:
                roots = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in roots.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in sorted(texts)
    ]


def compute_quality_metrics(text: str | None) -> tuple:
    """Count words, word characters, symbols, repeated lines and repeated words, and flag base rule failures."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )
