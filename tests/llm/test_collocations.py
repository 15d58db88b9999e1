"""Test phrase counts and collocation scores against reference implementations."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from barlytics.llm.collocations import score_collocations, top_collocations
from barlytics.llm.phrases import (
    PhraseCountConfig,
    filter_frequent_entries,
    frequent_phrases,
    window_fingerprints,
)
from tests.support import create_df

TEXT_SCHEMA = "lang string, text string"
PHRASE_SCHEMA = "lang string, phrase string, occurrences bigint, lang_words bigint"
RANKED_COLUMNS = [
    "lang",
    "rank",
    "phrase",
    "occurrences",
    "left_count",
    "right_count",
    "lang_words",
]


def reference_ngram_counts(rows: list[tuple]) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for length in range(1, 5):
                ngrams = zip(*(words[offset:] for offset in range(length)))
                counts["und" if lang is None else lang].update(ngrams)
    return counts


def count_total_words(counts: Counter) -> int:
    return sum(count for words, count in counts.items() if len(words) == 1)


def reference_collocations(
    rows: list[tuple], min_count: int, top_n: int
) -> list[tuple]:
    ranked = []
    for lang, counts in reference_ngram_counts(rows).items():
        candidates = {
            words: count
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        }
        subsumed = {
            words[start : start + length]
            for words, count in candidates.items()
            for length in range(2, len(words))
            for start in range(len(words) - length + 1)
            if 100 * count >= 80 * counts[words[start : start + length]]
        }
        scored = []
        total_words = count_total_words(counts)
        for words in candidates.keys() - subsumed:
            split_counts = [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            scores = [2_000_000 * counts[words] // sum(pair) for pair in split_counts]
            weakest_split = split_counts[scores.index(min(scores))]
            scored.append(
                (-min(scores), -counts[words], " ".join(words).encode(), *weakest_split)
            )
        for rank, (neg_score, neg_count, phrase, left_count, right_count) in enumerate(
            sorted(scored)[:top_n], 1
        ):
            ranked.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    left_count,
                    right_count,
                    total_words,
                    -neg_score,
                )
            )
    return sorted(ranked)


def make_edge_case_texts() -> list[tuple]:
    rng = random.Random(0)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "\uff5e",
        "𝒳",
        "new york",
        "x\0y",
        "w" * 40,
        "c\xa0d",
    ]
    separators = [" "] * 12 + ["  ", "\t", ". ", ",", "\r\n", "\v", "?!"]

    def make_text(count: int) -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(count)
        ).rstrip()

    rows = [
        (rng.choice(["en", "de", None, "und", ""]), make_text(60)) for _ in range(60)
    ]
    rows += [
        ("en", None),
        ("en", ""),
        ("fr", " . "),
        ("it", "uno"),
        ("de", make_text(3000)),
    ]
    return rows + rows[:3] + [("la", "ha " * 2000)]


def test_window_fingerprints_are_position_independent():
    codes = np.array([5, 2**63, 7, 5, 2**63, 7, 5, 7], np.uint64)
    first, second, third, first_repeat, second_repeat, other = window_fingerprints(
        codes, 3
    )
    assert (first, second) == (first_repeat, second_repeat)
    assert len({first, second, third, other}) == 4
    assert not len(window_fingerprints(codes[:2], 4))


def test_bucket_emits_entries_as_soon_as_min_count_is_reached():
    def pack_uint32(*values: int) -> list[bytes]:
        return [np.array(values, "<u4").tobytes()]

    # Each block has a frequent fingerprint, one that reaches min_count slowly, and a unique one.
    shared_columns = {"pointers": pack_uint32(0, 1, 2), "counts": pack_uint32(20, 1, 1)}
    bucket = [
        shared_columns | {"block": [n], "fingerprints": pack_uint32(7, 8, 100 + n)}
        for n in range(32)
    ]
    batches = list(
        filter_frequent_entries(
            map(pa.record_batch, bucket), min_count=30, held_bytes=0
        )
    )
    assert [batch["block"].to_pylist() for batch in batches[:4]] == [
        [],
        [0, 1],
        [2],
        [3],
    ]
    rows = pa.concat_batches(batches).to_pylist()
    actual = [
        (row["block"], pointer)
        for row in rows
        for pointer in np.frombuffer(row["pointers"], "<u4")
    ]
    assert sorted(actual) == [
        (block, pointer) for block in range(32) for pointer in (0, 1)
    ]


@pytest.mark.parametrize("bits", [32, 0])
def test_counts_are_exact_even_if_fingerprints_collide(spark, bits):
    rows = make_edge_case_texts()
    schema = f"{TEXT_SCHEMA}, phrase string, block bigint"
    documents_df = create_df(spark, [(*row, None, 1) for row in rows], schema)
    phrases_df = frequent_phrases(
        documents_df, PhraseCountConfig(4, block_bytes=3000, fingerprint_bits=bits)
    )
    assert sorted(phrases_df.collect()) == sorted(
        (lang, " ".join(words), count, total_words)
        for lang, counts in reference_ngram_counts(rows).items()
        for total_words in [count_total_words(counts)]
        for words, count in counts.items()
        if count >= 4
    )
    ranked_df = top_collocations(score_collocations(phrases_df), 60).select(
        *RANKED_COLUMNS, "score"
    )
    assert sorted(ranked_df.collect()) == reference_collocations(rows, 4, 60)


def test_scores_match_hand_computed_values_without_int64_overflow(spark):
    scale = 4 * 10**16
    counts = {"a": 200, "b": 200, "c": 199, "a b": 100, "b c": 101, "a b c": 80}
    phrases_df = create_df(
        spark, [("en", text, n * scale, 1) for text, n in counts.items()], PHRASE_SCHEMA
    )
    scored_df = score_collocations(phrases_df).select("phrase", "score", "left_words")
    assert sorted(scored_df.collect()) == [("a b c", 531561, 1), ("b c", 506265, 1)]


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_or_null_input_returns_no_collocations(spark, rows):
    phrases_df = frequent_phrases(
        create_df(spark, rows, TEXT_SCHEMA), PhraseCountConfig(1, max_words=2)
    )
    assert top_collocations(score_collocations(phrases_df), 5).collect() == []
