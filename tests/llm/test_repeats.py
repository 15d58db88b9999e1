"""Test word-level and byte-level substring deduplication against reference implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlytics.llm.lempel_ziv import LongestMatchIndex, remove_later_copies
from barlytics.llm.suffix_array import suffix_array
from barlytics.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import plain
from tests.llm.plain import DOCUMENT_SCHEMA, generate_text
from tests.support import create_df

NAME_COLLISION_SCHEMA = (
    f"{DOCUMENT_SCHEMA}, row string, spans bigint, start bigint, Kept_Text bigint"
)
SHORT_SEQUENCES = st.lists(st.integers(0, 3), max_size=60)


@pytest.fixture(scope="module")
def texts():
    """Synthetic texts: duplicates, excerpts, boilerplate shared by a third of the texts, and edge cases."""
    rng = random.Random(1)
    source_words = generate_text(0, 600).split()
    boilerplate = generate_text(1, 120)
    starts = (rng.randrange(450) for _ in range(40))
    excerpts = [
        " ".join(source_words[start : start + rng.randint(15, 150)]) for start in starts
    ]
    return [
        *(
            None,
            "",
            " \t\n",
            " ".join(source_words),
            "\n\x0b ".join(source_words),
            generate_text(2, 19),
            generate_text(2, 19),
        ),
        *(
            f"{generate_text(100 + n, 30)} {excerpt} {generate_text(200 + n, n % 3)}"
            for n, excerpt in enumerate(excerpts)
        ),
        *(
            f"{generate_text(300 + n, n)} {boilerplate} {generate_text(400 + n // 2, 90)}"
            for n in range(40)
        ),
        *[generate_text(3, 100)] * 12,
        *(
            "a" * 400,
            "b" * 401,
            "ab " * 21,
            "é" * 9000,
            "x y z " * 4000,
            "\0" * 500 + "\1",
        ),
        " ".join(rng.choices(["p", "q"], weights=[30, 1], k=3000)),
        f"{'w' * 700} {generate_text(4, 25)} {'w' * 700} {generate_text(4, 25)}",
        f"{generate_text(5, 23_000)} {boilerplate} {generate_text(6, 3000)} {generate_text(5, 23_000)[-9000:]}",
    ]


@settings(deadline=None, database=None)
@given(SHORT_SEQUENCES)
def test_suffix_array_is_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, int)).tolist() == expected


@settings(deadline=None, database=None)
@given(SHORT_SEQUENCES)
def test_each_lz_factor_is_longest_previous_match(symbols):
    data, start = bytes([*symbols, 9]), 0
    for stop in LongestMatchIndex(np.array(list(data))).factor_stops():
        assert stop - start == 1 or data.find(data[start:stop]) < start
        assert data.find(data[start : stop + 1]) == start
        start = stop
    assert start == len(data)


@pytest.mark.parametrize("window, block_bytes", [(20, 2000), (3, 2**18)])
def test_remove_later_copies_matches_reference(spark, texts, window, block_bytes):
    documents_df = create_df(spark, list(enumerate(texts))[::-1], DOCUMENT_SCHEMA)
    rows = sorted(remove_later_copies(documents_df, window, block_bytes).collect())
    for row, text, removed_positions in zip(
        rows, texts, plain.find_repeated_word_positions(texts, window), strict=True
    ):
        words = plain.words_of(text)
        assert row.removed_spans == plain.positions_to_spans(
            removed_positions
        ), row.doc_id
        assert row.n_words == len(words)
        assert row.kept_text == " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


@pytest.mark.parametrize("window, block_bytes", [(400, 3000), (24, 2**18)])
def test_remove_repeated_bytes_matches_reference(spark, texts, window, block_bytes):
    documents_df = create_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)
    rows = sorted(remove_repeated_bytes(documents_df, window, block_bytes).collect())
    for row, text, spans in zip(
        rows, texts, plain.find_repeated_byte_spans(texts, window), strict=True
    ):
        assert row.removed_spans == spans, row.doc_id
        assert row.kept_bytes == plain.remove_spans((text or "").encode(), spans)


def test_remove_later_copies_handles_null_or_duplicate_ids_and_repeat_spanning_two_factors(
    spark,
):
    input_rows = [
        (1, "a b c x"),
        (1, "a b c x"),
        (2, "y b c d"),
        (3, "a b c d"),
        (None, "y b c e"),
    ]
    documents_df = create_df(
        spark, [(*row, "mine", 1, 2, 3) for row in input_rows], NAME_COLLISION_SCHEMA
    )
    result_df = remove_later_copies(documents_df, window=3)
    assert result_df.columns == [
        *documents_df.columns[:-1],
        "n_words",
        "removed_spans",
        "kept_text",
    ]
    actual = sorted(
        (row.doc_id or 9, row.kept_text, *row[2:5]) for row in result_df.collect()
    )
    expected = [(1, "a b c x"), (1, "a b c x"), (2, "y b c d"), (3, ""), (9, "e")]
    assert actual == [(*row, "mine", 1, 2) for row in expected]


def test_remove_repeated_bytes_handles_null_or_duplicate_ids_and_split_multibyte_character(
    spark,
):
    input_rows = [
        *[(1, "twice over")] * 2,
        (None, "1 the same é2"),
        (None, "3-the same è"),
    ]
    documents_df = create_df(
        spark, [(*row, "mine", 1, 2, 3) for row in input_rows], NAME_COLLISION_SCHEMA
    )
    rows = remove_repeated_bytes(documents_df, window=8).collect()
    assert sorted((row.kept_bytes, row.kept_text, row.row) for row in rows) == [
        (b"", "", "mine"),
        (b"", "", "mine"),
        (b"1 \xa92", "1 2", "mine"),
        (b"3-\xa8", "3-", "mine"),
    ]


@pytest.mark.parametrize("remove", [remove_later_copies, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(create_df(spark, [], DOCUMENT_SCHEMA)).collect() == []


def test_short_repeated_passage_is_flagged_but_not_removed(spark):
    passage = generate_text(0, 55)
    texts = [f"{passage}!", f"?{passage}", generate_text(1, 55), None]
    rows = remove_repeated_bytes(
        create_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA), flag_window=250
    )
    passage_size, rows = len(passage.encode()), sorted(rows.collect())
    assert [row.flagged_spans for row in rows] == [
        [(0, passage_size)],
        [(1, passage_size + 1)],
        [],
        [],
    ]
    assert [row.kept_text for row in rows] == [text or "" for text in texts]
