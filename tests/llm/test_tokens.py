"""Tests for BPE encoding against the ``tokenizers`` library, and for sequence packing."""

import json
import random
from collections import Counter
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from barlytics.llm.bpe import (
    BytePairCodec,
    decode_documents,
    encode_documents,
    tokenizer_path,
)
from barlytics.llm.packing import (
    HarmonicPacker,
    Piece,
    pack_documents,
    build_padded_sequences,
)
from barlytics.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.plain import DOCUMENT_SCHEMA, generate_text
from tests.support import create_df

# Synthetic fragments that, when concatenated, cover every kind of word boundary.
TEXT_FRAGMENTS = [
    *(
        "a",
        "The",
        "s",
        "re",
        "LL",
        "é",
        "É",
        "e\u0301",
        "\u0301",
        "ß",
        "İ",
        "ΟΔΟΣ",
        "Жук",
        "漢字",
    ),
    *(" ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\xa0", "\x85", "\u2003", "\u3000"),
    *(
        "'",
        "'s",
        "'ll",
        ".",
        "!!",
        "-",
        "×",
        "7",
        "2024",
        "²",
        "🙂",
        "\U0001e6c0",
        "=",
        "\u0338",
    ),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "\x1c",
        "\0",
    ),
]
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "Twice."),
    (3, "Twice."),
    (None, "No id"),
    (4, generate_text(0, 9000)),
]
NAME_COLLISION_SCHEMA = f"{DOCUMENT_SCHEMA}, ids string, start string"


@cache
def tokenizers(name: str) -> tuple[BytePairCodec, Tokenizer]:
    return BytePairCodec(tokenizer_path(name)), Tokenizer.from_file(
        tokenizer_path(name)
    )


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return tokenizers(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_encode_matches_reference_tokenizer(name):
    rng, codec = random.Random(0), tokenizers(name)[0]
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 10))) for _ in range(6000)
    ]
    texts += ["a" * size for size in (*range(1, 20), 255, 256, 257, 20_000)]
    texts += [
        None,
        " " * 700,
        "=" * 3000,
        generate_text(1, 1500).replace(" ", ""),
        "<|endof",
        "text|>",
    ]
    for batch in texts, [], [None], [" "], ["word"]:
        for text, ids in zip(
            batch, codec.encode(pa.array(batch, pa.string())), strict=True
        ):
            assert ids.as_py() == packed(reference_token_ids(name, text)), text


def test_decode_matches_reference_tokenizer_for_arbitrary_ids():
    rng, (codec, reference_tokenizer) = random.Random(1), tokenizers(BYTE_TOKENIZER)
    rows = [
        rng.choices([*range(300), 50_256, 70_000], k=rng.randint(0, 8))
        for _ in range(2000)
    ]
    expected = reference_tokenizer.decode_batch(rows, skip_special_tokens=False)
    assert codec.decode(pa.array(map(packed, rows))).to_pylist() == expected


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    spec = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"pre_tokenizer": {"type": "Digits"}})
    )
    with pytest.raises(ValueError, match="supported"):
        BytePairCodec(tokenizer_path("other.json", str(tmp_path)))


def test_encode_decode_round_trips_edge_case_rows(spark):
    codec = tokenizers(BYTE_TOKENIZER)[0]
    encoded_df = encode_documents(
        create_df(
            spark, [(*row, "", "") for row in EDGE_CASE_ROWS], NAME_COLLISION_SCHEMA
        ),
        codec,
    )
    expected = Counter((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)
    assert Counter(decode_documents(encoded_df, codec).collect()) == expected


def test_harmonic_packer_packs_k_pieces_per_sequence_for_size_class_k():
    packer = HarmonicPacker(capacity=60, classes=4, max_padding=1)
    lengths = [25, 17, 40, 30, 16, 20, 9, 9, 85]
    sequences = packer.pack(
        Piece(doc_id, b"", 0, length) for doc_id, length in enumerate(lengths)
    )
    piece_lengths = [[piece.length for piece in pieces] for pieces in sequences]
    assert piece_lengths == [[40], [25, 30], [17, 16, 20], [60], [9, 9, 25]]


def test_splitting_documents_keeps_padding_low():
    lengths = np.random.default_rng(0).lognormal(6, 1.2, 2000).astype(int) + 1
    documents = (Piece(0, b"", 0, length) for length in lengths.tolist())
    sequence_lengths = [
        sum(piece.length for piece in pieces)
        for pieces in HarmonicPacker().pack(documents)
    ]
    assert max(sequence_lengths) <= 2048
    assert sum(sequence_lengths) == lengths.sum() > 0.995 * 2048 * len(sequence_lengths)


def test_packs_every_token_exactly_once_without_gaps(spark):
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n, 3 * n)) for n in range(5, 90))]
    documents_df = create_df(
        spark, [(*row, "", "") for row in rows], NAME_COLLISION_SCHEMA
    ).repartition(3)
    pieces = pack_documents(
        documents_df, tokenizers(WORD_TOKENIZER)[0], 1, HarmonicPacker(256)
    )
    pieces = sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )

    token_counts = Counter()
    for _, sequence in groupby(pieces, key=lambda piece: piece.sequence_id):
        next_offset = 0
        for piece in sequence:
            assert (piece.offset, len(piece.ids)) == (next_offset, 4 * piece.length)
            next_offset += piece.length
            ids = enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
            token_counts.update(
                (piece.doc_id, piece.doc_tokens, *entry) for entry in ids
            )
        assert next_offset <= 256
    expected_docs = [
        (doc_id, [*reference_token_ids(WORD_TOKENIZER, text), 1])
        for doc_id, text in rows
    ]
    assert token_counts == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in expected_docs
        for entry in enumerate(ids)
    )


def test_sequences_are_concatenated_in_offset_order_and_padded(spark):
    def serialize_ids(*ids: int) -> bytes:
        return np.array(ids, "<u4").tobytes()

    rows = [
        (0, 2, 1, None, 0, serialize_ids(1)),
        (0, 0, 2, 7, 5, serialize_ids(0xFFFE, 0)),
        (1, 0, 5, 7, 0, serialize_ids(2, 3, 4, 5, 6)),
    ]
    schema = "sequence_id long, offset long, length long, doc_id long, start long, ids binary"
    sequences_df = build_padded_sequences(
        spark.createDataFrame(rows, schema), pad_id=50_256, capacity=4
    )
    assert sorted(sequences_df.collect()) == [
        (0, 3, serialize_ids(0xFFFE, 0, 1, 50_256), [(0, 2, 7, 5), (2, 1, None, 0)]),
        (1, 5, serialize_ids(2, 3, 4, 5, 6), [(0, 5, 7, 0)]),
    ]


def test_empty_input_returns_no_rows(spark):
    documents_df = create_df(spark, [], DOCUMENT_SCHEMA)
    codec = tokenizers(WORD_TOKENIZER)[0]
    assert encode_documents(documents_df, codec).collect() == []
    assert pack_documents(documents_df, codec, 1).collect() == []
    assert (
        build_padded_sequences(
            pack_documents(documents_df, codec, 1), pad_id=0
        ).collect()
        == []
    )
