"""Byte-level BPE encoding and decoding that produces the same ids as the ``tokenizers`` library.

Each batch of texts is split into chunks at boundaries that no token can span. Chunks are
deduplicated and encoded once each by :mod:`barlytics.llm.merges`. Token ids are packed into a
binary column as little-endian uint32 values, the format that training code reads.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlytics.llm.arrays import RaggedArray, sizes_to_offsets, split_batches_by_size
from barlytics.llm.frames import text_or_empty
from barlytics.llm.merges import MergeTable

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 2**23

# A byte-level vocabulary maps these bytes to their own code points, and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), start=0x100)
)
# Pre-tokenizer regex for vocabularies with an end-of-word suffix.
_WORD_END_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Matches a single-word chunk whose letters are treated the same in every Unicode version.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BytePairCodec:
    """A BPE tokenizer loaded from a ``tokenizers`` JSON file.

    The codec is serialized with each task, so executors do not need access to the file.

    Two configurations are supported: the standard byte-level pre-tokenizer with no normalizer, and
    the end-of-word suffix variant with optional NFC normalization and lowercasing. Truncation,
    padding and post-processing are not applied. Special token strings in the input are encoded as
    special tokens.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        special_ids = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = enumerate(
            p.split(" ") if isinstance(p, str) else p for p in model["merges"]
        )
        self._merges = MergeTable(
            {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in pairs}
        )
        alphabet = [
            chr(code) for code in sorted(_UNICODE_TO_BYTE, key=_UNICODE_TO_BYTE.get)
        ]
        self._byte_ids = np.array([ids[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [ids[char + suffix] for char in alphabet], np.int32
        )
        self._specials = {
            text.encode(): np.array(token_id, ID_TYPE).tobytes()
            for text, token_id in special_ids.items()
        }

        # Use only the library's normalizer and pre-tokenizer, for chunks that are not plain words.
        empty_model = model | {"vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(json.dumps(spec | {"model": empty_model}))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        (probe,) = self._split(b" A")
        self._drops_spaces = b" " not in probe
        self._lowers_case = b"a" in probe

        # Out-of-range ids map to an extra empty entry at the end.
        id_to_bytes = [b""] * (max(chain(ids.values(), special_ids.values())) + 2)
        for token, token_id in ids.items():
            stem = token.removesuffix(suffix)
            id_to_bytes[token_id] = _token_to_bytes(stem) + b" " * (stem != token)
        for text, token_id in special_ids.items():
            id_to_bytes[token_id] = text.encode()
        self._spellings = pa.array(id_to_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. Null texts produce no ids."""
        texts = RaggedArray.of(texts)
        chunk_offsets = self._cuts(texts)
        chunks = (
            RaggedArray(texts.values, chunk_offsets).to_binary().dictionary_encode()
        )
        encoded = self._encode_chunks(chunks.dictionary).take(chunks.indices)
        return _concat_ranges(encoded, np.searchsorted(chunk_offsets, texts.offsets))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text, including special tokens.

        An end-of-word suffix decodes to a space. Null rows and unknown ids decode to empty strings,
        and invalid UTF-8 is replaced with U+FFFD.
        """
        ids = RaggedArray.of(packed_ids, ID_TYPE)
        token_bytes = self._spellings.take(
            np.minimum(ids.values, len(self._spellings) - 1)
        )
        texts = _concat_ranges(token_bytes, ids.offsets)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _cuts(self, texts: RaggedArray) -> np.ndarray:
        """Return offsets that are word boundaries in both configurations, in any wider context."""
        data = texts.values
        is_letter = (data | 0x20) - ord("a") < 26
        is_graphic = (data > ord(" ")) & (data < 0x7F)
        # Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
        can_start_word = is_graphic | ((data > 0xC2) & ((data < 0xE1) | (data > 0xE3)))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & can_start_word[1:]
        is_boundary[2:-1] |= is_graphic[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
        special_spans = np.array(list(self._special_spans(texts)), int)
        for start, stop in special_spans:
            # Whitespace before a special token counts as trailing whitespace and must not be split.
            is_boundary[max(start - 1, 0) : stop] = False
        is_boundary[special_spans] = is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _special_spans(self, texts: RaggedArray) -> Iterator[tuple[int, int]]:
        if self._specials:
            longest_first = sorted(self._specials, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, stop in pairwise(texts.offsets.tolist()):
                yield from map(
                    re.Match.span, pattern.finditer(texts.values.data, start, stop)
                )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        is_plain = np.asarray(
            pc.match_substring_regex(chunks.view(pa.string()), _PLAIN_WORD)
        )
        plain = chunks.filter(is_plain).view(pa.string())
        plain = pc.ascii_ltrim_whitespace(plain) if self._drops_spaces else plain
        plain = pc.utf8_lower(plain) if self._lowers_case else plain
        pretokenized = [
            self._split(chunk) for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        split_words = pa.array(chain.from_iterable(pretokenized), pa.binary())
        words = RaggedArray.of(pa.concat_arrays([plain.view(pa.binary()), split_words]))

        symbols = self._byte_ids[words.values]
        last_indices = words.offsets[1:] - 1
        symbols[last_indices] = self._last_byte_ids[words.values[last_indices]]
        merged = self._merges.apply(RaggedArray(symbols, words.offsets)).to_binary()
        counts = np.append(
            np.ones(len(plain), int), np.fromiter(map(len, pretokenized), int)
        )
        order = (
            np.where(is_plain, is_plain.cumsum(), len(plain) + (~is_plain).cumsum()) - 1
        )
        special_indices = pc.index_in(
            chunks, pa.array(list(self._specials), pa.binary())
        )
        special_ids = pa.array(list(self._specials.values()), pa.binary()).take(
            special_indices
        )
        return pc.coalesce(
            special_ids, _concat_ranges(merged, sizes_to_offsets(counts)).take(order)
        )

    def _split(self, chunk: bytes) -> list[bytes]:
        text = chunk.decode(errors="replace")
        text = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [
            _token_to_bytes(word) for word, _ in self._splitter.pre_tokenize_str(text)
        ]


def encode_documents(
    documents: DataFrame, codec: BytePairCodec, decode: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id, n_tokens, ids``, plus ``decoded`` text if ``decode`` is set.

    A null or empty ``text`` produces no ids, and long texts are not truncated. Rows are encoded
    independently with no shuffle, so null or duplicate ``doc_id`` values pass through. Other
    columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            ids = codec.encode(batch["text"])
            token_counts = RaggedArray.of(ids, ID_TYPE).sizes
            columns = {"doc_id": batch["doc_id"], "n_tokens": token_counts, "ids": ids}
            yield pa.record_batch(
                columns | ({"decoded": codec.decode(ids)} if decode else {})
            )

    schema = "doc_id bigint, n_tokens bigint, ids binary" + (
        ", decoded string" if decode else ""
    )
    texts = documents.select(F.col("doc_id").cast("bigint"), text_or_empty())
    return texts.toDF("doc_id", "text").mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's packed ``ids`` into ``doc_id, text``. See :meth:`BytePairCodec.decode`."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "ids", BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    ids = encoded.select(F.col("doc_id").cast("bigint"), "ids").toDF("doc_id", "ids")
    return ids.mapInArrow(decode_batches, "doc_id bigint, text string")


def _validate_tokenizer_spec(spec: dict) -> None:
    """Raise ``ValueError`` if this module's chunking or merging would not match the library."""
    model = spec["model"]
    normalizer = spec["normalizer"] or {"normalizers": []}
    steps = normalizer.get("normalizers", [normalizer])
    match spec["pre_tokenizer"]:
        case {"type": "ByteLevel", "add_prefix_space": False, **options}:
            is_supported = options.get("use_regex", True) and not steps
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False},
            ]
        }:
            collapse_whitespace = {
                "type": "Replace",
                "pattern": {"Regex": r"\s+"},
                "content": " ",
            }
            allowed = ({"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace)
            is_supported = pattern == _WORD_END_SPLIT and all(
                step in allowed for step in steps
            )
        case _:
            is_supported = False
    unsupported_options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        unsupported_options += [token["lstrip"], token["rstrip"], token["single_word"]]
        unsupported_options += steps * token["normalized"]
    if model.get("type") != "BPE" or not is_supported or any(unsupported_options):
        raise ValueError("this is not one of the supported byte-level BPE layouts")


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _concat_ranges(strings: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the strings between each pair of consecutive bounds."""
    data, offsets = RaggedArray.of(strings)
    return RaggedArray(data, offsets[bounds]).to_binary()
