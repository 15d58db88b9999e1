"""Pack tokenized documents into fixed-length sequences using harmonic bin packing.

Following Lee and Lee, *A Simple On-line Bin-packing Algorithm* (1985), a piece is in size class k
if at most k pieces of its size fit in a sequence, and a class-k sequence is closed once it has k
pieces. Pieces too small for any class are packed next-fit. Each task packs its own partition with
one open sequence per class, so no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barlytics.llm.arrays import split_batches_by_size
from barlytics.llm.bpe import BATCH_BYTES, ID_TYPE, BytePairCodec
from barlytics.llm.frames import text_or_empty

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)
_TOKENS_PER_BATCH = 2**20


class Piece(NamedTuple):
    """A slice of a document's binary-encoded token ids: ``length`` tokens from index ``start``."""

    doc_id: int | None
    all_ids: bytes
    start: int
    length: int

    def split(self, index: int) -> tuple["Piece", "Piece"]:
        doc_id, ids, start, length = self
        return Piece(doc_id, ids, start, index), Piece(
            doc_id, ids, start + index, length - index
        )


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs pieces into sequences of ``capacity`` tokens, using ``classes`` size classes.

    A piece that would leave more than the ``max_padding`` fraction of its slot empty is split: the
    head exactly fills a slot of the next class, and the remainder is reclassified. This improves
    utilization at the cost of splitting documents. On prose of a few hundred words, 0.01 gives
    99.9% utilization and splits 83% of the documents that would fit in one sequence; 0.2 gives 95%
    and splits 23%; and 1 gives 84% and splits none.
    """

    capacity: int = 2048
    classes: int = 12
    max_padding: float = 0.01

    def __post_init__(self):
        if self.capacity < 1 or self.classes < 1 or self.max_padding < 0:
            raise ValueError(f"nothing can be packed by {self}")

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        open_sequences = defaultdict(list)
        mixed_packer = _MixedSequencePacker(self)
        for document in documents:
            for piece in self._fitted(document):
                if (num_slots := self.capacity // piece.length) > self.classes:
                    yield from mixed_packer.add(piece)
                    continue
                open_sequences[num_slots].append(piece)
                if len(open_sequences[num_slots]) == num_slots:
                    yield open_sequences.pop(num_slots)
        for partial_sequence in open_sequences.values():
            for piece in partial_sequence:
                yield from mixed_packer.add(piece)
        if mixed_packer.pieces:
            yield mixed_packer.pieces

    def _fitted(self, piece: Piece) -> Iterator[Piece]:
        while (num_slots := self.capacity // piece.length) <= self.classes:
            slot_size = self.capacity // num_slots if num_slots else 0
            if num_slots and slot_size - piece.length <= self.max_padding * slot_size:
                break
            head, piece = piece.split(self.capacity // (num_slots + 1))
            yield head
        yield piece


class _MixedSequencePacker:
    """Next-fit packer that keeps one open sequence for pieces of any size."""

    def __init__(self, packer: HarmonicPacker):
        self._packer = packer
        self.pieces = []
        self._room = packer.capacity

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        if piece.length > self._room:
            if self._room > self._packer.max_padding * self._packer.capacity:
                head, piece = piece.split(self._room)
                self.pieces.append(head)
            yield self.pieces
            self.pieces, self._room = [], self._packer.capacity
        self.pieces.append(piece)
        self._room -= piece.length


def pack_documents(
    documents: DataFrame,
    codec: BytePairCodec,
    end_id: int,
    packer: HarmonicPacker = HarmonicPacker(),
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and assign every token to exactly one piece.

    Returns one row per piece: its ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id``, its ``offset`` in that sequence (pieces are
    contiguous), and its binary-encoded ``ids``. Sequence ids are unique but not consecutive, and
    are deterministic across task retries.

    A null or empty text produces only the end id, and a long text spans multiple sequences. Every
    row is packed, including duplicates and rows with a null id. Other columns are ignored.
    """
    end_id_bytes = np.array(end_id, ID_TYPE).tobytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), codec.encode(batch["text"])
            ):
                ids = ids.as_py() + end_id_bytes
                yield Piece(doc_id, ids, 0, len(ids) // ID_TYPE.itemsize)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = enumerate(
            packer.pack(encode_batches(batches)), TaskContext.get().partitionId() << 32
        )
        for chunk in batched(sequences, max(_TOKENS_PER_BATCH // packer.capacity, 1)):
            rows = [
                row
                for sequence_id, pieces in chunk
                for row in _rows(sequence_id, pieces)
            ]
            yield pa.record_batch(list(map(list, zip(*rows))), _PIECE_SCHEMA)

    texts = documents.select(F.col("doc_id").cast("bigint"), text_or_empty()).toDF(
        "doc_id", "text"
    )
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return sorted_texts.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = HarmonicPacker.capacity
) -> DataFrame:
    """Build one training row per ``sequence_id`` from the output of :func:`pack_documents`.

    ``ids`` holds the sequence's ``n_tokens`` binary-encoded token ids, right-padded with ``pad_id``
    to ``capacity``; longer sequences are not truncated. ``pieces`` lists each piece's
    ``offset, length, doc_id, start`` in order, so that attention can be masked at document
    boundaries. Empty input returns no rows, and other columns are ignored. Each group is a single
    sequence, so long documents cannot cause skew.
    """
    piece_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece_struct)).alias("in_order"),
    )
    ids = F.array_join(F.col("in_order.ids").cast("array<string>"), "").cast("binary")
    padded_bytes = (F.greatest("n_tokens", F.lit(capacity)) * ID_TYPE.itemsize).cast(
        "int"
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, padded_bytes, F.lit(np.array(pad_id, ID_TYPE).tobytes())).alias(
            "ids"
        ),
        F.transform("in_order", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _rows(sequence_id: int, pieces: list[Piece]) -> Iterator[tuple]:
    offset, itemsize = 0, ID_TYPE.itemsize
    for doc_id, ids, start, length in pieces:
        piece_ids = ids[start * itemsize : (start + length) * itemsize]
        yield doc_id, start, length, len(
            ids
        ) // itemsize, sequence_id, offset, piece_ids
        offset += length
