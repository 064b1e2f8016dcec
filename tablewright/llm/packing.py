"""Harmonic bin packing of documents into training sequences.

Size class ``j`` covers lengths in ``(capacity / (j + 1), capacity / j]``, so any ``j`` of its
pieces make up one sequence. This needs no sorting, searching or shuffle: each task packs its own
documents in a streaming pass, with one open sequence per size class.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.arrays import BATCH_BYTES, Batches, pack_bytes
from tablewright.llm.frames import cast_id, normalize_text
from tablewright.llm.tokenizer import TOKEN_ID_DTYPE, Encoder

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
# The low bits of a sequence id hold a per-task counter, and the high bits hold the partition id.
_COUNT_BITS = 32


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 2048,
    *,
    classes: int = 16,
    max_padding: float = 0.03,
    pad_id: int = 0,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``capacity`` tokens, one per row.

    The columns are a unique ``sequence_id``, ``n_tokens`` excluding padding, the padded ``ids`` as
    little-endian unsigned 32-bit integers, and ``pieces``. Each piece maps ``length`` tokens from
    position ``start`` in document ``doc_id`` to position ``offset`` in the sequence, and gives the
    document's total token count as ``doc_tokens``.

    Every token belongs to exactly one piece. A document is split if it is too long, or if padding
    would exceed ``max_padding`` of its slot; it then fills a slot of the next size class and the
    remainder is reclassified. With ``max_padding=1``, only documents longer than ``capacity`` are
    split. Pieces too small for any of the size ``classes``, and those left over at the end of a
    task, are packed sequentially into mixed sequences.

    A null or empty text encodes to just the end token. Null or duplicate ids are packed as usual.
    """
    if capacity < 1 or classes < 1 or not 0 <= max_padding <= 1:
        raise ConfigError(
            "packing needs capacity >= 1, classes >= 1 and max_padding from 0 to 1"
        )
    texts = docs.select(
        cast_id(id).alias("doc_id"),
        F.make_valid_utf8(normalize_text(text)).alias("text"),
    )
    make_packer = partial(
        _HarmonicPacker, capacity, min(classes, capacity), max_padding
    )
    piece_schema = ", ".join(f"{name}: BIGINT" for name in _PIECE_FIELDS)

    def pack_partition(batches: Batches) -> Batches:
        sequences = make_packer().pack(_encode_documents(batches, encoder))
        sequences_with_ids = enumerate(
            sequences, TaskContext.get().partitionId() << _COUNT_BITS
        )
        for chunk in batched(
            sequences_with_ids, BATCH_BYTES // (TOKEN_ID_DTYPE.itemsize * capacity) + 1
        ):
            yield _build_sequence_batch(chunk, capacity, pad_id)

    return texts.mapInArrow(
        pack_partition,
        f"sequence_id BIGINT, n_tokens BIGINT, ids BINARY, pieces ARRAY<STRUCT<{piece_schema}>>",
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its ``sequence_id`` and slice of ``ids``."""
    byte_offset, byte_length = (
        F.col(name).cast("int") * TOKEN_ID_DTYPE.itemsize
        for name in ("offset", "length")
    )
    pieces = sequences.select(F.inline("pieces"), "sequence_id", "ids")
    return pieces.withColumn("ids", F.col("ids").substr(byte_offset + 1, byte_length))


@dataclass
class _Piece:
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def take(self, length: int) -> _Piece:
        """Remove up to ``length`` leading tokens and return them as a new piece."""
        head = _Piece(
            self.doc_id, self.doc_tokens, self.start, self.ids[:length].copy()
        )
        self.start, self.ids = self.start + len(head), self.ids[length:]
        return head


@dataclass
class _HarmonicPacker:
    """Streaming harmonic bin packer that tracks the open sequences of one task."""

    capacity: int
    classes: int
    max_padding: float
    by_class: dict[int, list[_Piece]] = field(default_factory=lambda: defaultdict(list))
    mixed: list[_Piece] = field(default_factory=list)
    mixed_tokens: int = 0

    def pack(self, documents: Iterable[_Piece]) -> Iterator[list[_Piece]]:
        for document in documents:
            while (
                document
                and (size_class := self._class_of(len(document))) <= self.classes
            ):
                self.by_class[size_class].append(
                    document.take(self.capacity // size_class)
                )
                if len(self.by_class[size_class]) == size_class:
                    yield self.by_class.pop(size_class)
            yield from self._add_to_mixed(document)
        for piece in chain.from_iterable(self.by_class.values()):
            yield from self._add_to_mixed(piece)
        if self.mixed:
            yield self.mixed

    def _class_of(self, length: int) -> int:
        """Return the next piece's size class (pieces per sequence) for this document length."""
        size_class = max(self.capacity // length, 1)
        within_padding_limit = length >= (1 - self.max_padding) * (
            self.capacity // size_class
        )
        return size_class if within_padding_limit else size_class + 1

    def _add_to_mixed(self, piece: _Piece) -> Iterator[list[_Piece]]:
        while piece:
            free_space = self.capacity - self.mixed_tokens
            if (
                len(piece) > free_space
                and free_space <= self.max_padding * self.capacity
            ):
                yield self.mixed
                self.mixed, self.mixed_tokens = [], 0
            else:
                self.mixed.append(piece.take(free_space))
                self.mixed_tokens += len(self.mixed[-1])


def _encode_documents(batches: Batches, encoder: Encoder) -> Iterator[_Piece]:
    for batch, ids, offsets in encoder.encode(batches):
        for doc_id, (start, stop) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            yield _Piece(doc_id, stop - start, 0, ids[start:stop])


def _build_sequence_batch(
    sequences: tuple[tuple[int, list[_Piece]], ...], capacity: int, pad_id: int
) -> pa.RecordBatch:
    ids = np.full((len(sequences), capacity), pad_id, TOKEN_ID_DTYPE)
    piece_metadata, lengths = [], []
    for row, (_, pieces) in zip(ids, sequences):
        offset = 0
        piece_metadata.append([])
        for piece in pieces:
            row[offset : offset + len(piece)] = piece.ids
            piece_metadata[-1].append(
                (piece.doc_id, piece.start, len(piece), piece.doc_tokens, offset)
            )
            offset += len(piece)
        lengths.append(offset)
    piece_type = pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])
    return pa.record_batch(
        {
            "sequence_id": [sequence_id for sequence_id, _ in sequences],
            "n_tokens": lengths,
            "ids": pack_bytes(ids.ravel(), np.arange(len(ids) + 1) * capacity),
            "pieces": pa.array(piece_metadata, pa.list_(piece_type)),
        }
    )
