"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 256


def sized_batches(
    batches: Batches, column: str, max_bytes: int = BATCH_BYTES
) -> Batches:
    """Rebatch rows so that each batch holds at most ``max_bytes`` of ``column``, plus one row."""
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy() + _BYTES_PER_ROW)
        start = consumed_bytes = 0
        while start < len(ends):
            stop = min(
                int(np.searchsorted(ends, consumed_bytes + remaining_bytes)) + 1,
                len(ends),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= ends[stop - 1] - consumed_bytes
            start, consumed_bytes = stop, ends[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], max_bytes
    if pending:
        yield pa.concat_batches(pending)


def consecutive_groups(batches: Batches, *keys: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with equal ``keys`` (non-null integers)."""
    pending, current_key = [], None
    for batch in batches:
        values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)] if len(batch) else []):
            key = values[start].tolist()
            if pending and key != current_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, stop - start))
            current_key = key
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets in a flattened array, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each row's elements, returning 0 for empty rows."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], dtype=sums.dtype
    )
    return sums


def unpack_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bytes and row offsets of a string or binary column."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of ``values``, split at the element ``offsets``."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def unpack_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and row offsets of a list column without nulls."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
