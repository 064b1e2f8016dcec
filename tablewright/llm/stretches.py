"""Group the sliding windows of a text into segments so that identical windows get the same key.

A window's *minimizer* is its lowest-hashing substring of a fixed, shorter length (``core_length``),
with ties going to the leftmost. Identical windows have the same minimizer at the same offset. A
*segment* is a run of consecutive windows whose minimizer is at the same position in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_CHUNK = 1 << 16


def find_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, core_length: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield columnar chunks of segments for the texts in ``data``, delimited by ``offsets``.

    ``windows`` is the number of windows in a segment. The first begins at offset ``start`` in the
    text with index ``text``, ``lead`` bytes before the minimizer, whose hash is ``core``. In
    periodic text, consecutive identical segments are collapsed into a row with a ``copies`` count.
    """
    sizes = np.diff(offsets)
    n_windows = np.maximum(sizes - length + 1, 0)
    run_lengths = np.column_stack([n_windows, sizes - n_windows]).ravel()
    is_window_start = np.repeat(np.tile([True, False], len(sizes)), run_lengths)
    n_powers = _WINDOWS_PER_CHUNK + length
    powers = np.cumprod(np.full(n_powers, _HASH_BASE, np.uint64))
    inverse_powers = (
        np.cumprod(np.full(n_powers, pow(_HASH_BASE, -1, 2**64), np.uint64)) * powers[0]
    )

    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
        chunk = data[chunk_start : chunk_start + n_powers - 1]
        prefix_sums = np.cumulative_sum(
            chunk * powers[: len(chunk)], include_initial=True
        )
        hashes = prefix_sums[core_length:] - prefix_sums[:-core_length]
        hashes *= inverse_powers[: len(hashes)]
        minimizer_pos = _leftmost_minima(hashes, length - core_length + 1)
        minimizer_pos[
            ~is_window_start[chunk_start : chunk_start + len(minimizer_pos)]
        ] = -1

        bounds = np.concatenate(
            [
                [0],
                np.flatnonzero(minimizer_pos[1:] != minimizer_pos[:-1]) + 1,
                [len(minimizer_pos)],
            ]
        )
        is_valid = minimizer_pos[bounds[:-1]] >= 0
        starts = bounds[:-1][is_valid]
        count = np.diff(bounds)[is_valid]
        lead = minimizer_pos[starts] - starts
        minimizers = hashes[minimizer_pos[starts]].view(np.int64)
        run_starts = _find_periodic_run_starts(
            chunk, starts, count, lead, minimizers, length
        )
        text_indices = (
            np.searchsorted(offsets, chunk_start + starts[run_starts], side="right") - 1
        )
        yield {
            "text": text_indices,
            "core": minimizers[run_starts],
            "start": chunk_start + starts[run_starts] - offsets[text_indices],
            "windows": count[run_starts],
            "lead": lead[run_starts],
            "copies": np.diff(run_starts, append=len(starts)),
        }


def _leftmost_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of each sliding window's leftmost minimum, comparing the high 32 bits."""
    packed = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    minima, covered = packed.view(np.int64), 1
    while step := min(covered, window_size - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & 0xFFFFFFFF


def _find_periodic_run_starts(
    chunk: np.ndarray,
    starts: np.ndarray,
    count: np.ndarray,
    lead: np.ndarray,
    minimizers: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return the indices of segments that are not an immediate repeat of the previous segment."""
    same_metadata = (
        (minimizers[1:] == minimizers[:-1])
        & (lead[1:] == lead[:-1])
        & (count[1:] == count[:-1])
    )
    candidates = (
        np.flatnonzero(same_metadata & (starts[1:] == starts[:-1] + count[:-1])) + 1
    )
    text = chunk.tobytes()
    is_repeat = np.zeros(len(starts), bool)
    is_repeat[candidates] = [
        text.startswith(text[start : start + period + length - 1], start - period)
        for start, period in zip(
            starts[candidates].tolist(), count[candidates].tolist()
        )
    ]
    return np.flatnonzero(~is_repeat)
