"""HyperMinHash sketches for sets of 64-bit hashes (Yu and Weber, 2017).

The top bits of a hash select a bucket. Each bucket stores its minimum hash in a floating-point
encoding: the leading-zero count and a 10-bit mantissa. This shrinks a register from 64 bits to 16
at the cost of random collisions, whose expected count is subtracted when estimating similarity.
"""

from __future__ import annotations

import numpy as np

from tablewright.llm.arrays import offsets_to_row_indices, splitmix64

BUCKET_BITS = 8
MANTISSA_BITS = 10
BUCKETS = 1 << BUCKET_BITS
EMPTY = 0

_VALUE_BITS = 52
_OCTAVE_SCALES = 0.5 ** np.arange(1, 25)


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of ``BUCKETS`` registers for each set of hashes delimited by ``offsets``."""
    minima = np.ones((len(offsets) - 1) * BUCKETS)
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    values = (
        (hashes & np.uint64(2**_VALUE_BITS - 1)).astype(np.int64) + 0.5
    ) / 2**_VALUE_BITS
    np.minimum.at(minima, offsets_to_row_indices(offsets) * BUCKETS + buckets, values)
    fractions, exponents = np.frexp(minima)
    leading_zeros = -exponents
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.where(
        minima < 1, (leading_zeros + 1) << MANTISSA_BITS | mantissas, EMPTY
    )
    return registers.astype(np.uint16).reshape(-1, BUCKETS)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of one non-empty set to others from sketches and sizes."""
    both_empty = np.count_nonzero(
        other_registers[:, registers == EMPTY] == EMPTY, axis=1
    )
    matches = np.count_nonzero(other_registers == registers, axis=1) - both_empty
    return (matches - expected_collisions(size, other_sizes)) / (BUCKETS - both_empty)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum is exponentially distributed. This sums, over all leading-zero counts, the
    probability that both minima have that count and the same mantissa.
    """
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    tail_probs = np.exp(-np.outer(rate + other_rates, _OCTAVE_SCALES))
    mean_step_width = (tail_probs - tail_probs**2) @ _OCTAVE_SCALES / 2**MANTISSA_BITS
    return BUCKETS * rate * other_rates / (rate + other_rates) * mean_step_width


def choose_band_width(threshold: float, miss_rate: float) -> int:
    """Return the widest LSH band with a false negative rate <= ``miss_rate`` at ``threshold``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (w for w in widths if (1 - threshold**w) ** (BUCKETS // w) <= miss_rate),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of ``width`` registers in each sketch. The sets must be non-empty."""
    n_bands = BUCKETS // width
    bands = _densify_registers(registers)[:, : n_bands * width].reshape(
        -1, n_bands, width
    )
    keys = splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for column in range(width):
        keys = splitmix64(keys + bands[:, :, column])
    return keys.view(np.int64)


def _densify_registers(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its fixed, random probe sequence.

    This makes the bands of small sets match as often as those of large sets (Shrivastava, 2017).
    """
    probes = (
        splitmix64(np.arange(BUCKETS**2, dtype=np.uint64))
        .reshape(BUCKETS, -1)
        .argsort(axis=0)
    )
    densified = registers.copy()
    rows, buckets = np.nonzero(registers == EMPTY)
    for probe in probes:
        densified[rows, buckets] = fill_values = registers[rows, probe[buckets]]
        rows = rows[fill_values == EMPTY]
        buckets = buckets[fill_values == EMPTY]
    return densified
