"""Weighted shingles, their probability Jaccard similarity, and its ProbMinHash estimate (Ertl, 2020)."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from seatkeeper.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    hash_to_exponential,
    mix64,
    concat_ranges,
    bounds_to_row_indices,
    run_bounds,
)
from seatkeeper.llm.words import hash_words

# When few shingles remain active, each samples several arrivals per step, up to this many in total.
_ARRIVALS_PER_STEP = 1 << 14


class Shingles(NamedTuple):
    """The distinct shingle hashes of a batch of texts, sorted within each text, each with a weight of at least 1."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def of(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.bounds[row], self.bounds[row + 1])
        return self.hashes[row_slice], self.weights[row_slice]

    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.weights, self.bounds[:-1])


def weighted_shingles(texts: pa.Array, size: int) -> Shingles:
    """Build shingles of `size` consecutive lowercased words. A shorter or empty text yields a single shingle.

    Each shingle has weight 1 + ln(count), so repeated phrases count for more without dominating.
    """
    words = hash_words(texts, punctuation=True)
    n_words = np.diff(words.bounds)
    starts = words.bounds[:-1] + size * np.arange(len(texts))
    padded = np.zeros(len(words.hashes) + size * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, n_words)] = words.hashes
    rolling_hashes = np.zeros(len(padded) - size, np.uint64)
    for shift in range(size):
        rolling_hashes = rolling_hashes * GOLDEN_GAMMA + padded[shift : shift - size]

    n_shingles = np.maximum(n_words - size + 1, 1)
    hashes = mix64(rolling_hashes.take(concat_ranges(starts, n_shingles)))
    bounds = lengths_to_bounds(n_shingles)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    run_offsets = run_bounds(hashes, bounds_to_row_indices(bounds))
    return Shingles(
        hashes[run_offsets[:-1]],
        1 + np.log(np.diff(run_offsets)),
        np.searchsorted(run_offsets, bounds),
    )


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute each text's ProbMinHash signature: the shingle with the earliest arrival time in each register.

    Each shingle generates a Poisson process with its weight as the rate, seeded only by its hash, and each arrival
    is assigned to a random register. Sampling stops once the shingle's arrival time reaches the maximum over its
    text's registers. Two texts match in a register with probability `similarity`.
    """
    n_texts = len(shingles.bounds) - 1
    min_times = np.full(n_texts * n_registers, np.inf)
    signatures = np.zeros(n_texts * n_registers, np.uint64)
    rows, seeds, inv_weights = (
        bounds_to_row_indices(shingles.bounds),
        shingles.hashes,
        1 / shingles.weights,
    )
    last_times, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        n_arrivals = min(max(_ARRIVALS_PER_STEP // len(seeds), 1), n_registers)
        random_bits = mix64(
            seeds
            + GOLDEN_GAMMA
            * np.arange(n_drawn + 1, n_drawn + n_arrivals + 1, dtype=np.uint64)[:, None]
        )
        times = hash_to_exponential(random_bits) * inv_weights
        times[0] += last_times
        times = (times.cumsum(axis=0) if n_arrivals > 1 else times).ravel()
        registers = (
            rows * n_registers
            + ((random_bits & 0xFFFFFF) * n_registers >> 24).view(np.int64)
        ).ravel()
        np.minimum.at(min_times, registers, times)
        min_indices = np.flatnonzero(min_times.take(registers) == times)
        signatures[registers[min_indices]] = seeds[min_indices % len(seeds)]

        last_times, n_drawn = times[-len(seeds) :], n_drawn + n_arrivals
        active = np.flatnonzero(
            last_times < min_times.reshape(n_texts, -1).max(axis=1).take(rows)
        )
        rows, seeds, inv_weights, last_times = (
            column.take(active) for column in (rows, seeds, inv_weights, last_times)
        )
    return signatures.reshape(n_texts, n_registers)


def similarity(
    a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact probability Jaccard similarity (Moulton and Jiang, 2018); equal weights give plain Jaccard.

    This is the sum, over shared shingles i, of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]). When sorted by
    x / y, the maximum switches arguments only once, so cumulative sums compute it in one pass.
    """
    positions = np.searchsorted(b[0], a[0])
    is_shared = b[0].take(positions, mode="clip") == a[0]
    x, y = a[1][is_shared], b[1][positions[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        (
            1
            / ((a[1].sum() - x.cumsum()) / x + (b[1].sum() - y.sum() + y.cumsum()) / y)
        ).sum()
    )
