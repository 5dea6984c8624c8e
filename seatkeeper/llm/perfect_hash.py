"""Minimal perfect hashing with the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009).

The n keys are hashed into n buckets, each with a pilot value. A positive pilot is a seed that hashes all keys in
the bucket to free slots. Single-key buckets are processed last and assigned a remaining slot directly, stored as
its bitwise complement. A lookup therefore costs one read and two hashes.
"""

import numpy as np

from seatkeeper.llm.arrays import GOLDEN_GAMMA, mix64

PILOT = np.dtype("<i4")


def compute_buckets(keys: np.ndarray, n: int) -> np.ndarray:
    """Return each key's bucket, which is its index into the pilot table."""
    return (mix64(keys) % n).view(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. Keys outside the original set map to an arbitrary slot."""
    displaced = (mix64(keys + pilots.astype(np.uint64) * GOLDEN_GAMMA) % n).view(
        np.int64
    )
    return np.where(pilots < 0, ~pilots, displaced)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map the distinct unsigned 64-bit `keys` one-to-one onto `range(len(keys))`."""
    n = len(keys)
    if len(np.unique(keys)) < n:
        raise ValueError("a perfect hash function needs distinct keys")
    buckets = compute_buckets(keys, n)
    bucket_order = np.argsort(buckets)
    keys = keys[bucket_order]
    buckets = buckets[bucket_order]
    sizes = np.bincount(buckets, minlength=n)[buckets]
    pilots = np.zeros(n, PILOT)
    occupied = np.zeros(n, bool)

    for size in range(sizes.max(initial=0), 1, -1):
        pending_keys = keys[sizes == size].reshape(-1, size)
        pending_buckets = buckets[sizes == size][::size]
        while len(pending_buckets):
            pilots[pending_buckets] += 1
            slots = compute_slots(pending_keys, pilots[pending_buckets, None], n)
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            assigned = (
                is_first_occurrence.reshape(slots.shape) & ~occupied[slots]
            ).all(axis=1)
            occupied[slots[assigned]] = True
            pending_keys = pending_keys[~assigned]
            pending_buckets = pending_buckets[~assigned]
    pilots[buckets[sizes == 1]] = ~np.flatnonzero(~occupied)
    return pilots
