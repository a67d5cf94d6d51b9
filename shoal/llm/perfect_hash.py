"""A minimal perfect hash over integer keys: every key gets its own slot, and no slot is empty."""

from __future__ import annotations

import numpy as np

_KEYS_PER_BUCKET = 4


def _mix(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash(keys: np.ndarray) -> np.ndarray:
    return _mix(np.asarray(keys, dtype=np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32-bit check values, independent of the slots, that tell foreign keys from stored ones."""
    return (_mix(_hash(keys) + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)


def build(keys: np.ndarray) -> np.ndarray:
    """Displacements, one per bucket, that give the distinct ``keys`` distinct slots.

    Buckets of several keys take the first displacement that moves all of them to free slots;
    buckets of one key are then pointed at the slots left over.
    """
    n = len(keys)
    hashes = _hash(keys)
    n_buckets = n // _KEYS_PER_BUCKET + 1
    bucket = (hashes % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=n_buckets))
    sizes = np.diff(ends, prepend=0)
    displacements = np.zeros(n_buckets, dtype=np.int64)
    taken = np.zeros(n, dtype=bool)
    for b in np.argsort(-sizes, kind="stable"):
        size = sizes[b]
        if size < 2:
            break
        own = hashes[order[ends[b] - size:ends[b]]]
        first = 0
        while True:
            tried = np.arange(first, first + 64, dtype=np.uint64)
            slots = np.sort((_mix(own[None, :] + tried[:, None]) % np.uint64(n)).astype(np.int64), axis=1)
            good = np.flatnonzero(~taken[slots].any(axis=1) & (np.diff(slots, axis=1) > 0).all(axis=1))
            if len(good):
                taken[slots[good[0]]] = True
                displacements[b] = first + good[0]
                break
            first += 64
    alone = np.flatnonzero(sizes == 1)
    displacements[alone] = -1 - np.flatnonzero(~taken)[:len(alone)]
    return displacements


def slots(keys: np.ndarray, displacements: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key, in constant time. Foreign keys get some slot too."""
    hashes = _hash(keys)
    moved = displacements[(hashes % np.uint64(len(displacements))).astype(np.int64)]
    hashed = (_mix(hashes + np.maximum(moved, 0).astype(np.uint64)) % np.uint64(max(n, 1))).astype(np.int64)
    return np.where(moved < 0, -1 - moved, hashed)
