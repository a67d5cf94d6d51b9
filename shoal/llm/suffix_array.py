"""Suffix arrays by two-stage sorting, and common prefixes of neighbours."""

from __future__ import annotations

import numpy as np


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Start positions of all suffixes, in order of at least their first ``depth`` bytes.

    Only suffixes smaller than their successor (the suffix one byte later) are sorted directly.
    The others follow from one scan over the buckets of first bytes: a suffix larger than its
    successor stands in its bucket in the order of the successors.
    """
    n = len(text)
    if not n:
        return np.zeros(0, dtype=np.int64)
    codes = np.frombuffer(text, dtype=np.uint8)
    run_ends = np.append(np.flatnonzero(codes[1:] != codes[:-1]), n - 1)
    following = np.append(codes[run_ends[:-1] + 1].astype(int), -1)
    smaller = np.repeat(codes[run_ends] < following, np.diff(run_ends, prepend=-1))
    characters = text.decode("latin-1")
    direct = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: characters[i:i + depth]), dtype=np.int64)
    direct_ends = np.searchsorted(codes[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[codes[-1]].append(np.array([n - 1]))
    ordered = []

    def place(block: np.ndarray, bucket: int) -> np.ndarray:
        """Append a block, queue the larger suffixes that start one byte earlier, return those of this bucket."""
        ordered.append(block)
        earlier = block[block > 0] - 1
        earlier = earlier[~smaller[earlier]]
        first = codes[earlier]
        by_first = np.argsort(first, kind="stable")
        earlier, first = earlier[by_first], first[by_first]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        same = earlier[:0]
        for part in np.split(earlier, cuts) if len(earlier) else ():
            if codes[part[0]] == bucket:
                same = part
            else:
                waiting[codes[part[0]]].append(part)
        return same

    for bucket in np.unique(codes).tolist():
        block = np.concatenate(waiting[bucket]) if waiting[bucket] else direct[:0]
        while len(block):
            block = place(block, bucket)
        if direct_ends[bucket] < direct_ends[bucket + 1]:
            place(direct[direct_ends[bucket]:direct_ends[bucket + 1]], bucket)
    return np.concatenate(ordered)


def common_prefixes(text: bytes, starts: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common prefix, up to ``limit``, of the suffixes at each two neighbouring ``starts``."""
    codes = np.frombuffer(text + b"\0" * 8, dtype=np.uint8).astype(np.uint64)
    words = np.zeros(len(text) + 1, dtype=np.uint64)
    for at in range(8):
        words |= codes[at:at + len(words)] << np.uint64(8 * at)
    left, right = starts[:-1], starts[1:]
    length = np.zeros(len(left), dtype=np.int64)
    going = np.arange(len(left))
    for at in range(0, limit, 8):
        a, b = left[going] + at, right[going] + at
        inside = np.maximum(a, b) < len(text)
        going, a, b = going[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        lowest = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        length[going] += np.minimum(equal, len(text) - np.maximum(a, b))
        going = going[equal == 8]
    return np.minimum(length, limit)
