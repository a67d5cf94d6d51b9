"""A hierarchical navigable small-world graph over unit vectors, in NumPy."""

from __future__ import annotations

import numpy as np


def _pick_diverse(near: np.ndarray, cross: np.ndarray, m: int) -> np.ndarray:
    """Columns of up to ``m`` neighbours per row, closest first.

    Candidates closer to a neighbour already picked than to the row's own vector only fill what is
    left over, so links lead in many directions. ``near`` is minus infinity where there is none.
    """
    rows, score = np.arange(len(near)), near.copy()
    picks = np.full((len(near), m), -1, dtype=np.int64)
    for k in range(min(m, near.shape[1])):
        best = score.argmax(axis=1)
        found = score[rows, best] > -np.inf
        if not found.any():
            break
        picks[found, k] = best[found]
        score[(cross[rows, best] > near) & (score > -5)] -= 10
        score[rows, best] = -np.inf
    return picks


class NavigableGraph:
    """Index of the rows of ``vectors`` (unit length) for searches by cosine.

    Rows are placed on random levels; each level links every row to its near neighbours there.
    """

    def __init__(self, vectors: np.ndarray, m: int = 12, build_beam: int = 48, seed: int = 7):
        n = len(vectors)
        levels = np.minimum(np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(m)), 8).astype(int)
        self.rows = np.argsort(-levels, kind="stable")  # highest levels first, so row 0 is the entry point
        levels = levels[self.rows]
        self.vectors = np.ascontiguousarray(vectors[self.rows], dtype=np.float32)
        self.links = [np.full((int((levels >= level).sum()), 2 * m if level == 0 else m), -1, dtype=np.int32)
                      for level in range(levels[0] + 1 if n else 0)]
        self._seen = np.zeros(n, dtype=np.int64)
        self._stamp = 0
        for node in range(1, n):
            self._insert(node, levels[node], m, build_beam)

    def _walk(self, query: np.ndarray, start: np.ndarray, beam: int, level: int, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` nodes met, and every node met whose cosine is at least ``radius``."""
        self._stamp += 1
        links, seen, stamp = self.links[level], self._seen, self._stamp
        seen[start] = stamp
        ids, near = start, self.vectors[start] @ query
        frontier = start
        while len(frontier):
            around = links[frontier].ravel()
            around = around[around >= 0]
            around = np.unique(around[seen[around] != stamp])
            if not len(around):
                break
            seen[around] = stamp
            closeness = self.vectors[around] @ query
            ids, near = np.concatenate([ids, around]), np.concatenate([near, closeness])
            if len(ids) > beam:
                worst = min(np.partition(near, -beam)[-beam], radius)
                kept = near >= worst
                ids, near = ids[kept], near[kept]
                frontier = around[closeness >= worst]
            else:
                frontier = around
        return ids, near

    def _descend(self, query: np.ndarray, to_level: int) -> np.ndarray:
        at = np.zeros(1, dtype=np.int64)
        for level in range(len(self.links) - 1, to_level, -1):
            ids, near = self._walk(query, at, 4, level, 2.0)
            at = ids[[near.argmax()]]
        return at

    def _insert(self, node: int, top: int, m: int, beam: int) -> None:
        query = self.vectors[node]
        at = self._descend(query, top)
        for level in range(top, -1, -1):
            links = self.links[level]
            ids, near = self._walk(query, at, beam, level, 2.0)
            ids, near = ids[near.argsort()[::-1][:beam]], np.sort(near)[::-1][:beam]
            around = self.vectors[ids]
            chosen = _pick_diverse(near[None], (around @ around.T)[None], m)[0]
            chosen = ids[chosen[chosen >= 0]]
            links[node, :len(chosen)] = chosen
            full = links[chosen, -1] >= 0
            room = chosen[~full]
            links[room, (links[room] >= 0).sum(axis=1)] = node
            if full.any():
                crowded = chosen[full]
                options = np.column_stack([links[crowded], np.full(len(crowded), node, dtype=np.int32)])
                there = self.vectors[options]
                back = np.einsum("bcd,bd->bc", there, self.vectors[crowded])
                kept = _pick_diverse(back, there @ there.transpose(0, 2, 1), links.shape[1])
                links[crowded] = np.take_along_axis(options, kept, axis=1)
            at = ids[:4]

    def within(self, query: np.ndarray, radius: float, beam: int) -> np.ndarray:
        """Rows of the indexed vectors with a cosine of at least ``radius`` to ``query``, as far as found."""
        if not len(self.vectors):
            return np.zeros(0, dtype=np.int64)
        query = query.astype(np.float32)
        ids, near = self._walk(query, self._descend(query, 0), beam, 0, radius)
        return self.rows[ids[near >= radius]]
