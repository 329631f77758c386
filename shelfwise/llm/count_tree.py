"""An R-tree over vectors of group counts, searched for sets that may overlap enough."""

from __future__ import annotations

import numpy as np

LEAF = 32
CELLS = 1 << 22


def overlap_needed(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Least intersection of sets of sizes a and b whose Jaccard similarity reaches the threshold."""
    return np.ceil(similarity / (1 + similarity) * (a + b) - 1e-6)


class CountTree:
    """Points sorted into leaves by size, then by their most varied coordinate; each leaf keeps the
    largest count per coordinate and its range of sizes. The summed minima of a query and a leaf's
    largest counts bound the overlap with every set inside. There must be at least one point."""

    def __init__(self, points: np.ndarray, similarity: float):
        self.points, self.similarity = points.astype(np.int32), similarity
        self.size = self.points.sum(axis=1)
        if len(points) <= LEAF:
            self.leaves = [np.arange(len(points))]
            self.top, self.least, self.most = self.points.max(axis=0)[None], self.size.min()[None], self.size.max()[None]
            return
        order = np.argsort(self.size, kind="stable")
        slab = LEAF * max(1, int(np.sqrt(len(order) / LEAF)))
        widest = int(np.argmax(self.points.var(axis=0)))
        order = [part[np.argsort(self.points[part, widest], kind="stable")]
                 for part in np.split(order, range(slab, len(order), slab))]
        self.leaves = [leaf for part in order for leaf in np.split(part, range(LEAF, len(part), LEAF)) if len(leaf)]
        self.top = np.array([self.points[leaf].max(axis=0) for leaf in self.leaves])
        self.least = np.array([self.size[leaf].min() for leaf in self.leaves])
        self.most = np.array([self.size[leaf].max() for leaf in self.leaves])

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query row, point row) of all pairs that the bound cannot rule out."""
        queries = queries.astype(np.int32)
        size, t = queries.sum(axis=1), self.similarity
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for leaf, top, least, most in zip(self.leaves, self.top, self.least, self.most):
            near = np.flatnonzero((size * t <= most + 1e-6) & (size >= least * t - 1e-6))
            if not len(near):
                continue
            need = overlap_needed(size[near], np.maximum(least, size[near] * t), t)
            near = near[np.minimum(queries[near], top).sum(axis=1) >= need]
            for part in np.split(near, range(CELLS // LEAF // 64, len(near), CELLS // LEAF // 64)):
                shared = np.minimum(queries[part][:, None], self.points[leaf]).sum(axis=2)
                a, b = np.nonzero(shared >= overlap_needed(size[part][:, None], self.size[leaf], t))
                found.append((part[a], leaf[b]))
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*found))


def leaf_pairs(points: np.ndarray, group: np.ndarray, comps: np.ndarray, own: np.ndarray,
               similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that the bound lets through in groups so small that each one's tree is a single leaf.

    All such groups are searched at once. `group` numbers them in row order, with -1 for rows of
    no such group; a pair has different components, and a row that is `own` to its group.
    """
    size = points.sum(axis=1)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for step in range(1, min(LEAF, len(group))):
        a = np.flatnonzero((group[step:] == group[:-step]) & (group[step:] >= 0))
        a = a[(comps[a] != comps[a + step]) & (own[a] | own[a + step])]
        a = a[np.minimum(size[a], size[a + step]) >= np.maximum(size[a], size[a + step]) * similarity - 1e-6]
        shared = np.minimum(points[a], points[a + step]).sum(axis=1)
        a = a[shared >= overlap_needed(size[a], size[a + step], similarity)]
        found.append((a, a + step))
    return tuple(np.concatenate(x) for x in zip(*found))
