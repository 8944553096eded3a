"""An R-tree over vectors, packed by sort-tile-recursive, and best-first search by inner product.

The bounding box of some vectors confines their inner product with a query to
an interval: each coordinate adds between its least and its greatest product.
A queue opens the box with the largest possible score first and never opens
one outside the asked-for scores or below the k-th best found.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable

import numpy as np

# Vectors of a leaf, and children of an inner box.
LEAF = 128
FANOUT = 16


def packed_order(vectors: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Row numbers in the order of the leaves: sorted and cut into slabs by one coordinate after another."""
    whole, parts = np.arange(len(vectors)), []

    def cut(rows: np.ndarray, coordinate: int) -> None:
        pages, left = math.ceil(len(rows) / leaf), vectors.shape[1] - coordinate
        if pages <= 1 or not left:
            parts.append(rows)
            return
        slabs = math.ceil(pages ** (1 / left))
        rows = rows[np.argsort(vectors[rows, coordinate], kind="stable")]
        size = leaf * math.ceil(pages / slabs)
        for at in range(0, len(rows), size):
            cut(rows[at:at + size], coordinate + 1)

    cut(whole, 0)
    return np.concatenate(parts)


class RTree:
    """Boxes over ``vectors``, which are reordered; ``order`` has their former row numbers."""

    def __init__(self, vectors: np.ndarray):
        self.order = packed_order(vectors)
        self.vectors = vectors[self.order]
        starts = np.arange(0, len(vectors), LEAF)
        low, high = np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts)
        lows, highs, sizes = [low], [high], [len(low)]
        while len(low) > 1:
            starts = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            lows.append(low)
            highs.append(high)
            sizes.append(len(low))
        self.low, self.high = np.concatenate(lows), np.concatenate(highs)
        # Boxes are numbered from the leaves up; each level starts after the one below it.
        self.levels = np.cumsum([0, *sizes])

    def intervals(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest possible inner product of each query with each box."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def children(self, box: int) -> range:
        """The boxes inside an inner box."""
        level = int(np.searchsorted(self.levels, box, "right")) - 1
        first = self.levels[level - 1] + (box - self.levels[level]) * FANOUT
        return range(first, min(first + FANOUT, self.levels[level]))

    def best(
        self, least: np.ndarray, greatest: np.ndarray, k: int, window: tuple[float, float],
        scores: Callable[[int], tuple[np.ndarray, np.ndarray]],
    ) -> list[tuple[float, int]]:
        """The ``k`` highest scores inside ``window`` as (score, id), equal scores by smaller id.

        ``least`` and ``greatest`` are one query's intervals; ``scores(leaf)``
        gives the scores and ids of a leaf's vectors that may be returned.
        """
        low, high = window
        found: list[tuple[float, int]] = []
        root = len(greatest) - 1
        queue = [(-greatest[root], root)]
        while queue:
            bound, box = heapq.heappop(queue)
            if -bound < low or (len(found) == k and min(-bound, high) < found[-1][0]):
                break
            if box >= self.levels[1]:
                for child in self.children(box):
                    if greatest[child] >= low and least[child] <= high:
                        heapq.heappush(queue, (-greatest[child], child))
                continue
            own, ids = scores(box)
            floor = found[-1][0] if len(found) == k else low
            inside = np.flatnonzero((own >= floor) & (own <= high))
            if len(inside):
                found += zip(own[inside].tolist(), ids[inside].tolist())
                found = sorted(found, key=lambda f: (-f[0], f[1]))[:k]
        return found
