"""Exact top-k inner products, with distances to pivots sparing most comparisons.

Each vector's distances to some pivots are computed once. For a query q and a
vector x, no pivot p lets |q - x| be less than |d(q, p) - d(x, p)|, and the
inner product is (|q|^2 + |x|^2 - |q - x|^2) / 2, so the largest of these
differences bounds it from above. Vectors are evaluated in order of that bound
until no bound left reaches the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertlake.session import ship_package

from .tiles import matrix, search_tiles, usable_vectors

# Vectors evaluated first; each further step takes twice as many.
FIRST_STEP = 256


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distance of every vector to every pivot."""
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(1)) for p in pivots], 1)


def exact_search(queries: tuple, others: tuple, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best k for each query; each side is (ids, integer vectors, pivot distances)."""
    ids, vectors, table = others
    squares = (vectors**2).sum(1)
    found = []
    for key, query, row in zip(*queries):
        gap = np.abs(table[:, 0] - row[0])
        for p in range(1, len(row)):
            np.maximum(gap, np.abs(table[:, p] - row[p]), out=gap)
        square = (query**2).sum()
        # Rounding of the distances moves a bound by far less than this allowance.
        bound = (square + squares - gap**2) / 2 + 1e-9 * (square + squares) + 1e-6
        bound[ids == key] = -np.inf
        left, step = np.flatnonzero(bound > -np.inf), FIRST_STEP
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        while len(left):
            if step < len(left):
                split = np.argpartition(-bound[left], step)
                now, left = left[split[:step]], left[split[step:]]
            else:
                now, left = left, left[:0]
            best_ids, best = np.append(best_ids, ids[now]), np.append(best, vectors[now] @ query)
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best, step = best_ids[order], best[order], 2 * step
            if len(best) == k:
                left = left[bound[left] >= best[-1]]
        found.append((np.full(len(best), key), best_ids, best))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    keys, ids, scores = map(np.concatenate, zip(*found))
    return keys, ids, scores.astype(np.int64)


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, pivots: int = 24,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """Exactly the ``k`` highest integer inner products for each query.

    Components become floor(scale * x). ``is_query`` is a condition on the
    column ``id``; a query's own row is no candidate. The pivots are the
    ``pivots`` vectors with the smallest id hashes, a bounded sample that only
    steers the search. Vectors that are null, empty or hold null or non-finite
    components take no part; see ``tiles`` for repeated ids, ties and output.
    Sums must stay below 2**53, where doubles hold integers exactly.
    """
    ship_package(vectors.sparkSession)
    whole = usable_vectors(vectors, id_column, vector_column).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    chosen = [r.vector for r in whole.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(1).to_pylist()
            rows = []
            for size in {len(v) for v in own}:
                at = [i for i, v in enumerate(own) if len(v) == size]
                points = np.array([p for p in chosen if len(p) == size] or [[0.0] * size])
                rows += zip(at, distances(np.array([own[i] for i in at]), points).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([r for _, r in sorted(rows)], pa.list_(pa.float64()))],
                names=["id", "vector", "pivot_distances"],
            )

    def side(rows: pa.Table) -> tuple:
        return rows["id"].to_numpy(), matrix(rows["vector"]), matrix(rows["pivot_distances"])

    def search(queries: pa.Table, others: pa.Table) -> tuple:
        if not len(queries) or not len(others):
            return [], [], []
        return exact_search(side(queries), side(others), k)

    table = whole.mapInArrow(measure, "id long, vector array<double>, pivot_distances array<double>")
    return search_tiles(table, is_query, k, "long", search)
