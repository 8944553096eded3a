"""Approximate nearest neighbours by one-bit codes of randomly rotated vectors.

A vector is normalised and rotated, and only the signs of its components are
kept, packed into bits, with two numbers: its norm and the inner product of
the rotated vector with its code. These give an unbiased estimate of any inner
product and a bound on its error. Vectors whose upper bound reaches the k-th
largest lower bound are ranked again by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertlake.session import ship_package

from .tiles import matrix, search_tiles, usable_vectors

# Queries whose estimates are held at once.
QUERIES_AT_ONCE = 256


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """The same random rotation for all vectors of a length."""
    turned, signs = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return turned * np.sign(np.diag(signs))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, norm, and inner product of the unit vector with its code."""
    norms = np.sqrt((vectors**2).sum(1))
    turned = (vectors / norms[:, None]) @ rotation(vectors.shape[1]).T
    return np.packbits(turned > 0, axis=1), norms, np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])


def estimated_search(queries: tuple, others: tuple, k: int, spread: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best k for each query; queries are (ids, vectors), others add codes, norms and overlaps."""
    ids, vectors, codes, norms, overlaps = others
    size = vectors.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    scale = (norms / overlaps / np.sqrt(size)).astype(np.float32)
    errors = spread * norms * np.sqrt(np.maximum(0, 1 - overlaps**2) / max(1, size - 1)) / overlaps
    order = np.argsort(ids)
    ids, vectors, signs, scale, errors = ids[order], vectors[order], signs[order], scale[order], errors[order]
    found = []
    for at in range(0, len(queries[0]), QUERIES_AT_ONCE):
        keys, own = (side[at:at + QUERIES_AT_ONCE] for side in queries)
        estimates = ((own @ rotation(size).T).astype(np.float32) @ signs.T) * scale
        for key, query, estimate, norm in zip(keys, own, estimates, np.sqrt((own**2).sum(1))):
            low = estimate - norm * errors
            itself = np.searchsorted(ids, key)
            if itself < len(ids) and ids[itself] == key:
                low[itself] = -np.inf
            least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
            near = np.flatnonzero(estimate + norm * errors >= least)
            near = near[ids[near] != key]
            scores = vectors[near] @ query
            best = np.lexsort((ids[near], -scores))[:k]
            found.append((np.full(len(best), key), ids[near][best], scores[best]))
    return tuple(map(np.concatenate, zip(*found)))


def nearest_by_codes(
    vectors: DataFrame, is_query: Column, k: int = 20, spread: float = 1.9,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query.

    ``spread`` is the width of the error bounds in standard deviations: more
    finds more of the true neighbours and ranks more vectors exactly. Scores
    are exact inner products of the original vectors. ``is_query`` is a
    condition on the column ``id``. Vectors that are null, empty, zero or hold
    null or non-finite components take no part; see ``tiles`` for repeated
    ids, ties and output.
    """
    ship_package(vectors.sparkSession)
    usable = usable_vectors(vectors, id_column, vector_column).where(F.exists("vector", lambda x: x != 0))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list = [None] * len(batch)
            own = batch.column(1).to_pylist()
            for size in {len(v) for v in own}:
                at = [i for i, v in enumerate(own) if len(v) == size]
                for i, code, norm, overlap in zip(at, *encode(np.array([own[i] for i in at]))):
                    rows[i] = code.tobytes(), norm, overlap
            codes, norms, overlaps = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(codes, pa.binary()), pa.array(norms, pa.float64()), pa.array(overlaps, pa.float64())],
                names=["id", "vector", "code", "norm", "overlap"],
            )

    def search(queries: pa.Table, others: pa.Table) -> tuple:
        if not len(queries) or not len(others):
            return [], [], []
        codes = np.frombuffer(b"".join(others["code"].to_pylist()), np.uint8).reshape(len(others), -1)
        own = others["id"].to_numpy(), matrix(others["vector"]), codes, others["norm"].to_numpy(), others["overlap"].to_numpy()
        return estimated_search((queries["id"].to_numpy(), matrix(queries["vector"])), own, k, spread)

    table = usable.mapInArrow(index, "id long, vector array<double>, code binary, norm double, overlap double")
    return search_tiles(table, is_query, k, "double", search)
