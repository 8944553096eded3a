"""Vector searches against brute force, with ties, repeats and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from advertlake.llm import bit_codes, pivots


@pytest.fixture(scope="module")
def vectors():
    made = np.random.default_rng(5).standard_normal((400, 16)).round(2)
    made[7] = made[3]  # ties
    return made


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(900, None), (901, []), (902, [None] * 16), (903, [float("nan")] * 16), (904, [float("inf")] * 16), (None, [1.0] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd + [(3, vectors[3].tolist())]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("other"))


def best(vectors: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    scores = vectors @ vectors[query]
    return sorted(((i, s) for i, s in enumerate(scores.tolist()) if i != query), key=lambda x: (-x[1], x[0]))[:k]


def test_exact_search(table, vectors):
    found = pivots.top_inner_products(table, F.col("id") % 50 == 0, k=5).orderBy("query_id", "rank").collect()
    whole = np.floor(256 * vectors)
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(q, i, s) for q in range(0, 400, 50) for i, s in best(whole, q, 5)]


def test_search_by_codes(table, vectors):
    found = bit_codes.nearest_by_codes(table, F.col("id") % 20 == 0, k=10).collect()
    got = {(r.query_id, r.vec_id): r.score for r in found}
    wanted = {(q, i): s for q in range(0, 400, 20) for i, s in best(vectors, q, 10)}
    assert len(found) == len(got) == 200
    assert len(got.keys() & wanted.keys()) >= 0.9 * len(wanted)
    assert all(abs(s - vectors[q] @ vectors[i]) < 1e-9 for (q, i), s in got.items())


def test_no_vectors(table):
    assert pivots.top_inner_products(table.limit(0), F.col("id") % 50 == 0).count() == 0
    assert bit_codes.nearest_by_codes(table.limit(0), F.col("id") % 50 == 0).count() == 0
