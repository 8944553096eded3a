"""Searching a set of query vectors against all vectors, in tiles of bounded size.

Queries and vectors are dealt into blocks; a tile is one block of each and is
searched by one task, which keeps the best few for each query. The number of
tiles grows with both tables, their size does not.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a tile: vectors searched, and queries searched for.
VECTOR_BLOCK = 8_192
QUERY_BLOCK = 8_192


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of each id whose vector has only finite components.

    Rows with a null id or an empty vector are left out; of rows that repeat
    an id, the smallest vector counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def search_tiles(
    vectors: DataFrame, is_query: Column, k: int, score_type: str,
    search: Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> DataFrame:
    """The ``k`` best vectors for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``search(queries, others)`` gets the rows of a tile, all vectors equally
    long, and returns query ids, vector ids and scores that hold each query's
    best ``k`` other than itself. Equal scores go to the smaller id. Vectors
    are compared only with those of the same length.
    """
    spark = vectors.sparkSession
    total, asked = vectors.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    across, down = 1 + total // VECTOR_BLOCK, 1 + asked // QUERY_BLOCK
    size = F.size("vector").alias("size")

    def dealt(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    others = vectors.select("*", size, F.lit(False).alias("asks"), dealt(across).alias("x"), every(down).alias("y"))
    queries = vectors.where(is_query).select("*", size, F.lit(True).alias("asks"), every(across).alias("x"), dealt(down).alias("y"))
    kind = pa.int64() if score_type == "long" else pa.float64()

    def best(tile: pa.Table) -> pa.Table:
        asks = tile["asks"]
        found = search(tile.filter(asks), tile.filter(pc.invert(asks)))
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], kind)], names=["query_id", "vec_id", "score"])

    found = (
        others.unionByName(queries)
        .repartition(max(2 * across * down, spark.sparkContext.defaultParallelism), "size", "x", "y")
        .groupBy("size", "x", "y")
        .applyInArrow(best, f"query_id long, vec_id long, score {score_type}")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
