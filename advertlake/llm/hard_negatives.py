"""Hard negatives for contrastive training: near vectors of other labels that score almost like a positive.

All vectors are dealt into tiles, each with an R-tree of its own (see
``rtree``), and every block of anchors searches every tile. A first pass finds
the anchors' positives, a second one the negatives in each positive's window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertlake.session import ship_package

from .rtree import LEAF, RTree
from .tiles import matrix

# Vectors of a tile, and anchors that search it together.
TILE = 32_768
ANCHORS = 8_192
POSITIVE = "anchor_id long, positive_id long, positive_score long"


def labelled_vectors(vectors: DataFrame, scale: int, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` (floor(scale * x) of each component) of the rows that take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    return (
        rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
        .groupBy("id").agg(F.min(F.struct("vector", "label")).alias("row")).select("id", "row.label", "row.vector")
    )


def search_all(
    vectors: DataFrame, anchors: DataFrame, parts: tuple[int, int], search: Callable[[RTree, pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """What ``search(tree, vectors, anchors)`` finds in every tile for every block of anchors.

    ``parts`` is the number of tiles and of blocks.
    ``anchors`` has the columns of ``vectors`` and ``asked``, which is never
    null. The tree is over the tile's vectors, which come in its order. Both
    sides are compared only with vectors of the same length.
    """
    tiles, blocks = parts

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    size = F.size("vector").alias("size")
    held = vectors.select("*", size, dealt(tiles).alias("tile"), every(blocks).alias("block"))
    asking = anchors.select("*", size, every(tiles).alias("tile"), dealt(blocks).alias("block"))

    def in_tile(rows: pa.Table) -> pa.Table:
        asks = pc.is_valid(rows["asked"])
        others, own = rows.filter(pc.invert(asks)), rows.filter(asks)
        if not len(others) or not len(own):
            return found_rows([], schema)
        tree = RTree(matrix(others["vector"]))
        return search(tree, others.select(["id", "label"]).take(pa.array(tree.order)), own)

    return held.unionByName(asking, allowMissingColumns=True).groupBy("size", "tile", "block").applyInArrow(in_tile, schema)


def found_rows(rows: list[tuple], schema: str) -> pa.Table:
    """Rows of longs as an Arrow table."""
    names = [column.split()[0] for column in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)


def _per_anchor(tree: RTree, others: pa.Table, anchors: pa.Table, same_label: bool) -> Iterator[tuple]:
    """Each anchor with its intervals and a function giving a leaf's scores, each leaf scored once."""
    ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
    queries = matrix(anchors["vector"])
    least, greatest = tree.intervals(queries)
    for at, (anchor, label, asked) in enumerate(zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), anchors["asked"].to_pylist())):
        wanted = ((labels == label) == same_label) & (ids != anchor)
        scored: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def scores(leaf: int, query: np.ndarray = queries[at], wanted: np.ndarray = wanted, scored: dict = scored) -> tuple[np.ndarray, np.ndarray]:
            if leaf not in scored:
                own = slice(leaf * LEAF, (leaf + 1) * LEAF)
                scored[leaf] = (tree.vectors[own] @ query)[wanted[own]], ids[own][wanted[own]]
            return scored[leaf]

        yield anchor, asked, partial(tree.best, least[at], greatest[at], scores=scores)


def _first(rows: DataFrame, keys: list[str], score: str, number: str, k: int) -> DataFrame:
    """The first ``k`` of each key with their ``rank``: highest score, then smallest number."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), number)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """For each anchor and positive, the best vectors of other labels that score at least ``percent`` of it and no more than it.

    Scores are exact inner products of floor(scale * x), whose sums must stay
    below 2**53. An anchor's positives are the ``positives`` best other
    vectors of its label. Equal scores go to the smaller id. ``is_anchor`` is a
    condition on the column ``id``.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``. Rows with a null id, label or
    vector, an empty vector or null or non-finite components take no part; of
    rows that repeat an id, the smallest vector counts.
    """
    ship_package(vectors.sparkSession)
    rows = labelled_vectors(vectors, scale, id_column, vector_column, label_column)
    anchors = rows.where(is_anchor)
    total, asking = rows.agg(F.count("*"), F.count_if(is_anchor)).first()
    parts = 1 + total // TILE, 1 + asking // ANCHORS
    negative = f"{POSITIVE}, negative_id long, negative_score long"

    def find_positives(tree: RTree, others: pa.Table, asking: pa.Table) -> pa.Table:
        found = [
            (anchor, number, int(score))
            for anchor, _, best in _per_anchor(tree, others, asking, same_label=True)
            for score, number in best(positives, (-np.inf, np.inf))
        ]
        return found_rows(found, POSITIVE)

    def find_negatives(tree: RTree, others: pa.Table, asking: pa.Table) -> pa.Table:
        found = [
            (anchor, positive["positive_id"], top, number, int(score))
            for anchor, asked, best in _per_anchor(tree, others, asking, same_label=False)
            for positive in asked
            for top in [positive["positive_score"]]
            # Scores are whole numbers, so the window's lower end is the next whole one.
            for score, number in best(negatives, (-(-percent * top // 100), top))
        ]
        return found_rows(found, negative)

    near = search_all(rows, anchors.withColumn("asked", F.lit(True)), parts, find_positives, POSITIVE)
    windows = _first(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("asked")
    )
    found = search_all(rows, anchors.join(windows, "id"), parts, find_negatives, negative)
    best = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
