"""Documents linked by the Jaccard similarity of their word n-grams.

The overlaps of all documents are the product of the sparse incidence matrix
of documents and n-grams with its transpose. Only a few of its columns matter:
two similar sets must share one of their rarest n-grams, as many as the
threshold allows to differ. These columns are multiplied block by block (all
rows of an n-gram), and overlaps are counted up. Pairs are discarded where their
sizes, their count of shared columns or the parities of their n-grams rule out
the threshold; the whole overlap of the others is counted. All bounds are exact.

Equal sets are one row of the matrix. In large groups of near copies each
member is first compared with a few others per n-gram; what links then stand
between members needs no further comparison, as only components are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertlake.session import ship_package, work_dir

from .components import connected_components
from .words import WordMap, raw_texts, word_chunks

# Cells in which n-grams are counted, and parts in which the counts are added up. The size is fixed.
CELLS, PARTS = 1 << 20, 16
# Bits that mark the sets to compare; more sets than bits only send some needlessly.
MARKS = 1 << 23
# Longs that hold the parities of a set's n-grams in as many cells as they have bits.
PARITIES = [f"s{i}" for i in range(16)]
# Classes of columns; similar sets nearly always share the least column of one of them.
LEAST = [f"m{i}" for i in range(8)]
# Members of a column's largest component that each row outside it meets before all open pairs are compared.
PARTNERS = 8


class Shingles:
    """Distinct n-grams of words as sorted 64-bit hashes."""

    def __init__(self, width: int):
        self.width = width
        self.hashes = WordMap(xxhash.xxh3_64_intdigest, 100_000)

    def of(self, text: bytes) -> np.ndarray:
        parts = [np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words)) for words in word_chunks(text.lower())]
        words = np.concatenate(parts) if parts else np.empty(0, np.uint64)
        width = min(self.width, len(words))
        if not width:
            return words
        mixed = np.zeros(len(words) - width + 1, np.uint64)
        for i in range(width):
            mixed = (mixed + words[i:len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed + np.uint64(width != self.width) * np.uint64(width))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _digest(own: np.ndarray) -> int:
    """Number of a set, the same for equal sets only."""
    return xxhash.xxh3_64_intdigest(own.tobytes()) & (1 << 63) - 1


def _text_digest(text: bytes) -> int:
    """Number of a text, which tells whether its set is needed without building it."""
    return xxhash.xxh3_64_intdigest(text) & (1 << 63) - 1


def _parities(own: np.ndarray) -> np.ndarray:
    """Whether each cell holds an odd number of n-grams; two sets differ in at least as many n-grams as cells."""
    cells = 64 * len(PARITIES)
    odd = np.bincount(((own >> np.uint64(32)) % np.uint64(cells)).astype(np.int64), minlength=cells) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def _may_reach(percent: int, a: str, b: str) -> Column:
    """Whether the parities and sizes of the sets ``a`` and ``b`` allow the threshold."""
    differ = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in PARITIES), F.lit(0))
    return differ * (100 + percent) <= (F.col(f"{a}.n") + F.col(f"{b}.n")) * (100 - percent)


def similar_components(
    docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Component of every document under links of ``percent`` or more similarity.

    Words are runs of other than ASCII white space, A-Z lower-cased; a text of
    fewer than ``width`` words is one n-gram. Returns the id column (long),
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.
    Documents without words are linked with nothing. Repeated ids are rows of
    the same document, linked with one another if they have words; null ids
    are kept, link texts like others, and name no component but their own,
    null. Links are exact up to collisions of 64-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "near_duplicates")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, cells = Shingles(width), np.zeros(CELLS, np.int32)
        names = ["id", "n", "c", "t", "part", "counts", *PARITIES]
        for batch in batches:
            sets = [shingles.of(text) for text in raw_texts(batch.column(1))]
            texts = [_text_digest(text) for text in raw_texts(batch.column(1))]
            for own in sets:
                np.add.at(cells, (own % CELLS).astype(np.int64), 1)
            none = pa.nulls(len(batch))
            parities = np.array([_parities(s) for s in sets], np.int64).reshape(len(sets), len(PARITIES))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([_digest(s) for s in sets], pa.int64()), pa.array(texts, pa.int64()),
                    none.cast(pa.int32()), none.cast(pa.binary()), *(pa.array(column) for column in parities.T.copy()),
                ],
                names=names,
            )
        none = pa.nulls(PARTS, pa.int64())
        counts = pa.array([c.tobytes() for c in np.split(cells, PARTS)])
        yield pa.RecordBatch.from_arrays([none, none, none, none, pa.array(range(PARTS), pa.int32()), counts, *[none] * len(PARITIES)], names=names)

    parities = "".join(f", {s} long" for s in PARITIES)
    rows.mapInArrow(describe, f"id long, n long, c long, t long, part int, counts binary{parities}").write.parquet(f"{folder}/documents")
    described = spark.read.parquet(f"{folder}/documents")

    def add(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(CELLS // PARTS, np.int64)
        for own in counts["counts"]:
            total += np.frombuffer(own, np.int32)
        return pd.DataFrame({"part": [key[0]], "counts": [np.minimum(total, 2**31 - 1).astype(np.int32).tobytes()]})

    added = described.where("part is not null").select("part", "counts").groupBy("part").applyInPandas(add, "part int, counts binary")
    total = b"".join(r.counts for r in sorted(added.collect()))
    frequency = spark.sparkContext.broadcast(np.frombuffer(total, np.int32) if total else np.zeros(CELLS, np.int32))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, counts, seen = Shingles(width), frequency.value, set()
        for batch in batches:
            found = []
            for text in raw_texts(batch.column(0)):
                own = shingles.of(text)
                digest = _digest(own)
                if not len(own) or digest in seen:
                    continue
                seen.add(digest)
                keep = len(own) + (-percent * len(own)) // 100 + 1
                order = np.lexsort((own, counts[(own % CELLS).astype(np.int64)]))[:keep]
                found.append((own[order], digest, len(own)))
            if found:
                sizes = [len(f[0]) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [_signed(np.concatenate([f[0] for f in found])), pa.array(np.repeat([f[1] for f in found], sizes)), pa.array(np.repeat([f[2] for f in found], sizes))],
                    names=["h", "c", "n"],
                )

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of rows sorted by h and c, those whose h has several c, each once."""
        held, repeats = None, False  # the last row, which its successor may show to be shared
        for batch in batches:
            h, c, n = (column.to_numpy() for column in batch.columns)
            if held is not None:
                h, c, n = (np.concatenate([[x], y]) for x, y in zip(held, (h, c, n)))
            one = np.concatenate([[True], (h[1:] != h[:-1]) | (c[1:] != c[:-1])])
            h, c, n = h[one], c[one], n[one]
            same = h[1:] == h[:-1]
            keep = np.concatenate([[repeats], same]) | np.concatenate([same, [False]])
            held, repeats = (h[-1], c[-1], n[-1]), bool(keep[-1])
            yield pa.RecordBatch.from_arrays([pa.array(x[:-1][keep[:-1]]) for x in (h, c, n)], names=["h", "c", "n"])
        if repeats:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in held], names=["h", "c", "n"])

    columns = "h long, c long, n long"
    (
        rows.select("text").mapInArrow(rarest, columns).repartition("h").sortWithinPartitions("h", "c")
        .mapInArrow(shared, columns).write.parquet(f"{folder}/columns")
    )
    frequency.unpersist()
    incidence = spark.read.parquet(f"{folder}/columns")

    def fits(a: Column, b: Column) -> Column:
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    # Sets that stand in a shared column, each once, with their parities and the least of their columns in each class.
    least = [F.min(F.when(F.pmod("h", F.lit(len(LEAST))) == i, F.col("h"))).alias(name) for i, name in enumerate(LEAST)]
    sketches = described.where("n > 0").select("c", "n", "t", *PARITIES).dropDuplicates(["c"]).join(incidence.groupBy("c").agg(*least), "c")
    sketches.write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    def compare(pairs: DataFrame, name: str, *before: str) -> DataFrame:
        """Links among pairs ``a``, ``b``, ``ta``, ``tb`` that earlier turns have not compared."""
        for turn in before:
            pairs = pairs.join(spark.read.parquet(f"{folder}/{turn}/pairs"), ["a", "b"], "left_anti")
        return similar_pairs(rows.select("text"), pairs, width, percent, f"{folder}/{name}")

    def meet(members: DataFrame, partners: DataFrame) -> DataFrame:
        """Pairs of each row of a column with the column's partners ``p``, where the bounds allow a link."""
        pairs = members.join(partners, "h").select("c", "n", F.explode(F.array_distinct("p")).alias("p"))
        pairs = pairs.where((F.col("c") != F.col("p.c")) & fits(F.col("n"), F.col("p.n")))
        pairs = pairs.select(F.least("p.c", "c").alias("a"), F.greatest("p.c", "c").alias("b")).distinct()
        pairs = pairs.join(sketches.alias("x"), F.col("a") == F.col("x.c")).join(sketches.alias("y"), F.col("b") == F.col("y.c"))
        return pairs.where(_may_reach(percent, "x", "y")).select("a", "b", F.col("x.t").alias("ta"), F.col("y.t").alias("tb"))

    def still_open(parts: DataFrame, name: str) -> DataFrame:
        """Rows of columns that hold several components: their own, ``k``, and the column's largest, ``m``."""
        known = incidence.join(parts, F.col("c") == F.col("node"), "left").select("h", "c", "n", F.coalesce("component", "c").alias("k"))
        known.write.parquet(f"{folder}/{name}")
        known = spark.read.parquet(f"{folder}/{name}")
        largest = known.groupBy("h", "k").count().groupBy("h").agg(F.max(F.struct("count", "k")).alias("m"), F.count("*").alias("parts"))
        return known.join(largest.where("parts > 1").select("h", F.col("m.k").alias("m")), "h")

    # One partner for each row of a column, the same in most columns of a group of near copies.
    one = F.struct("c", "n")
    partners = incidence.groupBy("h").agg(F.array(F.min(one)).alias("p"))
    links = compare(meet(incidence, partners), "first")

    # Rows outside a column's largest component meet several of its members.
    open_rows = still_open(connected_components(links), "after_first")
    several = [F.min_by(one, F.xxhash64("h", "c", F.lit(i))) for i in range(PARTNERS)]
    partners = open_rows.where("k = m").groupBy("h").agg(F.array(*several).alias("p"))
    links = links.union(compare(meet(open_rows.where("k <> m"), partners), "second", "first"))

    # Then whatever pairs these links leave open.
    parts = connected_components(links)
    open_rows = still_open(parts, "after_second").join(sketches.drop("n"), "c")
    left, right = open_rows.where("k <> m").alias("l"), open_rows.alias("r")
    once = (F.col("r.k") == F.col("r.m")) | (F.col("l.c") < F.col("r.c"))
    # Of the columns that two sets share, the first class whose least column they share stands for all.
    here = F.coalesce(*[F.when(F.col(f"l.{name}") == F.col(f"r.{name}"), F.col(f"l.{name}")) for name in LEAST], "l.h") == F.col("l.h")
    rest = left.join(
        right,
        (F.col("l.h") == F.col("r.h")) & (F.col("l.k") != F.col("r.k")) & once & here & fits(F.col("l.n"), F.col("r.n")) & _may_reach(percent, "l", "r"),
    )
    rest = rest.select(F.col("l.c").alias("a"), F.col("r.c").alias("b"), F.col("l.t").alias("ta"), F.col("r.t").alias("tb"))
    swap = F.col("a") > F.col("b")
    rest = rest.select(*[F.when(swap, y).otherwise(F.col(x)).alias(x) for x, y in (("a", F.col("b")), ("b", F.col("a")), ("ta", F.col("tb")), ("tb", F.col("ta")))])
    more = compare(rest.distinct(), "rest", "first", "second")
    if not more.isEmpty():
        parts = connected_components(links.union(more))

    documents = described.where("part is null")
    classes = documents.where("n > 0").groupBy("c").agg(F.min("id").alias("least"))
    groups = classes.join(parts, F.col("c") == F.col("node"), "left").select("c", "least", F.coalesce("component", "c").alias("k"))
    smallest = groups.groupBy("k").agg(F.min("least").alias("component_id"))
    named = groups.join(smallest, "k").select("c", "component_id")
    return documents.join(named, "c", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )


def similar_pairs(texts: DataFrame, pairs: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """Of pairs ``a``, ``b`` of sets, those whose whole overlap reaches the threshold.

    ``ta`` and ``tb`` number texts that have these sets; only such texts are cut into n-grams.
    """
    spark = texts.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(MARKS, bool)
        for batch in batches:
            for column in batch.columns[2:]:
                marks[column.to_numpy() % MARKS] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(marks).tobytes()])], names=["marks"])

    asked = np.zeros(MARKS // 8, np.uint8)
    for row in pairs.coalesce(8).mapInArrow(mark, "marks binary").toLocalIterator():
        asked |= np.frombuffer(row.marks, np.uint8)
    if not asked.any():
        return pairs.select("a", "b")
    shared = spark.sparkContext.broadcast(asked)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, marks, seen = Shingles(width), np.unpackbits(shared.value).astype(bool), set()
        for batch in batches:
            found = {}
            for text in raw_texts(batch.column(0)):
                digest = _text_digest(text)
                if marks[digest % MARKS] and digest not in seen:
                    seen.add(digest)
                    own = shingles.of(text)
                    found[_digest(own)] = own.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(found.values(), pa.binary())], names=["c", "members"])

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for i in range(len(batch)):
                a, b = (np.frombuffer(batch.column(j)[i].as_buffer(), np.uint64) for j in (2, 3))
                both = np.concatenate([a, b])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    # Tasks may each send a set that they all hold; one copy is enough.
    sets = texts.mapInArrow(members, "c long, members binary").dropDuplicates(["c"])
    joined = pairs.select("a", "b").join(sets.withColumnsRenamed({"c": "b", "members": "of_b"}), "b").join(sets.withColumnsRenamed({"c": "a", "members": "of_a"}), "a")
    joined.select("a", "b", "of_a", "of_b").mapInArrow(overlap, "a long, b long").write.parquet(f"{folder}/links")
    shared.unpersist()
    return spark.read.parquet(f"{folder}/links")
