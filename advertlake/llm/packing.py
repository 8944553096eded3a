"""Packing documents into training sequences of a fixed number of tokens.

Pieces are first put where they fit best, longest first. A local search then
tries to empty the least filled sequences: it moves pieces into another
sequence's free space, or exchanges one or two of them for shorter ones there.
Every step raises the sum of squared fills, so the search ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.session import ship_package, work_dir

from .encoding import WordEncoder, shared_encoder, tokenizer_text
from .words import raw_texts

# Pieces packed together by one task; each such group wastes less than a sequence or so.
GROUP_PIECES = 20_000


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each piece, placing the longest first where the least space is left."""
    place = np.empty(len(lengths), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, bins = 0, 0  # bit s of spaces: some bin has s left
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fits = spaces >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            own = by_space[space].pop()
            if not by_space[space]:
                spaces &= ~(1 << space)
        else:
            own, space, bins = bins, capacity, bins + 1
        place[item] = own
        by_space[space - length].append(own)
        spaces |= 1 << (space - length)
    return place


def _choices(pieces: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """No piece, one or two of a bin, once for each total length: that length, and the pieces (-1: none)."""
    pieces = pieces[np.argsort(lengths[pieces], kind="stable")]
    thrice = lengths[pieces[2:]] == lengths[pieces[:-2]]  # two pieces of a length are enough to choose from
    pieces = np.concatenate([[-1], pieces[:2], pieces[2:][~thrice]])
    sizes = np.where(pieces < 0, 0, lengths[pieces])
    a, b = np.triu_indices(len(pieces), 1)
    a, b = np.append(0, a), np.append(0, b)
    total, first = np.unique(sizes[a] + sizes[b], return_index=True)
    return total, pieces[a[first]], pieces[b[first]]


def improve(lengths: np.ndarray, place: np.ndarray, capacity: int) -> np.ndarray:
    """Empty bins by moves and exchanges while more are used than the total needs.

    Each step gives up to two pieces of one bin for up to two shorter ones, or
    none, of another bin with free space, choosing what fills that bin most.
    """
    place = place.copy()
    fills = np.bincount(place, weights=lengths).astype(np.int64)
    least = -(-int(lengths.sum()) // capacity)
    if np.count_nonzero(fills) <= least:
        return place
    own = np.split(np.argsort(place, kind="stable"), np.cumsum(np.bincount(place))[:-1])
    loose = [b for b in np.argsort(fills, kind="stable").tolist() if 0 < fills[b] < capacity]
    choices = {b: _choices(own[b], lengths) for b in loose}
    moved = True
    while moved:
        moved = False
        for source in sorted(choices, key=lambda b: fills[b]):
            while source in choices and len(choices) > 1:
                given, *given_pieces = choices[source]
                others = [b for b in choices if b != source]
                taken, *taken_pieces = (np.concatenate(c) for c in zip(*(choices[b] for b in others)))
                target = np.repeat(others, [len(choices[b][0]) for b in others])
                best = np.searchsorted(given, taken + capacity - fills[target], "right") - 1
                gains = given[best] - taken
                gains[fills[target] + gains <= fills[source]] = 0  # squares would not rise
                at = int(np.argmax(gains))
                if gains[at] <= 0:
                    break
                moved, other = True, int(target[at])
                place[[p for c in given_pieces if (p := int(c[best[at]])) >= 0]] = other
                place[[p for c in taken_pieces if (p := int(c[at])) >= 0]] = source
                both = np.concatenate([own[source], own[other]])
                for b, gain in ((source, -gains[at]), (other, gains[at])):
                    fills[b] += gain
                    own[b] = both[place[both] == b]
                    choices.pop(b)
                    if 0 < fills[b] < capacity:
                        choices[b] = _choices(own[b], lengths)
            if np.count_nonzero(fills) <= least:
                return place
    return place


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset within it for each length; lengths lie between 1 and ``capacity``."""
    place = improve(lengths, best_fit(lengths, capacity), capacity)
    order = np.argsort(place, kind="stable")
    ends = np.cumsum(lengths[order])
    first = np.concatenate([[True], place[order][1:] != place[order][:-1]]) if len(order) else np.zeros(0, bool)
    starts = ends - lengths[order]
    offsets = np.empty(len(lengths), np.int64)
    offsets[order] = starts - np.maximum.accumulate(np.where(first, starts, 0))
    return place, offsets


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int | None = 1,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Place every document, cut only where longer than a sequence, into sequences.

    Returns one row per piece: the id column, ``piece``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (where the piece lies in its sequence). Null texts count as
    empty and hold the end id alone; without an end id they have no piece.
    Repeated rows and null ids are packed like others.
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(tokenizer_text(tokenizer_path))
    names = [id_column, "piece", "start", "length", "ids_crc32"]
    kind = docs.schema[id_column].dataType.simpleString()
    columns = f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(WordEncoder, content.value)
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(raw_texts(batch.column(1))):
                ids = encoder.encode(text).astype("<u4")
                if end_id is not None:
                    ids = np.append(ids, np.array([end_id], "<u4"))
                for start in range(0, len(ids), capacity):
                    own = ids[start:start + capacity]
                    rows.append(row)
                    found.append((start // capacity, start, len(own), zlib.crc32(own)))
            piece, start, length, crc = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                names=names,
            )

    def pack(key: tuple[int], pieces: pd.DataFrame) -> pd.DataFrame:
        place, pieces["offset"] = pack_lengths(pieces["length"].to_numpy(), capacity)
        pieces["sequence_id"] = (int(key[0]) << 32) + place
        return pieces[[*names, "sequence_id", "offset"]]

    folder = f"{work_dir(spark, 'packing')}/pieces"
    docs.select(id_column, text_column).mapInArrow(cut, columns).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    groups = 1 + pieces.count() // GROUP_PIECES
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    return (
        pieces.withColumn("_group", group)
        .groupBy("_group")
        .applyInPandas(pack, f"{columns}, sequence_id long, offset long")
    )
