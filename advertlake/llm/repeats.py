"""Periodic runs of words in texts: stretches that repeat themselves, and texts without the repeats.

A run of period q holds two positions q apart of which the first is a multiple
of q. All such pairs whose words are equal are candidates; how far the two
positions agree to the right and to the left gives the run, and a run-length
grammar of the words (see ``recompression``) answers both exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.session import ship_package

from .recompression import Grammar
from .words import raw_texts

# Words of short texts that share a grammar; a longer text has its own.
WORDS_AT_ONCE = 100_000
# Pairs of positions looked at together.
PAIRS_AT_ONCE = 2_000_000
RUN = "struct<start:long,length:long,period:long>"


def candidate_pairs(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For sequences of these sizes: sequence, multiple of each period from 1 to half the size, and period.

    The position one period later lies inside the sequence too.
    """
    periods = sizes // 2
    owner = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(owner)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    counts = (sizes[owner] - 1) // period
    ends = np.cumsum(counts)
    at = 0
    while at < len(owner):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        own = counts[at:to]
        within = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        q = np.repeat(period[at:to], own)
        yield np.repeat(owner[at:to], own), within * q, q
        at = to


def find_runs(texts: list[np.ndarray], least: int) -> pd.DataFrame:
    """``text``, ``start``, ``length`` and smallest ``period`` of every run, by text, start and period.

    Texts are numbers of words from 0 on. A run has at least ``least`` words
    and two periods, and no neighbouring word extends it.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    words = 1 + max((int(t.max()) for t in texts if len(t)), default=-1)
    # A mark of its own before each text and after the last one ends every extension.
    offsets = np.cumsum(sizes + 1) - sizes
    line = np.empty(int(sizes.sum()) + len(texts) + 1, np.int64)
    line[np.append(offsets - 1, len(line) - 1)] = words + np.arange(len(texts) + 1)
    for offset, text in zip(offsets, texts):
        line[offset:offset + len(text)] = text
    onward, backward = Grammar(line), Grammar(line[::-1])
    found = [pd.DataFrame({"text": [], "start": [], "length": [], "period": []}, dtype=np.int64)]
    for owner, position, period in candidate_pairs(sizes):
        a = offsets[owner] + position
        equal = np.flatnonzero(line[a] == line[a + period])
        a, q, owner = a[equal], period[equal], owner[equal]
        after = onward.extensions(a, a + q)
        # The mirrored line is read from the larger position down, so the sides change places.
        before = backward.extensions(len(line) - a - q, len(line) - a)
        length = before + q + after
        runs = pd.DataFrame({"text": owner, "start": a - before - offsets[owner], "length": length, "period": q})
        found.append(runs[length >= np.maximum(least, 2 * q)].drop_duplicates())
    # The same stretch also has the multiples of its period.
    smallest = pd.concat(found).sort_values("period").drop_duplicates(["text", "start", "length"])
    return smallest.sort_values(["text", "start", "period"], ignore_index=True)


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run holds after its first period, joined by single spaces."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(compress(words, (np.cumsum(change) == 0).tolist()))


def periodic_runs(docs: DataFrame, least: int = 12, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every periodic run of words in each text, and the text without its repeats.

    Args:
        docs: ids and texts; other columns are left out.
        least: fewest words of a run; it also has at least two periods.

    Returns one row per row of ``docs``: the id, ``runs`` (``start`` in words,
    ``length``, ``period``) by start and period, and ``collapsed``, the words
    joined by single spaces without those that a run repeats. Words are runs
    of characters other than ASCII white space. Null and empty texts have no
    runs and collapse to an empty text; null and repeated ids stay as they are.
    """
    ship_package(docs.sparkSession)
    own = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))

    def solved(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        coded = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)) for words in texts]
        found = find_runs(coded, least)
        bounds = np.searchsorted(found["text"], np.arange(len(texts) + 1))
        rows = list(found[["start", "length", "period"]].itertuples(index=False, name=None))
        collapsed = [without_repeats(w, rows[a:b]).decode() for w, a, b in zip(texts, bounds, bounds[1:])]
        columns = ["start", "length", "period"]
        runs = pa.StructArray.from_arrays([pa.array(found[c], pa.int64()) for c in columns], columns)
        return pa.RecordBatch.from_arrays(
            [ids, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), pa.array(collapsed, pa.string())],
            names=["id", "runs", "collapsed"],
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[list[bytes]] = []
            at = held = 0
            for text in raw_texts(batch.column(1)):
                texts.append(text.split())
                held += len(texts[-1])
                if held >= WORDS_AT_ONCE:
                    yield solved(batch.column(0).slice(at, len(texts)), texts)
                    at, texts, held = at + len(texts), [], 0
            if texts:
                yield solved(batch.column(0).slice(at, len(texts)), texts)

    kind = own.schema[id_column].dataType.simpleString()
    return own.mapInArrow(search, f"id {kind}, runs array<{RUN}>, collapsed string").withColumnRenamed("id", id_column)
