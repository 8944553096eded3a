"""Token counts of texts, from one count per distinct pre-token.

A byte-level vocabulary never merges across pre-tokens, so a text has as many
tokens as its pre-tokens have pieces. Documents become frequencies of their
pre-tokens, each distinct pre-token is counted once for the whole corpus, and a
join brings both together; token ids are never held.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from advertlake.session import ship_package

from .encoding import byte_characters, tokenizer_text

# Unicode white space, as the byte-level split pattern has it.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the space before it, or white space; pre-tokens never cross these.
UNIT = re.compile(rf" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
# Letters of one pre-token, then ASCII marks of another; the apostrophe may start a contraction.
PLAIN_UNIT = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
# Characters of text whose frequencies are gathered at once.
BLOCK = 32_000_000


class PreTokens:
    """Splits texts as a byte-level tokenizer file does, and counts the pieces of a pre-token.

    Added tokens inside texts stand for themselves, as the library has it.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        split, added = config.get("pre_tokenizer") or {}, config["added_tokens"]
        if config.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError("token counts need a byte-level vocabulary without a normaliser")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = {t["content"] for t in added}
        longest_first = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.specials = re.compile(f"({'|'.join(longest_first)})") if self.added else None
        self.table = {b: c for b, c in byte_characters().items() if chr(b) != c}

    def units(self, text: str) -> list[str]:
        """The text cut where no pre-token crosses."""
        if self.specials is None or not self.specials.search(text):
            return UNIT.findall(text)
        parts = self.specials.split(text)
        return [u for at, part in enumerate(parts) for u in ([part] if at % 2 else UNIT.findall(part))]

    def split(self, unit: str) -> list[str]:
        """The pre-tokens of one unit."""
        plain = PLAIN_UNIT.fullmatch(unit)
        if plain:
            return [p for p in plain.groups() if p]
        if unit in self.added:
            return [unit]
        return [unit[a:b] for a, b in self._spans(unit)]

    def _spans(self, unit: str) -> list[tuple[int, int]]:
        return [span for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(unit)]

    def pieces(self, pre_token: str) -> int:
        """How many tokens one pre-token has."""
        if pre_token in self.added:
            return 1
        return len(self.tokenizer.model.tokenize(pre_token.encode().decode("latin-1").translate(self.table)))


class _Numbers(dict):
    """Numbers keys from 0 in the order in which they are first met."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Block:
    """Gathers the pre-tokens of some documents, which it numbers from 0."""

    def __init__(self, splitter: PreTokens):
        self.splitter, self.units = splitter, _Numbers()
        self.ids: list[int | None] = []
        self.found: list[np.ndarray] = []
        self.held = 0

    def add(self, doc: int | None, text: str) -> None:
        """Take in one more document."""
        own = self.splitter.units(text)
        self.ids.append(doc)
        self.found.append(np.fromiter(map(self.units.__getitem__, own), np.int32, len(own)))
        self.held += len(text)

    def full(self) -> bool:
        """Whether the next document belongs to another block."""
        return self.held >= BLOCK or len(self.ids) > np.iinfo(np.int16).max

    def _pairs(self) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The pre-tokens, and each pair of a pre-token and a document with its count."""
        pre_tokens, flat, sizes = _Numbers(), array("i"), array("i")
        for unit in self.units:
            own = self.splitter.split(unit)
            sizes.append(len(own))
            flat.extend(map(pre_tokens.__getitem__, own))
        flat, sizes = np.array(flat, np.int64), np.array(sizes, np.int32)
        doc = np.repeat(np.arange(len(self.ids), dtype=np.int32), [len(f) for f in self.found])
        unit = np.concatenate(self.found)
        pairs = [flat[(np.cumsum(sizes) - sizes)[unit]] * len(self.ids) + doc]
        # Most units are one pre-token; what follows the first one comes in turns.
        for turn in range(1, int(sizes.max(initial=0))):
            more = np.flatnonzero(sizes[unit] > turn)
            unit, doc = unit[more], doc[more]
            pairs.append(flat[(np.cumsum(sizes) - sizes)[unit] + turn] * len(self.ids) + doc)
        return list(pre_tokens), *np.unique(np.concatenate(pairs), return_counts=True)

    def frequencies(self, number: int) -> pa.RecordBatch:
        """A row for each pre-token, and one with the ids of the documents, under a name that few blocks share."""
        names, pairs, counts = self._pairs()
        docs = len(self.ids)
        bounds = np.searchsorted(pairs, np.arange(len(names) + 1) * docs)
        # Rows of like size stand together, which makes the shuffled files smaller.
        lengths = np.array([len(n) for n in names], np.int64)
        order = np.lexsort((lengths, np.diff(bounds)))
        own, sizes = len(names), np.diff(bounds)[order]
        offsets = np.concatenate([[0], np.cumsum(sizes), [len(pairs) + docs]]).astype(np.int32)
        moved = np.arange(len(pairs)) + np.repeat(bounds[:-1][order] - offsets[:own], sizes)
        pre_tokens = pa.array(names, pa.string()).take(pa.array(order))
        holders = np.append((pairs % docs)[moved], np.arange(docs)).astype(np.int16)
        counts = np.append(counts[moved], np.zeros(docs)).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array([0, docs], pa.int32()), pa.array(self.ids, pa.int64()))
        return pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([pre_tokens, pa.array([str(number)])]), pa.array(np.full(own + 1, number), pa.int64()),
                pa.ListArray.from_arrays(offsets, holders), pa.ListArray.from_arrays(offsets, counts),
                pa.concat_arrays([pa.nulls(own, ids.type), ids]),
            ],
            names=["pre_token", "block", "docs", "counts", "ids"],
        )


def pre_token_frequencies(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """How often each document of ``docs`` (an id and a text) holds each pre-token, by blocks of documents.

    A row has a ``pre_token``, the ``block``, the numbers of the ``docs`` in
    it that hold the pre-token, and their ``counts``. One row of each block
    has counts of 0 and the ``ids`` of all its documents.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, number = PreTokens(tokenizer_json), TaskContext.get().partitionId() << 32
        block = Block(splitter)
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                block.add(doc.as_py(), text.as_py() or "")
                if block.full():
                    yield block.frequencies(number)
                    block, number = Block(splitter), number + 1
        if block.ids:
            yield block.frequencies(number)

    return docs.mapInArrow(gather, "pre_token string, block long, docs array<short>, counts array<int>, ids array<long>")


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of each document: the id, ``n_bytes``, ``n_tokens``, ``over_limit``.

    Args:
        docs: ids (long) and texts, from a stored table; other columns are left out.
        tokenizer: path of a byte-level tokenizer file.
        limit: ``over_limit`` says whether ``n_tokens`` is greater.

    Returns one row per row of ``docs``, whose id may be null or repeated.
    Null and empty texts have no tokens.
    """
    ship_package(docs.sparkSession)
    vocabulary = tokenizer_text(tokenizer)
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    frequencies = pre_token_frequencies(texts, vocabulary).where("pre_token is not null").repartition("pre_token")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = PreTokens(vocabulary)
        for batch in batches:
            pieces = [splitter.pieces(p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pieces, pa.int32())], names=["pre_token", "pieces"])

    # All columns are used here, since the join can then share this shuffle; pruned, it would be another.
    distinct = frequencies.groupBy("pre_token").agg(F.max(F.xxhash64("block", "docs", "counts", "ids")).alias("mark"))
    pieces = distinct.mapInArrow(count, "pre_token string, pieces int")
    each = F.explode(F.arrays_zip("docs", "counts", F.coalesce("ids", F.array().cast("array<long>")).alias("ids"))).alias("of")
    held = frequencies.join(pieces, "pre_token").select("block", "pieces", F.octet_length("pre_token").alias("bytes"), each)
    times = F.col("of.counts").cast("long")
    counted = held.groupBy("block", F.col("of.docs").alias("doc")).agg(
        F.max("of.ids").alias(id_column), F.sum(F.col("bytes") * times).alias("n_bytes"), F.sum(F.col("pieces") * times).alias("n_tokens")
    )
    return counted.select(id_column, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
